"""Tests for quality rules using a Python reference, synthetic low-quality text and sample labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from tests.comparison import records, collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm import queries
from ticketmill.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_reference_distributions,
)


def expected_base_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def reference_js_distance(p, q):
    pairs = [*zip(p, q), *zip(q, p)]
    return math.sqrt(sum(a * math.log2(2 * a / (a + b)) for a, b in pairs if a) / 2)


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(10)
    rows = [
        (n, corpus.generate_text(rng, 300, lang), lang)
        for n, lang in enumerate(["aa", "cc"] * 20)
    ]
    return fit_reference_distributions(corpus.documents(spark, rows))


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(11)
    fragments = [
        "a",
        "b",
        "a!",
        "1",
        "é#",
        "<|>",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(80)]
    distinct_words = [f"w{n}" for n in range(50)]
    texts += [
        " ".join(distinct_words[n:] + ["x"] * m)
        for n, m in ((0, 0), (1, 0), (25, 25), (26, 26))
    ]
    rows = [
        *enumerate([*texts, *corpus.EDGE_CASE_TEXTS]),
        (500, "twice"),
        (500, "twice"),
    ]
    actual = collect_sorted_tuples(
        apply_quality_rules(corpus.documents(spark, [(None, None), *rows]))
    )
    assert [row[:7] for row in actual] == [
        (n, *expected_base_metrics(t)) for n, t in [(None, None), *rows]
    ]
    assert not any(base_failed and kept for *_, base_failed, kept, _, _ in actual)


def test_js_distances_match_hand_computed_distributions(spark, references):
    # Character classes: uppercase, digits, punctuation, ! and ?, symbols, other, lowercase, whitespace.
    reference_char_freqs = [0.1, 0, 0.1, 0, 0, 0, 0.6, 0.2]
    custom_references = corpus.table(
        spark,
        references.schema,
        [("x", 4, ["a", "b"], [0.25, 0.25, 0.5], reference_char_freqs)],
    )
    result = apply_quality_rules(
        corpus.documents(spark, [(1, "a a a Cd7#", "x")]), custom_references
    )
    (row,) = records(result)
    assert row["word_distance"] == pytest.approx(
        reference_js_distance([0.75, 0, 0.25], [0.25, 0.25, 0.5])
    )
    observed_char_freqs = [0.1, 0.1, 0, 0, 0.1, 0, 0.4, 0.3]
    assert row["char_distance"] == pytest.approx(
        reference_js_distance(observed_char_freqs, reference_char_freqs)
    )


def test_word_and_char_histograms_detect_keyword_and_symbol_spam(spark, references):
    rng = random.Random(12)
    prose = corpus.generate_text(rng, 400)
    keyword_spam = " ".join(word for word in prose.split() if len(word) > 4)
    symbol_spam = " ".join(word + "###" * (len(word) > 4) for word in prose.split())
    cases = [
        (prose, "aa", True),
        (prose, "cc", True),
        (corpus.generate_text(rng, 50, "cc"), "cc", True),
        (keyword_spam, "aa", False),
        (symbol_spam, "aa", False),
        (keyword_spam, "unknown", True),
    ]
    docs = corpus.documents(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    actual = collect_sorted_tuples(
        apply_quality_rules(docs, references), "doc_id", "kept"
    )
    assert actual == [(n, case[2]) for n, case in enumerate(cases)]
    lenient_rules = QualityRules(guard_words=1000, guard_chars=10_000)
    assert (
        apply_quality_rules(docs, references, lenient_rules)
        .filter("NOT kept")
        .isEmpty()
    )


def test_uses_per_language_word_distributions_for_hundreds_of_languages(
    spark, no_broadcasts
):
    rows = []
    for lang_index in range(300):
        stopword = chr(0x4E00 + lang_index)
        for stopwords_per_ten in (3, 4, 0):
            words = (
                stopword if n % 10 < stopwords_per_ten else f"word{n}"
                for n in range(100)
            )
            rows.append((len(rows), " ".join(words), stopword if lang_index else None))
    result = apply_quality_rules(corpus.documents(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "kept") == [
        (n, n % 3 != 2) for n in range(900)
    ]
    assert not corpus.has_python_operator(result)


def test_language_with_few_stopwords_does_not_mask_spam_in_other_languages(spark):
    rng = random.Random(14)

    def make_keyword_text():
        return " ".join(
            word for word in corpus.generate_text(rng, 400).split() if len(word) > 4
        )

    cases = [(corpus.generate_text(rng, 300), "aa", True) for _ in range(10)]
    cases += [
        (make_keyword_text() + " a", "sparse", True),
        (make_keyword_text(), "bare", True),
    ]
    cases += [(make_keyword_text(), "aa", False)]
    docs = corpus.documents(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    actual = collect_sorted_tuples(apply_quality_rules(docs), "doc_id", "kept")
    assert actual == [(n, case[2]) for n, case in enumerate(cases)]


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(corpus.documents(spark, [])).isEmpty()


def test_filter_decisions_match_sample_labels(spark, sample_dir):
    labels = queries.read(spark, sample_dir, "labels")
    result = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    result = result.join(labels, "doc_id")
    pass_rates = dict(
        collect_sorted_tuples(
            result.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
