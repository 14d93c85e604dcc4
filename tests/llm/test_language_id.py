"""Tests for language identification, covering held-out accuracy and edge cases."""

import random

import numpy as np
from pyspark.sql.functions import avg, col, expr

from tests.comparison import collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm import queries
from ticketmill.llm.language_id import LanguageFilters, train_language_filters


def identify(spark, filters, texts):
    docs = corpus.documents(spark, enumerate(texts))
    predictions = docs.select("doc_id", filters.identify(col("text")).alias("found"))
    return [
        row[1:]
        for row in collect_sorted_tuples(
            predictions, "doc_id", "found.lang", "found.score"
        )
    ]


def train_filters(spark, **options):
    rng = random.Random(5)
    langs = ["aa"] * 30 + ["bb"] * 10 + ["cc"] * 10
    rows = [
        (n, corpus.generate_text(rng, 100, lang), lang) for n, lang in enumerate(langs)
    ]
    rows += [rows[0], (None, None, "dd"), (1, "123", "ee"), (2, "qqq xxx", None)]
    return train_language_filters(corpus.documents(spark, rows), **options)


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark):
    rng = random.Random(6)
    filters = train_filters(spark)
    assert filters.languages == ("aa", "bb", "cc")
    mostly_bb = (
        corpus.generate_text(rng, 5000) + " " + corpus.generate_text(rng, 40_000, "bb")
    )
    texts = [
        None,
        "",
        "12 + 3 😀",
        "qqq xxx",
        "И",
        corpus.generate_text(rng, 9, "bb").upper(),
        mostly_bb,
    ]
    predictions = identify(spark, filters, texts)
    assert predictions[:4] == [("und", 0), ("und", 0), ("und", 0), ("aa", 0)]
    assert [lang for lang, _ in predictions[4:]] == ["cc", "bb", "bb"]
    assert all(0.7 < score <= 1 for _, score in predictions[4:])


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = random.Random(7)
    filters = train_filters(spark, cell_bits=16)
    noise = (np.random.default_rng(0).random(filters.cells.shape) < 0.9).astype(
        np.uint8
    )
    saturated = LanguageFilters(filters.languages, filters.cells | noise)
    unknown_words = " ".join("".join(rng.choices("jqvxmp", k=8)) for _ in range(300))
    ((lang, score),) = identify(
        spark, saturated, [f"{corpus.generate_text(rng, 300, 'bb')} {unknown_words}"]
    )
    assert lang == "bb" and score < saturated.false_positive_rates()[0]


def test_supports_multi_byte_language_bitmasks(spark):
    rng = random.Random(8)

    def make_text(lang_index):
        return "".join(
            chr(0x4E00 + 4 * lang_index + rng.randrange(4)) for _ in range(400)
        )

    rows = [
        (lang_index, make_text(lang_index), f"l{lang_index}")
        for lang_index in range(70)
    ]
    filters = train_language_filters(corpus.documents(spark, rows), max_bytes=2**21)
    assert filters.cells.nbytes <= 2**21
    predictions = identify(spark, filters, map(make_text, range(70)))
    assert [lang for lang, _ in predictions] == [lang for *_, lang in rows]


def test_untrained_filters_return_undetermined(spark):
    filters = train_language_filters(corpus.documents(spark, []))
    assert identify(spark, filters, ["some words"]) == [("und", 0)]
    assert identify(spark, filters, []) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    predictions = queries.languages(spark, sample_dir).join(sample_docs, "doc_id")
    assert predictions.count() == sample_docs.count()
    accuracy = avg(expr("CAST(lang = lang_pred AS int)"))
    assert predictions.filter("held_out").agg(accuracy).first()[0] > 0.98
