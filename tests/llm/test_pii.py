"""Tests for PII detection. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparison import records, collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm import queries
from ticketmill.llm.pii.detector import redact, train_detector
from ticketmill.llm.pii.examples import generate_synthetic_examples
from ticketmill.session import materialize


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_validated_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def to_span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def detector(sample_docs):
    return train_detector(materialize(generate_synthetic_examples(sample_docs)))


def test_validated_spans_match_regex_reference(spark, detector):
    rng = random.Random(13)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
    ]
    fragments += [
        "+1 (555) 010-0199",
        "+",
        "-",
        " ",
        " ",
        "é😀",
        "\n",
        "x",
        "30569309025904",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    rows = [
        *enumerate([*texts, *corpus.EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (1, "a@b.c"),
        (None, "x@y.z"),
    ]
    docs = corpus.documents(spark, rows)
    result = detector.find_spans(docs.withColumn("spans", lit(1)))
    assert result.columns == [
        *docs.columns,
        "spans",
    ] and not corpus.has_python_operator(result)
    result = records(result)
    assert len(result) == len(rows)
    for row in result:
        assert to_span_tuples(
            s for s in row["spans"] if s["proven"]
        ) == find_validated_spans(row["text"])


def test_long_repetitive_inputs_avoid_overflow_and_quadratic_time(spark, detector):
    long_texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
    ]
    long_texts += ["a@b.cd " * 20_000]
    docs = corpus.documents(
        spark, enumerate(f"{text}; 10.0.0.1" for text in long_texts)
    )
    span_counts = detector.find_spans(docs).select(
        "doc_id", expr("size(filter(spans, s -> s.proven))")
    )
    assert [count for _, count in collect_sorted_tuples(span_counts)] == [
        1,
        1,
        1,
        2,
        20_001,
    ]


def test_redacts_based_on_format_and_context(spark, detector):
    cases = {
        "Write to ana@example.org é or 192.0.2.7.": "Write to [EMAIL] é or [IP].",
        "or to maria [at] example [dot] org today": "or to [EMAIL] today",
        "Ring (415) 555-0132 after six": "Ring [PHONE] after six",
        "my phone: 4155550132": "my phone: [PHONE]",
        "SSN: 219-09-9999.": "SSN: [ACCOUNT].",
        "set password=9f3b7c1d2e4a6b8c0d now": "set password=[SECRET] now",
        "+1 192.168.10.200 overlaps": "[PHONE] overlaps",
        None: None,
    }
    non_pii = (
        "your order 4155550132",
        "see commit 9f3b7c1d2e4a6b8c0d",
        "on 2021-03-14 at 10:30:45",
    )
    cases |= {text: text for text in (*non_pii, "Version 2.0.", "")}
    result = detector.find_spans(corpus.documents(spark, enumerate(cases)))
    assert (
        dict(
            collect_sorted_tuples(
                result.select("text", redact(col("text"), col("spans")))
            )
        )
        == cases
    )


def test_precision_and_recall_on_held_out_examples(sample_docs, detector):
    held_out = materialize(generate_synthetic_examples(sample_docs, 2000, seed=1))
    rows = records(detector.find_spans(held_out.withColumnRenamed("spans", "truth")))
    expected, predicted = (
        {(row["doc_id"], *span) for row in rows for span in to_span_tuples(row[column])}
        for column in ("truth", "spans")
    )
    assert len(expected & predicted) > 0.97 * len(expected) and len(
        expected & predicted
    ) > 0.97 * len(predicted)


def test_untrained_detector_reports_only_validated_spans(spark):
    empty_docs = corpus.documents(spark, [])
    detector = train_detector(generate_synthetic_examples(empty_docs, 10).limit(0))
    docs = corpus.documents(spark, [(1, "phone: 415-555-0132, a@b.cd")])
    assert to_span_tuples(records(detector.find_spans(docs))[0]["spans"]) == [
        ("email", 21, 27)
    ]
    assert (
        detector.find_spans(empty_docs).isEmpty()
        and generate_synthetic_examples(empty_docs, 10).count() == 10
    )


def test_sample_report_matches_regex_reference(spark, sample_dir, sample_docs):
    texts = dict(collect_sorted_tuples(sample_docs, "doc_id", "text"))
    report = records(queries.personal_data(spark, sample_dir))
    assert len(report) == len(texts)
    for row in report:
        text = texts[row["doc_id"]]
        validated_spans = [
            ":".join(map(str, span)) for span in find_validated_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(validated_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(validated_spans).count(kind)
            for kind in FORMATS
        )
        extra_spans = [
            span
            for span in row["spans"].split(",")
            if span and span not in validated_spans
        ]
        assert len(extra_spans) == len(re.findall('AKIA|password=|token = "', text))
