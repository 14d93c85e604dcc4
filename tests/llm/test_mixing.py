"""Tests for source mixing, covering hand-computed targets and sampling properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparison import records, collect_sorted_tuples
from tests.llm import corpus
from ticketmill.llm import queries
from ticketmill.llm.mixing import mix_sources, plan_mix


def make_docs_with_sizes(spark, sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return corpus.documents(
        spark, [(n, "w " * size, None, s) for n, (s, size) in enumerate(rows)]
    )


def assert_near_targets(plan):
    source_stats = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    for _, target, sampled_size, max_doc_size, max_copies in collect_sorted_tuples(
        source_stats
    ):
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1e-6 and max_copies <= 3


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights in source order: B=1, a=2, b=3, é=1, null=2. Null hits its cap only after b's excess is redistributed.
    docs = make_docs_with_sizes(
        spark, {"a": [10] * 40, "b": [10], "B": [10] * 50, "é": [0], None: [45, 45]}
    )
    plan = plan_mix(docs, (1, 2, 3))
    targets = dict(collect_sorted_tuples(plan.select("source", "target").distinct()))
    assert targets == pytest.approx(
        {"B": 700 / 3, "a": 1400 / 3, "b": 30, "é": 0, None: 270}
    )
    assert_near_targets(plan)


def test_skewed_source_is_sampled_by_inclusion_probability(spark, no_broadcasts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = make_docs_with_sizes(
            spark, {"hot": [2] * 6000, "rest": [2] * 2000, "unnamed": [2] * 2000}
        )
        plan = plan_mix(docs, {"hot": 84, "rest": 16}, preference=col("doc_id") % 3 + 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_near_targets(plan)
    by_probability = plan.filter("source = 'hot'").groupBy(F.round("inclusion", 6))
    copy_stats = collect_sorted_tuples(
        by_probability.agg(F.min("copies"), F.max("copies"), avg("copies"))
    )
    assert copy_stats == [
        (p, 1, 2, pytest.approx(1 + p, abs=0.03)) for p in (0.2, 0.4, 0.6)
    ]
    assert plan.filter("source = 'unnamed' AND taken > 0").isEmpty()


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (n, text, None, "ab"[n % 2]) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    docs = corpus.documents(spark, [*rows, (None, "x y"), (50, "z"), (50, "z")])
    planned_copies = Counter()
    plan = records(plan_mix(docs, (1, 2, 3)))
    for row in plan:
        planned_copies[row["doc_id"]] += row["copies"]
    mixed = mix_sources(docs.repartition(5), (1, 2, 3))
    assert len(plan) == docs.count() and mixed.columns == docs.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(mixed, "doc_id"))
        == +planned_copies
    )
    assert (
        planned_copies[0],
        planned_copies[2],
        planned_copies[None],
        planned_copies[50],
    ) == (0, 0, 3, 6)


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample_dir, sample_docs):
    plan = queries.source_mix(spark, sample_dir)
    assert_near_targets(plan)
    assert collect_sorted_tuples(plan) == collect_sorted_tuples(
        plan_mix(sample_docs.repartition(5), queries.SOURCE_WEIGHTS)
    )
    texts = collect_sorted_tuples(sample_docs, "doc_id", "text")
    expected_sizes = [(doc_id, len(corpus.split_words(text))) for doc_id, text in texts]
    assert collect_sorted_tuples(plan, "doc_id", "size") == expected_sizes
