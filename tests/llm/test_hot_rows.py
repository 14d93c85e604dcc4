"""Data skew tests: work stays distributed when duplicates of one row dominate the corpus."""

import pytest
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    format_string,
    inline,
    isnull,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from tests.comparison import collect_sorted_tuples
from ticketmill.llm.copies import COPIES_PER_CHUNK, replicate_rows
from ticketmill.llm.mixing import mix_sources, plan_mix
from ticketmill.llm.packing import build_packed_sequences

REPEATS, OTHERS = 40_000, 10_000


@pytest.fixture
def docs(spark):
    """Create synthetic four-word documents. The duplicated document has a null ``doc_id``."""
    doc_id = when(col("id") < OTHERS, col("id"))
    text = format_string("this is document %s", doc_id)
    df = spark.range(OTHERS + REPEATS)
    return df.select(
        doc_id.alias("doc_id"), text.alias("text"), lit("web").alias("source")
    )


def max_partition_fraction(df):
    counts = [
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_copy_numbers_are_contiguous_across_chunks(spark):
    counts = [
        None,
        -1,
        0,
        1,
        COPIES_PER_CHUNK,
        COPIES_PER_CHUNK + 1,
        30 * COPIES_PER_CHUNK,
    ]
    df = spark.range(1).select(posexplode(lit(counts)).alias("row_no", "count"))
    copies = replicate_rows(df, "row_no", col("count"))
    expected = [
        (row_no, n) for row_no, count in enumerate(counts) for n in range(count or 0)
    ]
    assert collect_sorted_tuples(copies, "row_no", "copy_no") == expected
    assert max_partition_fraction(copies) < 1 / 3


def test_duplicate_rows_are_sampled_independently(docs):
    plan = plan_mix(docs, [1], budget=0.5)
    sampling_rates = dict(
        collect_sorted_tuples(plan.groupBy(isnull("doc_id")).agg(avg("copies")))
    )
    assert sampling_rates == pytest.approx({True: 0.5, False: 0.5}, abs=0.02)


def test_mixing_distributes_duplicate_rows_across_partitions(docs, no_broadcasts):
    mixed = mix_sources(docs, [1], budget=2)
    counts = collect_sorted_tuples(mixed.groupBy(isnull("doc_id")).count())
    assert counts == [(False, 2 * OTHERS), (True, 2 * REPEATS)]
    assert max_partition_fraction(mixed) < 1 / 3


def test_packing_preserves_every_duplicate_row_and_its_text(docs, no_broadcasts):
    unpacked = build_packed_sequences(docs).select(
        inline(arrays_zip("doc_ids", "texts"))
    )
    assert collect_sorted_tuples(unpacked) == collect_sorted_tuples(
        docs, "doc_id", "text"
    )
