"""Replicate rows while avoiding task skew.

A row's copies are numbered from 0 and split into *chunks* of bounded size. Nearly all rows fit in
one chunk and are not shuffled. The rest are exploded to one row per chunk and repartitioned by the
chunk's start index and a ``key`` column that identifies the source row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, transform

COPIES_PER_CHUNK = 1024


def replicate_rows(df: DataFrame, key: str, count: Column) -> DataFrame:
    """Emit each row ``count`` times with a ``copy_no``. A null or non-positive count drops it."""
    last_copy_no = least(col("first") + COPIES_PER_CHUNK, count) - 1
    chunks = split_copies_into_chunks(
        df.filter(count > 0), key, count, COPIES_PER_CHUNK
    )
    return chunks.withColumn("copy_no", explode(sequence("first", last_copy_no))).drop(
        "first"
    )


def split_copies_into_chunks(
    df: DataFrame, key: str, count: Column, chunk_size: int
) -> DataFrame:
    """Emit each row once per chunk of its ``count`` copies, with the start index in ``first``."""
    single_chunk_df = df.filter(count <= chunk_size).withColumn("first", lit(0))
    # Whole-stage codegen would buffer all of a row's chunks; a lambda makes Spark stream them.
    chunk_indices = sequence(lit(0), floor((count - 1) / chunk_size))
    chunk_starts = explode(transform(chunk_indices, lambda index: index * chunk_size))
    multi_chunk_df = df.filter(count > chunk_size).withColumn("first", chunk_starts)
    return single_chunk_df.unionByName(repartition_by_key(multi_chunk_df, key, "first"))


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions, for small but compute-heavy rows.

    The partition count is explicit because AQE would otherwise coalesce small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
