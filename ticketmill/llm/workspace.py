"""Scratch space for jobs whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketmill.session import ScratchDirectory, estimate_size_in_bytes

_SPLIT_BYTES = 128 * 2**20
_SPARK_CONF = {
    # Upstream shuffle files are not needed once a table is saved. By default Spark keeps them until
    # the next garbage collection, so several corpus-sized shuffles could accumulate on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, because tasks expand each batch of texts into arrays many times its size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Use a shuffled hash join when the other side is small enough, to avoid sorting the texts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The tables hold hashes and texts, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


class Workspace(ScratchDirectory):
    """Scratch space that frees a step's shuffle files as soon as its result is saved."""

    def __init__(self, spark: SparkSession, max_files: int | None = None):
        super().__init__(spark)
        self._max_files = max_files

    def save(self, df: DataFrame) -> DataFrame:
        """Save a small intermediate table, repartitioned into ``max_files`` files if set."""
        return self.save_large(
            df.repartition(self._max_files) if self._max_files else df
        )

    def save_large(self, df: DataFrame) -> DataFrame:
        """Save a table without repartitioning it."""
        with corpus_settings(self.spark):
            return super().save(df)


@contextmanager
def corpus_settings(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings tuned for writing text tables, restoring the previous ones on exit."""

    def configure(settings: dict[str, str | None]) -> None:
        for name, value in settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    previous_settings = {name: spark.conf.get(name, None) for name in _SPARK_CONF}
    configure(_SPARK_CONF)
    try:
        yield
    finally:
        configure(previous_settings)


@contextmanager
def workspace(source: DataFrame) -> Iterator[Workspace]:
    """Yield a :class:`Workspace` for a job on ``source`` and discard it on exit.

    Its tables have one file per core or per input split of ``source``, whichever is more. With one
    file per shuffle partition, a job's many small tables would cost more to open than to compute.
    """
    spark = source.sparkSession
    num_splits = min(estimate_size_in_bytes(source) // _SPLIT_BYTES, 2**31 - 1)
    scratch = Workspace(spark, max(spark.sparkContext.defaultParallelism, num_splits))
    try:
        yield scratch
    finally:
        scratch.discard()


def keep(df: DataFrame) -> DataFrame:
    """Materialize a result so that it outlives the workspace holding its input tables."""
    return Workspace(df.sparkSession).save(df)
