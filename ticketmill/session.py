"""Spark session setup and scratch storage shared by the driver and executors."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ticketmill.sources.filesystem import HadoopPath, escape_glob

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load overflows the default codegen cache, and streams repeat the load every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, every stream has its own class loader and recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    settings = _SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("ticketmill").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@functools.cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="ticketmill-")


def _shared_folder(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if is_single_process(spark):
        return _create_local_temp_dir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


class ScratchDirectory:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{_shared_folder(spark)}/ticketmill-{uuid.uuid4().hex}"
        self._folder = HadoopPath(spark, self.path)
        self._folder.fs.mkdirs(self._folder.handle)
        self._folder.fs.deleteOnExit(self._folder.handle)
        self._saved: dict[DataFrame, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Unlike caching, this survives executor loss, truncates the lineage, and gives Spark a known
        size for deciding whether to broadcast.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        saved_df = self.spark.read.schema(df.schema).parquet(escape_glob(path))
        self._saved[saved_df] = path
        return saved_df

    def release(self, *saved_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames from :meth:`save`. They must not be read again."""
        for df in saved_dfs:
            self._folder.fs.delete(
                HadoopPath(self.spark, self._saved.pop(df)).handle, True
            )

    def discard(self) -> None:
        """Delete the directory now. DataFrames saved in it can no longer be read."""
        self._folder.fs.cancelDeleteOnExit(self._folder.handle)
        self._folder.fs.delete(self._folder.handle, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory and delete it when the context exits."""
    scratch = ScratchDirectory(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Save an intermediate result to scratch storage to avoid recomputing it on each use."""
    return ScratchDirectory(df.sparkSession).save(df)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for a saved table) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is switched off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that may be too small to use all cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_in_bytes(df) < cores * _ROW_GROUP_BYTES
        else df
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
