"""Read upload folders on local disk or object storage into ``WORKBOOK_FILES`` rows.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and hold
the file listing on the driver. This module instead builds a distributed listing as a DataFrame
and reads the contents of only the files that a job selects from it.

``modified_at`` is the file's modification time in UTC, so upload ordering does not depend on
the session time zone.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, zeroifnull

from ticketmill.operators.frames import union_all
from ticketmill.schemas import WORKBOOK_FILES
from ticketmill.session import ScratchDirectory
from ticketmill.sources import stores
from ticketmill.sources.filesystem import HadoopPath

cloudpickle.register_pickle_by_value(stores)

_BYTES_PER_TASK = 32 * 2**20


def list_uploads(paths: str | Sequence[str], scratch: ScratchDirectory) -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``file_size`` for every file at or under ``paths``.

    Each directory level is listed by one job and materialized in ``scratch``. No files are opened.
    """
    spark = scratch.spark
    root_paths = [
        HadoopPath(spark, path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    for root_path in root_paths:
        root_path.require()
    root_uris = lit([root_path.qualified() for root_path in root_paths]).cast(
        "array<string>"
    )
    folders = spark.range(1).select(explode(root_uris).alias("file_path"))
    level_listings = []
    num_folders = max(1, len(root_paths))
    while num_folders:
        repartitioned = folders.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )
        level_listings.append(
            scratch.save(repartitioned.mapInArrow(stores.list_entries, stores.ENTRIES))
        )
        folders = level_listings[-1].filter("is_folder").select("file_path")
        num_folders = folders.count()
    return union_all(*level_listings).filter("NOT is_folder").drop("is_folder")


def with_contents(listing: DataFrame) -> DataFrame:
    """Add ``file_bytes`` to a file listing, repartitioning first to parallelize the reads."""
    listing = listing.select(*WORKBOOK_FILES.names[:-1])
    num_files, total_bytes = listing.agg(
        count("*"), zeroifnull(F.sum("file_size"))
    ).first()
    num_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    repartitioned = listing.repartition(max(1, min(num_files, num_tasks)))
    return repartitioned.mapInArrow(stores.add_contents, WORKBOOK_FILES.toNullable())
