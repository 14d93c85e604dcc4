"""Versioned Parquet tables with merge-on-read upserts.

Parquet files are immutable, and a job must not overwrite its own input. Each write therefore goes
to a new version directory and becomes visible only once its commit marker is written:

    00000000-adopted/     a reference to an existing Parquet table used as the base; no data copied
    00000001-changes/     the rows of one upsert, plus the keys and partitions of replaced rows
    00000002-merged/      all pending changes combined, once there are many
    00000003-snapshot/    the full table

Readers apply pending changes on top of the latest snapshot, so loading a report writes only that
report's rows. An interrupted write has no commit marker, so readers keep seeing the previous state
and the job is safe to retry. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ticketmill.operators.precedence import SortOrder
from ticketmill.operators.upsert import (
    drop_superseded_rows,
    get_rows_to_upsert,
    upsert,
    semi_join_on_key,
)
from ticketmill.schemas import INT, ORIGIN, schema
from ticketmill.sources.filesystem import HadoopPath, escape_glob
from ticketmill.sources.tables import create_empty_table
from ticketmill.sources.versions import Version, VersionedFolder

_ADOPTED = "adopted"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"
_REPLACED = "replaced"

# Pending changes slow down reads. Large ones are compacted into a snapshot; many small ones are
# only merged, so that a stream of single reports never has to rewrite a huge table.
MAX_PENDING_SHARE = 0.2
MAX_PENDING_WRITES = 64
# Writes at least this large can trigger compaction at once; smaller ones count from the next write.
LARGE_WRITE_BYTES = 2**18


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and snapshot layout of a keyed table.

    Rows are deduplicated on ``key``, keeping the first by ``precedence``; ties go to the latest
    write. ``partition_by`` columns must not be null. Without them, snapshot files are
    range-partitioned on ``sort_by``.
    """

    schema: StructType
    key: tuple[str, ...]
    precedence: SortOrder = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class _State(NamedTuple):
    """The versions that make up the table: the latest base version and its pending changes."""

    base: Version | None
    changes: list[Version]

    @classmethod
    def after(cls, versions: Sequence[Version]) -> "_State":
        state = cls(None, [])
        for version in versions:
            if version.kind == _CHANGES:
                state.changes.append(version)
            elif version.kind == _MERGED:
                state = cls(state.base, [version])
            else:
                state = cls(version, [])
        return state


class KeyedTable:
    """A Parquet table with one row per key."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Read the current version of the table. The result is unaffected by later writes."""
        return self._read(self._state())

    def version(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max(
            (version.number for version in self._folder.versions()), default=None
        )

    def labels(self) -> list[str]:
        """Return the labels of all labelled versions, oldest first."""
        return [version.label for version in self._folder.versions() if version.label]

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after ``version``."""
        later_versions = [v for v in self._folder.versions() if v.number > version]
        return self._read(_State.after(later_versions))

    def effect_of(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows replaced and the rows written by the version with ``label``."""
        versions = self._folder.versions()
        index = [version.label for version in versions].index(label)
        written_df = self._read(_State.after([versions[index]]))
        previous_df = self._read(_State.after(versions[:index]))
        return self._replaced_by(written_df, previous_df), written_df

    def adopt(self, path: str) -> None:
        """Use the Parquet table at ``path`` as the base. It is read in place and never modified.

        Its keys must be unique. Its rows have null lineage columns, so any upload takes precedence.
        """
        if self._folder.versions():
            raise ValueError(f"{self._folder.path} already holds a table.")
        with self._folder.new_version(_ADOPTED) as version:
            source = HadoopPath(self.spark, path)
            source.require()
            self._source_note(version).create(source.qualified())

    def upsert(self, df: DataFrame, *, label: str = "", rewrite: bool = False) -> None:
        """Upsert ``df``, replacing whole rows by key. ``df`` may contain duplicate keys.

        A write whose ``label`` is already committed is skipped, which makes micro-batch replays
        idempotent. ``rewrite`` writes a snapshot immediately, which is cheaper when ``df`` covers
        a large part of the table.
        """
        versions = self._folder.versions()
        if label and any(version.label == label for version in versions):
            return
        state = _State.after(versions)
        upsert_args = (
            self._read(state),
            self._conform(df),
            self.spec.key,
            self.spec.precedence,
        )
        if rewrite or state.base is None:
            self._write_snapshot(upsert(*upsert_args), versions, label)
        else:
            self._add_changes(get_rows_to_upsert(*upsert_args), versions, label)

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, ignoring precedence. Keys in ``df`` must be unique."""
        if versions := self._folder.versions():
            self._add_changes(self._conform(df), versions)
        else:
            self._write_snapshot(df, versions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Keys in ``df`` must be unique."""
        self._write_snapshot(df, self._folder.versions())

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with the result of ``transform`` and return its previous contents."""
        versions = self._folder.versions()
        previous_df = self._read(_State.after(versions))
        self._write_snapshot(transform(previous_df), versions)
        return previous_df

    def compact(self) -> None:
        """Compact pending changes into a new snapshot."""
        if self._state().changes:
            self.rewrite(lambda df: df)

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need. Deletion is left to a retention policy.

        A stream may replay its last batch, so that write and the state before it are still needed.
        """
        versions = self._folder.versions()
        label_indices = [
            index for index, version in enumerate(versions) if version.label
        ]
        base = _State.after(
            versions[: label_indices[-1]] if label_indices else versions
        ).base
        return [
            version.path
            for version in versions
            if base and version.number < base.number
        ]

    def _state(self) -> _State:
        return _State.after(self._folder.versions())

    def _write_snapshot(
        self, df: DataFrame, history: list[Version], label: str = ""
    ) -> None:
        partition_cols = list(self.spec.partition_by)
        df = self._conform(df)
        if partition_cols:
            # Unlike repartition, rebalance splits skewed partitions.
            df = df.hint("rebalance", *partition_cols)
        elif self.spec.sort_by:
            df = df.repartitionByRange(*self.spec.sort_by)
        with self._folder.new_version(_SNAPSHOT, label, history) as version:
            self._sorted(df).write.parquet(
                version.path, partitionBy=partition_cols or None
            )

    def _add_changes(
        self, df: DataFrame, history: list[Version], label: str = ""
    ) -> None:
        """Write ``df``, then compact or merge the pending changes if they reach a threshold."""
        state = _State.after(history)
        version = self._write_changes(df, state, _CHANGES, history, label)
        pending_bytes = sum(map(self._size, state.changes))
        added_bytes = self._size(version)
        pending_bytes += added_bytes if added_bytes >= LARGE_WRITE_BYTES else 0
        if pending_bytes and pending_bytes > MAX_PENDING_SHARE * self._size(state.base):
            self.compact()
        elif len(state.changes) >= MAX_PENDING_WRITES:
            merged_df = self.read_since(state.base.number).hint(
                "rebalance", *self.spec.partition_by
            )
            self._write_changes(
                merged_df, _State(state.base, []), _MERGED, [*history, version]
            )

    def _write_changes(
        self,
        df: DataFrame,
        state: _State,
        kind: str,
        history: list[Version],
        label: str = "",
    ) -> Version:
        with self._folder.new_version(kind, label, history) as version:
            version_col = lit(version.number).alias("_version")
            self._sorted(df).select("*", version_col).write.parquet(version.path)
            replaced_df = self._replaced_by(
                self._scan(self.spec.schema, version.path), self._read(state)
            )
            replaced_df = replaced_df.select(*self._address.names, version_col).hint(
                "rebalance"
            )
            replaced_df.write.parquet(f"{version.path}/{_REPLACED}")
        return version

    def _replaced_by(self, written_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Return rows of ``previous_df`` with a key in ``written_df``, pruning by key range."""
        first_key = col(self.spec.key[0])
        low, high = (
            written_df.agg(agg_func(first_key)).scalar() for agg_func in (F.min, F.max)
        )
        candidates_df = previous_df.filter(
            first_key.between(low, high) | first_key.isNull()
        )
        return semi_join_on_key(candidates_df, written_df, self.spec.key)

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [*self.spec.partition_by, *self.spec.sort_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    @property
    def _address(self) -> StructType:
        """The schema of the key and partition columns, which identify and locate a row."""
        names = {*self.spec.key, *self.spec.partition_by}
        return StructType(
            [column for column in self.spec.schema if column.name in names]
        )

    def _read(self, state: _State) -> DataFrame:
        """Read the base and its pending changes, excluding rows replaced by a later version.

        Unlike a window, a join allows predicate pushdown. Partition filters also apply to the
        replaced-row keys, so reading one month only processes that month's changes.
        """
        base_df = self._read_base(state.base)
        if not state.changes:
            return base_df
        change_schema = schema(self.spec.schema, _version=INT)
        *earlier_paths, latest_path = paths = [change.path for change in state.changes]
        df = base_df.withColumn("_version", lit(-1))
        if earlier_paths:
            df = df.unionByName(self._scan(change_schema, *earlier_paths))
        replaced_paths = [f"{path}/{_REPLACED}" for path in paths]
        replaced_df = self._scan(schema(self._address, _version=INT), *replaced_paths)
        current_df = drop_superseded_rows(
            df, replaced_df, self.spec.key, self.spec.partition_by, "_version"
        )
        return current_df.unionByName(self._scan(change_schema, latest_path)).drop(
            "_version"
        )

    def _read_base(self, base: Version | None) -> DataFrame:
        if base is None:
            return create_empty_table(self.spark, self.spec.schema)
        missing_cols = ORIGIN.names if base.kind == _ADOPTED else []
        file_schema = StructType(
            [c for c in self.spec.schema if c.name not in missing_cols]
        )
        return self._conform(
            self._scan(file_schema, self._files(base)), fill=missing_cols
        )

    def _scan(self, read_schema: StructType, *paths: str) -> DataFrame:
        return self.spark.read.schema(read_schema).parquet(*map(escape_glob, paths))

    def _conform(self, df: DataFrame, fill: Sequence[str] = ()) -> DataFrame:
        """Project and cast ``df`` to the table schema, setting the columns in ``fill`` to null."""
        return df.selectExpr(
            *[
                f"CAST({'NULL' if column.name in fill else column.name}"
                f" AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.spec.schema
            ]
        )

    def _source_note(self, version: Version) -> HadoopPath:
        return HadoopPath(self.spark, f"{version.path}/source")

    def _files(self, version: Version) -> str:
        return (
            self._source_note(version).read_text()
            if version.kind == _ADOPTED
            else version.path
        )

    def _size(self, version: Version) -> int:
        return HadoopPath(self.spark, self._files(version)).size()
