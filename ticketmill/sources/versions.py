"""Safely replace a folder's contents by writing a new numbered version, then a commit marker."""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from ticketmill.sources.filesystem import HadoopPath

_COMMIT_MARKER = "_COMPLETE"
_VERSION_GLOB = "[0-9]" * 8 + "-*"

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table concurrently. The write was aborted and can be retried."""


class Version(NamedTuple):
    """A single write, stored in a ``<number>-<kind>`` or ``<number>-<kind>-<label>`` folder."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @classmethod
    def at(cls, path: str) -> "Version":
        number, _, suffix = posixpath.basename(path).partition("-")
        kind, _, label = suffix.partition("-")
        return cls(int(number), kind, label, path)


class VersionedFolder:
    """An append-only folder of versions. It needs no atomic rename, so object stores are safe."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = HadoopPath(self.spark, self.path).glob(
            f"{_VERSION_GLOB}/{_COMMIT_MARKER}"
        )
        return [Version.at(posixpath.dirname(marker)) for marker in markers]

    @contextmanager
    def new_version(
        self, kind: str, label: str = "", based_on: Sequence[Version] | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        Uses optimistic concurrency control rather than a lock: if another writer commits first,
        this raises ``ConcurrentWriteError`` to avoid a lost update.
        ``based_on`` lists the committed versions at the time the writer started reading.
        """
        base_versions = self.versions() if based_on is None else based_on
        version_paths = HadoopPath(self.spark, self.path).glob(_VERSION_GLOB)
        next_number = Version.at(version_paths[-1]).number + 1 if version_paths else 0
        version = Version.at(
            f"{self.path}/{next_number:08}-{kind}" + (f"-{label}" if label else "")
        )
        yield version
        if {current.name for current in self.versions()} - {
            base.name for base in base_versions
        }:
            raise ConcurrentWriteError(f"{self.path} was changed by another job.")
        HadoopPath(self.spark, f"{version.path}/{_COMMIT_MARKER}").create()
        _log.info("Wrote %s", version.path)
