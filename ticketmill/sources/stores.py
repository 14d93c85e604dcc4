"""File listing and reading on executors. Paths use Hadoop's fully qualified format.

This module is shipped to the executors with the job, so it imports nothing from the package.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

ENTRIES = (
    "file_path string, modified_at timestamp_ntz, file_size long, is_folder boolean"
)
_ENTRIES = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


class _FileSystemCache(dict):
    """A per-task cache of file systems, keyed by URI scheme and authority."""

    def __missing__(self, root: str) -> tuple[fs.FileSystem, str]:
        uri = "file://" if root == "file:" else re.sub("^s3[an]:", "s3:", root)
        self[root] = fs.FileSystem.from_uri(f"{uri}/")
        return self[root]

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        root, uri_path = re.fullmatch(
            r"([\w+.-]+:(?://[^/]*)?)(.*)", path, re.DOTALL
        ).groups()
        filesystem, base_path = self[root]
        return filesystem, base_path.rstrip("/") + uri_path


def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each ``file_path``, or for its direct children if it is a directory."""
    fs_cache = _FileSystemCache()
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        filesystem, fs_path = fs_cache.locate(path)
        info_by_path = {path: filesystem.get_file_info(fs_path)}
        if not info_by_path[path].is_file:
            children = filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            )
            # Skip the checksum sidecar files that Hadoop writes on local file systems.
            checksum_names = {f".{info.base_name}.crc" for info in children}
            children = [
                info for info in children if info.base_name not in checksum_names
            ]
            info_by_path = {
                f"{path.rstrip('/')}/{info.base_name}": info for info in children
            }
        rows = [
            {
                "file_path": entry_path,
                "modified_at": (info.mtime_ns or 0) // 10**6 * 1000,
                "file_size": info.size,
                "is_folder": not info.is_file,
            }
            for entry_path, info in info_by_path.items()
            if info.type in (fs.FileType.File, fs.FileType.Directory)
        ]
        yield pa.RecordBatch.from_pylist(rows, _ENTRIES)


def add_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``file_bytes`` column, reading one file at a time and skipping missing files."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        for row_index, path in enumerate(batch["file_path"].to_pylist()):
            filesystem, fs_path = fs_cache.locate(path)
            try:
                with filesystem.open_input_stream(fs_path, compression=None) as stream:
                    content = pa.array([stream.read()], pa.binary())
            except FileNotFoundError:
                continue
            yield batch.slice(row_index, 1).append_column("file_bytes", content)
