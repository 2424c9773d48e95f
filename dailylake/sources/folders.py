"""Executor-side folder access. Spark's readers skip empty files and names that start with `_`
or `.`, and do not expose byte ranges, so tasks use Arrow's file systems: local, HDFS, S3, GCS, Azure.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from dailylake.runtime import distribute_package

LISTING_SCHEMA = pa.schema(
    {
        "inbox_id": pa.int64(),
        "folder": pa.string(),
        "name": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a folder qualified by `files.qualify_path`."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(location, safe=':/@')}"
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def matches_listing(info: FileInfo, entry: dict) -> bool:
    """Return whether a file's size and modification time still match its listing entry."""
    return (info.size, (info.mtime_ns or 0) // 1000) == (
        entry["size_bytes"],
        entry["modified_micros"],
    )


def entries(folders_df: DataFrame) -> DataFrame:
    """List each `folder` non-recursively as `LISTING_SCHEMA` rows, preserving its `inbox_id`."""
    distribute_package(folders_df.sparkSession)
    return folders_df.select("inbox_id", "folder").mapInArrow(
        _list_folders, from_arrow_schema(LISTING_SCHEMA)
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        fs, path = open_folder(row["folder"])
        listing = [
            {
                **row,
                "name": info.base_name,
                "is_file": info.type == FileType.File,
                "size_bytes": info.size,
                "modified_micros": (info.mtime_ns or 0) // 1000,
            }
            for info in fs.get_file_info(FileSelector(path))
            if info.type in (FileType.File, FileType.Directory)
        ]
        yield pa.RecordBatch.from_pylist(listing, LISTING_SCHEMA)
