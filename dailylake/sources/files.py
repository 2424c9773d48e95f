"""File system operations that Spark's readers and writers do not cover.

These use the Hadoop FileSystem API, so they work with any path that Spark can read.
"""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dailylake.functions.sql import identifier
from dailylake.runtime import run_concurrently, get_hadoop_fs_and_path, scratch_path

_MAX_FOLDER_NAME_LENGTH = 200

# Files from the same Spark write share a schema, and their names differ only in numbering.
_WRITE_ID_PATTERN = re.compile(r"/part-\d+(-[0-9a-f-]{36})[^/]*$")


def to_safe_folder_name(name: str) -> str:
    """Sanitize a non-empty name. Table names are untrusted, so prevent hidden folders and path traversal."""
    folder = quote(name, safe="")
    if folder[0] in "._":
        folder = f"%{ord(folder[0]):02X}{folder[1:]}"
    if len(folder) > _MAX_FOLDER_NAME_LENGTH:
        folder = f"{folder[:100]}-{hashlib.sha256(name.encode()).hexdigest()}"
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and with a scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a folder on the same file system."""
    fs, source = get_hadoop_fs_and_path(spark, path)
    _, target = get_hadoop_fs_and_path(spark, f"{folder}/{source.getName()}")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {path} into {folder}")


def get_input_files(table: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded input paths of a file-backed DataFrame."""
    return sorted(map(unquote, table.inputFiles()))


def group_by_schema(spark: SparkSession, paths: Iterable[str]) -> list[list[str]]:
    """Group Parquet files by their stored schema, reading one footer per folder and write."""
    paths_by_write = defaultdict(list)
    for path in paths:
        paths_by_write[_WRITE_ID_PATTERN.sub(r"/\1", path)].append(path)
    if len(paths_by_write) < 2:
        return list(paths_by_write.values())
    parquet_hadoop = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    read_footer = parquet_hadoop.ParquetFileReader.readFooter
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def read_schemas(batch: list[list[str]]) -> list[tuple[str, list[str]]]:
        footers = (
            read_footer(hadoop_conf, to_hadoop_path(files[0])) for files in batch
        )
        return [
            (footer.getFileMetaData().getSchema().toString(), files)
            for footer, files in zip(footers, batch)
        ]

    paths_by_schema = defaultdict(list)
    groups = list(paths_by_write.values())
    for results in run_concurrently(
        spark,
        (partial(read_schemas, groups[i : i + 32]) for i in range(0, len(groups), 32)),
    ):
        for schema, files in results:
            paths_by_schema[schema] += files
    return list(paths_by_schema.values())


@contextmanager
def staging_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Create a temporary folder under `within` or in the shared scratch space, and delete it on exit."""
    path = (
        f"{within}/{purpose}-{uuid.uuid4().hex}"
        if within
        else scratch_path(spark, purpose)
    )
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        f"cast(NULL AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
        for f in schema
    )
    return spark.range(1).where("false").selectExpr(*null_columns)


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting a Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def appending(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a gzip Parquet writer that appends `rows` to a table."""
    return (
        rows.write.format("parquet")
        .mode("append")
        .option("compression", "gzip")
        .partitionBy(*partitions)
    )


def replacing(rows: DataFrame, partition: str, *subpartitions: str) -> DataFrameWriter:
    """Return a gzip Parquet writer that overwrites only the partitions present in `rows`."""
    return (
        appending(rows, partition, *subpartitions)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def write_empty_partition(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition: Mapping[str, int | date],
) -> None:
    """Overwrite one partition with a zero-row file, which dynamic partition overwrite (`replacing`) cannot do."""
    folder = "/".join(f"{name}={value}" for name, value in partition.items())
    empty_df = create_empty_df(spark, schema).drop(*partition)
    appending(empty_df).mode("overwrite").save(f"{path}/{folder}")
