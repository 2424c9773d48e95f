"""Read inboxes as DataFrames of files, with one row per upload.

An inbox DataFrame either includes the file bytes (`FILES_SCHEMA`) or is a folder listing
from `read_inbox`, whose files are read lazily by `read_file_contents`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailylake.functions.moments import day_folder
from dailylake.functions.sql import is_in, literal
from dailylake.operators.skew import lookup_join
from dailylake.runtime import get_default_parallelism, materialize
from dailylake.schemas import to_struct_type
from dailylake.sources.files import qualify_path
from dailylake.sources.folders import entries
from dailylake.sources.large_files import read_parts

PART_BYTES = 16 * 2**20

FILES_SCHEMA = to_struct_type(
    {
        "file_id": "bigint",
        "inbox_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    }
)

# File metadata that `large_files` attaches to each part, with the defaults for a single-part file.
# Non-Unicode files are decoded with their `code_page`, if set; `doubtful` flags a low-confidence guess.
_SINGLE_PART_DEFAULTS = {
    "part": ("bigint", "0"),
    "lead": ("binary", "X''"),
    "file_encoding": ("string", "NULL"),
    "decodes": ("boolean", "NULL"),
    "code_page": ("string", "NULL"),
    "doubtful": ("boolean", "false"),
}

FILE_PARTS_SCHEMA = StructType(
    [
        *FILES_SCHEMA,
        *to_struct_type(
            {
                "size_bytes": "bigint",
                **{
                    name: data_type
                    for name, (data_type, _) in _SINGLE_PART_DEFAULTS.items()
                },
            }
        ),
    ]
)

# Paths are reused every day, so identifying an upload requires this composite key.
FILE_IDENTITY_COLUMNS = ("inbox_id", "file_path", "size_bytes", "modified_at")

# Only the latest file per inbox, table and day is used; it supersedes earlier uploads.
FILE_GROUP_KEYS = ("inbox_id", "table_name", "ingest_date")


def read_inbox(
    spark: SparkSession, folder: str, inbox_id: int = 0, part_bytes: int = PART_BYTES
) -> DataFrame:
    """List the files currently in `folder` non-recursively, including empty and hidden files.

    Arrival times are the modification times in the session time zone. Files are later read in
    parallel, in parts of about `part_bytes`. The part size does not affect results.
    """
    return _list_files(_create_folder_df(spark, folder, inbox_id), part_bytes)


def read_inboxes(
    spark: SparkSession, root: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """List every `<root>/<inbox id>/` folder in parallel. See `read_inbox`."""
    inbox_entries_df = entries(_create_folder_df(spark, root, 0)).where(
        r"NOT is_file AND name RLIKE r'^-?\d+\z'"
    )
    folders_df = inbox_entries_df.selectExpr(
        "try_cast(name AS bigint) AS inbox_id", "concat(folder, '/', name) AS folder"
    )
    return _list_files(
        folders_df.dropna().repartition(get_default_parallelism(spark)), part_bytes
    )


def filter_table_files(files: DataFrame) -> DataFrame:
    """Filter to table files and add `table_name`, `size_bytes` and `ingest_date`.

    Table files are at the top level of the inbox and named `<table>.csv`, with a lowercase
    extension. `ingest_date` defaults to the arrival date if the column is not already present.
    """
    derived_columns = {
        "table_name": "substr(file_path, 1, length(file_path) - 4)",
        "size_bytes": "bigint(length(file_bytes))",
        "ingest_date": "date(modified_at)",
    }
    is_table_file = "endswith(file_path, '.csv') AND file_path <> '.csv' AND NOT contains(file_path, '/')"
    return _add_missing_columns(files.where(is_table_file), derived_columns)


def read_file_contents(files: DataFrame) -> DataFrame:
    """Return one row per file part with its `file_bytes`. Files already loaded are treated as a single part."""
    parts_df = files if "file_bytes" in files.columns else read_parts(files)
    return _add_missing_columns(
        parts_df,
        {
            name: f"cast({value} AS {data_type})"
            for name, (data_type, value) in _SINGLE_PART_DEFAULTS.items()
        },
    )


def filter_by_tables(files: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Filter to the source files of the given `tables`."""
    return files.where(is_in("file_path", (f"{table}.csv" for table in tables)))


def manifest(files: DataFrame) -> DataFrame:
    """List the pending table files with their landing and archive paths in a `YYYY/MM/DD` folder layout."""
    return (
        filter_table_files(files)
        .withColumn("folder", day_folder("ingest_date"))
        .selectExpr(
            "file_id",
            "inbox_id",
            "table_name",
            "size_bytes",
            "ingest_date",
            "concat(table_name, '/', folder, '/', table_name, '.parquet.gzip') AS landing_path",
            "concat(folder, '/', file_path) AS archive_path",
        )
    )


def with_latest_file_flag(files: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Add `is_last`, which is true if `candidates_df` has no later file for the same inbox, table and day."""
    latest_df = candidates_df.groupBy(*FILE_GROUP_KEYS).agg(
        F.expr("max(struct(modified_at, file_id)) AS last_upload")
    )
    return (
        lookup_join(files, latest_df, FILE_GROUP_KEYS, "left")
        .withColumn(
            "is_last",
            F.expr("coalesce(struct(modified_at, file_id) >= last_upload, true)"),
        )
        .drop("last_upload")
    )


def _add_missing_columns(files: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    existing_columns = set(files.columns)
    return files.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in column_exprs.items()
            if name not in existing_columns
        ),
    )


def _create_folder_df(spark: SparkSession, folder: str, inbox_id: int) -> DataFrame:
    return spark.sql(
        f"SELECT bigint({inbox_id:d}) AS inbox_id, {literal(qualify_path(spark, folder))} AS folder"
    )


def _list_files(folders_df: DataFrame, part_bytes: int) -> DataFrame:
    return materialize(
        entries(folders_df)
        .where("is_file")
        .selectExpr(
            "xxhash64(folder, name, modified_micros, size_bytes) AS file_id",
            "inbox_id",
            "name AS file_path",
            "cast(timestamp_millis(modified_micros DIV 1000) AS timestamp_ntz) AS modified_at",
            "size_bytes",
            "folder",
            "modified_micros",
            f"bigint({part_bytes:d}) AS part_bytes",
        )
    )
