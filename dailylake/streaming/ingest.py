"""Streaming ingestion of a single declared table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dailylake.runtime import run_concurrently, materialize
from dailylake.schemas import DECLARED_SCHEMAS, to_struct_type
from dailylake.sources import csv_files
from dailylake.sources.inbox import filter_by_tables, filter_table_files
from dailylake.sources.landing import repartition_by_ingest_date
from dailylake.streaming.sinks import append_batch, output_path, write_foreach_batch


def ingested_schema(table: str) -> StructType:
    return to_struct_type(
        {"file_id": "bigint", "ingest_date": "date", **DECLARED_SCHEMAS[table]}
    )


def ingest_files(files: DataFrame, table: str, folder: str) -> DataStreamWriter:
    """Append the valid records of every valid file for `table` from a stream of inbox files.

    Unlike the daily ingestion, this is append-only: no file supersedes another. All files
    are logged in `<folder>/consumed` with their validation status, and bad records go to
    `<folder>/quarantine`. Neither invalid files nor bad records stop the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = [
            "file_path",
            "size_bytes",
            "modified_at",
            "encoding",
            "valid",
        ]
        validated_df = materialize(
            csv_files.read_validated_blocks(batch_df, metadata_columns)
        )
        records_df = csv_files.parse_records(
            validated_df, DECLARED_SCHEMAS[table], ["file_id", "ingest_date"]
        )
        bad_records_df = csv_files.bad_records(validated_df).hint("rebalance")
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    append_batch,
                    repartition_by_ingest_date(records_df),
                    output_path(folder),
                    batch_id,
                    "ingest_date",
                ),
                partial(append_batch, bad_records_df, f"{folder}/quarantine", batch_id),
            ],
        )
        consumed_df = validated_df.where("first_record_no = 1").select(
            "file_id", "inbox_id", *metadata_columns
        )
        append_batch(consumed_df, f"{folder}/consumed", batch_id)

    return write_foreach_batch(
        filter_table_files(filter_by_tables(files, [table])), folder, process_batch
    )
