"""Daily ingest job: load each inbox CSV file into the landing zone as Parquet, exactly once.

A run parses every new file once into a staging table, writes the landing tables, the
quarantine and the archive, and only then records the files in the ledger. Loading a file
overwrites any existing data for its inbox, table and day, so the job is idempotent and an
interrupted run can be completed by rerunning it.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.jobs.routing import land_tables, table_key
from dailylake.operators.skew import broadcast_if_small
from dailylake.runtime import run_concurrently, materialize, releasing_intermediates
from dailylake.sources import csv_files
from dailylake.sources.archive import Archive
from dailylake.sources.files import appending, staging_folder
from dailylake.sources.inbox import (
    FILE_IDENTITY_COLUMNS,
    FILE_GROUP_KEYS,
    read_file_contents,
    filter_table_files,
    with_latest_file_flag,
)
from dailylake.sources.landing import LandingZone, filter_by_ingest_date
from dailylake.sources.quarantine import Quarantine
from dailylake.sources.run_log import RunLog

JOB_NAME = "ingest"

# Adds a `code_page` column to table file contents, like the functions in `plans.code_pages`.
CodePageDetector = Callable[[DataFrame], DataFrame]

_FILE_METADATA_COLUMNS = (
    "file_id",
    *FILE_GROUP_KEYS,
    "file_path",
    "size_bytes",
    "modified_at",
)
_ENCODING_COLUMNS = ("encoding", "doubtful")


def ingest(
    inbox: DataFrame,
    zone: LandingZone,
    run_date: date,
    *,
    consumed: DataFrame | None = None,
    run_log: RunLog | None = None,
    code_pages: CodePageDetector | None = None,
) -> DataFrame:
    """Load the table files in `inbox` that arrived on or before `run_date`, and record the run.

    `consumed` lists previously loaded files that predate the zone's own ledger. Without
    `code_pages`, non-Unicode files are read as ISO-8859-1.

    Returns one row per table file with its `encoding`, a `doubtful` flag for low-confidence
    encoding detection, `header`, `good_rows`, `bad_rows` and `status`:

    * `skipped`: a previous run consumed it, so it is not opened;
    * `failed`: it cannot be decoded or lacks a required column, and is retried on the next run;
    * `replaced`: it is superseded by a later file for the same inbox, table and day;
    * `landed`: its valid records were written to the table named after it.
    """
    zone.journal.finish_interrupted()
    archive = Archive(zone)
    new_files, consumed_files = _split_new_and_consumed(
        filter_by_ingest_date(filter_table_files(inbox), last=run_date),
        archive,
        consumed,
    )
    file_parts = (
        code_pages(read_file_contents(new_files))
        if code_pages
        else read_file_contents(new_files)
    )
    with staging_folder(zone.spark, "ingest") as folder:
        staged_blocks = _stage_files(file_parts, folder)
        outcomes = materialize(_classify_files(staged_blocks, consumed_files, archive))
        accepted_files = outcomes.where("status IN ('landed', 'replaced')")
        if accepted_count := accepted_files.count():
            accepted_ids = broadcast_if_small(
                accepted_files.select("file_id", "status"), accepted_count
            )
            blocks_to_load = staged_blocks.join(
                accepted_ids.where("status = 'landed'"), "file_id", "semi"
            )
            write_tasks = [
                partial(
                    land_tables,
                    blocks_to_load,
                    outcomes.where("status = 'landed'"),
                    zone,
                ),
                partial(
                    Quarantine(zone).add,
                    _number_bad_records(staged_blocks).join(
                        accepted_ids, "file_id", "semi"
                    ),
                ),
                partial(
                    archive.store, file_parts.join(accepted_ids, "file_id", "semi")
                ),
            ]
            with releasing_intermediates(zone.spark):
                run_concurrently(zone.spark, write_tasks)
            archive.record(accepted_files, run_date)
    (run_log or zone.run_log).record(JOB_NAME, run_date)
    return outcomes


def _split_new_and_consumed(
    files: DataFrame, archive: Archive, consumed: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split `files` into new files and previously consumed files."""
    ledger_entries = archive.ledger().select(*FILE_IDENTITY_COLUMNS)
    if consumed is not None:
        ledger_entries = ledger_entries.union(consumed.select(*FILE_IDENTITY_COLUMNS))
    join_keys = ["inbox_id", "file_path", "modified_at"]
    matched_entries = ledger_entries.join(
        files.select(*join_keys), join_keys, "semi"
    ).distinct()
    matched_count = matched_entries.count()
    if not matched_count:
        return files, files.where("false")
    matched_entries = broadcast_if_small(matched_entries, matched_count)
    return files.join(matched_entries, list(FILE_IDENTITY_COLUMNS), "anti"), files.join(
        matched_entries, list(FILE_IDENTITY_COLUMNS), "semi"
    )


def _stage_files(file_parts: DataFrame, folder: str) -> DataFrame:
    """Parse and validate the files once, writing their blocks to a staging table partitioned by target table."""
    validated_blocks = csv_files.read_validated_blocks(
        file_parts,
        [
            "file_path",
            "size_bytes",
            "modified_at",
            *_ENCODING_COLUMNS,
            "valid",
            "decodes",
        ],
    )
    validated_blocks = validated_blocks.selectExpr(
        "*",
        "size(records) AS good_rows",
        "size(bad_records) AS bad_rows",
        f"{table_key('table_name')} AS table_key",
    )
    appending(validated_blocks, "table_key").option("compression", "snappy").save(
        folder
    )
    return file_parts.sparkSession.read.schema(validated_blocks.schema).parquet(folder)


def _number_bad_records(staged_blocks: DataFrame) -> DataFrame:
    """Return the staged bad records with `record_no` relative to the whole file rather than its part."""
    preceding_parts_window = "PARTITION BY file_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bad_records = csv_files.bad_records(staged_blocks)
    offsets = (
        staged_blocks.groupBy("file_id", "part")
        .agg(F.expr("sum(good_rows + bad_rows) AS records"))
        .selectExpr(
            "file_id", "part", f"sum(records) OVER ({preceding_parts_window}) AS before"
        )
        .where("before > 0")
    )
    return bad_records.join(offsets, ["file_id", "part"], "left").withColumn(
        "record_no", F.expr("record_no + coalesce(before, 0)")
    )


def _classify_files(
    staged_blocks: DataFrame, consumed_files: DataFrame, archive: Archive
) -> DataFrame:
    """Return one row per file with its status and, if it is new and valid, its record counts."""
    is_valid = "any(valid) AND every(decodes)"
    files = (
        staged_blocks.groupBy(*_FILE_METADATA_COLUMNS, *_ENCODING_COLUMNS)
        .agg(
            F.expr("max(header) AS header"),
            F.expr(f"{is_valid} AS valid"),
            *(
                F.expr(f"if({is_valid}, sum({column}), NULL) AS {column}")
                for column in ("good_rows", "bad_rows")
            ),
        )
        .unionByName(
            consumed_files.selectExpr(*_FILE_METADATA_COLUMNS, "true AS known"),
            allowMissingColumns=True,
        )
    )
    candidate_files = (
        files.where("valid OR known")
        .select(*_FILE_METADATA_COLUMNS)
        .union(archive.ledger().select(*_FILE_METADATA_COLUMNS))
    )
    status_expr = """CASE WHEN known THEN 'skipped' WHEN NOT valid THEN 'failed'
                     WHEN is_last THEN 'landed' ELSE 'replaced' END"""
    return (
        with_latest_file_flag(files, candidate_files)
        .withColumn("status", F.expr(status_expr))
        .drop("known", "valid", "is_last")
    )
