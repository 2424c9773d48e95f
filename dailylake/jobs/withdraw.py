"""Remove duplicate file loads from the landing zone and correct the affected reports.

The ledger is written last, and affected days are derived from the archived files rather than the
rows being deleted. An interrupted run can therefore be recovered by rerunning it.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import is_in
from dailylake.jobs.refresh import republish
from dailylake.operators.skew import lookup_join
from dailylake.plans.file_audits import compute_file_digests
from dailylake.plans.reports import REPORTS, DailyReport
from dailylake.runtime import run_concurrently, materialize, releasing_intermediates
from dailylake.schemas import DECLARED_SCHEMAS, landed_schema
from dailylake.sources import csv_files
from dailylake.sources.archive import Archive
from dailylake.sources.columns import ColumnCatalog, TableColumns
from dailylake.sources.files import exists, create_empty_df
from dailylake.sources.inbox import filter_table_files
from dailylake.sources.landing import LandingZone, Tables, filter_by_ingest_date


def withdraw_duplicate_files(
    zone: LandingZone,
    reports_root: str,
    run_date: date,
    reports: dict[str, DailyReport] = REPORTS,
) -> DataFrame:
    """Withdraw landed files that are byte-identical to an earlier day's file with the same inbox and table name.

    Identical records in other files are kept, and files that a withdrawn file replaced are not restored.
    Withdrawn files stay in the ledger so they are not ingested again. Returns their ledger entries.
    """
    zone.journal.finish_interrupted()
    archive = Archive(zone)
    landed_files = archive.landed_files()
    first_day_expr = (
        "min(ingest_date) OVER (PARTITION BY inbox_id, table_name, digest) AS first_day"
    )
    file_digests = compute_file_digests(
        filter_table_files(archive.files()).join(
            landed_files.select("file_id"), "file_id", "semi"
        )
    )
    duplicate_ids = (
        file_digests.selectExpr("*", first_day_expr)
        .where("ingest_date > first_day")
        .select("file_id")
    )
    withdrawn = materialize(
        landed_files.join(duplicate_ids, "file_id", "semi").withColumn(
            "status", F.lit("withdrawn")
        )
    )
    days_by_table = dict(
        withdrawn.groupBy("table_name").agg(F.collect_set("ingest_date")).collect()
    )
    if not days_by_table:
        return withdrawn
    with releasing_intermediates(zone.spark):
        schemas = ColumnCatalog(zone).load()
        run_concurrently(
            zone.spark,
            (
                partial(_delete_withdrawn_rows, withdrawn, schemas[name], days, zone)
                for name, days in days_by_table.items()
            ),
        )
        removed = {
            name: (
                _read_withdrawn_rows(withdrawn, name, archive)
                if name in days_by_table
                else create_empty_df(zone.spark, landed_schema(name))
            )
            for name in DECLARED_SCHEMAS
        }
        reports_by_folder = {
            f"{reports_root}/{name}": report for name, report in reports.items()
        }
        run_concurrently(
            zone.spark,
            (
                partial(_correct, report, removed, zone, folder)
                for folder, report in reports_by_folder.items()
            ),
        )
    archive.record(withdrawn, run_date)
    return withdrawn


def _delete_withdrawn_rows(
    withdrawn: DataFrame, columns: TableColumns, days: list[date], zone: LandingZone
) -> None:
    existing_rows = columns.read(zone).where(is_in("ingest_date", days))
    zone.rewrite_drops(
        columns.table,
        lookup_join(existing_rows, withdrawn.select("file_id"), ["file_id"], "anti"),
        days,
    )


def _read_withdrawn_rows(
    withdrawn: DataFrame, table: str, archive: Archive
) -> DataFrame:
    validated_blocks = csv_files.read_validated_blocks(
        archive.copies_of(withdrawn, table)
    )
    return materialize(
        csv_files.parse_records(
            validated_blocks, DECLARED_SCHEMAS[table], ["ingest_date"]
        ).select(*landed_schema(table).names)
    )


def _correct(
    report: DailyReport, removed: Tables, zone: LandingZone, folder: str
) -> None:
    if exists(zone.spark, folder):
        watermark = zone.run_log.mark(report.name)
        tables = zone.read_all(report.inputs, last=watermark)
        affected_days = report.days_touched_by(
            {
                name: filter_by_ingest_date(df, last=watermark)
                for name, df in removed.items()
            },
            tables,
        )
        republish(report, tables, folder, materialize(affected_days))
