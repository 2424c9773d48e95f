"""Queries that ingest inbox files into landing tables and publish reports from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.functions.numbers import rounded_sum, sum_parts
from dailylake.functions.sql import identifier, literal
from dailylake.jobs.ingest import JOB_NAME, ingest
from dailylake.jobs.nightly import run_nightly
from dailylake.jobs.refresh import RefreshResult, publish_all, get_published_report
from dailylake.jobs.withdraw import withdraw_duplicate_files
from dailylake.operators.versions import latest_rows
from dailylake.plans.drops import column_totals
from dailylake.plans.reports import CHANNEL_REPORT, PAYMENT_REPORT, REPORTS, DailyReport
from dailylake.runtime import run_concurrently, materialize, scratch_path
from dailylake.schemas import DECLARED_SCHEMAS, to_struct_type
from dailylake.sources import csv_files
from dailylake.sources.columns import ColumnCatalog, TableColumns
from dailylake.sources.inbox import filter_by_tables, filter_table_files
from dailylake.sources.landing import (
    LandingZone,
    filter_by_ingest_date,
    get_max_ingest_date,
)
from dailylake.sources.published import DAY_COLUMNS
from dailylake.sources.quarantine import Quarantine
from dailylake.sources.run_log import INITIAL_WATERMARK
from dailylake.sources.snapshot import Snapshot

_FILE = ("file_id", "inbox_id", "table_name", "ingest_date")

_NIGHTS = to_struct_type(
    {
        "run_date": "date",
        "job_name": "string",
        "status": "string",
        "row_count": "bigint",
        "amount_total": "double",
    }
)


def ingest_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all inbox files into an empty landing zone and return one status row per file."""
    _, outcomes = _ingest_all(Snapshot(spark, data_dir).inbox())
    return outcomes.select(*_FILE, "encoding", "status", "good_rows", "bad_rows")


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the files that earlier runs have not consumed."""
    snapshot = Snapshot(spark, data_dir)
    _, outcomes = _ingest_all(snapshot.inbox(), snapshot.consumed_files())
    return outcomes.selectExpr(
        *_FILE, "status AS action", "if(status = 'landed', good_rows, 0) AS loaded_rows"
    )


def land_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files and return the typed landing table."""
    orders, _ = _land_table(Snapshot(spark, data_dir), "orders")
    return orders.select("inbox_id", "ingest_date", *DECLARED_SCHEMAS["orders"])


def land_payments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payment files, listing each row's values for undeclared columns in `extra_fields`."""
    payments, columns = _land_table(Snapshot(spark, data_dir), "payments")
    extra_field_exprs = (
        f"concat({literal(f'{name}=')}, {identifier(stored_name)})"
        for name, stored_name in columns.stored_names.items()
    )
    return payments.selectExpr(
        "inbox_id",
        "ingest_date",
        *DECLARED_SCHEMAS["payments"],
        f"nullif(concat_ws({', '.join([literal(';'), *extra_field_exprs])}), '') AS extra_fields",
    )


def land_channels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the channel files from all inboxes and return the latest record for each channel."""
    channels, _ = _land_table(Snapshot(spark, data_dir), "channels")
    return latest_rows(
        channels.select(*DECLARED_SCHEMAS["channels"], "ingest_date"),
        "channel_id",
        ties=["channel_type"],
    )


def land_undeclared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tables with no declared schema and return each column's inferred type and daily totals."""
    inbox = Snapshot(spark, data_dir).inbox()
    files = inbox.where(
        ~F.col("file_path").isin([f"{table}.csv" for table in DECLARED_SCHEMAS])
    )
    zone, outcomes = _ingest_all(files)
    source_columns = outcomes.where("status = 'landed'").selectExpr(
        "table_name", "ingest_date", "explode(header) AS column_name"
    )
    return column_totals(zone, source_columns.distinct())


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bad records of all valid files to a quarantine table and return them."""
    files = filter_table_files(Snapshot(spark, data_dir).inbox())
    quarantine = Quarantine(_create_empty_zone(spark))
    quarantine.add(csv_files.bad_records(csv_files.read_validated_blocks(files)))
    return quarantine.read().drop("record_text", "inbox_id", "ingest_date")


def inbox_to_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all inbox files and publish the channel report."""
    return _ingest_and_publish(CHANNEL_REPORT, Snapshot(spark, data_dir))


def inbox_to_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all inbox files and publish the payment report."""
    return _ingest_and_publish(PAYMENT_REPORT, Snapshot(spark, data_dir))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline for each ingest date, starting from an empty zone, and return job metrics per run."""
    inbox = Snapshot(spark, data_dir).inbox()
    files = filter_table_files(inbox)
    zone = _create_empty_zone(spark)
    run_summaries = []
    for (day,) in sorted(files.select("ingest_date").distinct().collect()):
        result = run_nightly(
            filter_by_ingest_date(files, day, day).select(*inbox.columns),
            zone,
            zone.path("reports"),
            day,
        )
        summary_tasks = [
            partial(_summarize_ingest, result.files),
            *(
                partial(_summarize_report_run, zone, *item)
                for item in result.reports.items()
            ),
        ]
        run_summaries += [
            (day, *summary) for summary in run_concurrently(spark, summary_tasks)
        ]
    return spark.createDataFrame(run_summaries, _NIGHTS)


def withdraw_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish, then withdraw duplicate files and compare each report day before and after."""
    zone, _ = _ingest_all(Snapshot(spark, data_dir).inbox())
    run_date = zone.run_log.mark(JOB_NAME)
    reports_by_dir = {
        zone.path(f"reports/{name}"): report for name, report in REPORTS.items()
    }
    run_concurrently(
        spark,
        (
            partial(publish_all, report, zone, report_dir, run_date)
            for report_dir, report in reports_by_dir.items()
        ),
    )

    def read_amounts(version: str) -> DataFrame:
        channel_df, payment_df = (
            get_published_report(spark, report, report_dir)
            .read()
            .selectExpr(literal(report.name), *DAY_COLUMNS, report.figures[0])
            for report_dir, report in reports_by_dir.items()
        )
        return (
            channel_df.union(payment_df)
            .toDF("job_name", *DAY_COLUMNS, "amount")
            .withColumn("edition", F.lit(version))
        )

    old_amounts = materialize(read_amounts("old"))
    withdraw_duplicate_files(zone, zone.path("reports"), run_date)
    agg_exprs = [
        f"count_if(edition = '{version}') AS {version}_rows"
        for version in ("old", "new")
    ]
    agg_exprs += [
        part
        for version in ("old", "new")
        for part in sum_parts(version, f"if(edition = '{version}', amount, NULL)")
    ]
    daily_totals = (
        old_amounts.union(read_amounts("new"))
        .groupBy("job_name", *DAY_COLUMNS)
        .agg(*map(F.expr, agg_exprs))
    )
    sum_exprs = (
        f"{rounded_sum(version)} AS {version}_amount" for version in ("old", "new")
    )
    return daily_totals.selectExpr(
        "job_name", *DAY_COLUMNS, "old_rows", "new_rows", *sum_exprs
    )


def _summarize_ingest(outcomes: DataFrame) -> tuple:
    return (
        JOB_NAME,
        "done",
        outcomes.where("status = 'landed'")
        .selectExpr("coalesce(sum(good_rows), 0)")
        .first()[0],
        None,
    )


def _summarize_report_run(zone: LandingZone, name: str, run: RefreshResult) -> tuple:
    report_df = get_published_report(
        zone.spark, REPORTS[name], zone.path(f"reports/{name}")
    ).read()
    totals = report_df.selectExpr(
        "count(*) AS row_count", *sum_parts("amount", REPORTS[name].figures[0])
    )
    return (
        name,
        run.status,
        *totals.selectExpr("row_count", rounded_sum("amount")).first(),
    )


def _create_empty_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, scratch_path(spark, "zone"))


def _ingest_all(
    inbox: DataFrame, consumed: DataFrame | None = None
) -> tuple[LandingZone, DataFrame]:
    zone = _create_empty_zone(inbox.sparkSession)
    run_date = get_max_ingest_date(filter_table_files(inbox)) or INITIAL_WATERMARK
    return zone, ingest(inbox, zone, run_date, consumed=consumed)


def _land_table(snapshot: Snapshot, table: str) -> tuple[DataFrame, TableColumns]:
    zone, _ = _ingest_all(filter_by_tables(snapshot.inbox(), [table]))
    columns = ColumnCatalog(zone).load().get(table, TableColumns(table, {}))
    return columns.read(zone), columns


def _ingest_and_publish(report: DailyReport, snapshot: Snapshot) -> DataFrame:
    zone, _ = _ingest_all(snapshot.inbox())
    report_dir = zone.path(f"reports/{report.name}")
    publish_all(report, zone, report_dir, zone.run_log.mark(JOB_NAME))
    return get_published_report(snapshot.spark, report, report_dir).read()
