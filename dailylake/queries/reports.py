"""Queries that publish and refresh the two daily reports and reproduce earlier versions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from dailylake.jobs.refresh import (
    publish_all,
    get_published_report,
    refresh_late,
    refresh_window,
)
from dailylake.plans import payment_views, runs
from dailylake.plans.reports import (
    CHANNEL_REPORT,
    CHANNEL_REPORT_PER_LISTING,
    CHANNEL_REPORT_WITH_NULL_IDS,
    PAYMENT_REPORT,
    PAYMENT_REPORT_WITH_NULL_IDS,
    DailyReport,
)
from dailylake.runtime import run_concurrently, materialize, scratch_path
from dailylake.sources.published import DAY_COLUMNS, PublishedReport
from dailylake.sources.run_log import INITIAL_WATERMARK, RunLog, get_job_watermark
from dailylake.sources.snapshot import Snapshot


def channel_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statistics of finished, delivered orders per day and channel type."""
    return _publish(CHANNEL_REPORT, Snapshot(spark, data_dir))


def payment_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statistics of paid payments for finished orders per order day and payment method."""
    return _publish(PAYMENT_REPORT, Snapshot(spark, data_dir))


def channel_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel report using only the batches ingested since its watermark."""
    return _refresh_window(CHANNEL_REPORT_PER_LISTING, Snapshot(spark, data_dir))


def payment_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment report using only the batches ingested since its watermark."""
    return _refresh_window(PAYMENT_REPORT, Snapshot(spark, data_dir))


def channel_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the channel report with late-arriving rows and flag the `refreshed` days."""
    return _refresh_late_arrivals(CHANNEL_REPORT, Snapshot(spark, data_dir))


def payment_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the payment report with late-arriving rows and flag the `refreshed` days."""
    return _refresh_late_arrivals(PAYMENT_REPORT, Snapshot(spark, data_dir))


def channel_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel report by replaying its logged windowed runs."""
    return _replay(CHANNEL_REPORT, Snapshot(spark, data_dir))


def payment_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment report by replaying its logged windowed runs."""
    return _replay(PAYMENT_REPORT, Snapshot(spark, data_dir))


def payment_corrected_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment report, then overwrite it using the latest version of every record."""
    tables = Snapshot(spark, data_dir).tables(*PAYMENT_REPORT.inputs)
    published_report = get_published_report(
        spark, PAYMENT_REPORT, scratch_path(spark, "corrected")
    )
    _, corrected_df = run_concurrently(
        spark,
        [
            lambda: published_report.write_days(PAYMENT_REPORT.build(tables)),
            lambda: materialize(payment_views.corrected_report(tables)),
        ],
    )
    published_report.rewrite(corrected_df)
    return published_report.read()


def channel_report_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report with legacy join semantics, where null keys match each other."""
    return CHANNEL_REPORT_WITH_NULL_IDS.build(
        Snapshot(spark, data_dir).tables(*CHANNEL_REPORT.inputs)
    )


def payment_report_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment report with legacy join semantics, where null keys match each other."""
    return PAYMENT_REPORT_WITH_NULL_IDS.build(
        Snapshot(spark, data_dir).tables(*PAYMENT_REPORT.inputs)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel report rows that have changed since its last run."""
    snapshot = Snapshot(spark, data_dir)
    watermark = get_job_watermark(snapshot.runs(), CHANNEL_REPORT.name)
    return runs.find_restatements(
        CHANNEL_REPORT, snapshot.tables(*CHANNEL_REPORT.inputs), watermark
    )


def _publish(report: DailyReport, snapshot: Snapshot) -> DataFrame:
    report_dir, run_log = _create_scratch_outputs(report, snapshot)
    publish_all(
        report, snapshot.zone, report_dir, _get_run_date(report, snapshot), run_log
    )
    return get_published_report(snapshot.spark, report, report_dir).read()


def _refresh_window(report: DailyReport, snapshot: Snapshot) -> DataFrame:
    report_dir, run_log = _create_scratch_outputs(report, snapshot)
    run_log.extend(snapshot.runs())
    refresh_window(
        report, snapshot.zone, report_dir, _get_run_date(report, snapshot), run_log
    )
    return get_published_report(snapshot.spark, report, report_dir).read()


def _refresh_late_arrivals(report: DailyReport, snapshot: Snapshot) -> DataFrame:
    report_dir, run_log = _create_scratch_outputs(report, snapshot)
    run_log.extend(snapshot.runs())
    published_report = get_published_report(snapshot.spark, report, report_dir)
    day_before_watermark = run_log.mark(report.name) - timedelta(days=1)
    published_report.write_days(
        report.build(snapshot.zone.read_all(report.inputs, last=day_before_watermark))
    )
    result = refresh_late(
        report, snapshot.zone, report_dir, _get_run_date(report, snapshot), run_log
    )
    if result.affected_days is None:
        return published_report.read().selectExpr("*", "false AS refreshed")
    flagged_df = published_report.read().join(
        result.affected_days, list(DAY_COLUMNS), "left"
    )
    return flagged_df.selectExpr(
        *report.schema.names, "coalesce(changed, false) AS refreshed"
    )


def _replay(report: DailyReport, snapshot: Snapshot) -> DataFrame:
    replayed_df = materialize(
        runs.replay_runs(report.name, snapshot.runs(), snapshot.tables(*report.inputs))
    )
    published_report = PublishedReport(
        snapshot.spark,
        scratch_path(snapshot.spark, "replay"),
        replayed_df.schema,
        report.keys,
    )
    published_report.write_days(replayed_df)
    return published_report.read()


def _create_scratch_outputs(
    report: DailyReport, snapshot: Snapshot
) -> tuple[str, RunLog]:
    root = scratch_path(snapshot.spark, report.name)
    return f"{root}/report", RunLog(snapshot.spark, f"{root}/runs")


def _get_run_date(report: DailyReport, snapshot: Snapshot) -> date:
    return snapshot.zone.last_drop(report.inputs) or INITIAL_WATERMARK
