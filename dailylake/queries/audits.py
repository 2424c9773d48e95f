"""Data quality checks to run before relying on a report."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.plans import drops, links, order_views, runs
from dailylake.schemas import DECLARED_SCHEMAS, RECORD_ID_COLUMNS
from dailylake.sources.snapshot import Snapshot


def landing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows ingested per table and calendar day."""
    return drops.batch_calendar(Snapshot(spark, data_dir).tables(*DECLARED_SCHEMAS))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, distinct count, minimum and maximum for each column of each batch."""
    return drops.profile_columns(Snapshot(spark, data_dir).tables(*DECLARED_SCHEMAS))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and duplicate rows in each batch."""
    return drops.count_duplicate_rows(
        Snapshot(spark, data_dir).tables(*DECLARED_SCHEMAS)
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders, deliveries and payments, per batch and cumulatively."""
    return drops.estimate_distinct_ids(
        Snapshot(spark, data_dir).tables(*RECORD_ID_COLUMNS)
    )


def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged report run's window and whether all its inputs were available."""
    snapshot = Snapshot(spark, data_dir)
    return runs.input_gate(snapshot.runs(), snapshot.tables(*DECLARED_SCHEMAS))


def window_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that windowed runs never joined to their orders."""
    snapshot = Snapshot(spark, data_dir)
    return runs.count_missed_payments(
        snapshot.runs(), snapshot.tables("orders", "payments")
    )


def order_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose creation timestamp is missing, unparseable or inconsistent with their day columns."""
    return order_views.find_date_issues(Snapshot(spark, data_dir).table("orders"))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that the joins drop because they have no matching order or channel."""
    return links.find_orphans(Snapshot(spark, data_dir).tables(*DECLARED_SCHEMAS))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys whose fan-out makes rows count more than once in the reports."""
    return links.find_fan_out_keys(Snapshot(spark, data_dir).tables(*RECORD_ID_COLUMNS))


def report_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows each report includes or excludes, by batch and exclusion reason."""
    return links.count_exclusions(Snapshot(spark, data_dir).tables(*DECLARED_SCHEMAS))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the lag in days between order date and ingest date."""
    return links.compute_arrival_lags(
        Snapshot(spark, data_dir).tables(*RECORD_ID_COLUMNS)
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount due on finished orders with the amount paid, per `payment_order_id`."""
    return links.reconcile_payments(
        Snapshot(spark, data_dir).tables("orders", "payments")
    )
