"""Row-level and persisted tables derived from the landed data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dailylake.jobs import upsert
from dailylake.jobs.ingest import JOB_NAME
from dailylake.plans import facts, order_views
from dailylake.plans.channels import type_history
from dailylake.plans.moment_formats import infer_timestamp_formats
from dailylake.plans.reports import CHANNEL_REPORT, REPORTS
from dailylake.plans.runs import compare_watermarks
from dailylake.runtime import scratch_path, store
from dailylake.sources.landing import (
    LandingZone,
    filter_by_ingest_date,
    get_max_ingest_date,
    split_date_ranges,
)
from dailylake.sources.run_log import RunLog, get_job_watermark
from dailylake.sources.snapshot import Snapshot


def finished_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished orders with the columns used by the reports."""
    return facts.finished_orders(Snapshot(spark, data_dir).table("orders"))


def parse_order_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's creation time into a timestamp and a date."""
    return order_views.parse_creation_times(Snapshot(spark, data_dir).table("orders"))


def guess_moment_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use inferred formats to parse creation times that match no known format."""
    return infer_timestamp_formats(Snapshot(spark, data_dir).table("orders"))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders linked by shared payments or deliveries."""
    return order_views.find_linked_order_groups(
        Snapshot(spark, data_dir).table("orders")
    )


def delivered_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-delivery fact table underlying the channel report."""
    tables = Snapshot(spark, data_dir).tables("orders", "channels", "deliveries")
    return store(facts.delivered_order_facts(**tables), "delivered-orders")


def paid_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-payment fact table underlying the payment report."""
    tables = Snapshot(spark, data_dir).tables("orders", "payments")
    return store(facts.paid_order_facts(**tables), "paid-orders")


def channel_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each channel's type history as an SCD Type 2 table."""
    return store(
        type_history(Snapshot(spark, data_dir).table("channels")), "channel-history"
    )


def current_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed channels in batches into a table with one row per channel."""
    folder = _merge_in_batches(
        Snapshot(spark, data_dir).table("channels"), upsert.upsert_channels
    )
    return upsert.get_channels_table(spark, folder).read()


def latest_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed orders in batches into a table with one row per order."""
    folder = _merge_in_batches(
        Snapshot(spark, data_dir).table("orders"), upsert.upsert_orders
    )
    return upsert.get_orders_table(spark, folder).read()


def landing_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries partitioned by ingest date, then read from the channel report's watermark onward."""
    snapshot = Snapshot(spark, data_dir)
    zone = LandingZone(spark, scratch_path(spark, "zone"))
    zone.write_drops("deliveries", snapshot.table("deliveries"))
    return zone.read(
        "deliveries", first=get_job_watermark(snapshot.runs(), CHANNEL_REPORT.name)
    )


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the three nightly job runs at the latest ingest date and compare old and new watermarks."""
    snapshot = Snapshot(spark, data_dir)
    run_log = RunLog(spark, scratch_path(spark, "runs"))
    run_log.extend(snapshot.runs())
    if run_date := get_max_ingest_date(snapshot.table("orders")):
        for job_name in (JOB_NAME, *REPORTS):
            run_log.record(job_name, run_date)
    return compare_watermarks(snapshot.runs(), run_log.runs())


def _merge_in_batches(
    drops: DataFrame, merge_fn: Callable[[DataFrame, str], None]
) -> str:
    folder = scratch_path(drops.sparkSession, "current")
    for start_date, end_date in split_date_ranges([drops], 2):
        merge_fn(filter_by_ingest_date(drops, start_date, end_date), folder)
    return folder
