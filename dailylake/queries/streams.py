"""Streaming jobs, backfilled from a snapshot in several batches with a restart after each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dailylake.plans.reports import PAYMENT_REPORT
from dailylake.runtime import scratch_path
from dailylake.schemas import landed_schema
from dailylake.sources.inbox import FILES_SCHEMA, filter_table_files
from dailylake.sources.landing import Tables
from dailylake.sources.snapshot import Snapshot
from dailylake.streaming.feeds import FileSource, replay
from dailylake.streaming.ingest import ingest_files, ingested_schema
from dailylake.streaming.matching import (
    ALERTS,
    MATCHES,
    alert_unpaid_orders,
    match_deliveries,
)
from dailylake.streaming.payments import DISTINCT_PAYMENTS, drop_resent_payments
from dailylake.streaming.reports import (
    CHANNEL_TOTALS,
    keep_channel_totals,
    keep_payment_report,
)
from dailylake.streaming.sinks import read_output


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivery files as they arrive, each exactly once."""
    folder = scratch_path(spark, "delivery-ingest")
    files_df = filter_table_files(Snapshot(spark, data_dir).inbox())
    job = partial(ingest_files, table="deliveries", folder=folder)
    replay([(FileSource(spark, f"{folder}/feeds/files", FILES_SCHEMA), files_df)], job)
    return read_output(spark, folder, ingested_schema("deliveries"))


def stream_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published payment report from the payments stream."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_path(spark, "payment-stream")
    job = partial(keep_payment_report, orders=snapshot.table("orders"), folder=folder)
    replay(_create_file_sources(snapshot.tables("payments"), folder), job)
    return read_output(spark, folder, PAYMENT_REPORT.schema)


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily aggregates per channel type from the deliveries stream."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_path(spark, "channel-totals")
    job = partial(
        keep_channel_totals, **snapshot.tables("orders", "channels"), folder=folder
    )
    replay(_create_file_sources(snapshot.tables("deliveries"), folder), job)
    return read_output(spark, folder, CHANNEL_TOTALS)


def stream_distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payments stream, emitting each distinct row once."""
    folder = scratch_path(spark, "distinct-payments")
    replay(
        _create_file_sources(Snapshot(spark, data_dir).tables("payments"), folder),
        partial(drop_resent_payments, folder=folder),
    )
    return read_output(spark, folder, DISTINCT_PAYMENTS)


def stream_order_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join finished orders to their deliveries, regardless of which arrives first."""
    tables = Snapshot(spark, data_dir).tables("orders", "deliveries")
    folder = scratch_path(spark, "matches")
    replay(
        _create_file_sources(tables, folder), partial(match_deliveries, folder=folder)
    )
    return read_output(spark, folder, MATCHES)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each finished order that is still unpaid a week after its ingest date."""
    tables = Snapshot(spark, data_dir).tables("orders", "payments")
    folder = scratch_path(spark, "alerts")
    replay(
        _create_file_sources(tables, folder),
        partial(alert_unpaid_orders, folder=folder),
    )
    return read_output(spark, folder, ALERTS)


def _create_file_sources(
    tables: Tables, folder: str
) -> list[tuple[FileSource, DataFrame]]:
    return [
        (FileSource(df.sparkSession, f"{folder}/feeds/{name}", landed_schema(name)), df)
        for name, df in tables.items()
    ]
