"""Report statistics by other dimensions: period, individual channel, store and distance."""

from pyspark.sql import DataFrame, SparkSession

from dailylake.plans import delivery_views, order_views, payment_views
from dailylake.plans.reports import CHANNEL_REPORT, PAYMENT_REPORT
from dailylake.runtime import store
from dailylake.sources.landing import Tables
from dailylake.sources.snapshot import Snapshot


def channel_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly channel statistics with exact medians."""
    return delivery_views.stats_by_month(_load_delivery_tables(spark, data_dir))


def per_channel_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for each individual channel."""
    return delivery_views.stats_by_channel(_load_delivery_tables(spark, data_dir))


def channel_report_historic_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report using each channel's type as of the order date."""
    return delivery_views.stats_by_point_in_time_type(
        _load_delivery_tables(spark, data_dir)
    )


def channel_report_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report with each order counted once."""
    return delivery_views.stats_for_latest_orders(
        _load_delivery_tables(spark, data_dir)
    )


def delivery_margin_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery margin (fee minus cost) by distance and channel type."""
    return delivery_views.margin_by_distance(_load_delivery_tables(spark, data_dir))


def cost_per_km_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded statistics for delivery cost per kilometre."""
    return delivery_views.cost_per_km(_load_delivery_tables(spark, data_dir))


def approx_channel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the four delivery measures from sketches."""
    return delivery_views.approximate_medians(_load_delivery_tables(spark, data_dir))


def channel_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment statistics by day, channel type and payment method."""
    return payment_views.by_channel_type(
        Snapshot(spark, data_dir).tables("orders", "channels", "payments")
    )


def payment_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment statistics by day, month, year and all time, per method and overall."""
    return payment_views.by_period(_load_payment_tables(spark, data_dir))


def payment_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment amount statistics over a trailing seven-day window."""
    return payment_views.trailing_days(_load_payment_tables(spark, data_dir))


def daily_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per payment method and flag outliers against the previous four weeks."""
    return payment_views.unusual_totals(
        payment_views.daily_totals(_load_payment_tables(spark, data_dir))
    )


def approx_monthly_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily payment summaries and estimate monthly quantiles from them."""
    summaries_df = payment_views.daily_amount_summaries(
        _load_payment_tables(spark, data_dir)
    )
    return payment_views.monthly_quantiles(store(summaries_df, "payment-summaries"))


def payment_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payment method's flat fee and fee rate by regressing fees on amounts."""
    return payment_views.fee_rates(Snapshot(spark, data_dir).table("payments"))


def ordered_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per store and day, in ascending key order."""
    return order_views.summarize_stores(Snapshot(spark, data_dir).table("orders"))


def clipped_order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust central tendency and dispersion of order amounts per channel."""
    return order_views.compute_clipped_amount_stats(
        Snapshot(spark, data_dir).table("orders")
    )


def _load_delivery_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Snapshot(spark, data_dir).tables(*CHANNEL_REPORT.inputs)


def _load_payment_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Snapshot(spark, data_dir).tables(*PAYMENT_REPORT.inputs)
