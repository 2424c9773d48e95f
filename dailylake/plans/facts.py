"""Fact tables for the reports: finished orders, completed deliveries and paid payments.

Statuses must match exactly; lowercase or padded values are excluded.
"""

from pyspark.sql import DataFrame

from dailylake.functions.moments import parse_date
from dailylake.operators.skew import lookup_join, profile_join, salted_join
from dailylake.operators.versions import nullify_non_finite
from dailylake.plans.channels import current_types

FINISHED = "order_status = 'FINISHED'"
DELIVERED = "delivery_status = 'DELIVERED'"
PAID = "payment_status = 'PAID'"

# Maps the source's date part columns to their names in the reports.
CREATED_DAY_RENAMES = {
    "order_created_year": "year",
    "order_created_month": "month",
    "order_created_day": "day",
}

ORDER_DAY_COLUMNS = ("year", "month", "day", "date")
ORDER_MEASURES = ("order_amount", "order_delivery_fee", "order_delivery_cost")
DISTANCE_COLUMN = "delivery_distance_meters"
DELIVERY_MEASURES = (*ORDER_MEASURES, DISTANCE_COLUMN)
PAYMENT_MEASURES = ("payment_amount", "payment_fee")


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add the order `date` and rename the source's date part columns to `year`, `month` and `day`.

    The date is parsed from the creation time and may disagree with the three columns.
    """
    return orders.withColumn(
        "date", parse_date("order_moment_created")
    ).withColumnsRenamed(CREATED_DAY_RENAMES)


def finished(orders: DataFrame) -> DataFrame:
    """Filter to finished orders and apply `with_order_date`, keeping all columns."""
    return with_order_date(orders.where(FINISHED))


def with_channel_type(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Add each order's current `channel_type`, dropping orders with an unknown channel."""
    return lookup_join(orders, current_types(channels), ["channel_id"])


def finished_orders(orders: DataFrame) -> DataFrame:
    """Select the ids, date columns and measures of finished orders, with non-finite values set to null."""
    id_columns = ("order_id", "channel_id", "delivery_order_id", "payment_order_id")
    return nullify_non_finite(
        finished(orders).select(*id_columns, *ORDER_DAY_COLUMNS, *ORDER_MEASURES)
    )


def delivered_order_facts(
    orders: DataFrame, channels: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join finished orders with a known channel to their completed deliveries, one row per pair."""
    join_key = "delivery_order_id"
    orders = finished_orders(orders).drop("payment_order_id")
    delivered = nullify_non_finite(
        deliveries.where(DELIVERED).select("delivery_id", join_key, DISTANCE_COLUMN)
    )
    joined = salted_join(
        with_channel_type(orders, channels),
        delivered,
        join_key,
        profile=profile_join(orders, delivered, join_key),
    )
    return joined.select(
        "order_id",
        "delivery_id",
        join_key,
        "channel_id",
        "channel_type",
        *ORDER_DAY_COLUMNS,
        *DELIVERY_MEASURES
    )


def paid_order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join finished orders to their paid payments, one row per pair."""
    join_key = "payment_order_id"
    paid = payments.where(PAID).select(
        "payment_id", join_key, "payment_method", *PAYMENT_MEASURES
    )
    joined = salted_join(
        finished(orders).select("order_id", join_key, *ORDER_DAY_COLUMNS),
        nullify_non_finite(paid),
        join_key,
    )
    return joined.select(
        "order_id",
        "payment_id",
        join_key,
        *ORDER_DAY_COLUMNS,
        "payment_method",
        *PAYMENT_MEASURES
    )
