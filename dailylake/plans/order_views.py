"""Views derived from the orders table alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.moments import parse_timestamp
from dailylake.functions.numbers import finite_or_null
from dailylake.operators.clipping import clipped_statistics
from dailylake.operators.components import connected_components
from dailylake.operators.ordering import with_row_numbers
from dailylake.operators.skew import lookup_join
from dailylake.operators.statistics import summarize_rows
from dailylake.plans.facts import FINISHED, ORDER_DAY_COLUMNS, with_order_date, finished
from dailylake.runtime import materialize


def parse_creation_times(orders: DataFrame) -> DataFrame:
    """Return each order's creation time as a raw string, a timestamp and a date."""
    created_at = parse_timestamp("order_moment_created").alias("created_at")
    return orders.select("order_id", "order_moment_created", created_at).selectExpr(
        "*", "date(created_at) AS date"
    )


def find_date_issues(orders: DataFrame) -> DataFrame:
    """Find orders whose creation time is missing, unparseable or inconsistent with their date part columns."""
    problem_expr = """
        CASE WHEN order_moment_created IS NULL THEN 'no_moment'
             WHEN date IS NULL THEN 'unreadable_moment'
             WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_day_column'
             WHEN year <> year(date) OR month <> month(date) OR day <> day(date) THEN 'mismatch' END"""
    # The explode blocks predicate pushdown, which would make Spark parse the timestamp once per reference.
    return (
        with_order_date(orders)
        .selectExpr(
            "order_id",
            "ingest_date",
            "order_moment_created",
            *ORDER_DAY_COLUMNS,
            f"explode(array({problem_expr})) AS problem",
        )
        .where("problem IS NOT NULL")
    )


def summarize_stores(orders: DataFrame) -> DataFrame:
    """Compute amount and delivery cost statistics per store and date, sorted and numbered."""
    keys = ["store_id", "date"]
    summary = summarize_rows(
        finished(orders), keys, ["order_amount", "order_delivery_cost"]
    )
    return with_row_numbers(summary, keys, "position").select(
        *keys, "position", *summary.columns[len(keys) :]
    )


def compute_clipped_amount_stats(orders: DataFrame) -> DataFrame:
    """Compute statistics of finished order amounts per channel, after clipping at three standard deviations."""
    amounts = (
        orders.where(FINISHED)
        .selectExpr("channel_id", f"{finite_or_null('order_amount')} AS value")
        .dropna()
    )
    return clipped_statistics(amounts, "channel_id").withColumnsRenamed(
        {name: f"amount_{name}" for name in ("mean", "std", "min", "max")}
    )


def find_linked_order_groups(orders: DataFrame) -> DataFrame:
    """Group orders into connected components linked by shared payment or delivery ids.

    Orders that share an id each get an edge to their smallest `order_id` instead of pairwise edges,
    and only orders with an edge are passed to the iterative algorithm.
    """
    orders = orders.where("order_id IS NOT NULL")
    order_keys = orders.selectExpr(
        "order_id",
        "stack(2, 0, payment_order_id, 1, delivery_order_id) AS (kind, link)",
    ).where("link IS NOT NULL")
    shared_keys = (
        order_keys.groupBy("kind", "link")
        .agg(F.expr("min(order_id) AS b"), F.expr("max(order_id) AS greatest"))
        .where("b < greatest")
    )
    edges = lookup_join(order_keys, shared_keys, ["kind", "link"]).selectExpr(
        "order_id AS a", "b"
    )
    components = materialize(connected_components(edges))
    component_stats = components.groupBy("component").agg(
        F.expr("min(node) AS least"), F.expr("count(*) AS size")
    )
    linked_orders = lookup_join(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "order_id")
    return (
        orders.select("order_id")
        .distinct()
        .join(linked_orders, "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(least, order_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
