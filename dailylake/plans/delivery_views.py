"""Alternative aggregations of the channel report's source data: finished orders joined to completed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import (
    exact_difference,
    exact_sum,
    finite_or_null,
    sum_parts,
)
from dailylake.operators.pairing import Side, aggregate_pair_observations
from dailylake.operators.quantiles import (
    merge_quantile_summaries,
    build_quantile_summaries,
)
from dailylake.operators.skew import lookup_join, profile_join, salted_join
from dailylake.operators.statistics import (
    observations,
    pivot_statistics,
    summarize,
    summarize_rows,
)
from dailylake.operators.versions import latest_rows
from dailylake.plans.channels import current_channels, type_history
from dailylake.plans.facts import (
    DELIVERED,
    DELIVERY_MEASURES,
    DISTANCE_COLUMN,
    finished,
    with_channel_type,
)
from dailylake.plans.reports import (
    CHANNEL_REPORT,
    PAIR_COUNT,
    observe_by_channel_type,
    build_delivery_observations,
)
from dailylake.sources.landing import Tables

_JOIN_KEY = "delivery_order_id"


def stats_by_month(tables: Tables) -> DataFrame:
    """Compute monthly channel statistics over the same order-delivery pairs as the daily report."""
    observations_df = observe_by_channel_type(tables).dropna(subset=CHANNEL_REPORT.keys)
    return summarize(
        observations_df,
        ["year", "month", "channel_type"],
        DELIVERY_MEASURES,
        counts=PAIR_COUNT,
    )


def stats_by_channel(tables: Tables) -> DataFrame:
    """Compute statistics per day and channel, with the channel's current name and type."""
    channels_df = current_channels(tables["channels"]).select(
        "channel_id", "channel_name", "channel_type"
    )
    keys = ["date", "channel_id"]
    observations_df = build_delivery_observations(
        tables["orders"], tables["deliveries"], keys
    )
    summary_df = summarize(observations_df, keys, DELIVERY_MEASURES, counts=PAIR_COUNT)
    return lookup_join(summary_df, channels_df, ["channel_id"]).select(
        "date", *channels_df.columns, "pair_count", *CHANNEL_REPORT.figures
    )


def stats_by_point_in_time_type(tables: Tables) -> DataFrame:
    """Build the channel report using each channel's type as of the order date.

    Orders that predate a channel's first snapshot use the type from that snapshot.
    """
    periods_df = type_history(tables["channels"]).selectExpr(
        "*", "valid_from = min(valid_from) OVER (PARTITION BY channel_id) AS is_first"
    )

    def join_type_history(orders_df: DataFrame) -> DataFrame:
        return lookup_join(orders_df, periods_df, ["channel_id"]).where(
            "(is_first OR valid_from <= date) AND (valid_to IS NULL OR date < valid_to)"
        )

    keys = CHANNEL_REPORT.keys
    observations_df = build_delivery_observations(
        tables["orders"], tables["deliveries"], keys, enrich=join_type_history
    )
    return summarize(observations_df, keys, DELIVERY_MEASURES)


def stats_for_latest_orders(tables: Tables) -> DataFrame:
    """Build the channel report from the latest version of each order, summing distances across its delivery legs."""
    distances_df = (
        latest_rows(tables["deliveries"], "delivery_id")
        .where(DELIVERED)
        .groupBy(_JOIN_KEY)
        .agg(
            F.expr(f"count({DISTANCE_COLUMN}) AS measured"),
            *map(F.expr, sum_parts("way", DISTANCE_COLUMN)),
        )
        .selectExpr(
            _JOIN_KEY,
            f"CASE WHEN measured > 0 THEN {exact_sum('way')} END AS {DISTANCE_COLUMN}",
        )
    )
    orders_df = finished(latest_rows(tables["orders"].drop("order_note"), "order_id"))
    delivered_df = lookup_join(
        with_channel_type(orders_df, tables["channels"]), distances_df, [_JOIN_KEY]
    )
    return summarize_rows(delivered_df, CHANNEL_REPORT.keys, DELIVERY_MEASURES)


def margin_by_distance(tables: Tables) -> DataFrame:
    """Summarize delivery margin (fee minus cost) and count losses per channel type and 1 km distance bucket.

    Missing and negative distances are grouped into a single null bucket.
    """
    margin_expr = exact_difference(
        finite_or_null("order_delivery_fee"), finite_or_null("order_delivery_cost")
    )
    bucket_expr = f"CASE WHEN {finite_or_null(DISTANCE_COLUMN)} >= 0 THEN floor({DISTANCE_COLUMN} / 1000) END"
    orders_df = finished(tables["orders"]).withColumn("margin", F.expr(margin_expr))
    deliveries_df = (
        tables["deliveries"]
        .where(DELIVERED)
        .withColumn("distance_km", F.expr(bucket_expr))
    )
    observations_df = aggregate_pair_observations(
        Side(
            with_channel_type(orders_df, tables["channels"]),
            ["channel_type"],
            ["margin"],
        ),
        Side(deliveries_df, ["distance_km"]),
        _JOIN_KEY,
        profile=profile_join(orders_df, deliveries_df, _JOIN_KEY),
    )
    counts = {**PAIR_COUNT, "loss_count": "value < 0"}
    return summarize(
        observations_df,
        ["channel_type", "distance_km"],
        ["margin"],
        may_be_null=["distance_km"],
        counts=counts,
    )


def cost_per_km(tables: Tables) -> DataFrame:
    """Compute unrounded statistics of delivery cost per kilometre, by day and channel type.

    The measure depends on both sides of the join, so when fan-out is high, each side is
    pre-aggregated into distinct rows with counts before joining.
    """
    keys = ["date", "channel_type"]
    orders_df = finished(tables["orders"])
    deliveries_df = tables["deliveries"].where(DELIVERED)
    profile = profile_join(orders_df, deliveries_df, _JOIN_KEY)

    def with_weight(df: DataFrame, weight_col: str) -> DataFrame:
        if profile.multiplies:
            return df.groupBy(*df.columns).agg(F.expr(f"count(*) AS {weight_col}"))
        return df.selectExpr("*", f"1 AS {weight_col}")

    costs_df = with_channel_type(orders_df, tables["channels"]).select(
        _JOIN_KEY, *keys, "order_delivery_cost"
    )
    pairs_df = salted_join(
        with_weight(costs_df, "orders"),
        with_weight(deliveries_df.select(_JOIN_KEY, DISTANCE_COLUMN), "legs"),
        _JOIN_KEY,
        profile=profile,
    ).selectExpr(
        "*",
        f"CASE WHEN {finite_or_null(DISTANCE_COLUMN)} > 0 THEN 1000 * order_delivery_cost / {DISTANCE_COLUMN} END AS cost_per_km",
    )
    observations_df = observations(pairs_df, keys, ["cost_per_km"], "orders * legs")
    counts = {"value_count": "value IS NOT NULL"}
    return summarize(
        observations_df, keys, ["cost_per_km"], rounded=False, counts=counts
    )


def approximate_medians(tables: Tables) -> DataFrame:
    """Estimate medians per day and channel type from quantile sketches, with rank error under 0.5%.

    Only sketches are shuffled after the join, regardless of daily volume.
    """
    keys = ["date", "channel_type"]
    series_keys = [*keys, "measure"]
    observations_df = observe_by_channel_type(tables, ["date"]).dropna(subset=keys)
    medians_df = merge_quantile_summaries(
        build_quantile_summaries(observations_df, series_keys),
        series_keys,
        {"median": 0.5},
    )
    return pivot_statistics(
        medians_df, keys, DELIVERY_MEASURES, ["median"], {"pair_count": "row_count"}
    )
