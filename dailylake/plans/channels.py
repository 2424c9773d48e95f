"""The slowly changing channel dimension, built from roughly weekly snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import literal


def to_channel_records(channels: DataFrame) -> DataFrame:
    """Project channel rows to the dimension schema, setting `first_seen` and `last_seen` to the ingest date."""
    return channels.selectExpr(
        "channel_id",
        "channel_name",
        "channel_type",
        "ingest_date AS first_seen",
        "ingest_date AS last_seen",
    )


def merge_sightings(seen: DataFrame) -> DataFrame:
    """Merge records into one row per channel, taking the name and type from the latest record.

    Ties are broken by the greatest type, then the greatest name; nulls rank lowest.
    """
    return (
        seen.where("channel_id IS NOT NULL")
        .groupBy("channel_id")
        .agg(
            F.expr("max(struct(last_seen, channel_type, channel_name)) AS newest"),
            F.expr("min(first_seen) AS first_seen"),
        )
        .selectExpr(
            "channel_id",
            "newest.channel_name",
            "newest.channel_type",
            "first_seen",
            "newest.last_seen",
        )
    )


def current_channels(channels: DataFrame) -> DataFrame:
    """Return the latest record for each channel, so that joins do not duplicate orders."""
    return merge_sightings(to_channel_records(channels))


def current_types(channels: DataFrame) -> DataFrame:
    """Return each `channel_id` with the `channel_type` from its latest snapshot."""
    return current_channels(channels).select("channel_id", "channel_type")


def type_changes_since(channels: DataFrame, watermark: date) -> DataFrame:
    """Return channels that have had more than one type since just before `watermark`.

    `changed` is false for channels that reverted to their previous type. An unknown type is treated as null.
    """
    is_new = f"ingest_date >= {literal(watermark)}"
    latest_expr = "max(struct(ingest_date, channel_type))"
    return (
        _daily_types(channels)
        .groupBy("channel_id")
        .agg(
            F.expr(f"{latest_expr} AS now"),
            F.expr(f"{latest_expr} FILTER (WHERE NOT {is_new}) AS before"),
            F.expr(f"min(struct(channel_type)) FILTER (WHERE {is_new}) AS least_new"),
            F.expr(
                f"max(struct(channel_type)) FILTER (WHERE {is_new}) AS greatest_new"
            ),
        )
        .withColumn(
            "changed", F.expr("now.channel_type IS DISTINCT FROM before.channel_type")
        )
        .where("changed OR least_new <> greatest_new")
        .select("channel_id", "changed")
    )


def type_history(channels: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of channel types, one row per validity period; `valid_to` is exclusive.

    Null is treated as a distinct type, and a channel's absence from a snapshot does not close its period.
    """
    channel_window = "OVER (PARTITION BY channel_id ORDER BY ingest_date)"
    return (
        _daily_types(channels)
        .selectExpr("*", f"lag(struct(channel_type)) {channel_window} AS previous")
        .where(
            "previous IS NULL OR previous.channel_type IS DISTINCT FROM channel_type"
        )
        .selectExpr(
            "channel_id",
            "ingest_date AS valid_from",
            f"lead(ingest_date) {channel_window} AS valid_to",
            "channel_type",
        )
    )


def _daily_types(channels: DataFrame) -> DataFrame:
    return (
        channels.where("channel_id IS NOT NULL")
        .groupBy("channel_id", "ingest_date")
        .agg(F.expr("max(channel_type) AS channel_type"))
    )
