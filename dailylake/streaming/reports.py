"""Reports updated incrementally from payment or delivery streams.

Orders and channels are complete static tables, and late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dailylake.jobs.refresh import get_published_report
from dailylake.operators.pairing import Side, aggregate_pair_observations
from dailylake.operators.pruning import prune_by_key_ranges
from dailylake.operators.statistics import histogram, pivot_statistics, summarize
from dailylake.operators.totals import merged, aggregate_totals, with_statistics
from dailylake.plans.facts import (
    DELIVERED,
    DISTANCE_COLUMN,
    finished,
    with_channel_type,
)
from dailylake.plans.reports import PAYMENT_REPORT
from dailylake.runtime import materialize
from dailylake.schemas import to_struct_type
from dailylake.sources.files import replacing
from dailylake.sources.published import DAY_COLUMNS
from dailylake.streaming.sinks import merge_batch, output_path, write_foreach_batch

_TOTAL_KEYS = ("date", "channel_type")
_TOTAL_MEASURES = ("order_amount", DISTANCE_COLUMN)
_TOTAL_STATISTICS = ("sum", "mean", "min", "max", "std")

CHANNEL_TOTALS = to_struct_type(
    {
        "date": "date",
        "channel_type": "string",
        "pair_count": "bigint",
        **{
            f"{measure}_{statistic}": "double"
            for measure in _TOTAL_MEASURES
            for statistic in _TOTAL_STATISTICS
        },
    }
)


def keep_payment_report(
    payments: DataFrame, orders: DataFrame, folder: str
) -> DataStreamWriter:
    """Republish the payment report's affected day partitions after each batch of payments.

    Medians cannot be merged, but histograms can. `<folder>/histograms` stores them per day, and each batch
    merges its joined rows into the affected days, so earlier payments and batches are never reread.
    """
    report = PAYMENT_REPORT
    state_path = f"{folder}/histograms"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = orders.sparkSession
        observations_df = report.observe(
            {
                "orders": prune_by_key_ranges(orders, batch_df, report.link),
                "payments": batch_df,
            }
        )
        histogram_df = materialize(histogram(observations_df, report.keys)).dropna(
            subset=report.keys
        )
        merged_df = merge_batch(
            histogram_df,
            state_path,
            batch_id,
            DAY_COLUMNS,
            partial(histogram, keys=report.keys),
        )
        get_published_report(spark, report, output_path(folder)).write_days(
            summarize(merged_df, report.keys, report.measures)
        )

    return write_foreach_batch(payments, folder, process_batch)


def keep_channel_totals(
    deliveries: DataFrame, orders: DataFrame, channels: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain running aggregates per order date and channel type in a table with the `CHANNEL_TOTALS` schema.

    The state is one row of exact totals per date, channel type and measure. Each batch merges its
    joined rows into the totals in `<folder>/totals`. A native streaming aggregation could not use
    the same skew handling for hot delivery ids in the join.
    """
    join_key = "delivery_order_id"
    group_keys = [*_TOTAL_KEYS, "measure"]
    state_path = f"{folder}/totals"

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("year", *group_keys).agg(*merged())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_channel_type(
            finished(prune_by_key_ranges(orders, batch_df, join_key)), channels
        )
        observations_df = aggregate_pair_observations(
            Side(enriched_df, _TOTAL_KEYS, ["order_amount"]),
            Side(batch_df.where(DELIVERED), measures=[DISTANCE_COLUMN]),
            join_key,
        )
        batch_totals_df = aggregate_totals(
            observations_df.dropna(subset=_TOTAL_KEYS), group_keys
        ).selectExpr("*", "year(date) AS year")
        totals_df = merge_batch(
            materialize(batch_totals_df), state_path, batch_id, ["year"], merge_totals
        )
        statistics_df = pivot_statistics(
            with_statistics(totals_df),
            _TOTAL_KEYS,
            _TOTAL_MEASURES,
            _TOTAL_STATISTICS,
            {"pair_count": "row_count"},
        )
        replacing(statistics_df.selectExpr("*", "year(date) AS year"), "year").save(
            output_path(folder)
        )

    return write_foreach_batch(deliveries, folder, process_batch)
