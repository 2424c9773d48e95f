"""Compact, mergeable quantile summaries of weighted values.

A summary is a fixed number of evenly spaced quantiles, each representing an equal fraction of
the total weight. Summaries can be merged across any groups and queried for quantiles, with
rank error bounded by 1/(2 * SUMMARY_POINTS) + 1/SKETCH_ACCURACY, which is under 0.5%.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import identifier
from dailylake.operators.ordering import with_running_total

SUMMARY_POINTS = 128
SKETCH_ACCURACY = 2000


def build_quantile_summaries(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with `row_count`, `value_count` and the weighted quantile `points`.

    Spark's quantile sketch does not support weights, so each weight is decomposed into powers of
    two and one sketch is built per power. Unweighted input produces a single sketch per group.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / SUMMARY_POINTS}D" for i in range(SUMMARY_POINTS)
    )
    return (
        values_df.selectExpr(
            "*", "explode(sequence(0, length(bin(weight)) - 1)) AS power"
        )
        .where("getbit(weight, power) = 1")
        .groupBy(*keys, F.expr("shiftleft(1L, power) AS weight"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("count(value) AS filled"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) AS quantiles"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(rows * weight) AS row_count"),
            F.expr("sum(filled * weight) AS value_count"),
            F.expr(
                f"collect_list(struct(quantiles, filled * weight / {SUMMARY_POINTS} AS share)) AS points"
            ),
        )
    )


def merge_quantile_summaries(
    summaries_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge summaries by `keys` and return their exact counts and the named approximate quantiles."""
    points_df = (
        summaries_df.selectExpr("*", "posexplode(points) AS (part, sketch)")
        .selectExpr("*", "posexplode_outer(sketch.quantiles) AS (point, value)")
        .selectExpr(
            *map(identifier, keys),
            "value",
            "sketch.share AS share",
            *(
                f"if(part = 0 AND coalesce(point, 0) = 0, {count_col}, 0) AS {count_col}"
                for count_col in ("row_count", "value_count")
            ),
        )
    )
    return (
        with_running_total(points_df, keys, "value", "share")
        .groupBy(*keys)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(value_count) AS value_count"),
            *(
                F.expr(
                    f"min(if(running >= {probability}D * total, value, NULL)) AS {identifier(name)}"
                )
                for name, probability in quantiles.items()
            ),
        )
    )
