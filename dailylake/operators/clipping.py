"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.operators.skew import lookup_join
from dailylake.operators.totals import aggregate_totals, with_statistics
from dailylake.runtime import store, tidy

# Retain values exactly on the threshold despite floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-12


@tidy
def clipped_statistics(
    values: DataFrame, key: str, deviations: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped statistics of the finite `value` column, grouped by the non-null column `key`.

    Each iteration removes all values more than `deviations` sample standard deviations from the
    mean of the remaining values. The result has `kept_count`, `removed_count`, the number of
    `rounds` that removed values, and the `mean`, `std`, `min` and `max` of the retained values.

    Duplicate values are pre-aggregated into counts. Each iteration computes exact totals within the
    bounds of the unconverged groups and then tightens those bounds, so no task holds an entire group.
    """
    value_counts = store(
        values.groupBy(key, "value").agg(F.expr("count(*) AS weight")), "values"
    )
    threshold = f"{deviations * _TOLERANCE_FACTOR}D * std"
    has_outliers = f"coalesce(std > 0 AND (mean - min > {threshold} OR max - mean > {threshold}), false)"
    inliers, stats_history = value_counts, []
    for iteration in count():
        stats = with_statistics(aggregate_totals(inliers, [key]), rounded=False)
        stats = stats.selectExpr(
            key,
            "value_count AS kept_count",
            f"{iteration} AS rounds",
            "mean",
            "std",
            "min",
            "max",
        )
        stats_history.append(store(stats, "clipped"))
        if stats_history[-1].where(has_outliers).isEmpty():
            break
        inliers = lookup_join(
            value_counts, stats_history[-1].where(has_outliers), [key]
        ).where(f"value BETWEEN min AND max AND abs(value - mean) <= {threshold}")
    group_sizes = value_counts.groupBy(key).agg(F.expr("sum(weight) AS size"))
    converged = (
        reduce(DataFrame.union, stats_history)
        .where(f"NOT {has_outliers}")
        .join(group_sizes, key)
    )
    return converged.selectExpr(
        key,
        "kept_count",
        "size - kept_count AS removed_count",
        "rounds",
        "mean",
        "std",
        "min",
        "max",
    )
