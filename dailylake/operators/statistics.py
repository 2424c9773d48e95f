"""Seven summary statistics per group and measure, with an exact median at any group size.

The input is a table of *observations*: the group keys, `measure` (an index into the list of
measure names), `value`, and `weight`, the number of rows that the observation represents.
Weights let callers account for join fan-out without materializing it.

A group's rows are never collected into one task. They are first aggregated into a histogram
partitioned by value. Monetary amounts have low cardinality regardless of row count, so a
group's histogram can usually be ranked in a single task. Its size is checked, and larger
histograms are ranked in slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import finite_or_null, rounded_midpoint
from dailylake.functions.sql import identifier
from dailylake.operators.ordering import with_running_total
from dailylake.operators.totals import merged, row_totals, with_statistics
from dailylake.runtime import materialize, estimate_task_count

STATISTICS = ("sum", "mean", "median", "min", "max", "std", "var")

VALUES_PER_TASK = 1_000_000


def observations(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weight: str = "1",
    first_measure: int = 0,
) -> DataFrame:
    """Unpivot the `measures` columns of `df`; NaN and infinite values become null."""
    stack_args = ", ".join(
        f"{index}, {finite_or_null(f'double({identifier(name)})')}"
        for index, name in enumerate(measures, first_measure)
    )
    return df.selectExpr(
        *map(identifier, keys),
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
        f"bigint({weight}) AS weight",
    )


def histogram(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate identical observations by summing their weights."""
    return observed.groupBy(*keys, "measure", "value").agg(
        F.expr("sum(weight) AS weight")
    )


def summarize(
    observed: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    may_be_null: Sequence[str] = (),
    rounded: bool = True,
    counts: dict[str, str] | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with `<measure>_<statistic>` columns for all seven statistics.

    Null values are ignored, but their group is still returned. Rows with a null key are dropped unless
    that key is in `may_be_null`. `counts` adds columns that count the rows whose first measure
    satisfies a SQL predicate on `value`. The histogram is materialized eagerly; the rest is lazy.
    """
    counts = counts or {}
    series_keys = [*keys, "measure"]
    # Drop null keys after materializing; filtering earlier would evaluate derived keys twice per row.
    histogram_df = materialize(histogram(observed, keys)).dropna(
        subset=[key for key in keys if key not in may_be_null]
    )
    ranked_df = _with_cumulative_counts(histogram_df, keys, values_per_task)
    totals_df = (
        row_totals(ranked_df, [*series_keys, "running", "total"])
        .selectExpr("*", "least AS value")
        .groupBy(*series_keys)
        .agg(
            *merged(),
            F.expr("min(if(2 * running >= total, value, NULL)) AS lower_middle"),
            F.expr("min(if(2 * running > total, value, NULL)) AS upper_middle"),
            *(
                F.expr(f"sum(if({predicate}, row_count, 0)) AS `#{name}`")
                for name, predicate in counts.items()
            ),
        )
    )
    median_expr = (
        rounded_midpoint("lower_middle", "upper_middle")
        if rounded
        else "lower_middle / 2 + upper_middle / 2"
    )
    stats_df = with_statistics(totals_df, rounded).selectExpr(
        "*", f"{median_expr} AS median"
    )
    return pivot_statistics(
        stats_df, keys, measures, STATISTICS, {name: f"#{name}" for name in counts}
    )


def summarize_rows(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], **options
) -> DataFrame:
    """Run `summarize` on a wide-format DataFrame with one column per measure."""
    return summarize(observations(df, keys, measures), keys, measures, **options)


def pivot_statistics(
    stats_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str],
    counts: dict[str, str],
) -> DataFrame:
    """Pivot one row per group and measure into `<measure>_<statistic>` columns.

    `counts` maps additional output columns to source columns in the first measure's row.
    """
    column_specs = [
        (0, source_col, output_col) for output_col, source_col in counts.items()
    ] + [
        (index, statistic, f"{measure}_{statistic}")
        for index, measure in enumerate(measures)
        for statistic in statistics
    ]
    return stats_df.groupBy(*keys).agg(
        *(
            F.expr(
                f"max(if(measure = {index}, {identifier(source_col)}, NULL)) AS {identifier(output_col)}"
            )
            for index, source_col, output_col in column_specs
        )
    )


def _with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], values_per_task: int
) -> DataFrame:
    """Add `running` and `total` counts of non-null values per group and measure to a histogram."""
    num_bins = histogram_df.count()
    num_tasks = estimate_task_count(histogram_df.sparkSession, num_bins)
    series_keys = [*keys, "measure"]
    non_null_weight = "if(value IS NULL, 0, weight)"
    if (
        num_bins <= values_per_task
        or histogram_df.groupBy(*keys)
        .count()
        .where(f"count > {values_per_task}")
        .isEmpty()
    ):
        # Spark sorts quickly on a numeric prefix but slowly on subsequent columns. Pre-sorting by
        # value and using a hash of the series keys as the leading sort key halves the time.
        sorted_df = histogram_df.repartition(num_tasks, *keys).sortWithinPartitions(
            "value"
        )
        return with_running_total(
            sorted_df.withColumn("lead", F.xxhash64(*series_keys)),
            ["lead", *series_keys],
            "value",
            non_null_weight,
        )
    return with_running_total(
        histogram_df,
        series_keys,
        "value",
        non_null_weight,
        slices=max(num_tasks, num_bins // VALUES_PER_TASK),
    )
