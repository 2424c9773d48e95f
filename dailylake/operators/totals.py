"""Mergeable partial aggregates (totals) for exact sum, mean, variance and standard deviation.

Each value is split into fixed-point millionths (`units`), which are summed as 38-digit integers,
and a floating-point remainder (`rest`). The remainder is zero for values with up to six decimal
places, so monetary amounts and distances give exact results regardless of row count or merge order.
Values with more decimal places or extremely large magnitudes fall back to double precision.

`row_totals` converts rows to totals, `merged` combines totals over any number of
aggregation stages, and `with_statistics` derives the final statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import rest, rounded_total, round_to_cents, units
from dailylake.functions.sql import identifier

# Maps each totals column to the aggregate function that merges it. `rough_squares` approximates
# `unit_squares` in floating point, both to detect overflow and to serve as the fallback.
_MERGE_AGGREGATES = {
    "row_count": "sum",
    "value_count": "sum",
    "units": "sum",
    "unit_squares": "try_sum",
    "rough_squares": "sum",
    "rest": "sum",
    "rest_squares": "sum",
    "least": "min",
    "greatest": "max",
}

# The sum of squared deviations minus the sum implied by a variance of `mark`.
_VARIANCE_EXCESS_TEMPLATE = """double(try_subtract(
                        try_multiply(try_subtract(centred, try_multiply({mark}, freedom)), n),
                        excess_square)) / n + rest_spread * 1e12"""

# For each statistic, an expression with the sign of its exact value minus the nearest half-cent rounding boundary.
# `<statistic>_halves` is that boundary, expressed as an odd number of half cents.
_HALF_CENT_EXCESS_EXPRS = {
    "mean": "double(units - mean_halves * 5000 * n) + rest * 1e6",
    "var": _VARIANCE_EXCESS_TEMPLATE.format(mark="var_halves * 5000000000"),
    "std": _VARIANCE_EXCESS_TEMPLATE.format(mark="std_halves * std_halves * 25000000"),
}


def row_totals(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-row totals from a finite or null `value` and an integer `weight`."""
    keys = [identifier(key) for key in keys]
    return values_df.selectExpr(
        *keys,
        "value",
        "weight",
        f"{units('value')} AS units",
        f"{rest('value')} AS rest",
    ).selectExpr(
        *keys,
        "bigint(weight) AS row_count",
        "bigint(if(value IS NULL, 0, weight)) AS value_count",
        "units * weight AS units",
        "try_multiply(units * weight, units) AS unit_squares",
        "(value - rest) * (value - rest) * weight AS rough_squares",
        "rest * weight AS rest",
        "rest * (2 * value - rest) * weight AS rest_squares",
        "value AS least",
        "value AS greatest",
    )


def merged() -> list[Column]:
    """Return aggregate expressions that merge totals and preserve their column names."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _MERGE_AGGREGATES.items()
    ]


def aggregate_totals(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate weighted values into one row of totals per group."""
    return row_totals(values_df, keys).groupBy(*keys).agg(*merged())


def with_statistics(totals_df: DataFrame, rounded: bool = True) -> DataFrame:
    """Add `sum`, `mean`, `min`, `max` and the sample `std` and `var` to rows of totals.

    An empty sum is 0 and any other undefined statistic is null. If `rounded` is true, the
    statistics are rounded half-even to two decimal places.
    """
    input_cols = [identifier(name) for name in totals_df.columns]
    estimates_df = _with_float_estimates(totals_df)
    if not rounded:
        return estimates_df.selectExpr(
            *input_cols, "sum", "mean", "var", "std", "least AS min", "greatest AS max"
        )
    half_cent_template = "CASE WHEN abs({0}) < 1e12 THEN cast(2 * floor({0} * 100) + 1 AS decimal(16, 0)) END AS {0}_halves"
    # Variances can reach 10^12 or more, where a floating-point estimate may be off by whole cents.
    large_var_expr = """double(bround(try_divide(centred - floor(try_divide(excess_square, n)), freedom), -10) / 1e12BD)
                   + rest_spread / freedom"""
    return estimates_df.selectExpr(
        "*", *map(half_cent_template.format, _HALF_CENT_EXCESS_EXPRS)
    ).selectExpr(
        *input_cols,
        f"{rounded_total('units', 'rest')} AS sum",
        f"coalesce({_round_half_even('mean')}, {round_to_cents('mean')}) AS mean",
        f"coalesce({_round_half_even('var')}, {round_to_cents(f'coalesce({large_var_expr}, var)')}) AS var",
        f"coalesce({_round_half_even('std')}, {round_to_cents('std')}) AS std",
        f"{round_to_cents('least')} AS min",
        f"{round_to_cents('greatest')} AS max",
    )


def _round_half_even(statistic: str) -> str:
    """Build SQL that rounds half-even to two decimal places, using integer arithmetic to choose the direction."""
    return f"rint(double({statistic}_halves) / 2 + signum({_HALF_CENT_EXCESS_EXPRS[statistic]}) / 4) / 100 + 0D"


def _with_float_estimates(totals_df: DataFrame) -> DataFrame:
    """Add double-precision statistics and the integer intermediates needed to round them exactly.

    Squares are re-centred on an integer near the mean using integer arithmetic, which avoids
    catastrophic cancellation and keeps every product within the sum of squares. If `excess` is
    the sum of `u - centre` and `centred` is the sum of its squares, the sum of squared deviations
    from the mean is `centred - excess^2 / n`, plus `rest_spread` for the remainders.
    """
    return (
        totals_df.selectExpr(
            "*",
            "nullif(value_count, 0) AS n",
            "CASE WHEN value_count > 1 THEN value_count - 1 END AS freedom",
            "cast(double(units) / nullif(value_count, 0) AS decimal(23, 0)) AS centre",
            "double(units) / 1e6 AS unit_sum",
        )
        .selectExpr("*", "units - centre * n AS excess")
        .selectExpr(
            "*",
            "try_multiply(excess, excess) AS excess_square",
            "CASE WHEN rough_squares < 4e25 THEN unit_squares - centre * (units + excess) END AS centred",
            "if(least = greatest, 0, rest_squares - (2 * unit_sum + rest) * rest / n) AS rest_spread",
        )
        .selectExpr(
            "*",
            "unit_sum + rest AS sum",
            "(unit_sum + rest) / n AS mean",
            """if(least = greatest, 0, greatest(0, rest_spread + coalesce(
                   (double(centred) - double(excess_square) / n) / 1e12,
                   rough_squares - unit_sum * unit_sum / n))) / freedom AS var""",
        )
        .selectExpr("*", "sqrt(var) AS std")
    )
