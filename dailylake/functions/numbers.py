"""Exact decimal arithmetic on doubles parsed from decimal text.

An ingested 1.015 represents exactly 1.015, not the nearest binary fraction. Means and medians of
monetary amounts often fall exactly on half a cent, where floating-point error would make the last
digit depend on row order. These SQL fragments keep such results exact and deterministic.
"""


def finite_or_null(value: str) -> str:
    """Return `value`, or null if it is NaN or infinite."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def _to_decimal(value: str) -> str:
    return f"try_cast({value} AS decimal(34, 18))"


def exact_difference(left: str, right: str) -> str:
    """Subtract in decimal and return a double, so 5.9 - 6.84 is -0.94 with no floating-point error."""
    return f"coalesce(double({_to_decimal(left)} - {_to_decimal(right)}), {left} - {right})"


def rounded_midpoint(left: str, right: str) -> str:
    """Return the decimal mean of two values, rounded half-even to two places."""
    return f"coalesce(double(bround(({_to_decimal(left)} + {_to_decimal(right)}) * 0.5, 2)), {left} / 2 + {right} / 2)"


def round_to_cents(value: str) -> str:
    """Round the decimal form of `value` half-even to two places, normalizing negative zero."""
    return f"(bround({value}, 2) + 0D)"


def units(value: str) -> str:
    """Convert a finite `value` to fixed-point millionths; return 0 for null or magnitudes of 10^16 and above."""
    return f"""
        CASE WHEN abs({value}) < 1e9 THEN cast(bigint(rint({value} * 1e6)) AS decimal(22, 0))
             WHEN abs({value}) < 1e16
             THEN cast(cast({value} AS decimal(22, 6)) * 1000000 AS decimal(22, 0))
             ELSE 0 END"""


def rest(value: str) -> str:
    """Return the residual of a finite `value` after `units`: exactly 0 if in range with at most six decimal places."""
    return f"""
        CASE WHEN abs({value}) < 1e9 THEN {value} - rint({value} * 1e6) / 1e6
             WHEN abs({value}) >= 1e16 THEN {value}
             ELSE 0 END"""


def split_fixed_point(prefix: str, value: str, weight: str = "1") -> dict[str, str]:
    """Split a finite or null value into the columns `<prefix>_units` and `<prefix>_rest`, each scaled by `weight`."""
    return {
        f"{prefix}_units": f"{units(value)} * {weight}",
        f"{prefix}_rest": f"{rest(value)} * {weight}",
    }


def sum_parts(prefix: str, value: str) -> list[str]:
    """Build aggregates that sum the `split_fixed_point` components of a value; together they form its exact sum."""
    return [
        f"coalesce(sum({expr}), 0) AS {column}"
        for column, expr in split_fixed_point(prefix, value).items()
    ]


def merge_parts(prefix: str, condition: str = "true") -> list[str]:
    """Build aggregates that merge the `sum_parts` columns for `prefix` across rows matching `condition`."""
    columns = (f"{prefix}_units", f"{prefix}_rest")
    return [
        f"coalesce(sum({column}) FILTER (WHERE {condition}), 0) AS {column}"
        for column in columns
    ]


def exact_sum(prefix: str) -> str:
    """Combine the `sum_parts` columns for `prefix` into a double representing the decimal sum."""
    return f"(double({prefix}_units * 0.000001) + {prefix}_rest)"


def rounded_sum(prefix: str) -> str:
    """Combine the `sum_parts` columns for `prefix` and round half-even to two places."""
    return rounded_total(f"{prefix}_units", f"{prefix}_rest")


def rounded_total(units_sum: str, residual_sum: str) -> str:
    """Combine summed fixed-point units and residuals and round half-even to two places."""
    decimal_sum = f"{units_sum} * 0.000001"
    return f"""coalesce(CASE WHEN {residual_sum} = 0 THEN double(bround({decimal_sum}, 2))
                             ELSE double(bround({_to_decimal(decimal_sum)} + {_to_decimal(residual_sum)}, 2)) END,
                        double({decimal_sum}) + {residual_sum})"""
