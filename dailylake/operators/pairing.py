"""Aggregate over a many-to-many join without materializing every pair.

If m orders and n deliveries share a join key, the reports count m * n pairs. For nearly all
keys the fan-out is small and a plain join is cheapest. When both m and n are large, each row
is instead weighted by its match count, so m + n rows produce the same statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import finite_or_null, split_fixed_point
from dailylake.functions.sql import identifier, is_in
from dailylake.operators.skew import (
    JoinProfile,
    join_on_salt,
    profile_join,
    salted_join,
    with_salt,
)
from dailylake.operators.statistics import histogram, observations


@dataclass(frozen=True)
class Side:
    """One input of a join, with its grouping and measure columns.

    `weight` is a SQL expression for the number of rows that each row represents.
    """

    rows: DataFrame
    groups: Sequence[str] = ()
    measures: Sequence[str] = ()
    weight: str = "1"

    def where(self, condition: str) -> "Side":
        return replace(self, rows=self.rows.where(condition))


def aggregate_pair_observations(
    left: Side,
    right: Side,
    key: str,
    extra_keys: Sequence[str] = (),
    profile: JoinProfile | None = None,
) -> DataFrame:
    """Return weighted observations for the inner join on `key` and `extra_keys`.

    The result has `extra_keys`, both sides' grouping columns, `measure`, `value` and `weight`.
    Measures are numbered starting with the left side. Null keys never match.
    """
    profile = profile or profile_join(left.rows, right.rows, key)
    if profile.fans_out:
        return _observations_by_weight(left, right, key, extra_keys, profile)
    if not profile.crowded:
        return _observations_by_join(left, right, key, extra_keys, profile)
    is_high_fanout = is_in(identifier(key), profile.crowded)
    low_fanout_profile = replace(
        profile,
        heavy={
            k: sizes for k, sizes in profile.heavy.items() if k not in profile.crowded
        },
    )
    joined = _observations_by_join(
        left.where(f"NOT {is_high_fanout}"),
        right.where(f"NOT {is_high_fanout}"),
        key,
        extra_keys,
        low_fanout_profile,
    )
    return joined.union(
        _observations_by_weight(
            left.where(is_high_fanout),
            right.where(is_high_fanout),
            key,
            extra_keys,
            profile,
        )
    )


def sum_pairs(
    left: Side, right: Side, key: str, profile: JoinProfile | None = None
) -> DataFrame:
    """Return partial sums over the inner join on `key`, for callers that do not need a median.

    The result has both sides' grouping columns, `pairs`, and the `split_fixed_point` parts of each
    right-side measure. If the fan-out is high, both sides are pre-aggregated by key before the join.
    """
    profile = profile or profile_join(left.rows, right.rows, key)
    part_exprs = {
        name: expr
        for measure in right.measures
        for name, expr in split_fixed_point(
            measure, finite_or_null(identifier(measure)), right.weight
        ).items()
    }

    def prepare_side(side: Side, exprs: dict[str, str]) -> DataFrame:
        if profile.multiplies:
            sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
            return side.rows.groupBy(key, *side.groups).agg(*sums)
        return side.rows.selectExpr(
            key, *side.groups, *(f"{expr} AS {name}" for name, expr in exprs.items())
        )

    pairs = salted_join(
        prepare_side(left, {"m": left.weight}),
        prepare_side(right, {"n": right.weight, **part_exprs}),
        key,
        profile=profile,
    )
    return pairs.selectExpr(
        *left.groups,
        *right.groups,
        "bigint(m) * n AS pairs",
        *(f"m * {name} AS {name}" for name in part_exprs),
    )


def _observations_by_join(
    left: Side, right: Side, key: str, extra_keys: Sequence[str], profile: JoinProfile
) -> DataFrame:
    def project(side: Side, weight_col: str) -> DataFrame:
        columns = dict.fromkeys([key, *extra_keys, *side.groups, *side.measures])
        return side.rows.selectExpr(
            *map(identifier, columns), f"{side.weight} AS {weight_col}"
        )

    pairs = salted_join(
        project(left, "left_weight"),
        project(right, "right_weight"),
        key,
        extra_keys,
        profile,
    )
    return observations(
        pairs,
        [*extra_keys, *left.groups, *right.groups],
        [*left.measures, *right.measures],
        "left_weight * right_weight",
    )


def _observations_by_weight(
    left: Side, right: Side, key: str, extra_keys: Sequence[str], profile: JoinProfile
) -> DataFrame:
    join_keys = [key, *extra_keys]
    hot_keys = list(profile.heavy)

    def weight_by_matches(side: Side, other: Side, measure_offset: int) -> DataFrame:
        group_cols = [*join_keys, *side.groups]
        values = histogram(
            observations(
                side.rows, group_cols, side.measures, side.weight, measure_offset
            ),
            group_cols,
        )
        match_counts = other.rows.groupBy(*join_keys, *other.groups).agg(
            F.expr(f"sum({other.weight}) AS partners")
        )
        salted = with_salt(values, key, profile, split=hot_keys), with_salt(
            match_counts, key, profile, copy=hot_keys
        )
        return join_on_salt(*salted, join_keys, profile, multiplies=True).selectExpr(
            *map(identifier, [*extra_keys, *left.groups, *right.groups]),
            "measure",
            "value",
            "weight * partners AS weight",
        )

    sides = [(left, right, 0), (right, left, len(left.measures))]
    return reduce(
        DataFrame.union,
        (weight_by_matches(*side) for side in sides if side[0].measures),
    )
