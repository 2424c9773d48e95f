import math
import random
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from dailylake.operators.clipping import clipped_statistics
from dailylake.operators.ordering import with_row_numbers
from dailylake.operators.quantiles import (
    merge_quantile_summaries,
    build_quantile_summaries,
)
from dailylake.operators.statistics import summarize, summarize_rows
from dailylake.queries import views
from tests.helpers import assert_same_rows, make_df, collect_rows

OBSERVATIONS_SCHEMA = "g int, measure int, value double, weight bigint"


def exact_statistics(weighted_values: list[tuple[float, int]]) -> tuple:
    values = sorted(
        (Fraction(repr(value)), weight) for value, weight in weighted_values
    )
    count = sum(weight for _, weight in values)
    total = sum(value * weight for value, weight in values)

    def get_value_at(rank: int) -> Fraction:
        for value, weight in values:
            if (rank := rank - weight) < 0:
                return value

    stats = [
        total,
        total / count,
        (get_value_at((count - 1) // 2) + get_value_at(count // 2)) / 2,
        values[0][0],
        values[-1][0],
    ]
    if count == 1:
        return *(float(round(stat, 2)) for stat in stats), None, None
    variance = sum(
        (value - total / count) ** 2 * weight for value, weight in values
    ) / (count - 1)
    with localcontext(prec=80):
        stddev = Fraction((Decimal(variance.numerator) / variance.denominator).sqrt())
    return tuple(float(round(stat, 2)) for stat in (*stats, stddev, variance))


def assert_group_statistics(spark, groups, tolerance=0.0, **options):
    rows = [
        (g, 0, value, weight)
        for g, group in enumerate(groups)
        for value, weight in group
    ]
    result = summarize(
        make_df(spark, OBSERVATIONS_SCHEMA, rows), ["g"], ["x"], **options
    )
    assert_same_rows(
        result,
        [(g, *exact_statistics(group)) for g, group in enumerate(groups)],
        tolerance,
    )


@pytest.mark.parametrize(
    "options", [{}, {"values_per_task": 1}], ids=["whole groups", "slices"]
)
def test_half_cents_round_to_even(spark, options):
    rng = random.Random(1)
    groups = [
        [
            (rng.randrange(-60, 60) * 5 / 1000, rng.choice([1, 1, 1, 2]))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(3000)
    ]
    groups += [[(0.0, 1), (step / 200, 1), (step / 100, 1)] for step in range(1, 200)]
    groups += [[(value / 100, 1) for value in range(5000)]]
    assert_group_statistics(spark, groups, **options)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.decimals(-10000, 10000, places=6).map(float), st.integers(1, 10**9)
            ),
            min_size=1,
        ),
        min_size=10,
    )
)
def test_statistics_are_exact_for_arbitrary_weighted_decimals(spark, groups):
    assert_group_statistics(spark, groups)


def test_large_counts_and_offsets_preserve_precision(spark):
    assert_group_statistics(
        spark,
        [
            [(0.12, 10**15), (0.13, 10**15)],
            [(0.12, 10**15), (0.13, 10**15 + 1)],
            [(1e9 + 0.01, 1), (1e9 + 0.02, 1), (1e9 + 0.06, 1)],
            [(999999999999.25, 1), (999999999999.5, 2)],
            [(0.1 + 0.2, 1), (0.03, 1)],
            [(-0.000311, 15277513), (-10000.0, 10**9)],
            [(7916000.0, 1), (1234.5, 1), (0.3, 1)],
        ],
    )


def test_extreme_values_fall_back_to_double_precision(spark):
    assert_group_statistics(
        spark,
        [[(1e15, 1000), (1.0, 1)], [(1e100, 1), (-3e99, 2)], [(1e-300, 1), (9e15, 1)]],
        1e-12,
    )


def test_null_and_non_finite_values_are_skipped_without_dropping_groups(spark):
    rows = [
        ("a", math.nan),
        ("a", None),
        ("a", math.inf),
        (None, 2.0),
        (None, -math.inf),
    ]
    df = make_df(spark, "g string, x double", rows)
    result = summarize_rows(
        df, ["g"], ["x"], may_be_null=["g"], counts={"rows": "true"}
    )
    assert_same_rows(
        result, [("a", 3, 0.0, *[None] * 6), (None, 2, *[2.0] * 5, None, None)]
    )
    assert_same_rows(summarize_rows(df, ["g"], ["x"]), [("a", 0.0, *[None] * 6)])


def test_rows_are_numbered_and_returned_in_key_order(spark):
    shuffled_df = spark.range(1000).selectExpr("id * 7919 % 1000 AS key").repartition(5)
    assert [
        tuple(row) for row in with_row_numbers(shuffled_df, ["key"], "n").collect()
    ] == [(i, i + 1) for i in range(1000)]
    assert with_row_numbers(shuffled_df.where("key < 0"), ["key"], "n").isEmpty()


def test_merged_quantile_summaries_respect_weights(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(5), 0, rng.expovariate(1), rng.choice([1, 3, 1000, 77777]))
        for _ in range(20000)
    ]
    summaries = build_quantile_summaries(
        make_df(spark, OBSERVATIONS_SCHEMA, [*rows, (0, 0, None, 5)]), ["g", "measure"]
    )
    [(_, row_count, value_count, *quantiles)] = collect_rows(
        merge_quantile_summaries(summaries, ["measure"], {"a": 0.5, "b": 0.99})
    )
    assert row_count - 5 == value_count == sum(row[3] for row in rows)
    for probability, quantile in zip((0.5, 0.99), quantiles):
        assert sum(
            row[3] for row in rows if row[2] <= quantile
        ) / value_count == pytest.approx(probability, abs=0.005)


def clipped(values: list[float]) -> tuple:
    remaining, passes = [Fraction(repr(value)) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / max(
            len(remaining) - 1, 1
        )
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            stddev = math.sqrt(variance) if len(remaining) > 1 else None
            counts = len(remaining), len(values) - len(remaining), passes
            return (
                *counts,
                float(mean),
                stddev,
                float(min(remaining)),
                float(max(remaining)),
            )
        remaining, passes = inliers, passes + 1


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    rng = random.Random(3)
    groups = [
        [5.0],
        [0.1] * 7,
        [0.0] * 17 + [0.1, -0.1],
        [round(rng.gauss(50, 5), 2) for _ in range(200)] + [90.0, 5000.0],
    ]
    df = make_df(
        spark,
        "g bigint, value double",
        [(g, value) for g, group in enumerate(groups) for value in group],
    )
    expected = [(g, *clipped(group)) for g, group in enumerate(groups)]
    assert_same_rows(clipped_statistics(df, "g"), expected, 1e-9)


def test_clipped_order_statistics(spark, duck, data_dir):
    amounts = duck.sql(
        """
        SELECT channel_id, list(order_amount) FROM landed_orders
        WHERE order_status = 'FINISHED' AND isfinite(order_amount) AND channel_id IS NOT NULL GROUP BY ALL"""
    )
    expected = [(channel, *clipped(values)) for channel, values in amounts.fetchall()]
    assert_same_rows(views.clipped_order_statistics(spark, data_dir), expected, 1e-9)
