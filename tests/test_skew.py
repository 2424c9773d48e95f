"""Tests that skew handling changes join execution without changing the results."""

import random
from collections import Counter
from itertools import product

import pytest

from dailylake.operators.components import connected_components
from dailylake.operators.pairing import Side, aggregate_pair_observations, sum_pairs
from dailylake.operators.skew import (
    JoinProfile,
    lookup_join,
    profile_join,
    salted_join,
    with_group_totals,
    with_salt,
)
from dailylake.operators.statistics import histogram
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_rows,
    settings,
)

PROFILES = {
    "plain": JoinProfile(),
    "salted": JoinProfile({1: (10**5, 1), 2: (2, 10**5)}),
    "crowded": JoinProfile({1: (10**3, 10**2), 2: (1, 10**5)}),
    "fanning out": JoinProfile({3: (10**3, 10**2)}, fans_out=True),
}


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(4)
    candidate_rows = list(product([1, 1, 2, 3, 4, None], "ab", [1.5, 2.5, None]))
    left_rows = rng.choices(candidate_rows, k=60)
    right_rows = rng.choices(candidate_rows, k=60)
    return (
        make_df(spark, "k bigint, g string, x double", left_rows),
        make_df(spark, "k bigint, h string, y double", right_rows),
        [
            (*a, *b[1:])
            for a in left_rows
            for b in right_rows
            if a[0] is not None and a[0] == b[0]
        ],
    )


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_observations_count_every_pair(sides, profile):
    left_df, right_df, pairs = sides
    observations_df = aggregate_pair_observations(
        Side(left_df, ["g"], ["x"]), Side(right_df, ["h"], ["y"]), "k", profile=profile
    )
    expected = Counter(
        (g, h, measure, value)
        for _, g, x, h, y in pairs
        for measure, value in enumerate((x, y))
    )
    assert_same_rows(
        histogram(observations_df, ["g", "h"]),
        [(*key, weight) for key, weight in expected.items()],
    )


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_salted_join_returns_every_pair_once(sides, profile):
    left_df, right_df, pairs = sides
    assert_same_rows(salted_join(left_df, right_df, "k", profile=profile), pairs)


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_partial_sums_cover_every_pair(sides, profile):
    left_df, right_df, pairs = sides
    sums_df = sum_pairs(
        Side(left_df, ["g"]), Side(right_df, ["h"], ["y"]), "k", profile
    ).where("g = 'a' AND h = 'b'")
    values = [y or 0 for _, g, _, h, y in pairs if (g, h) == ("a", "b")]
    assert collect_rows(sums_df.selectExpr("sum(pairs)", "sum(y_units)")) == [
        (len(values), sum(values) * 10**6)
    ]


def test_hot_key_on_both_sides_uses_weights_to_avoid_row_explosion(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "double(id % 100) AS x"
    )
    profile = profile_join(df, df, "k")
    assert (profile.heavy, profile.fans_out) == ({-1: (100_000, 100_000)}, False)
    observations_df = aggregate_pair_observations(
        Side(df, measures=["x"]), Side(df.toDF("k", "y"), measures=["y"]), "k"
    )
    row_count, total_weight = observations_df.selectExpr(
        "count(*)", "sum(weight)"
    ).first()
    assert total_weight == 2 * (100_000**2 + 200_000)
    assert row_count == 2 * (100 + 200_000)


def test_profile_detects_fan_out_from_many_moderately_repeated_keys(spark):
    df = spark.range(400_000).selectExpr("id DIV 100 AS k")
    assert profile_join(df, df, "k").fans_out


def test_hot_key_is_distributed_evenly_across_salt_buckets(spark):
    df = spark.range(80_000).selectExpr("7L AS k", "id")
    bucket_sizes_df = (
        with_salt(df, "k", JoinProfile({7: (80_000, 1)}), split=[7])
        .groupBy("salt")
        .count()
    )
    assert [size for _, size in collect_rows(bucket_sizes_df)] == pytest.approx(
        [20_000] * 4, rel=0.05
    )


def test_duplicate_rows_are_distributed_across_salt_buckets(spark):
    duplicates_df = spark.range(80_000, numPartitions=40).selectExpr("7L AS k")
    assert (
        with_salt(duplicates_df, "k", JoinProfile({7: (80_000, 1)}), split=[7])
        .distinct()
        .count()
        == 4
    )


def test_lookup_join_on_aggregated_table_allows_aqe_skew_join(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in get_final_plan(
            joined_df.selectExpr("max(payload)", "max(count)")
        )


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id DIV 2) AS k")
    expected_df = df.selectExpr(
        "k", "id", "max(id) OVER (PARTITION BY k)", "count(*) OVER (PARTITION BY k)"
    )
    assert_same_rows(
        with_group_totals(df, ["k"], "id", last=("max", "id"), size=("sum", "1")),
        collect_rows(expected_df),
    )


def test_null_join_keys_are_unmatched_and_distributed_across_partitions(spark):
    df = spark.range(800, numPartitions=16).selectExpr("if(id = 0, id, NULL) AS k")
    lookup_df = spark.range(16).selectExpr("id AS k", "true AS found")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_rows = collect_rows(
            lookup_join(df, lookup_df, ["k"], "left").selectExpr(
                "found", "spark_partition_id()"
            )
        )
    assert Counter(found for found, _ in joined_rows) == {True: 1, None: 799}
    assert max(Counter(partition_id for _, partition_id in joined_rows).values()) < 400


def test_connected_components_handles_long_chain_star_and_pair(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 3000)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *star, (-1, -2), (-2, -1), (5000, 5000)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert_same_rows(
        components_df.select("min(node)", "count(1)"), [(0, 301), (1000, 2000), (-2, 2)]
    )
