"""Tests for physical plan properties that matter at scale: pruning, predicate pushdown and join strategy."""

import re

import pytest

from dailylake.jobs.refresh import filter_orders_by_day
from dailylake.operators import pruning
from dailylake.plans.reports import CHANNEL_REPORT, PAYMENT_REPORT
from dailylake.sources.snapshot import Snapshot
from tests.helpers import (
    make_channel,
    day,
    make_delivery,
    get_final_plan,
    make_df,
    landed,
    order,
    collect_rows,
    count_rows_read,
    settings,
)

UNTRUNCATED_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "2000"}


def test_date_range_prunes_partitions(zone):
    zone.write_drops(
        "deliveries",
        landed(zone.spark, "deliveries", [make_delivery(1, 1), make_delivery(2, 2)]),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2021-09-02",
        get_final_plan(zone.read("deliveries", day(2))),
    )


def test_report_pushes_down_filters_and_prunes_columns(spark, data_dir):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        plan = get_final_plan(
            PAYMENT_REPORT.observe(
                Snapshot(spark, data_dir).tables(*PAYMENT_REPORT.inputs)
            )
        )
    assert (
        "EqualTo(order_status,FINISHED)" in plan
        and "EqualTo(payment_status,PAID)" in plan
    )
    assert not re.search("order_note|order_amount|store_id|Python|Broadcast", plan)


def test_only_channels_table_is_broadcast(spark, data_dir):
    plan = get_final_plan(
        CHANNEL_REPORT.observe(Snapshot(spark, data_dir).tables(*CHANNEL_REPORT.inputs))
    )
    assert re.findall(r"(\w+Join) \[(\w+)", plan) == [
        ("SortMergeJoin", "delivery_order_id"),
        ("BroadcastHashJoin", "channel_id"),
    ]


def test_affected_days_filter_is_pushed_down(spark, data_dir):
    days_df = make_df(
        spark, "year int, month int, day int", [(2021, 9, 1), (2021, 9, 2)]
    )
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        plan = get_final_plan(
            filter_orders_by_day(Snapshot(spark, data_dir).table("orders"), days_df)
        )
    assert "In(order_created_day, [1,2])" in plan


def test_key_ranges_cover_all_keys_and_exclude_large_gaps(spark):
    keys = [-(2**63), 2**63 - 1, *(i * 10**16 + j for i in range(100) for j in (0, 5))]
    ranges = pruning.compute_key_ranges(
        make_df(spark, "k bigint", [(key,) for key in [*keys, None]]), "k"
    )
    assert len(ranges) == pruning.MAX_RANGES
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)
    assert sum(high - low for low, high in ranges) < 10**18


def test_recent_key_ranges_are_pushed_down_to_history_scan(spark, tmp_path):
    spark.range(100_000, numPartitions=8).write.parquet(str(tmp_path / "history"))
    recent_df = make_df(spark, "id bigint", [(7,), (99_998,), (99_999,)])
    with settings(
        spark, {**UNTRUNCATED_PLAN_SETTINGS, "spark.sql.files.maxPartitionBytes": "1k"}
    ):
        pruned_df = pruning.prune_by_key_ranges(
            spark.read.parquet(str(tmp_path / "history")), recent_df, "id"
        )
        assert "GreaterThanOrEqual(id,99998)" in get_final_plan(pruned_df)
    assert sorted(row.id for row in pruned_df.collect()) == [7, 99_998, 99_999]


def test_key_ranges_are_computed_in_single_pass(spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "keys"))
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    assert (
        100_000
        <= count_rows_read(spark, lambda: pruning.compute_key_ranges(keys_df, "id"))
        < 150_000
    )


@pytest.mark.parametrize("start", [-(10**15), -50, 10**15])
def test_key_ranges_ignore_nulls_and_duplicates_at_any_magnitude(spark, start):
    keys = [None, start + 50, start, start, start + 100]
    ranges = pruning.compute_key_ranges(
        make_df(spark, "k bigint", [(key,) for key in keys]), "k"
    )
    assert ranges == [(start + offset, start + offset) for offset in (0, 50, 100)]
    assert pruning.compute_key_ranges(make_df(spark, "k bigint", [(None,)]), "k") == []


@pytest.mark.parametrize(
    ("later_types", "changed"),
    [([], None), (["OWN"], None), ([None], True), (["MARKET", "OWN"], False)],
    ids=["not resent", "resent", "type lost", "changed back"],
)
def test_order_history_is_scanned_for_channels_only_on_channel_change(
    zone, later_types, changed
):
    tables = {
        "orders": [
            *[order(1, 1, 1)] * 2,
            order(None, 2, 2, channel_id=None),
            order(3, 3, 3),
            order(5, 5, 5),
        ],
        "deliveries": [make_delivery(3, 5), make_delivery(None, 5)],
        "channels": [
            make_channel(None, "OWN", 5),
            *(make_channel(1, t, n) for n, t in enumerate(["OWN", *later_types], 4)),
        ],
    }
    for table, rows in tables.items():
        zone.write_drops(table, landed(zone.spark, table, rows))
    days_df = CHANNEL_REPORT.affected_days(zone.read_all(tables), day(5))
    first_day_rows = [] if changed is None else [(2021, 9, 1, changed)]
    assert sorted(collect_rows(days_df)) == [
        *first_day_rows,
        (2021, 9, 3, True),
        (2021, 9, 5, True),
    ]
    plan = days_df._jdf.queryExecution().sparkPlan().toString()
    assert len(
        re.findall(r"FileScan parquet \[channel_id#\w+,order_created", plan)
    ) == len(first_day_rows)
