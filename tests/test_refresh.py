"""Tests for publishing and refreshing reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dailylake.jobs import refresh
from dailylake.jobs.refresh import (
    publish_all,
    get_published_report,
    refresh_late,
    refresh_window,
)
from dailylake.operators import pruning
from dailylake.plans.reports import CHANNEL_REPORT, PAYMENT_REPORT
from dailylake.schemas import MissingColumnError
from dailylake.sources.columns import ColumnCatalog, TableColumns
from dailylake.sources.run_log import INITIAL_WATERMARK, RunLog
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_channel,
    list_parquet_files,
    day,
    make_delivery,
    make_df,
    landed,
    order,
    make_payment,
    count_rows_read,
    stopping,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "report")


def drop(zone, **tables):
    for table, rows in tables.items():
        zone.write_drops(table, landed(zone.spark, table, rows))


def read_published_sums(zone, report, folder):
    return (
        get_published_report(zone.spark, report, folder)
        .read()
        .select("day", report.category, report.figures[0])
    )


def test_channel_report_publishes_expected_output(zone, folder):
    drop(
        zone,
        channels=[
            make_channel(1, "OLD", 1),
            make_channel(1, "OWN", 2),
            make_channel(2, "MARKET", 1),
            make_channel(3, None, 1),
        ],
        orders=[
            order(1, 1, 2),
            order(
                2,
                1,
                2,
                order_amount=40.0,
                order_delivery_fee=4.0,
                order_delivery_cost=None,
            ),
            order(
                3,
                1,
                2,
                channel_id=2,
                order_amount=0.125,
                order_delivery_cost=float("nan"),
            ),
            order(4, 1, 2, order_status="finished"),
            order(5, 1, 2, channel_id=3),
            order(6, 1, 2, channel_id=99),
            order(7, 1, 2, order_moment_created="soon"),
            order(None, 1, 2),
        ],
        deliveries=[
            *(make_delivery(i, 2) for i in (*range(1, 8), None)),
            make_delivery(2, 2, delivery_distance_meters=7000.0),
        ],
    )
    run = publish_all(CHANNEL_REPORT, zone, folder, day(2))
    market_stats = [
        *[0.12] * 5,
        None,
        None,
        *[1.0] * 5,
        None,
        None,
        0.0,
        *[None] * 6,
        *[1000.0] * 5,
        None,
        None,
    ]
    own_stats = [
        90,
        30,
        40,
        10,
        40,
        17.32,
        300,
        9,
        3,
        4,
        1,
        4,
        1.73,
        3,
        *[2] * 5,
        None,
        None,
    ]
    own_stats += [9000, 3000, 1000, 1000, 7000, 3464.1, 12_000_000]
    assert_same_rows(
        get_published_report(zone.spark, CHANNEL_REPORT, folder).read(),
        [
            (2021, 9, 1, day(1), "MARKET", *market_stats),
            (2021, 9, 1, day(1), "OWN", *own_stats),
        ],
    )
    assert (run.status, run.unreadable_pairs) == ("done", 1)
    assert zone.run_log.mark("channel_report") == day(2)
    [output_file] = list_parquet_files(folder)
    assert output_file.parent == Path(folder, "year=2021/month=9/day=1")
    assert pq.read_metadata(output_file).row_group(0).column(0).compression == "GZIP"
    assert pq.ParquetFile(output_file).read()["channel_type"].to_pylist() == [
        "MARKET",
        "OWN",
    ]


def test_missing_column_raises_only_if_required(zone, folder):
    zone.write_drops(
        "orders", landed(zone.spark, "orders", [order(1, 1, 1)]).drop("order_note")
    )
    zone.write_drops(
        "payments",
        landed(zone.spark, "payments", [make_payment(1, 1)]).drop("payment_fee"),
    )
    with pytest.raises(MissingColumnError, match="payments lacks payment_fee"):
        publish_all(PAYMENT_REPORT, zone, folder, day(1))


def test_later_partition_missing_required_column_blocks_publish_and_preserves_watermark(
    zone, folder
):
    drop(zone, orders=[order(1, 1, 1), order(2, 2, 2)], payments=[make_payment(1, 1)])
    zone.write_drops(
        "payments",
        landed(zone.spark, "payments", [make_payment(2, 2)]).drop("payment_amount"),
    )
    with pytest.raises(
        MissingColumnError, match="lacks payment_amount in .*ingest_date=2021-09-02"
    ):
        publish_all(PAYMENT_REPORT, zone, folder, day(2))
    assert not Path(folder).exists()
    assert zone.run_log.mark("payment_report") == INITIAL_WATERMARK
    assert zone.read("payments", last=day(1)).count() == 1


def test_report_run_cleans_up_intermediate_data(zone, folder):
    drop(zone, orders=[order(1, 1, 1)], payments=[make_payment(1, 1)])
    checkpoint_dir = Path(zone.spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    publish_all(PAYMENT_REPORT, zone, folder, day(1))
    assert set(checkpoint_dir.glob("*/*")) <= paths_before


@pytest.mark.parametrize("job", [publish_all, refresh_late, refresh_window])
def test_report_waits_for_missing_inputs_and_preserves_watermark(zone, folder, job):
    drop(zone, orders=[order(1, 1, 1)])
    run = job(PAYMENT_REPORT, zone, folder, day(1))
    assert (run.status, run.missing_inputs) == ("waiting", ("payments",))
    assert not Path(folder).exists()
    assert zone.run_log.mark("payment_report") == INITIAL_WATERMARK


def test_input_check_does_not_scan_cataloged_tables(zone, folder):
    drop(zone, orders=[order(order_id, 1, 1) for order_id in range(100)])
    ColumnCatalog(zone).save([TableColumns("orders", {})])
    assert publish_all(PAYMENT_REPORT, zone, folder, day(1)).missing_inputs == (
        "payments",
    )
    assert (
        count_rows_read(
            zone.spark, lambda: publish_all(PAYMENT_REPORT, zone, folder, day(1))
        )
        < 100
    )


def test_publish_is_idempotent_and_rejects_dates_before_watermark(zone, folder):
    drop(zone, orders=[order(1, 1, 2)], payments=[make_payment(1, 2)])
    for _ in range(2):
        publish_all(PAYMENT_REPORT, zone, folder, day(5))
    with pytest.raises(ValueError, match="beyond 2021-09-04"):
        publish_all(PAYMENT_REPORT, zone, folder, day(4))
    assert_same_rows(
        read_published_sums(zone, PAYMENT_REPORT, folder), [(1, "CASH", 11.0)]
    )


def test_late_payment_rewrites_only_affected_partition_after_crash(
    zone, folder, monkeypatch
):
    monkeypatch.setattr(pruning, "worth_pruning", lambda _: True)
    drop(
        zone,
        orders=[order(1, 1, 2), order(2, 2, 3)],
        payments=[make_payment(1, 2), make_payment(2, 3)],
    )
    refresh_late(PAYMENT_REPORT, zone, folder, day(5))
    unaffected_files = list_parquet_files(Path(folder, "year=2021/month=9/day=2"))
    drop(zone, payments=[make_payment(1, 20)])
    with stopping(RunLog, "record"), pytest.raises(SimulatedCrash):
        refresh_late(PAYMENT_REPORT, zone, folder, day(20))
    refresh_late(PAYMENT_REPORT, zone, folder, day(20))
    assert_same_rows(
        read_published_sums(zone, PAYMENT_REPORT, folder),
        [(1, "CASH", 22.0), (2, "CASH", 11.0)],
    )
    assert unaffected_files < list_parquet_files(folder)


def test_channel_type_changes_remove_and_restore_report_rows(zone, folder):
    drop(zone, orders=[order(1, 1, 1)], deliveries=[make_delivery(1, 1)])
    drop(
        zone,
        channels=[
            make_channel(1, "OWN", 1),
            make_channel(1, None, 5),
            make_channel(1, "OWN", 6),
        ],
    )
    for run_day, expected in [
        (3, [(1, "OWN", 10.0)]),
        (5, []),
        (6, [(1, "OWN", 10.0)]),
    ]:
        refresh_late(CHANNEL_REPORT, zone, folder, day(run_day))
        assert_same_rows(read_published_sums(zone, CHANNEL_REPORT, folder), expected)
        assert pq.read_table(folder).num_rows == len(expected)


def test_window_refresh_reads_only_its_window_and_preserves_other_partitions(
    zone, folder
):
    drop(
        zone,
        orders=[order(1, 1, 1), order(2, 4, 5)],
        payments=[make_payment(1, 1), make_payment(1, 5), make_payment(2, 5)],
    )
    refresh_window(PAYMENT_REPORT, zone, folder, day(2))
    refresh_window(PAYMENT_REPORT, zone, folder, day(5))
    assert_same_rows(
        read_published_sums(zone, PAYMENT_REPORT, folder),
        [(1, "CASH", 11.0), (4, "CASH", 11.0)],
    )
    assert zone.run_log.mark("payment_report") == day(5)


@pytest.mark.parametrize("listed_days", [0, 10], ids=["joined", "listed"])
def test_orders_are_filtered_by_creation_date_columns(spark, monkeypatch, listed_days):
    monkeypatch.setattr(refresh, "LISTED_DAYS", listed_days)
    orders_df = landed(
        spark,
        "orders",
        [order(1, 1, 1), order(2, 2, 2), order(3, 1, 1, order_created_day=None)],
    )
    days_df = make_df(
        spark, "year int, month int, day int", [(2021, 9, 1), (2021, 8, 2)]
    )
    assert_same_rows(
        refresh.filter_orders_by_day(orders_df, days_df).select("order_id"), [(1,)]
    )
