"""Tests for the landing zone, run log, upserts and legacy folder migration."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dailylake.jobs.ingest import ingest
from dailylake.jobs.migrate import migrate_table
from dailylake.jobs.upsert import (
    get_channels_table,
    get_orders_table,
    upsert_channels,
    upsert_orders,
)
from dailylake.sources.columns import ColumnCatalog
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_channel,
    list_parquet_files,
    day,
    make_delivery,
    inbox,
    landed,
    order,
    stopping_inside_commit,
    make_upload,
)


def test_rewriting_a_day_overwrites_only_its_partition(zone):
    zone.write_drops(
        "deliveries",
        landed(
            zone.spark, "deliveries", [make_delivery(i, i) for i in (1, 2, 4, 4, 5)]
        ),
    )
    zone.write_drops(
        "deliveries", landed(zone.spark, "deliveries", [make_delivery(9, 2)])
    )
    assert_same_rows(
        zone.read("deliveries", day(2), day(4)).select("delivery_id"),
        [(9,), (4,), (4,)],
    )


def test_high_water_mark_never_decreases(zone):
    for run_day in (5, 5, 3):
        zone.run_log.record("job", day(run_day))
    assert zone.run_log.mark("job") == day(5)


def test_order_upsert_handles_replayed_and_out_of_order_batches(spark, tmp_path):
    other_bucket_orders = [order(i * 10**9, 1, 1) for i in range(1, 7)]
    older_df = landed(
        spark, "orders", [order(1, 1, 1), order(None, 1, 1), *other_bucket_orders]
    )
    newer_df = landed(spark, "orders", [order(1, 1, 2, order_amount=float("nan"))])
    for batch_df in (newer_df, older_df, older_df):
        upsert_orders(batch_df, str(tmp_path))
    files_before = list_parquet_files(tmp_path / "current")
    upsert_orders(newer_df, str(tmp_path))
    current_df = (
        get_orders_table(spark, str(tmp_path)).read().select("order_id", "order_amount")
    )
    assert_same_rows(
        current_df,
        [(1, None), *((row["order_id"], 10.0) for row in other_bucket_orders)],
    )
    assert {
        path.parent.name
        for path in files_before - list_parquet_files(tmp_path / "current")
    } == {"bucket=0"}
    assert pq.read_table(tmp_path / "without_id").num_rows == 1


def test_channel_upsert_is_idempotent(spark, tmp_path):
    for channel_type, ingest_day in [(None, 8), ("OWN", 1), (None, 8)]:
        upsert_channels(
            landed(spark, "channels", [make_channel(1, channel_type, ingest_day)]),
            str(tmp_path),
        )
    assert_same_rows(
        get_channels_table(spark, str(tmp_path)).read(),
        [(1, "Shop", None, day(1), day(8))],
    )


def test_legacy_partitions_migrate_despite_schema_drift(zone, tmp_path):
    partitions = {
        "01": {
            "store_id": [1, 1],
            "plan": [79, 79],
            "closed": pa.array([None, None], pa.float64()),
        },
        "02": {"store_id": [2], "plan": [79.5], "closed": ["May"], "zone": ["south"]},
    }
    for name, columns in partitions.items():
        folder = tmp_path / "old/stores/2021/09" / name
        folder.mkdir(parents=True)
        pq.write_table(pa.table(columns), folder / "stores.parquet.gzip")
    contents_before = {
        path: path.read_bytes() for path in (tmp_path / "old").rglob("*.gzip")
    }
    for _ in range(2):
        migrate_table(str(tmp_path / "old"), zone, "stores")
    migrated_df = zone.spark.read.parquet(zone.table_path("stores")).select(
        *partitions["02"], "ingest_date"
    )
    assert_same_rows(
        migrated_df,
        [(1, 79.0, None, None, day(1))] * 2 + [(2, 79.5, "May", "south", day(2))],
    )
    assert contents_before == {
        path: path.read_bytes()
        for path in (tmp_path / "old").rglob("*")
        if path.is_file()
    }

    ingest(
        inbox(zone.spark, [make_upload(1, "stores.csv", "store_id\nS3\n", 3)]),
        zone,
        day(3),
    )
    stores_df = ColumnCatalog(zone).load()["stores"].read(zone)
    assert_same_rows(stores_df.select("store_id"), [("1",), ("1",), ("2",), ("S3",)])


def test_migration_accepts_null_ids_and_rejects_lossy_casts_and_missing_columns(
    zone, tmp_path
):
    partitions = {
        "01": {"channel_id": [1.0, float("nan")]},
        "02": {"channel_id": [1.5, 2.0]},
        "03": {"channel_name": ["a", "b"]},
    }
    partitions["04"] = {"channel_id": [2.0**53, 1.0]}
    for name, columns in partitions.items():
        folder = tmp_path / "old/channels/2021/09" / name
        folder.mkdir(parents=True)
        pq.write_table(
            pa.table({"channel_type": ["A", "B"], **columns}),
            folder / "channels.parquet.gzip",
        )
    rejected = [(day(2), "lossy_id"), (day(3), "missing_column"), (day(4), "lossy_id")]
    assert_same_rows(
        migrate_table(str(tmp_path / "old"), zone, "channels"),
        [(day(1), "loaded", None), *((*outcome, "channel_id") for outcome in rejected)],
    )
    assert_same_rows(
        zone.read("channels"), [(1, None, "A", day(1)), (None, None, "B", day(1))]
    )


def test_optional_columns_are_preserved_per_partition(zone):
    zone.write_drops(
        "deliveries",
        landed(zone.spark, "deliveries", [make_delivery(1, 1)]).drop("delivery_id"),
    )
    zone.write_drops(
        "deliveries", landed(zone.spark, "deliveries", [make_delivery(2, 2)])
    )
    assert_same_rows(zone.read("deliveries").select("delivery_id"), [(None,), (2,)])
    drifted_df = landed(zone.spark, "deliveries", [make_delivery(3, 3)])
    zone.write_drops(
        "deliveries", drifted_df.withColumn("delivery_id", drifted_df.delivery_id / 1)
    )
    assert_same_rows(
        zone.read("deliveries").select("delivery_id"), [(None,), (2,), (3,)]
    )


def test_small_upsert_is_append_only_and_interrupted_compaction_loses_no_data(
    spark, tmp_path
):
    def read_amounts():
        return (
            get_orders_table(spark, str(tmp_path))
            .read()
            .select("order_id", "order_amount")
        )

    upsert_orders(
        landed(spark, "orders", [order(i, 1, 1) for i in range(10)]), str(tmp_path)
    )
    files_before = list_parquet_files(tmp_path / "current")
    upsert_orders(
        landed(spark, "orders", [order(0, 1, 2, order_amount=5.0)]), str(tmp_path)
    )
    assert files_before < list_parquet_files(tmp_path / "current")
    assert_same_rows(read_amounts(), [(i, 10.0 if i else 5.0) for i in range(10)])

    large_batch_df = landed(
        spark, "orders", [order(i, 1, 3, order_amount=5.0) for i in range(1, 5)]
    )
    with stopping_inside_commit(), pytest.raises(SimulatedCrash):
        upsert_orders(large_batch_df, str(tmp_path))
    upsert_orders(large_batch_df, str(tmp_path))
    assert_same_rows(read_amounts(), [(i, 5.0 if i < 5 else 10.0) for i in range(10)])
