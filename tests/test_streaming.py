"""Tests for streaming jobs: window boundaries, hot keys and micro-batch replay."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from dailylake.operators import skew
from dailylake.plans.reports import PAYMENT_REPORT
from dailylake.schemas import landed_schema
from dailylake.sources.inbox import FILES_SCHEMA
from dailylake.streaming import ingest, matching, payments, reports
from dailylake.streaming.feeds import FileSource, run_until_caught_up
from dailylake.streaming.matching import (
    ALERTS,
    MATCHES,
    alert_unpaid_orders,
    match_deliveries,
)
from dailylake.streaming.sinks import merge_batch, read_output
from tests.helpers import (
    assert_same_rows,
    make_channel,
    list_parquet_files,
    day,
    make_delivery,
    get_final_plan,
    make_df,
    landed,
    order,
    make_payment,
    stopping,
    make_upload,
)


class StreamHarness:
    """Run a streaming job one micro-batch at a time, with one file source per table."""

    def __init__(self, spark, folder, job, *tables):
        self.spark, self.folder = spark, str(folder)
        self.job = partial(job, folder=self.folder)
        self.feeds = [
            FileSource(
                spark,
                f"{folder}/{table}",
                FILES_SCHEMA if table == "files" else landed_schema(table),
            )
            for table in tables
        ]

    def batch(self, *rows_per_source):
        for source, rows in zip(self.feeds, rows_per_source):
            source.send(make_df(self.spark, source.schema, rows))
        run_until_caught_up(
            self.spark, self.job(*(source.stream() for source in self.feeds))
        )

    def output(self, schema, *columns):
        return read_output(self.spark, self.folder, schema).select(*columns)


def test_deliveries_match_within_a_week_before_or_after_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, match_deliveries, "orders", "deliveries")
    harness.batch(
        [order(1, 9, 9), order(2, 9, 9), order(9, 16, 16)],
        [make_delivery(1, 1), make_delivery(1, 2), make_delivery(9, 16)],
    )
    harness.batch(
        [], [make_delivery(2, 16), make_delivery(2, 16), make_delivery(2, 17)]
    )
    assert_same_rows(
        harness.output(MATCHES, "order_id", "wait_days"),
        [(1, -7), (2, 7), (2, 7), (9, 0)],
    )


def test_alerts_wait_until_both_streams_have_passed_the_deadline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, alert_unpaid_orders, "orders", "payments")
    null_key_order = order(3, 1, 1, payment_order_id=None)
    harness.batch(
        [
            order(1, 1, 1),
            order(2, 1, 1),
            null_key_order,
            null_key_order,
            order(4, 2, 2),
            order(9, 8, 8),
        ],
        [make_payment(9, 8)],
    )
    assert harness.output(ALERTS, "order_id").isEmpty()
    canceled = order(None, 9, 9, order_status="CANCELED")
    declined = make_payment(None, 9, payment_status="DECLINED")
    harness.batch([canceled], [make_payment(1, 8), declined])
    assert_same_rows(
        harness.output(ALERTS, "order_id", "deadline"),
        [(2, day(8)), (3, day(8)), (3, day(8))],
    )


def test_payments_are_not_broadcast_even_when_files_are_small(
    spark, tmp_path, monkeypatch
):
    append_spy = Mock(wraps=matching.append_batch)
    monkeypatch.setattr(matching, "append_batch", append_spy)
    harness = StreamHarness(spark, tmp_path, alert_unpaid_orders, "orders", "payments")
    harness.batch(
        [order(1, 1, 1), order(2, 1, 1), order(9, 9, 9)],
        [make_payment(1, 2), make_payment(9, 9)],
    )
    assert_same_rows(harness.output(ALERTS, "order_id"), [(2,)])
    plan = get_final_plan(append_spy.call_args.args[0])
    assert "Join" in plan and "Broadcast" not in plan


def crash_after_write(harness, module, *rows_per_source):
    writer = "merge_batch" if module is reports else "append_batch"
    with stopping(module, writer, after=True), pytest.raises(StreamingQueryException):
        harness.batch(*rows_per_source)
    harness.batch()


def test_batch_replay_does_not_emit_duplicate_payments(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, payments.drop_resent_payments, "payments")
    harness.batch([make_payment(1, 2), make_payment(1, 1)])
    crash_after_write(
        harness,
        payments,
        [make_payment(1, 30), make_payment(1, 30, payment_status="REFUNDED")],
    )
    deduplicated_df = harness.output(
        payments.DISTINCT_PAYMENTS, "payment_status", "first_ingest_date"
    )
    assert_same_rows(deduplicated_df, [("PAID", day(1)), ("REFUNDED", day(30))])


def test_batch_replay_does_not_double_count_payments(spark, tmp_path):
    job = partial(
        reports.keep_payment_report,
        orders=landed(spark, "orders", [order(1, 1, 1), order(2, 2, 2)]),
    )
    harness = StreamHarness(spark, tmp_path, job, "payments")
    harness.batch([make_payment(1, 1), make_payment(2, 2)])
    crash_after_write(harness, reports, [make_payment(1, 30, payment_amount=1.0)])
    report_df = harness.output(
        PAYMENT_REPORT.schema, "day", "payment_amount_sum", "payment_amount_median"
    )
    assert_same_rows(report_df, [(1, 12.0, 6.0), (2, 11.0, 11.0)])


def test_batch_replay_does_not_double_count_deliveries(spark, tmp_path):
    static_tables = {
        "orders": [order(1, 1, 1)],
        "channels": [make_channel(1, "OWN", 1)],
    }
    job = partial(
        reports.keep_channel_totals,
        **{table: landed(spark, table, rows) for table, rows in static_tables.items()},
    )
    harness = StreamHarness(spark, tmp_path, job, "deliveries")
    harness.batch([make_delivery(1, 1)])
    crash_after_write(harness, reports, [make_delivery(1, 30)])
    assert_same_rows(
        harness.output(reports.CHANNEL_TOTALS, "pair_count", "order_amount_sum"),
        [(2, 20.0)],
    )


def test_batch_replay_does_not_ingest_files_twice(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(ingest.ingest_files, table="channels"), "files"
    )
    files = [
        make_upload(1, "channels.csv", "channel_id,channel_type\n1,A\nbad\n"),
        make_upload(2, "channels.csv", "no header"),
    ]
    crash_after_write(harness, ingest, files)
    assert_same_rows(
        harness.output(ingest.ingested_schema("channels"), "file_id", "channel_id"),
        [(1, 1)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/consumed").select("file_id", "valid"),
        [(1, True), (2, False)],
    )


def test_new_hot_key_is_salted_and_batch_replay_adds_no_duplicate_matches(
    spark, tmp_path, monkeypatch
):
    salt_spy = Mock(wraps=skew.salt_both)
    for name, value in {
        "salt_both": salt_spy,
        "_PROBE_STEP": 1,
        "WORK_PER_SALT": 50,
    }.items():
        monkeypatch.setattr(skew, name, value)
    harness = StreamHarness(spark, tmp_path, match_deliveries, "orders", "deliveries")
    harness.batch([order(1, 1, 1)], [make_delivery(1, 1)])
    salt_spy.assert_not_called()
    crash_after_write(
        harness,
        matching,
        [order(i, 2, 2, delivery_order_id=1) for i in range(2, 202)],
        [],
    )
    assert salt_spy.call_args.args[-1].salts(1) > 1
    assert_same_rows(harness.output(MATCHES, "order_id"), [(i,) for i in range(1, 202)])


def test_state_partition_remains_a_single_file_across_batches(spark, tmp_path):
    def merge_totals(df):
        return df.groupBy("day").sum("total").toDF("day", "total")

    for batch_id in range(5):
        state_df = merge_batch(
            make_df(spark, "day int, total bigint", [(1, 1)]),
            str(tmp_path),
            batch_id,
            ["day"],
            merge_totals,
        )
        assert len(list_parquet_files(tmp_path)) == 1
    assert_same_rows(state_df.select("day", "total"), [(1, 5)])
