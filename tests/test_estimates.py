"""Test error bounds of approximate aggregates, and check models for label leakage and cold-start handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailylake.plans.estimates import estimate_cancellations, estimate_delivery_costs
from dailylake.queries import audits, views
from dailylake.queries import sql_parts as sql
from dailylake.schemas import RECORD_ID_COLUMNS
from dailylake.sources.snapshot import Snapshot
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_delivery,
    landed,
    order,
    collect_rows,
)

IS_RECENT = "ingest_date > (SELECT max(ingest_date) - 14 FROM landed_orders)"


@pytest.fixture(scope="module")
def medium(data_root):
    """Return the path of a snapshot large enough for model training."""
    return str(data_root / "sf0.01")


def test_approximate_medians_are_within_one_percent_rank_error(spark, duck, data_dir):
    list_aggs = ", ".join(
        f"list({name}) FILTER (isfinite({name}))" for name in sql.DELIVERY_MEASURES
    )
    exact = duck.sql(
        f"""SELECT date, channel_type, count(*), {list_aggs} FROM {sql.join_channels(sql.delivered_pairs())}
                         WHERE date IS NOT NULL AND channel_type IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(views.approx_channel_medians(spark, data_dir))
    }
    assert set(actual) == {row[:3] for row in exact}
    for row in exact:
        for values, median in zip(row[3:], actual[row[:3]]):
            assert (median is None) == (values is None)
            assert (
                values is None
                or max(
                    np.mean(np.less(values, median)),
                    np.mean(np.greater(values, median)),
                )
                <= 0.51
            )


def test_monthly_quantiles_are_within_one_percent_rank_error(spark, duck, data_dir):
    exact = duck.sql(
        f"""SELECT year(date), month(date), payment_method, count(*), list(payment_amount)
                         FROM {sql.paid_pairs()}
                         WHERE date IS NOT NULL AND payment_method IS NOT NULL AND isfinite(payment_amount)
                         GROUP BY ALL"""
    ).fetchall()
    actual = {
        row[:4]: row[4:]
        for row in collect_rows(views.approx_monthly_payment_quantiles(spark, data_dir))
    }
    assert set(actual) == {row[:4] for row in exact}
    for *key, values in exact:
        for prob, quantile in zip((0.5, 0.9, 0.99), actual[tuple(key)]):
            assert (
                np.mean(np.less(values, quantile)) - 0.01
                <= prob
                <= np.mean(np.less_equal(values, quantile)) + 0.01
            )


def test_distinct_counts_are_within_five_percent(spark, duck, data_dir):
    exact = {}
    for table, key in RECORD_ID_COLUMNS.items():
        seen_ids = set()
        daily_ids = duck.sql(
            f"SELECT ingest_date, list({key}) FROM landed_{table} GROUP BY 1 ORDER BY 1"
        )
        for ingest_date, ids in daily_ids.fetchall():
            seen_ids.update(ids)
            exact[table, ingest_date, len(ids)] = len(set(ids) - {None}), len(
                seen_ids - {None}
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(audits.approx_distinct_keys(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=3) for key, counts in exact.items()
    }


def test_recent_labels_do_not_leak_into_estimates(spark, data_dir):
    tables = Snapshot(spark, data_dir).tables("orders", "deliveries")
    orders_df = tables["orders"]
    is_recent = (
        f"ingest_date > DATE '{orders_df.agg(F.max('ingest_date')).first()[0]}' - 14"
    )
    high_cost_df = orders_df.withColumn(
        "order_delivery_cost", F.expr(f"if({is_recent}, 999, order_delivery_cost)")
    )
    before_df, after_df = (
        estimate_delivery_costs(df, tables["deliveries"]).drop("actual_cost")
        for df in (orders_df, high_cost_df)
    )
    assert_same_rows(before_df, collect_rows(after_df))
    status_expr = (
        f"if({is_recent} AND order_status = 'FINISHED', 'CANCELED', order_status)"
    )
    canceled_df = orders_df.withColumn("order_status", F.expr(status_expr))
    before_df, after_df = (
        estimate_cancellations(df).drop("canceled") for df in (orders_df, canceled_df)
    )
    assert_same_rows(before_df, collect_rows(after_df))


@pytest.mark.parametrize(
    ("history", "cost", "probability"), [([], None, None), ([order(1, 1, 1)], 2.0, 0.0)]
)
def test_models_handle_little_or_no_training_data(spark, history, cost, probability):
    orders_df = landed(
        spark,
        "orders",
        [*history, order(2, 29, 30, order_amount=None, order_moment_created="?")],
    )
    deliveries_df = landed(
        spark,
        "deliveries",
        [make_delivery(1, 1), make_delivery(2, 30, delivery_distance_meters=1e300)],
    )
    assert collect_rows(estimate_delivery_costs(orders_df, deliveries_df)) == [
        (2, 2, 2.0, cost)
    ]
    assert collect_rows(estimate_cancellations(orders_df)) == [
        (2, day(30), False, probability)
    ]
