"""Tests that compare Spark queries with their reference SQL, run in DuckDB."""

from datetime import date, datetime
from importlib import import_module

import pytest

from dailylake.operators import skew
from tests.helpers import assert_same_rows

# These queries return unrounded values, so comparisons need a floating-point tolerance.
UNROUNDED_QUERIES = {
    "cost_per_km_summary",
    "daily_total_anomalies",
    "payment_fee_rates",
    "arrival_lag_profile",
}

# Map Spark and DuckDB type names to Python types for schema comparison.
PYTHON_TYPES = {
    **dict.fromkeys(["int", "bigint", "integer", "hugeint"], int),
    **dict.fromkeys(["string", "varchar"], str),
    **dict.fromkeys(["timestamp_ntz", "timestamp"], datetime),
    **{"double": float, "boolean": bool, "date": date},
}

# One representative query per large-table join strategy.
JOIN_QUERIES = {
    "channel_run_replay",
    "payment_report_null_keys",
    "cost_per_km_summary",
    "delivery_margin_by_distance",
    "delivered_order_facts",
    "window_missed_payments",
    "stream_order_delivery_match",
    "stream_unpaid_orders",
}


def iter_queries_with_sql():
    for module_name in ("reports", "views", "tables", "audits", "files", "streams"):
        queries = vars(import_module(f"dailylake.queries.{module_name}"))
        for name, sql in vars(
            import_module(f"dailylake.queries.{module_name}_sql")
        ).items():
            if name.isupper() and callable(queries.get(name.lower())):
                yield pytest.param(queries[name.lower()], sql, id=name.lower())


def assert_query_matches_sql(spark, duck, data_dir, query, sql):
    actual_df = query(spark, data_dir)
    expected = duck.sql(sql)
    assert actual_df.columns == expected.columns
    assert [PYTHON_TYPES[dtype] for _, dtype in actual_df.dtypes] == [
        PYTHON_TYPES[str(dtype).lower()] for dtype in expected.types
    ]
    expected_rows = expected.fetchall()
    assert expected_rows, "two empty results would prove nothing"
    assert_same_rows(
        actual_df, expected_rows, 1e-9 if query.__name__ in UNROUNDED_QUERIES else 0.0
    )


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, duck, data_dir, query, sql):
    assert_query_matches_sql(spark, duck, data_dir, query, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in iter_queries_with_sql() if case.id in JOIN_QUERIES],
)
def test_query_matches_reference_sql_with_forced_skew_handling(
    spark, duck, data_dir, monkeypatch, query, sql
):
    for name, value in {
        "_PROBE_STEP": 1,
        "_CHANCE_PAIRS": 12,
        "WORK_PER_SALT": 10,
        "TOLERATED_FAN_OUT": 2,
    }.items():
        monkeypatch.setattr(skew, name, value)
    assert_query_matches_sql(spark, duck, data_dir, query, sql)
