"""Tests that compare views and audits on a small synthetic dataset with manually calculated results."""

import pytest

from dailylake.queries.catalog import QUERIES
from tests.helpers import (
    assert_same_rows,
    make_channel,
    day,
    make_delivery,
    make_df,
    inbox,
    landed,
    order,
    make_payment,
    make_upload,
)

D1, D2, D3, D4 = map(day, range(1, 5))

# Order 1 is duplicated, 2 is paid late and underpaid, 3 is canceled and has invalid fields,
# and 4 has null payment and delivery join keys.
TABLES = {
    "channels": [make_channel(1, "OWN", 1), make_channel(1, "MARKET", 4)],
    "orders": [
        order(1, 1, 1),
        order(1, 1, 2),
        order(2, 2, 2, order_amount=30.0),
        order(
            3,
            2,
            2,
            order_status="CANCELED",
            payment_order_id=2,
            channel_id=9,
            order_moment_created="soon",
        ),
        order(4, 3, 3, payment_order_id=None, delivery_order_id=None),
    ],
    "deliveries": [
        make_delivery(1, 1),
        make_delivery(2, 2, delivery_distance_meters=4000.0),
        make_delivery(None, 3),
    ],
    "payments": [
        make_payment(1, 1),
        make_payment(2, 4, payment_amount=21.0, payment_fee=1.5),
        make_payment(None, 3),
    ],
}
RUNS = [
    ("channel_report", D2),
    ("payment_report", D2),
    ("payment_report", D3),
    ("payment_report", D4),
]
UPLOADS = [
    make_upload(1, "a.csv", "x"),
    make_upload(2, "a.csv", "x", arrived=3),
    make_upload(3, "a.csv", "x", arrived=3, inbox_id=2),
]

PERIODS = {"2021-09-01": 22, "2021-09-02": 21, "2021-09": 43, "2021": 43, "ALL": 43}
OUTCOMES = [
    (D1, "reported", 1),
    (D2, "reported", 2),
    (D2, "not_finished", 1),
    (D3, "no_partner", 1),
]

# Query name -> (columns to compare, expected rows, optional filter to narrow large results).
EXPECTED = {
    "finished_orders": ("order_id date", [(1, D1), (1, D1), (2, D2), (4, D3)]),
    "parse_order_moments": (
        "order_id date",
        [(1, D1), (1, D1), (2, D2), (3, None), (4, D3)],
    ),
    "delivered_order_facts": (
        "order_id channel_type",
        [(1, "MARKET"), (1, "MARKET"), (2, "MARKET")],
    ),
    "paid_order_facts": ("order_id payment_amount", [(1, 11), (1, 11), (2, 21)]),
    "current_channels": ("channel_type first_seen last_seen", [("MARKET", D1, D4)]),
    "channel_type_history": (
        "valid_from valid_to channel_type",
        [(D1, D4, "OWN"), (D4, None, "MARKET")],
    ),
    "linked_order_groups": (
        "order_id group_id group_size",
        [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 1)],
    ),
    "landing_range_scan": ("delivery_id ingest_date", [(2, D2), (None, D3)]),
    "advance_marks": (
        "new_mark action",
        [("2021-09-03", "inserted"), ("2021-09-03", "updated"), (str(D4), "kept")],
    ),
    "resent_files": ("file_id original_file_id days_later", [(2, 1, 2)]),
    "ordered_store_summary": ("position order_amount_sum", [(1, 20), (2, 30), (3, 10)]),
    "cost_per_km_summary": (
        "date value_count cost_per_km_sum",
        [(D1, 2, 4), (D2, 1, 0.5)],
    ),
    "per_channel_daily_report": (
        "date channel_id pair_count order_amount_sum",
        [(D1, 1, 2, 20), (D2, 1, 1, 30)],
    ),
    "channel_monthly_report": (
        "month pair_count order_amount_median order_amount_mean",
        [(9, 3, 10, 16.67)],
    ),
    "channel_payment_report": (
        "date channel_type payment_amount_sum",
        [(D1, "MARKET", 22), (D2, "MARKET", 21)],
    ),
    "channel_report_per_order": ("day order_amount_sum", [(1, 10), (2, 30)]),
    "channel_report_historic_type": (
        "day channel_type order_amount_sum",
        [(1, "OWN", 20), (2, "OWN", 30)],
    ),
    "channel_report_null_keys": ("day order_amount_sum", [(1, 20), (2, 30), (3, 10)]),
    "channel_run_replay": (
        "day channel_type order_amount_sum run_date",
        [(1, "OWN", 20, D2), (2, "OWN", 30, D2)],
    ),
    "delivery_margin_by_distance": (
        "distance_km loss_count margin_sum",
        [(1, 2, -2), (4, 1, -1)],
    ),
    "payment_period_rollup": (
        "period payment_amount_sum payment_method",
        [(*period, method) for period in PERIODS.items() for method in ("CASH", None)],
    ),
    "payment_corrected_report": ("day payment_amount_sum", [(1, 11), (2, 21)]),
    "payment_report_null_keys": ("day payment_amount_sum", [(1, 22), (2, 21), (3, 11)]),
    "payment_run_replay": ("day payment_amount_sum run_date", [(1, 22, D2)]),
    "payment_rolling_week": (
        "date payment_amount_sum payment_amount_median",
        [(D1, 22, 11), (D2, 43, 11)],
    ),
    "payment_fee_rates": ("row_count flat_fee fee_rate", [(3, -0.6, 0.1)]),
    "daily_total_anomalies": (
        "date total baseline_mean unusual",
        [(D1, 22, None, None), (D2, 21, 22, None)],
    ),
    "order_payment_reconciliation": (
        "payment_order_id difference outcome",
        [(1, 0, "settled"), (2, -10, "underpaid")],
    ),
    "report_exclusion_audit": ("ingest_date outcome order_rows", OUTCOMES * 2),
    "orphan_records": (
        "table_name join_id",
        [("orders", 9), ("deliveries", None), ("payments", None)],
    ),
    "join_fanout_audit": (
        "table_name join_id pair_count",
        [("deliveries", 1, 2), ("payments", 1, 2)],
    ),
    "order_date_audit": ("order_id problem", [(3, "unreadable_moment")]),
    "input_gate": (
        "run_date window_rows ready",
        [(D2, 7, True), (D2, 5, True), (D3, 5, True), (D4, 3, True)],
    ),
    "window_missed_payments": (
        "date seen_pairs missed_pairs missed_amount",
        [(D1, 2, 0, 0), (D2, 0, 1, 21)],
    ),
    "report_restatements": (
        "channel_type change",
        [("OWN", "removed"), ("MARKET", "added")] * 2,
    ),
    "arrival_lag_profile": (
        "lag_days cumulative_share",
        [(0, 0.5), (2, 1)],
        "table_name = 'payments'",
    ),
    "repeated_rows_audit": (
        "new_rows resent_rows",
        [(1, 0), (2, 1), (1, 0)],
        "table_name = 'orders'",
    ),
    "landing_calendar": (
        "row_count last_drop_date",
        [(1, D1), (0, D1), (0, D1), (1, D4)],
        "table_name = 'channels'",
    ),
    "landing_column_profile": (
        "distinct_count max_value",
        [(1, 10), (2, 30), (1, 10)],
        "column_name = 'order_amount'",
    ),
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("by-hand")
    tables = {
        f"landed_{name}": landed(spark, name, rows) for name, rows in TABLES.items()
    }
    tables |= {
        "job_runs": make_df(spark, "job_name string, run_date date", RUNS),
        "inbox_files": inbox(spark, UPLOADS),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{snapshot_dir}/{name}.parquet")
    return str(snapshot_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, snapshot, name):
    columns, expected, condition = (*EXPECTED[name], "true")[:3]
    assert_same_rows(
        QUERIES[name](spark, snapshot).where(condition).select(*columns.split()),
        expected,
        1e-9,
    )
