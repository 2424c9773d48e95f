"""Test column profiling per table and ingest date."""

import re

from dailylake.plans.drops import profile_columns
from dailylake.sources.snapshot import Snapshot
from tests.helpers import (
    assert_same_rows,
    day,
    get_final_plan,
    landed,
    make_payment,
    settings,
)


def test_profiles_nulls_duplicates_and_edge_case_values_exactly(spark):
    rows = [
        *[
            make_payment(
                2**62,
                1,
                payment_amount=0.0,
                payment_fee=float("nan"),
                payment_method="",
            )
        ]
        * 2,
        make_payment(
            2**62 + 1,
            1,
            payment_amount=-0.0,
            payment_fee=float("inf"),
            payment_method="CARTÃO",
        ),
        make_payment(
            None,
            1,
            payment_id=-1,
            payment_amount=-2.5,
            payment_fee=None,
            payment_method=None,
        ),
        {"ingest_date": day(2)},
    ]
    first_day_stats = {
        "payment_id": (0, 3, None, None),
        "payment_order_id": (1, 2, None, None),
        "payment_amount": (0, 2, -2.5, 0.0),
        "payment_fee": (4, 0, None, None),
        "payment_method": (1, 2, 0.0, 6.0),
        "payment_status": (0, 1, 4.0, 4.0),
    }
    expected = [
        ("payments", day(1), name, 4, *stats) for name, stats in first_day_stats.items()
    ]
    expected += [
        ("payments", day(2), name, 1, 1, 0, None, None) for name in first_day_stats
    ]
    tables = {
        "payments": landed(spark, "payments", rows),
        "orders": landed(spark, "orders", []),
    }
    assert_same_rows(profile_columns(tables), expected)


def test_id_columns_are_aggregated_separately_and_each_column_is_scanned_once(
    spark, data_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            profile_columns(Snapshot(spark, data_dir).tables("payments"))
        )
    scans = [
        set(re.findall(r"(\w+):", schema)) - {"ingest_date"}
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]
    assert sorted(map(sorted, scans)) == [
        ["payment_amount", "payment_fee", "payment_method", "payment_status"],
        ["payment_id"],
        ["payment_order_id"],
    ]
    assert (
        len(
            re.findall(
                r"keys=\[ingest_date#\d+, \w+#\d+L\], functions=\[partial_count", plan
            )
        )
        == 2
    )
