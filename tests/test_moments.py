import re
from dataclasses import replace
from datetime import date, datetime

import pytest

from dailylake.functions.moments import (
    day_folder,
    date_range,
    parse_date,
    parse_timestamp,
)
from dailylake.plans.moment_formats import (
    infer_timestamp_formats,
    with_inferred_timestamps,
)
from dailylake.plans.reports import REPORTS
from dailylake.queries import sql_parts, tables
from dailylake.sources.snapshot import Snapshot
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    landed,
    order,
    collect_rows,
)

VALID_TIMESTAMPS = {
    "2021-09-05": datetime(2021, 9, 5),
    "  2021-09-05T23:59:59.5 ": datetime(2021, 9, 5, 23, 59, 59, 500000),
    "2021-03-14 02:30:00.000001": datetime(2021, 3, 14, 2, 30, 0, 1),
    "1/2/2021": datetime(2021, 1, 2),
    "01/02/2021 0:01:36": datetime(2021, 1, 2, 0, 1, 36),
    "1/2/2021 12:01:36 AM": datetime(2021, 1, 2, 0, 1, 36),
    "1/2/2021 12:01:36 PM": datetime(2021, 1, 2, 12, 1, 36),
    "2/29/2020 01:00:00 PM": datetime(2020, 2, 29, 13),
    "10/10/1582": datetime(1582, 10, 10),
}

# Synthetic invalid values, including nearly valid timestamps.
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "today",
        "2021",
        "2021-9-5",
        "0000-01-01",
        "2021-09-31",
        "2/29/2021",
        "13/1/2021",
        "1/2/21",
    ),
    *(
        "2021-09-05 24:00:00",
        "2021-09-05 10:00",
        "2021-09-05 10:00:60",
        "2021-09-05 10:00:00Z",
        "\t2021-09-05",
    ),
    *(
        "2021-09-05 10:00:00.1234567",
        "1/2/2021 0:00:00 AM",
        "1/2/2021 13:00:00 PM",
        "1/2/2021 1:00:00 pm",
    ),
]


def test_parses_only_valid_timestamps_in_known_formats(spark):
    df = make_df(
        spark,
        "text string",
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )
    expected = [
        (text, timestamp, timestamp.date())
        for text, timestamp in VALID_TIMESTAMPS.items()
    ]
    expected += [(text, None, None) for text in INVALID_TIMESTAMPS]
    assert_same_rows(
        df.select("text", parse_timestamp("text"), parse_date("text")), expected
    )


def test_date_range_is_inclusive_and_null_for_reversed_bounds(spark):
    start, end = date(2021, 2, 28), date(2021, 3, 1)
    ranges_df = make_df(spark, "a date, b date", [(start, end), (end, start)])
    assert collect_rows(ranges_df.select(day_folder("a"), date_range("a", "b"))) == [
        ("2021/02/28", [start, end]),
        ("2021/03/01", None),
    ]


def test_infers_unknown_timestamp_formats(spark):
    cases = [
        (3, "03.09.2021 08:15", "d.M.yyyy H:mm", datetime(2021, 9, 3, 8, 15)),
        (20, "04.09.2021 08:15", "d.M.yyyy H:mm", datetime(2021, 9, 4, 8, 15)),
        (23, "23.09.2019 08:15", "d.M.yyyy H:mm", datetime(2019, 9, 23, 8, 15)),
        (
            3,
            "2021-09-03T08:15:00-03:00",
            "yyyy-M-dTH:mm:ss",
            datetime(2021, 9, 3, 8, 15),
        ),
        (
            3,
            "Fri, 03 Sep 2021 08:15:00",
            "d MMM yyyy H:mm:ss",
            datetime(2021, 9, 3, 8, 15),
        ),
        (3, "09-03-2021", "M-d-yyyy", datetime(2021, 9, 3)),
        (3, "2021/09/03", "yyyy/M/d", datetime(2021, 9, 3)),
        (3, "3/9/21", "d/M/yy", datetime(2021, 9, 3)),
        (
            27,
            "27/09/2021 19:05:44",
            "d/M/yyyy H:mm:ss",
            datetime(2021, 9, 27, 19, 5, 44),
        ),
        (3, "Sep 3, 2021 8:41 pm", "MMM d, yyyy h:mm a", datetime(2021, 9, 3, 20, 41)),
        (3, "3 de setembro de 2021", "d de MMMM de yyyy", datetime(2021, 9, 3)),
        (3, "20210903101500", "yyyyMMddHHmmss", datetime(2021, 9, 3, 10, 15)),
        (22, "44461.8125", "spreadsheet days", datetime(2021, 9, 22, 19, 30)),
        (3, "1630627200", "epoch seconds", datetime(2021, 9, 3)),
        (
            3,
            "1630627200250",
            "epoch milliseconds",
            datetime(2021, 9, 3, 0, 0, 0, 250000),
        ),
        *(
            (3, invalid, None, None)
            for invalid in (
                "",
                "pending",
                "7",
                "2021-09-31 10:15:00",
                "9/14/2021 25:10:00",
            )
        ),
    ]
    orders = [
        order(1, created_day, 28, order_moment_created=text)
        for created_day, text, _, _ in cases
    ]
    orders += [order(2, 3, 4), order(3, 3, 4, order_moment_created=None)]
    inferred_df = infer_timestamp_formats(landed(spark, "orders", orders))
    assert_same_rows(
        inferred_df.select("order_moment_created", "guessed_format", "created_at"),
        [case[1:] for case in cases],
    )


def test_format_inference_returns_one_row_per_unparsed_timestamp(spark, duck, data_dir):
    unparsed = duck.sql(
        f"""SELECT order_id, order_moment_created FROM {sql_parts.with_order_date()}
                            WHERE date IS NULL AND order_moment_created IS NOT NULL"""
    )
    assert_same_rows(
        tables.guess_moment_formats(spark, data_dir).select(*unparsed.columns),
        unparsed.fetchall(),
    )


def test_edge_case_timestamps_are_inferred_or_left_unchanged(spark):
    # Synthetic edge-case timestamps and invalid values.
    inferred = {
        " 03.09.21 ": "2021-03-09",
        "13.09.2021": "2021-09-13",
        "31.2.03": "2031-02-03",
        "July 4, 2021 12:05 am": "2021-07-04",
        "Fri, 3 de março de 2021": "2021-03-03",
        "2021/09/30 23:59:60": "2021-10-01",
        "20210903T2015": "2021-09-03",
        "1630627200": "2021-09-03",
    }
    unchanged = [
        None,
        "",
        ";;;",
        "3;9;2021",
        "$1",
        "3.9.2021\n",
        "soon\n3.9.2021",
        "003.9.2021",
        "3.9.202",
        "3.9.July",
    ]
    unchanged += [
        "0.0.2021",
        "3.9.2021 24:00",
        "3.9.2021 0:15 PM",
        "2021-09-03 10:00:00",
    ]
    ids = [None, 1, 1]
    orders_df = landed(
        spark,
        "orders",
        [
            order(i, 1, 1, order_moment_created=t)
            for t in [*inferred, *unchanged]
            for i in ids
        ],
    )
    expected = [
        (i, inferred.get(text, text), text in inferred)
        for text in [*inferred, *unchanged]
        for i in ids
    ]
    assert_same_rows(
        with_inferred_timestamps(orders_df).select(
            "order_id", "order_moment_created", "guessed"
        ),
        expected,
    )
    assert with_inferred_timestamps(landed(spark, "orders", [])).isEmpty()


def test_timestamp_inference_is_pruned_when_selecting_only_join_key(spark, data_dir):
    orders_df = with_inferred_timestamps(Snapshot(spark, data_dir).table("orders"))
    assert "order_moment_created" not in get_final_plan(
        orders_df.select("payment_order_id")
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_evaluates_regex_once_and_codegen_stays_under_jit_limit(
    spark, data_dir, name
):
    report = replace(REPORTS[name], guesses_dates=True)
    observations_df = report.observations(
        Snapshot(spark, data_dir).tables(*report.inputs)
    )
    assert get_final_plan(observations_df).count("mon|tue") == 1
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        observations_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
