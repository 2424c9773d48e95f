"""End-to-end tests of the nightly pipeline, from CSV inboxes to published reports."""

import json

import pyarrow.parquet as pq
import pytest

from dailylake.cli import main
from dailylake.jobs import withdraw
from dailylake.jobs.ingest import ingest
from dailylake.jobs.nightly import run_nightly
from dailylake.sources.archive import Archive
from dailylake.sources.inbox import manifest, read_inbox, read_inboxes
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_channel,
    day,
    make_delivery,
    inbox,
    landed,
    order,
    make_payment,
    write_inbox_file,
    stopping,
    make_upload,
)
from tests.plain_csv import read_table_files

ORDERS_CSV = (
    "channel_id,delivery_order_id,payment_order_id,order_status,order_amount,order_delivery_fee,"
    "order_delivery_cost,order_moment_created,order_created_day,order_created_month,order_created_year\n"
    "1,1,1,FINISHED,10,1,2,9/{0}/2021 1:00:00 PM,{0},9,2021\n"
)
PAYMENTS_CSV = "payment_order_id,payment_amount,payment_fee,payment_method,payment_status\n1,{},0,{},PAID\n"


def read_payment_sums(reports_dir):
    table = pq.read_table(
        f"{reports_dir}/payment_report",
        columns=["date", "payment_method", "payment_amount_sum"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_manifest_lists_only_top_level_csv_files(spark, tmp_path):
    for name in (
        "7/a b.csv",
        "7/b.CSV",
        "7/c.txt",
        "7/old/d.csv",
        "7/x=1/e.csv",
        "7/9/f.csv",
        "8/a b.csv",
        "9x/g.csv",
    ):
        write_inbox_file(tmp_path / name, b"x\n")
    columns = ["inbox_id", "table_name", "size_bytes", "archive_path"]
    expected = [(inbox_id, "a b", 2, "2021/09/01/a b.csv") for inbox_id in (7, 8)]
    assert_same_rows(
        manifest(read_inbox(spark, str(tmp_path / "7"), 7)).select(*columns),
        expected[:1],
    )
    assert_same_rows(
        manifest(read_inboxes(spark, str(tmp_path))).select(*columns), expected
    )


def test_cli_handles_consecutive_nightly_runs(spark, tmp_path, capsys):
    def run_nightly_cli(run_day):
        path_args = [
            f"--{name}={tmp_path / name}" for name in ("inbox", "zone", "reports")
        ]
        main(
            ["nightly", *path_args, f"--run-date={day(run_day)}", "--guess-code-pages"]
        )
        return json.loads(capsys.readouterr().out)

    (tmp_path / "inbox").mkdir()
    assert run_nightly_cli(1)["files"] == {}
    write_inbox_file(
        tmp_path / "inbox/payments.csv",
        PAYMENTS_CSV.format(11, "Наличные").encode("cp1251"),
        2,
    )
    assert run_nightly_cli(2)["payment_report"]["missing_inputs"] == ["orders"]
    write_inbox_file(
        tmp_path / "inbox/orders.csv", ORDERS_CSV.format(1).encode("utf-16"), 3
    )
    result = run_nightly_cli(3)
    assert result["files"] == {"landed": 1, "skipped": 1}
    assert (result["payment_report"]["status"], result["channel_report"]["status"]) == (
        "done",
        "waiting",
    )
    assert read_payment_sums(tmp_path / "reports") == [(day(1), "Наличные", 11.0)]


def test_late_correction_updates_published_report(zone):
    reports_dir = zone.path("reports")
    uploads = [
        make_upload(1, "orders.csv", ORDERS_CSV.format(1), 2),
        make_upload(2, "payments.csv", PAYMENTS_CSV.format(11, "CASH"), 2),
    ]
    run_nightly(inbox(zone.spark, uploads), zone, reports_dir, day(2))
    correction = make_upload(3, "orders.csv", ORDERS_CSV.format(2), 2, hour=23)
    run_nightly(inbox(zone.spark, [correction]), zone, reports_dir, day(3))
    assert read_payment_sums(reports_dir) == [(day(2), "CASH", 11.0)]


def test_failed_job_is_retried_once(zone):
    files_df = inbox(zone.spark, [make_upload(1, "orders.csv", ORDERS_CSV.format(1))])
    with stopping(Archive, "ledger", times=2), pytest.raises(SimulatedCrash):
        run_nightly(files_df, zone, zone.path("reports"), day(1), retry_seconds=0)
    with stopping(Archive, "ledger", times=1):
        run_nightly(files_df, zone, zone.path("reports"), day(1), retry_seconds=0)
    assert zone.read("orders").count() == 1
    assert [row.job_name for row in zone.run_log.runs().collect()] == ["ingest"]


def test_cli_runs_individual_jobs_and_queries(spark, data_dir, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return json.loads(capsys.readouterr().out)

    write_inbox_file(tmp_path / "inboxes/1/orders.csv", ORDERS_CSV.format(1).encode())
    write_inbox_file(
        tmp_path / "inboxes/2/payments.csv",
        PAYMENTS_CSV.format(11, "CARTÃO").encode("cp850"),
    )
    inboxes_arg, zone_arg, reports_arg, out_arg = (
        f"--{name}={tmp_path / name}" for name in ("inboxes", "zone", "reports", "out")
    )
    assert run_cli(
        "ingest", inboxes_arg, zone_arg, "--code-page", "payments", "cp850"
    ) == {"files": {"landed": 2}}
    assert (
        run_cli("report", "payment_report", zone_arg, reports_arg, "--mode=window")[
            "payment_report"
        ]["status"]
        == "done"
    )
    assert read_payment_sums(tmp_path / "reports") == [(day(1), "CARTÃO", 11.0)]
    assert run_cli("migrate", "stores", zone_arg, f"--old-zone={tmp_path}") == {
        "drops": {"stores": {}}
    }
    assert run_cli("query", "inbox_manifest", f"--snapshot={data_dir}", out_arg) == {
        "rows": len(read_table_files(data_dir))
    }


def report(zone, name, mode, run_day, *flags):
    path_args = [f"--zone={zone.root}", f"--reports={zone.path('reports')}"]
    main(
        [
            "report",
            name,
            *path_args,
            f"--mode={mode}",
            f"--run-date={day(run_day)}",
            *flags,
        ]
    )
    return pq.read_table(zone.path(f"reports/{name}")).sort_by("date")


def test_cli_window_mode_joins_every_channel_row(zone):
    tables = {
        "orders": [order(1, 1, 1)],
        "deliveries": [make_delivery(1, 1)],
        "channels": [make_channel(1, "OWN", n) for n in (1, 2)],
    }
    for name, rows in tables.items():
        zone.write_drops(name, landed(zone.spark, name, rows))
    assert report(zone, "channel_report", "window", 2)[
        "order_amount_sum"
    ].to_pylist() == [20.0]


def test_late_mode_recomputes_days_left_incomplete_by_window_mode(zone):
    zone.write_drops(
        "orders",
        landed(
            zone.spark,
            "orders",
            [order(1, 1, 1), order(2, 1, 3), order(3, 2, 1), order(4, 2, 5)],
        ),
    )
    zone.write_drops(
        "payments",
        landed(
            zone.spark,
            "payments",
            [
                make_payment(1, 1),
                make_payment(2, 3),
                make_payment(3, 1),
                make_payment(4, 5),
            ],
        ),
    )
    sums = [
        report(zone, "payment_report", mode, run_day)["payment_amount_sum"].to_pylist()
        for mode, run_day in [("late", 3), ("window", 5), ("late", 6)]
    ]
    assert sums == [[22.0, 11.0], [11.0, 11.0], [22.0, 22.0]]


def test_guess_dates_flag_includes_inferred_dates_in_report(zone):
    timestamps = [
        "Wed, 01 Sep 2021 08:15:00",
        "09-01-2021",
        "2021-09-01",
        "23.09.2019 08:15",
        "soon",
    ]
    zone.write_drops(
        "orders",
        landed(
            zone.spark,
            "orders",
            [order(1, 1, 1, order_moment_created=ts) for ts in timestamps],
        ),
    )
    zone.write_drops("payments", landed(zone.spark, "payments", [make_payment(1, 1)]))
    rows = report(zone, "payment_report", "all", 1, "--guess-dates").to_pylist()
    actual = [
        (row["date"], row["payment_amount_sum"], row["guessed_pairs"]) for row in rows
    ]
    assert actual == [(day(23).replace(year=2019), 11.0, 1), (day(1), 33.0, 2)]


def test_duplicate_file_withdrawal_corrects_report_after_crash(zone):
    reports_dir = zone.path("reports")
    payments_csv = PAYMENTS_CSV.format(11, "CASH")
    uploads = [
        make_upload(1, "orders.csv", ORDERS_CSV.format(1)),
        make_upload(2, "payments.csv", payments_csv),
        make_upload(3, "payments.csv", PAYMENTS_CSV.format(500, "CASH"), arrived=2),
        make_upload(4, "payments.csv", payments_csv, arrived=2, hour=9),
        make_upload(5, "payments.csv", payments_csv, arrived=2, inbox_id=2),
    ]
    run_nightly(inbox(zone.spark, uploads), zone, reports_dir, day(2))
    assert read_payment_sums(reports_dir) == [(day(1), "CASH", 33.0)]
    with stopping(withdraw, "_correct", times=2), pytest.raises(SimulatedCrash):
        withdraw.withdraw_duplicate_files(zone, reports_dir, day(3))
    assert_same_rows(
        withdraw.withdraw_duplicate_files(zone, reports_dir, day(3)).select("file_id"),
        [(4,)],
    )
    assert read_payment_sums(reports_dir) == [(day(1), "CASH", 22.0)]
    assert withdraw.withdraw_duplicate_files(zone, reports_dir, day(3)).isEmpty()
    assert (
        ingest(inbox(zone.spark, uploads), zone, day(3))
        .where("status <> 'skipped'")
        .isEmpty()
    )
