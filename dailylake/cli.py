"""Command-line interface for running jobs from any scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dailylake.jobs.drain import drain
from dailylake.jobs.ingest import ingest
from dailylake.jobs.migrate import migrate_table
from dailylake.jobs.nightly import bring_up_to_date, run_nightly
from dailylake.jobs.refresh import RefreshResult, publish_all, refresh_window
from dailylake.jobs.withdraw import withdraw_duplicate_files
from dailylake.plans.code_pages import with_guessed_code_pages, with_known_code_pages
from dailylake.plans.reports import REPORTS, WINDOWED_REPORTS, DailyReport
from dailylake.queries.catalog import QUERIES
from dailylake.runtime import releasing_intermediates
from dailylake.sources.inbox import read_inbox, read_inboxes
from dailylake.sources.landing import LandingZone

# Maps each mode to its refresh function and the report definitions it publishes.
_REFRESH_MODES = {
    "all": (publish_all, REPORTS),
    "late": (bring_up_to_date, REPORTS),
    "window": (refresh_window, WINDOWED_REPORTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary as a line of JSON."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"dailylake {options.command}").getOrCreate()
    with releasing_intermediates(spark):
        print(json.dumps(options.job(spark, options), sort_keys=True))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> dict:
    outcomes = _build_ingest_fn(options)(
        _load_inbox(spark, options),
        LandingZone(spark, options.zone),
        run_date=options.run_date,
    )
    return _summarize_files(outcomes)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> dict:
    zone = LandingZone(spark, options.zone)
    report_dir = f"{options.reports}/{options.name}"
    refresh_fn, report_definitions = _REFRESH_MODES[options.mode]
    return {
        options.name: _summarize_run(
            refresh_fn(
                _configure_reports(options, report_definitions)[options.name],
                zone,
                report_dir,
                options.run_date,
            )
        )
    }


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> dict:
    inbox = _load_inbox(spark, options)
    zone = LandingZone(spark, options.zone)
    nightly_result = run_nightly(
        inbox,
        zone,
        options.reports,
        options.run_date,
        land=_build_ingest_fn(options),
        reports=_configure_reports(options),
    )
    return {
        **_summarize_files(nightly_result.files),
        **{
            name: _summarize_run(result)
            for name, result in nightly_result.reports.items()
        },
    }


def _run_withdraw(spark: SparkSession, options: argparse.Namespace) -> dict:
    zone = LandingZone(spark, options.zone)
    return _summarize_files(
        withdraw_duplicate_files(
            zone, options.reports, options.run_date, _configure_reports(options)
        )
    )


def _run_migrate(spark: SparkSession, options: argparse.Namespace) -> dict:
    zone = LandingZone(spark, options.zone)
    return {
        "drops": {
            table: _count_by_status(migrate_table(options.old_zone, zone, table))
            for table in options.tables
        }
    }


def _run_query(spark: SparkSession, options: argparse.Namespace) -> dict:
    QUERIES[options.name](spark, options.snapshot).write.parquet(options.out)
    return {"rows": spark.read.parquet(options.out).count()}


def _load_inbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_inbox(spark, options.inbox)
        if options.inbox
        else read_inboxes(spark, options.inboxes)
    )


def _build_ingest_fn(options: argparse.Namespace) -> Callable[..., DataFrame]:
    ingest_fn = (
        partial(drain, archive_root=options.archive) if options.archive else ingest
    )
    if options.code_page:
        return partial(
            ingest_fn,
            code_pages=partial(with_known_code_pages, by_table=dict(options.code_page)),
        )
    return partial(
        ingest_fn,
        code_pages=with_guessed_code_pages if options.guess_code_pages else None,
    )


def _configure_reports(
    options: argparse.Namespace, report_definitions: dict[str, DailyReport] = REPORTS
) -> dict[str, DailyReport]:
    return {
        name: replace(report, guesses_dates=options.guess_dates)
        for name, report in report_definitions.items()
    }


def _count_by_status(outcomes: DataFrame) -> dict[str, int]:
    return dict(outcomes.groupBy("status").count().collect())


def _summarize_files(outcomes: DataFrame) -> dict:
    low_confidence_count = outcomes.where("doubtful").count()
    return {
        "files": _count_by_status(outcomes),
        **(
            {"doubtful_code_pages": low_confidence_count}
            if low_confidence_count
            else {}
        ),
    }


def _summarize_run(result: RefreshResult) -> dict:
    return {
        "status": result.status,
        "missing_inputs": result.missing_inputs,
        "unreadable_pairs": result.unreadable_pairs,
    }


def _parser() -> argparse.ArgumentParser:
    zone_args, date_args, file_args, report_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    zone_args.add_argument(
        "--zone", required=True, help="root folder of the landing zone"
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default today",
    )
    report_args.add_argument(
        "--reports", required=True, help="folder that holds a folder per report"
    )
    report_args.add_argument(
        "--guess-dates",
        action="store_true",
        help="also read creation times in unlisted formats",
    )
    file_args.add_argument(
        "--archive",
        help="move consumed files out of the inboxes into this folder, by inbox and day",
    )
    source_group = file_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inbox", help="folder of <table>.csv files")
    source_group.add_argument(
        "--inboxes", help="folder of such folders, each named by its inbox id"
    )
    encoding_group = file_args.add_mutually_exclusive_group()
    encoding_group.add_argument(
        "--guess-code-pages",
        action="store_true",
        help="guess the code page of non-Unicode files; default ISO-8859-1",
    )
    encoding_group.add_argument(
        "--code-page",
        nargs=2,
        action="append",
        metavar=("TABLE", "CODEC"),
        help="name it for one table instead",
    )

    parser = argparse.ArgumentParser(
        prog="dailylake", description="Land CSV files and publish daily reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job, help_text: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=options)
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "ingest",
        _run_ingest,
        "land the new files of the inboxes",
        zone_args,
        date_args,
        file_args,
    )
    add_command(
        "nightly",
        _run_nightly,
        "ingest, then bring both reports up to date",
        zone_args,
        date_args,
        file_args,
        report_args,
    )
    report_parser = add_command(
        "report", _run_report, "publish one report", zone_args, date_args, report_args
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--mode",
        choices=_REFRESH_MODES,
        default="late",
        help="all: rewrite everything; late: rewrite the affected days; window: use only the drops since the mark",
    )
    add_command(
        "withdraw",
        _run_withdraw,
        "take files that were loaded twice back out of the reports",
        zone_args,
        date_args,
        report_args,
    )
    migrate_parser = add_command(
        "migrate",
        _run_migrate,
        "take over tables that are filed in YYYY/MM/DD folders",
        zone_args,
    )
    migrate_parser.add_argument(
        "--old-zone", required=True, help="folder that holds <table>/YYYY/MM/DD/"
    )
    migrate_parser.add_argument("tables", nargs="+")
    query_parser = add_command(
        "query", _run_query, "run a ready-made query over a folder of exported tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--snapshot", required=True, help="folder of exported tables"
    )
    query_parser.add_argument(
        "--out", required=True, help="new folder for the result, as Parquet"
    )
    return parser
