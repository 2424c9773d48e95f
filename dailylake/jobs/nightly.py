"""Nightly pipeline: ingest new files, then refresh both reports."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.sql import literal
from dailylake.jobs.ingest import JOB_NAME, ingest
from dailylake.jobs.refresh import RefreshResult, publish_all, refresh_late
from dailylake.plans.reports import REPORTS, DailyReport
from dailylake.runtime import run_concurrently
from dailylake.sources.archive import Archive
from dailylake.sources.landing import LandingZone, filter_by_ingest_date

log = logging.getLogger(__name__)

T = TypeVar("T")

RETRY_DELAY_SECONDS = 60.0


@dataclass(frozen=True)
class NightlyResult:
    """Per-file results from `ingest`, and refresh results keyed by report name."""

    files: DataFrame
    reports: dict[str, RefreshResult]


def run_nightly(
    inbox: DataFrame,
    zone: LandingZone,
    reports_root: str,
    run_date: date,
    retry_seconds: float = RETRY_DELAY_SECONDS,
    land: Callable[..., DataFrame] = ingest,
    reports: Mapping[str, DailyReport] = REPORTS,
) -> NightlyResult:
    """Run the pipeline for `run_date`, writing reports to `<reports_root>/<report name>`.

    `land` is the ingest function: `ingest` or `drain`, with any options bound.
    Reports start after ingestion finishes and run independently of each other. A failed job
    is retried once. To recover from an interruption, rerun with the same or any later date.
    """
    file_results = _retry_once(
        JOB_NAME, partial(land, inbox, zone, run_date=run_date), retry_seconds
    )
    refresh_tasks = (
        partial(
            _retry_once,
            name,
            partial(bring_up_to_date, report, zone, f"{reports_root}/{name}", run_date),
            retry_seconds,
        )
        for name, report in reports.items()
    )
    return NightlyResult(
        file_results, dict(zip(reports, run_concurrently(zone.spark, refresh_tasks)))
    )


def bring_up_to_date(
    report: DailyReport, zone: LandingZone, folder: str, run_date: date
) -> RefreshResult:
    """Refresh a report from a zone populated by `ingest`, incrementally when it is safe to do so.

    Usually only newer drops have arrived since the last run. If an already processed drop has
    been amended, rows may also have been deleted, so the report gets a full refresh.
    Windowed runs do not count as the last run, and days they may have left incomplete are recomputed.
    """
    non_windowed_filter = "FILTER (WHERE windowed IS NOT TRUE)"
    latest_run_date, watermark, finished_at, last_run_windowed = (
        zone.run_log.runs()
        .where(f"job_name = {literal(report.name)}")
        .selectExpr(
            "max(run_date)",
            f"max(run_date) {non_windowed_filter}",
            f"unix_micros(max(finished_at) {non_windowed_filter})",
            "max_by(windowed, finished_at)",
        )
        .first()
    )
    run_date = max(run_date, latest_run_date or run_date)
    if finished_at is None or _has_amended_inputs(zone, report, watermark, finished_at):
        return publish_all(report, zone, folder, run_date)
    return refresh_late(
        report,
        zone,
        folder,
        run_date,
        since=watermark if last_run_windowed else watermark + timedelta(days=1),
    )


def _has_amended_inputs(
    zone: LandingZone, report: DailyReport, watermark: date, since_micros: int
) -> bool:
    recent_entries = (
        Archive(zone).ledger().where(f"consumed_at > timestamp_micros({since_micros})")
    )
    input_entries = recent_entries.where("status = 'landed'").where(
        F.col("table_name").isin(*report.inputs)
    )
    return not filter_by_ingest_date(input_entries, last=watermark).isEmpty()


def _retry_once(job: str, action: Callable[[], T], seconds: float) -> T:
    try:
        return action()
    except Exception:
        log.exception("%s failed; trying once more in %.0f s", job, seconds)
    time.sleep(seconds)
    return action()
