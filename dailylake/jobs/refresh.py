"""Refresh strategies for published reports: full, incremental (late-arriving data) and windowed.

Each strategy writes the report before advancing the job's watermark, and overwrites whole days.
An interrupted run can therefore be recovered by rerunning it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailylake.operators.pruning import prune_by_key_ranges
from dailylake.operators.skew import lookup_join
from dailylake.plans.facts import CREATED_DAY_RENAMES
from dailylake.plans.reports import PAIR_COUNT, DailyReport
from dailylake.runtime import run_concurrently, materialize, releasing_intermediates
from dailylake.sources.columns import ColumnCatalog
from dailylake.sources.files import exists
from dailylake.sources.landing import LandingZone, Tables
from dailylake.sources.published import DAY_COLUMNS, PublishedReport, build_day_filter
from dailylake.sources.run_log import INITIAL_WATERMARK, RunLog

log = logging.getLogger(__name__)

# Maximum number of days to inline in a pushdown filter; larger sets use a semi join.
LISTED_DAYS = 2000


@dataclass(frozen=True)
class RefreshResult:
    """Result of a report refresh.

    `missing_inputs` lists the missing tables that prevented publishing.
    `unreadable_pairs` counts pairs excluded because their order has no parseable creation time.
    `affected_days` holds the days that `refresh_late` selected for rewriting.
    """

    missing_inputs: tuple[str, ...] = ()
    unreadable_pairs: int = 0
    affected_days: DataFrame | None = None

    @property
    def status(self) -> str:
        return "waiting" if self.missing_inputs else "done"


def get_published_report(
    spark: SparkSession, report: DailyReport, folder: str
) -> PublishedReport:
    """Return a handle to the published output of `report` in `folder`."""
    return PublishedReport(spark, folder, report.schema, report.keys)


def publish_all(
    report: DailyReport,
    zone: LandingZone,
    folder: str,
    run_date: date,
    run_log: RunLog | None = None,
) -> RefreshResult:
    """Rebuild the entire report from all drops up to `run_date`.

    A snapshot older than the watermark must go to a new folder, since refreshes resume from the watermark.
    """
    run_log = run_log or zone.run_log
    if exists(zone.spark, folder) and max(run_date, INITIAL_WATERMARK) < run_log.mark(
        report.name
    ):
        raise ValueError(f"{folder} already holds {report.name} beyond {run_date}")
    tables = zone.read_all(report.inputs, last=run_date)
    if missing_inputs := _find_missing_inputs(zone, tables):
        return _missing_inputs_result(report, missing_inputs)
    undated_count = republish(report, tables, folder)
    run_log.record(report.name, run_date)
    return RefreshResult(unreadable_pairs=undated_count)


def refresh_late(
    report: DailyReport,
    zone: LandingZone,
    folder: str,
    run_date: date,
    run_log: RunLog | None = None,
    since: date | None = None,
) -> RefreshResult:
    """Recompute only the days affected by drops since the watermark, using the full history.

    The result matches `publish_all` no matter how late rows arrive, provided no rows were deleted
    from a drop; `nightly.bring_up_to_date` handles that case. Drops count as new starting at
    `since` if given, and otherwise at the last non-windowed run.
    """
    run_log = run_log or zone.run_log
    tables = zone.read_all(report.inputs, last=run_date)
    if missing_inputs := _find_missing_inputs(zone, tables):
        return _missing_inputs_result(report, missing_inputs)
    days = materialize(
        report.affected_days(tables, since or run_log.complete_mark(report.name))
    )
    undated_count = republish(report, tables, folder, days)
    run_log.record(report.name, run_date)
    return RefreshResult(unreadable_pairs=undated_count, affected_days=days)


def refresh_window(
    report: DailyReport,
    zone: LandingZone,
    folder: str,
    run_date: date,
    run_log: RunLog | None = None,
) -> RefreshResult:
    """Aggregate only the drops from the watermark to `run_date` and overwrite the days they cover.

    This is the cheapest strategy, but rows never join to rows that arrived before the watermark, and
    a few late rows overwrite an entire day. If any input has no drop in the window, nothing is
    published and the watermark does not advance, so the next run's window still includes these drops.
    """
    run_log = run_log or zone.run_log
    tables = zone.read_all(report.inputs, run_log.mark(report.name), run_date)
    if missing_inputs := _find_empty_tables(zone, tables):
        return _missing_inputs_result(report, missing_inputs)
    undated_count = _publish(
        report, tables, get_published_report(zone.spark, report, folder).write_days
    )
    run_log.record(report.name, run_date, windowed=True)
    return RefreshResult(unreadable_pairs=undated_count)


def republish(
    report: DailyReport, tables: Tables, folder: str, days: DataFrame | None = None
) -> int:
    """Rewrite the given `days`, or the entire report, from `tables` and return the undated pair count."""
    spark = tables["orders"].sparkSession
    if days is not None and exists(spark, folder):
        orders = filter_orders_by_day(tables["orders"], days)
        tables = {
            **tables,
            "orders": orders,
            report.partner: prune_by_key_ranges(
                tables[report.partner], orders, report.link
            ),
        }
    return _publish(
        report,
        tables,
        partial(get_published_report(spark, report, folder).rewrite, days=days),
    )


def filter_orders_by_day(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Return orders whose report day is in `days`, a DataFrame of distinct `(year, month, day)` rows."""
    days = days.select(*DAY_COLUMNS)
    day_rows = days.take(LISTED_DAYS + 1)
    if len(day_rows) <= LISTED_DAYS:
        return orders.where(
            build_day_filter(map(tuple, day_rows), list(CREATED_DAY_RENAMES))
        )
    return lookup_join(
        orders, days.toDF(*CREATED_DAY_RENAMES), list(CREATED_DAY_RENAMES), "semi"
    )


def _publish(
    report: DailyReport, tables: Tables, write: Callable[[DataFrame], None]
) -> int:
    """Pass the report rows to `write` and return the undated pair count, scanning the inputs only once."""
    spark = tables["orders"].sparkSession
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in report.keys)
    with releasing_intermediates(spark):
        observations = report.observations(tables).withColumn(
            "value", F.expr(f"if({keys_not_null}, value, NULL)")
        )
        summary = materialize(
            report.summarize(observations, may_be_null=report.keys, counts=PAIR_COUNT)
        )
        undated_total = summary.where("date IS NULL").selectExpr(
            "coalesce(sum(pair_count), 0)"
        )
        (undated_count,), _ = run_concurrently(
            spark,
            [undated_total.first, partial(write, summary.dropna(subset=report.keys))],
        )
    if undated_count:
        log.warning(
            "%s: %d pairs have no readable creation time", report.name, undated_count
        )
    return undated_count


def _find_empty_tables(zone: LandingZone, tables: Tables) -> tuple[str, ...]:
    empty_flags = run_concurrently(
        zone.spark, (df.select().isEmpty for df in tables.values())
    )
    return tuple(name for name, is_empty in zip(tables, empty_flags) if is_empty)


def _find_missing_inputs(zone: LandingZone, tables: Tables) -> tuple[str, ...]:
    """Return the input tables with no landed files. A header-only file counts as landed."""
    cataloged_tables = ColumnCatalog(zone).load()
    return _find_empty_tables(
        zone, {name: df for name, df in tables.items() if name not in cataloged_tables}
    )


def _missing_inputs_result(
    report: DailyReport, missing_inputs: tuple[str, ...]
) -> RefreshResult:
    log.warning("%s: waiting for %s", report.name, ", ".join(missing_inputs))
    return RefreshResult(missing_inputs=missing_inputs)
