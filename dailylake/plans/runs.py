"""Audit and replay logged runs, each of which read only the batches ingested since the previous run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.moments import date_range
from dailylake.functions.numbers import merge_parts, rounded_sum
from dailylake.functions.sql import is_in, literal, format_literals
from dailylake.operators.pairing import Side, sum_pairs
from dailylake.operators.skew import lookup_join
from dailylake.operators.statistics import summarize
from dailylake.plans.drops import batch_row_counts
from dailylake.plans.facts import PAID, finished
from dailylake.plans.reports import (
    PAYMENT_REPORT,
    REPORTS,
    WINDOWED_REPORTS,
    DailyReport,
)
from dailylake.runtime import run_concurrently, materialize
from dailylake.sources.landing import Tables, filter_by_ingest_date
from dailylake.sources.run_log import INITIAL_WATERMARK, get_watermarks


def get_run_windows(runs: DataFrame, job_names: Sequence[str]) -> DataFrame:
    """Return one row per distinct run of `job_names`, with its starting watermark as `window_start`."""
    previous_run_date = "lag(run_date) OVER (PARTITION BY job_name ORDER BY run_date)"
    return (
        runs.where(is_in("job_name", job_names))
        .select("job_name", "run_date")
        .distinct()
        .selectExpr(
            "*",
            f"coalesce({previous_run_date}, {literal(INITIAL_WATERMARK)}) AS window_start",
        )
    )


def _explode_window_days(windows: DataFrame) -> DataFrame:
    """Explode each run's window into one row per day, or a null day if its start is after its end.

    This turns a range join into an equi-join; a day falls in at most two windows per job.
    """
    return windows.withColumn(
        "ingest_date", F.explode_outer(date_range("window_start", "run_date"))
    )


def input_gate(runs: DataFrame, tables: Tables) -> DataFrame:
    """Check input readiness for each report run, returning its window, row count and missing inputs."""
    input_cases = " ".join(
        f"WHEN {literal(name)} THEN array({format_literals(report.inputs)})"
        for name, report in REPORTS.items()
    )
    run_keys = ["job_name", "run_date", "window_start"]
    return (
        _explode_window_days(get_run_windows(runs, list(REPORTS)))
        .selectExpr("*", f"explode(CASE job_name {input_cases} END) AS table_name")
        .join(batch_row_counts(tables), ["table_name", "ingest_date"], "left")
        .groupBy(*run_keys, "table_name")
        .agg(F.expr("coalesce(sum(row_count), 0) AS row_count"))
        .groupBy(*run_keys)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(if(row_count = 0, table_name, NULL))), ',') AS missing_inputs"
            ),
            F.expr("min(row_count) > 0 AS ready"),
            F.expr("sum(row_count) AS window_rows"),
        )
    )


def compare_watermarks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two run log states, returning each job's old and new watermark as strings and the action taken."""
    old_watermarks = get_watermarks(before).selectExpr(
        "job_name", "string(mark) AS old_mark"
    )
    new_watermarks = get_watermarks(after).selectExpr(
        "job_name", "string(mark) AS new_mark"
    )
    return old_watermarks.join(new_watermarks, "job_name", "right").selectExpr(
        "*",
        "CASE WHEN old_mark IS NULL THEN 'inserted' WHEN old_mark <> new_mark THEN 'updated' ELSE 'kept' END AS action",
    )


def replay_runs(job_name: str, runs: DataFrame, tables: Tables) -> DataFrame:
    """Reconstruct a report by replaying its windowed runs, with the `run_date` that last wrote each day.

    All runs are computed in one pass, using `run_date` as an additional join and grouping key.
    """
    report = WINDOWED_REPORTS[job_name]
    window_days = materialize(
        _explode_window_days(get_run_windows(runs, [job_name])).select(
            "ingest_date", "run_date"
        )
    )
    tables_with_run_date = {
        name: lookup_join(df, window_days, ["ingest_date"])
        for name, df in tables.items()
    }
    return (
        summarize(
            report.observe(tables_with_run_date, also_on=["run_date"]),
            [*report.keys, "run_date"],
            report.measures,
        )
        .selectExpr(
            "*", "max(run_date) OVER (PARTITION BY year, month, day) AS last_run"
        )
        .where("run_date = last_run")
        .select(*report.schema.names, "run_date")
    )


def count_missed_payments(runs: DataFrame, tables: Tables) -> DataFrame:
    """Count the order-payment pairs that windowed runs processed, have yet to process, or permanently missed.

    A pair is `seen` if the last window containing its earlier row also contains its later row.
    """
    keys = ["date", "payment_method"]
    windows = get_run_windows(runs, [PAYMENT_REPORT.name])
    last_run_date = windows.agg(F.max("run_date")).first()[0]
    is_pending = f"later > {literal(last_run_date)}" if last_run_date else "true"
    window_ends = (
        _explode_window_days(windows)
        .groupBy(F.expr("ingest_date AS earlier"))
        .agg(F.expr("max(run_date) AS reach"))
    )
    pairs = sum_pairs(
        Side(
            finished(tables["orders"]).withColumnRenamed("ingest_date", "ordered"),
            ["date", "ordered"],
        ),
        Side(
            tables["payments"].where(PAID),
            ["payment_method", "ingest_date"],
            ["payment_amount"],
        ),
        "payment_order_id",
    ).selectExpr(
        "*",
        "least(ordered, ingest_date) AS earlier",
        "greatest(ordered, ingest_date) AS later",
    )
    statuses = ("seen", "pending", "missed")
    return (
        lookup_join(pairs.dropna(subset=keys), window_ends, ["earlier"], "left")
        .selectExpr(
            "*",
            f"CASE WHEN later <= reach THEN 'seen' WHEN {is_pending} THEN 'pending' ELSE 'missed' END AS fate",
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum(if(fate = '{status}', pairs, 0)) AS {status}_pairs")
                for status in statuses
            ),
            *map(F.expr, merge_parts("payment_amount", "fate = 'missed'")),
        )
        .selectExpr(
            *keys,
            *(f"{status}_pairs" for status in statuses),
            f"{rounded_sum('payment_amount')} AS missed_amount",
        )
    )


def find_restatements(
    report: DailyReport, tables: Tables, watermark: date
) -> DataFrame:
    """Return report rows added, removed or changed by batches after `watermark`, with the first measure's old and new sum."""
    tables_at_watermark = {
        name: filter_by_ingest_date(df, last=watermark) for name, df in tables.items()
    }
    old_df, new_df = run_concurrently(
        tables["orders"].sparkSession,
        [lambda: report.build(tables_at_watermark), lambda: report.build(tables)],
    )
    metrics_expr = f"array({', '.join(report.figures)})"
    changed_count_expr = (
        "array_size(filter(zip_with(old, new, (a, b) -> a <=> b), same -> NOT same))"
    )
    return (
        old_df.selectExpr(*report.keys, f"{metrics_expr} AS old")
        .join(
            new_df.selectExpr(*report.keys, f"{metrics_expr} AS new"),
            list(report.keys),
            "full",
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            *report.keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"{changed_count_expr} AS changed_statistics",
            "old[0] AS old_amount_sum",
            "new[0] AS new_amount_sum",
        )
    )
