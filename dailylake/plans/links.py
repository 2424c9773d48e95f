"""Cross-table audits: orphan records, join fan-out, report exclusions, arrival lag and payment reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions.numbers import exact_difference, rounded_sum, sum_parts
from dailylake.operators.ordering import with_running_total
from dailylake.operators.skew import lookup_join
from dailylake.plans.channels import current_types
from dailylake.plans.facts import (
    DELIVERED,
    FINISHED,
    ORDER_DAY_COLUMNS,
    PAID,
    with_order_date,
)
from dailylake.plans.payment_views import latest_versions
from dailylake.plans.reports import CHANNEL_REPORT, PAYMENT_REPORT
from dailylake.schemas import RECORD_ID_COLUMNS
from dailylake.sources.landing import Tables

# The join key and status filter of each table that is joined to orders.
_CHILD_TABLE_JOINS = {
    "deliveries": ("delivery_order_id", DELIVERED),
    "payments": ("payment_order_id", PAID),
}


def find_orphans(tables: Tables) -> DataFrame:
    """Find orders without a known channel, and deliveries and payments without a matching order."""

    def find_unmatched(table: str, join_key: str, parent: str) -> DataFrame:
        return lookup_join(
            tables[table],
            tables[parent].select(join_key).distinct(),
            [join_key],
            "anti",
        ).selectExpr(
            f"'{table}' AS table_name",
            f"{RECORD_ID_COLUMNS[table]} AS record_id",
            f"{join_key} AS join_id",
            "ingest_date",
            f"if({join_key} IS NULL, 'null_id', 'unknown_id') AS reason",
        )

    child_orphans = (
        find_unmatched(table, join_key, "orders")
        for table, (join_key, _) in _CHILD_TABLE_JOINS.items()
    )
    return reduce(
        DataFrame.union,
        child_orphans,
        find_unmatched("orders", "channel_id", "channels"),
    )


def find_fan_out_keys(tables: Tables) -> DataFrame:
    """Find keys that produce more than one row in a report's join, using row counts instead of running the join."""
    stack_args = ", ".join(
        f"'{table}', {join_key}" for table, (join_key, _) in _CHILD_TABLE_JOINS.items()
    )
    order_keys = (
        tables["orders"]
        .where(FINISHED)
        .selectExpr(
            f"stack({len(_CHILD_TABLE_JOINS)}, {stack_args}) AS (table_name, join_id)",
            "true AS is_order",
        )
    )
    child_keys = (
        tables[table].where(status_filter).selectExpr(f"'{table}'", join_key, "false")
        for table, (join_key, status_filter) in _CHILD_TABLE_JOINS.items()
    )
    return (
        reduce(DataFrame.union, child_keys, order_keys)
        .where("join_id IS NOT NULL")
        .groupBy("table_name", "join_id")
        .agg(
            F.expr("count_if(is_order) AS order_rows"),
            F.expr("count_if(NOT is_order) AS partner_rows"),
        )
        .selectExpr("*", "order_rows * partner_rows AS pair_count")
        .where("pair_count > 1")
    )


def count_exclusions(tables: Tables) -> DataFrame:
    """For each report and order batch, count the rows included and the rows excluded for each reason."""
    orders = with_order_date(tables["orders"]).selectExpr(
        "ingest_date",
        f"coalesce({FINISHED}, false) AS is_finished",
        f"{' AND '.join(f'{name} IS NOT NULL' for name in ORDER_DAY_COLUMNS)} AS has_date",
        "channel_id",
        "delivery_order_id",
        "payment_order_id",
    )
    channels = current_types(tables["channels"]).selectExpr(
        "channel_id", "true AS has_channel", "channel_type IS NOT NULL AS has_category"
    )
    delivered = (
        tables["deliveries"]
        .where(DELIVERED)
        .selectExpr("delivery_order_id", "true AS has_partner")
        .distinct()
    )
    paid = (
        tables["payments"]
        .where(PAID)
        .groupBy("payment_order_id")
        .agg(
            F.expr("true AS has_partner"),
            F.expr("count(payment_method) > 0 AS has_category"),
        )
    )
    joined_by_report = {
        CHANNEL_REPORT.name: lookup_join(
            lookup_join(orders, channels, ["channel_id"], "left"),
            delivered,
            ["delivery_order_id"],
            "left",
        ),
        PAYMENT_REPORT.name: lookup_join(
            orders.selectExpr("*", "true AS has_channel"),
            paid,
            ["payment_order_id"],
            "left",
        ),
    }
    outcome_expr = """CASE WHEN NOT is_finished THEN 'not_finished'
                      WHEN has_channel IS NULL THEN 'unknown_channel'
                      WHEN has_partner IS NULL THEN 'no_partner'
                      WHEN NOT has_date THEN 'no_date'
                      WHEN NOT has_category THEN 'no_category'
                      ELSE 'reported' END AS outcome"""
    classified = (
        df.selectExpr(f"'{job}' AS job_name", "ingest_date", outcome_expr)
        for job, df in joined_by_report.items()
    )
    return (
        reduce(DataFrame.union, classified)
        .groupBy("job_name", "ingest_date", "outcome")
        .agg(F.expr("count(*) AS order_rows"))
    )


def compute_arrival_lags(tables: Tables) -> DataFrame:
    """Compute each table's distribution of days between order date and ingest date.

    A delivery or payment is measured against the earliest order with the same join key.
    """
    orders = with_order_date(tables["orders"])
    dated_tables = {"orders": orders}
    for table, (join_key, _) in _CHILD_TABLE_JOINS.items():
        earliest_dates = orders.groupBy(join_key).agg(F.expr("min(date) AS date"))
        dated_tables[table] = lookup_join(tables[table], earliest_dates, [join_key])
    lags = (
        df.selectExpr(
            f"'{table}' AS table_name", "datediff(ingest_date, date) AS lag_days"
        )
        for table, df in dated_tables.items()
    )
    lag_counts = (
        reduce(DataFrame.union, lags)
        .dropna()
        .groupBy("table_name", "lag_days")
        .agg(F.expr("count(*) AS row_count"))
    )
    return with_running_total(
        lag_counts, ["table_name"], "lag_days", "row_count"
    ).selectExpr(*lag_counts.columns, "running / total AS cumulative_share")


def reconcile_payments(tables: Tables) -> DataFrame:
    """Compare amounts due on finished orders with amounts paid per `payment_order_id`, using the latest records."""
    join_key = "payment_order_id"
    latest = latest_versions(tables)
    due = (
        latest["orders"]
        .where(FINISHED)
        .selectExpr(
            join_key,
            "true AS is_due",
            "explode(array(order_amount, order_delivery_fee)) AS amount",
        )
    )
    paid = (
        latest["payments"].where(PAID).selectExpr(join_key, "false", "payment_amount")
    )
    return (
        due.union(paid)
        .where(f"{join_key} IS NOT NULL")
        .groupBy(join_key)
        .agg(
            F.expr("bool_or(is_due) AS has_order"),
            F.expr("bool_or(NOT is_due) AS has_payment"),
            *map(F.expr, sum_parts("due", "if(is_due, amount, NULL)")),
            *map(F.expr, sum_parts("paid", "if(is_due, NULL, amount)")),
        )
        .selectExpr(
            "*",
            f"{rounded_sum('due')} AS due_amount",
            f"{rounded_sum('paid')} AS paid_amount",
        )
        .selectExpr(
            join_key,
            "due_amount",
            "paid_amount",
            f"{exact_difference('paid_amount', 'due_amount')} AS difference",
            """CASE WHEN NOT has_payment THEN 'no_payment'
                    WHEN NOT has_order THEN 'no_order'
                    WHEN paid_amount = due_amount THEN 'settled'
                    WHEN paid_amount > due_amount THEN 'overpaid'
                    ELSE 'underpaid' END AS outcome""",
        )
    )
