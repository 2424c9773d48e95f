"""Shared SQL fragments for the DuckDB reference queries.

The SQL is deliberately naive: it joins every pair and sorts every group, and shares no code
with the Spark plans, so that it can serve as their specification and test oracle.
"""

from collections.abc import Sequence

STATISTICS = ("sum", "mean", "median", "min", "max", "std", "var")
DELIVERY_MEASURES = (
    "order_amount",
    "order_delivery_fee",
    "order_delivery_cost",
    "delivery_distance_meters",
)
PAYMENT_MEASURES = ("payment_amount", "payment_fee")
CHANNEL_KEYS = ("year", "month", "day", "date", "channel_type")
PAYMENT_KEYS = ("year", "month", "day", "date", "payment_method")

CREATED_AT_EXPR = r"""
    CASE WHEN regexp_matches(trim(order_moment_created, ' '), '^0000|/0000') THEN NULL
         WHEN regexp_full_match(trim(order_moment_created, ' '),
                  '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
         THEN try_cast(trim(order_moment_created, ' ') AS TIMESTAMP)
         WHEN regexp_full_match(trim(order_moment_created, ' '),
                  '\d\d?/\d\d?/\d{4}( \d\d?:[0-5]\d:[0-5]\d( [AP]M)?)?')
         THEN try_strptime(trim(order_moment_created, ' '),
                  ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']) END"""

_COLUMNS = {
    "orders": """order_id store_id channel_id delivery_order_id payment_order_id order_status
                 order_amount order_delivery_fee order_delivery_cost order_moment_created
                 order_created_day order_created_month order_created_year order_note""",
    "deliveries": "delivery_id delivery_order_id driver_id delivery_status delivery_distance_meters",
    "payments": "payment_id payment_order_id payment_amount payment_fee payment_method payment_status",
    "channels": "channel_id channel_name channel_type",
}
COLUMNS = {table: names.split() for table, names in _COLUMNS.items()}


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def clean_select_list(columns: Sequence[str]) -> str:
    """Build a select list that replaces non-finite measures with null."""
    measures = DELIVERY_MEASURES + PAYMENT_MEASURES
    return ", ".join(
        f"{finite_or_null(name)} AS {name}" if name in measures else name
        for name in columns
    )


def to_decimal(expr: str) -> str:
    return f"({finite_or_null(expr)})::VARCHAR::DECIMAL(24, 6)"


def to_millionths(expr: str) -> str:
    return f"({to_decimal(expr)} * 1000000)::HUGEINT"


def round_cents_to_money(numerator: str, denominator: str) -> str:
    """Build SQL that rounds an integer ratio in cents half-even and converts it to currency units."""
    quotient = f"(abs({numerator}) // ({denominator}))"
    remainder = f"(abs({numerator}) % ({denominator}))"
    round_up = f"(2 * {remainder} + {quotient} % 2 > {denominator})::INTEGER"
    return f"((sign({numerator}) * ({quotient} + {round_up}))::DOUBLE / 100)"


def money_sum(expr: str) -> str:
    return round_cents_to_money(f"coalesce(sum({to_millionths(expr)}), 0)", "10000")


def mark(job_name: str) -> str:
    return f"(SELECT coalesce(max(run_date), DATE '2021-08-14') FROM job_runs WHERE job_name = '{job_name}')"


def run_windows(job_name: str) -> str:
    return f"""(
        SELECT *, lag(run_date, 1, DATE '2021-08-14') OVER (ORDER BY run_date) AS window_start
        FROM (SELECT DISTINCT job_name, run_date FROM job_runs WHERE job_name = '{job_name}'))"""


def landed(table: str, condition: str = "true") -> str:
    return f"(SELECT * FROM landed_{table} WHERE {condition})"


def latest(table: str) -> str:
    """Build a subquery that selects the latest row for each ID."""
    key, *other_columns = COLUMNS[table]
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["ingest_date", *other_columns]
    )
    return f"""(
        SELECT * FROM (SELECT {clean_select_list(COLUMNS[table])}, ingest_date FROM landed_{table})
        WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def with_order_date(orders: str = "landed_orders") -> str:
    return f"""(
        SELECT *, order_created_year AS year, order_created_month AS month,
               order_created_day AS day, ({CREATED_AT_EXPR})::DATE AS date
        FROM {orders})"""


def latest_channels(channels: str = "landed_channels") -> str:
    return f"""(
        SELECT channel_id, channel_name, channel_type FROM {channels} WHERE channel_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ingest_date DESC,
                    channel_type DESC NULLS LAST, channel_name DESC NULLS LAST) = 1)"""


def delivered_pairs(
    orders: str = "landed_orders", deliveries: str = "landed_deliveries"
) -> str:
    return f"""(
        SELECT o.*, d.delivery_id, d.delivery_distance_meters, d.ingest_date AS partner_date
        FROM {with_order_date(orders)} o JOIN {deliveries} d USING (delivery_order_id)
        WHERE order_status = 'FINISHED' AND delivery_status = 'DELIVERED')"""


def join_channels(pairs: str, channels: str = latest_channels()) -> str:
    return f"(SELECT p.*, c.channel_name, c.channel_type FROM {pairs} p JOIN {channels} c USING (channel_id))"


def paid_pairs(
    orders: str = "landed_orders", payments: str = "landed_payments", equals: str = "="
) -> str:
    return f"""(
        SELECT o.*, p.payment_id, p.payment_method, p.payment_amount, p.payment_fee,
               p.ingest_date AS partner_date
        FROM {with_order_date(orders)} o JOIN {payments} p ON o.payment_order_id {equals} p.payment_order_id
        WHERE order_status = 'FINISHED' AND payment_status = 'PAID')"""


def summarize(
    rows: str,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    counts: Sequence[str] = (),
    may_be_null: Sequence[str] = (),
    statistics: Sequence[str] = STATISTICS,
) -> str:
    """Build a query for rounded statistics per group, computed in integer millionths."""
    not_null_filter = " AND ".join(
        f"{key} IS NOT NULL" for key in keys if key not in may_be_null
    )
    scaled_columns = ", ".join(
        f"{to_millionths(measure)} AS v{i}" for i, measure in enumerate(measures)
    )
    agg_exprs = [
        f"""{{'n': count(v{i})::HUGEINT, 'total': sum(v{i}),
              'spread': count(v{i}) * sum(v{i} * v{i}) - sum(v{i}) * sum(v{i}),
              'sorted': list_sort(list(v{i}) FILTER (v{i} IS NOT NULL))}} AS t{i}"""
        for i in range(len(measures))
    ]
    stat_columns = [
        f"{_statistic_exprs(f't{i}')[statistic]} AS {measure}_{statistic}"
        for i, measure in enumerate(measures)
        for statistic in statistics
    ]
    return f"""
        SELECT * EXCLUDE ({", ".join(f"t{i}" for i in range(len(measures)))}), {", ".join(stat_columns)}
        FROM (SELECT {", ".join([*keys, *counts, *agg_exprs])}
              FROM (SELECT *, {scaled_columns} FROM {rows} WHERE {not_null_filter}) GROUP BY ALL)"""


def _statistic_exprs(agg: str) -> dict[str, str]:
    variance_divisor = f"nullif({agg}.n * ({agg}.n - 1), 0)"
    std_floor = (
        f"floor(sqrt({agg}.spread::DOUBLE / {variance_divisor}) / 10000)::HUGEINT"
    )
    round_up = f"4 * {agg}.spread + {std_floor} % 2 > (2 * {std_floor} + 1) * (2 * {std_floor} + 1) * {variance_divisor} * 100000000"
    middle_sum = f"{agg}.sorted[(({agg}.n + 1) // 2)::BIGINT] + {agg}.sorted[({agg}.n // 2 + 1)::BIGINT]"
    return {
        "sum": round_cents_to_money(f"coalesce({agg}.total, 0)", "10000"),
        "mean": round_cents_to_money(f"{agg}.total", f"{agg}.n * 10000"),
        "median": round_cents_to_money(middle_sum, "20000"),
        "min": round_cents_to_money(f"{agg}.sorted[1]", "10000"),
        "max": round_cents_to_money(f"{agg}.sorted[-1]", "10000"),
        "std": f"({std_floor} + ({round_up})::INTEGER)::DOUBLE / 100",
        "var": round_cents_to_money(
            f"{agg}.spread", f"{variance_divisor} * 10000000000"
        ),
    }
