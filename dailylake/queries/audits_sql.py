"""DuckDB SQL equivalents of the `audits` queries that have exact results."""

from dailylake.queries import sql_parts as sql

_JOINED_TABLES = {
    "deliveries": ("delivery_id", "delivery_order_id", "delivery_status = 'DELIVERED'"),
    "payments": ("payment_id", "payment_order_id", "payment_status = 'PAID'"),
}

_union_all = " UNION ALL ".join

_PARTITION_ROW_COUNTS = _union_all(
    f"SELECT '{table}' AS table_name, ingest_date, count(*) AS row_count FROM landed_{table} GROUP BY ALL"
    for table in sql.COLUMNS
)

LANDING_CALENDAR = f"""
    WITH drops AS ({_PARTITION_ROW_COUNTS}),
    days AS (SELECT unnest({list(sql.COLUMNS)}) AS table_name, day::DATE AS ingest_date
             FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS day
                   FROM drops))
    SELECT table_name, ingest_date, strftime(ingest_date, '%Y/%m/%d') AS folder,
           coalesce(row_count, 0) AS row_count,
           (SELECT max(d.ingest_date) FROM drops d
            WHERE d.table_name = days.table_name AND d.ingest_date <= days.ingest_date) AS last_drop_date
    FROM days LEFT JOIN drops USING (table_name, ingest_date)"""


def _column_profile_sql(table: str, column: str) -> str:
    is_measure = column in sql.DELIVERY_MEASURES + sql.PAYMENT_MEASURES
    value = sql.finite_or_null(column) if is_measure else column
    if column.endswith("_id"):
        min_max_expr = "NULL::DOUBLE"
    else:
        min_max_expr = (
            value
            if is_measure or column.startswith("order_created_")
            else f"length({value})"
        )
    return f"""
        SELECT '{table}' AS table_name, ingest_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({value}) AS missing_count, count(DISTINCT {value}) AS distinct_count,
               min({min_max_expr})::DOUBLE AS min_value, max({min_max_expr})::DOUBLE AS max_value
        FROM landed_{table} GROUP BY ALL"""


LANDING_COLUMN_PROFILE = _union_all(
    _column_profile_sql(table, column)
    for table, columns in sql.COLUMNS.items()
    for column in columns
)

REPEATED_ROWS_AUDIT = _union_all(
    f"""SELECT '{table}' AS table_name, ingest_date, sum(copies)::BIGINT AS row_count,
               count(*) FILTER (ingest_date = first_date) AS new_rows,
               count(*) FILTER (ingest_date > first_date) AS resent_rows,
               (sum(copies) - count(*))::BIGINT AS copies_in_drop
        FROM (SELECT *, min(ingest_date) OVER (PARTITION BY {", ".join(columns)}) AS first_date
              FROM (SELECT *, count(*) AS copies FROM landed_{table} GROUP BY ALL))
        GROUP BY ALL""" for table, columns in sql.COLUMNS.items()
)

_RUN_INPUTS = _union_all(
    f"SELECT *, unnest({inputs}) AS input FROM {sql.run_windows(job_name)}"
    for job_name, inputs in [
        ("channel_report", ["channels", "deliveries", "orders"]),
        ("payment_report", ["orders", "payments"]),
    ]
)

INPUT_GATE = f"""
    SELECT job_name, run_date, window_start,
           coalesce(string_agg(input, ',' ORDER BY input) FILTER (n IS NULL), '') AS missing_inputs,
           count(n) = count(*) AS ready, coalesce(sum(n), 0)::BIGINT AS window_rows
    FROM (SELECT *, (SELECT sum(row_count) FROM ({_PARTITION_ROW_COUNTS})
                     WHERE table_name = input AND ingest_date BETWEEN window_start AND run_date) AS n
          FROM ({_RUN_INPUTS}))
    GROUP BY ALL"""

WINDOW_MISSED_PAYMENTS = f"""
    SELECT date, payment_method, count(*) FILTER (fate = 'seen') AS seen_pairs,
           count(*) FILTER (fate = 'pending') AS pending_pairs, count(*) FILTER (fate = 'missed') AS missed_pairs,
           {sql.money_sum("CASE WHEN fate = 'missed' THEN payment_amount END")} AS missed_amount
    FROM (SELECT *,
                 CASE WHEN EXISTS (SELECT 1 FROM {sql.run_windows("payment_report")}
                                   WHERE ingest_date BETWEEN window_start AND run_date
                                     AND partner_date BETWEEN window_start AND run_date) THEN 'seen'
                      WHEN greatest(ingest_date, partner_date)
                           <= (SELECT max(run_date) FROM job_runs WHERE job_name = 'payment_report') THEN 'missed'
                      ELSE 'pending' END AS fate
          FROM {sql.paid_pairs()})
    WHERE date IS NOT NULL AND payment_method IS NOT NULL
    GROUP BY ALL"""

ORDER_DATE_AUDIT = f"""
    SELECT order_id, ingest_date, order_moment_created, year, month, day, date,
           CASE WHEN order_moment_created IS NULL THEN 'no_moment'
                WHEN date IS NULL THEN 'unreadable_moment'
                WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_day_column'
                WHEN [year, month, day] <> [year(date), month(date), day(date)] THEN 'mismatch' END AS problem
    FROM {sql.with_order_date()} WHERE problem IS NOT NULL"""

ORPHAN_RECORDS = _union_all(
    f"""SELECT '{table}' AS table_name, {record_id} AS record_id, {join_key} AS join_id, ingest_date,
               CASE WHEN {join_key} IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason
        FROM landed_{table} r WHERE NOT EXISTS (SELECT 1 FROM landed_{parent_table} p WHERE p.{join_key} = r.{join_key})"""
    for table, record_id, join_key, parent_table in [
        ("orders", "order_id", "channel_id", "channels"),
        *(
            (table, record_id, join_key, "orders")
            for table, (record_id, join_key, _) in _JOINED_TABLES.items()
        ),
    ]
)

JOIN_FANOUT_AUDIT = _union_all(
    f"""SELECT '{table}' AS table_name, {join_key} AS join_id, order_rows, partner_rows,
               order_rows * partner_rows AS pair_count
        FROM (SELECT {join_key}, count(*) AS order_rows FROM landed_orders
              WHERE order_status = 'FINISHED' GROUP BY ALL)
        JOIN (SELECT {join_key}, count(*) AS partner_rows FROM landed_{table} WHERE {status_filter} GROUP BY ALL)
        USING ({join_key})
        WHERE pair_count > 1"""
    for table, (_, join_key, status_filter) in _JOINED_TABLES.items()
)

_IS_DATE_MISSING = "date IS NULL OR year IS NULL OR month IS NULL OR day IS NULL"
_MATCHING_PAYMENTS = """SELECT 1 FROM landed_payments p
                   WHERE p.payment_order_id = o.payment_order_id AND payment_status = 'PAID'"""

REPORT_EXCLUSION_AUDIT = f"""
    SELECT *, count(*) AS order_rows FROM (
        SELECT 'channel_report' AS job_name, ingest_date,
               CASE WHEN order_status IS DISTINCT FROM 'FINISHED' THEN 'not_finished'
                    WHEN c.channel_id IS NULL THEN 'unknown_channel'
                    WHEN NOT EXISTS (SELECT 1 FROM landed_deliveries d
                                     WHERE d.delivery_order_id = o.delivery_order_id
                                       AND delivery_status = 'DELIVERED') THEN 'no_partner'
                    WHEN {_IS_DATE_MISSING} THEN 'no_date'
                    WHEN channel_type IS NULL THEN 'no_category' ELSE 'reported' END AS outcome
        FROM {sql.with_order_date()} o LEFT JOIN {sql.latest_channels()} c ON o.channel_id = c.channel_id
        UNION ALL
        SELECT 'payment_report', ingest_date,
               CASE WHEN order_status IS DISTINCT FROM 'FINISHED' THEN 'not_finished'
                    WHEN NOT EXISTS ({_MATCHING_PAYMENTS}) THEN 'no_partner'
                    WHEN {_IS_DATE_MISSING} THEN 'no_date'
                    WHEN NOT EXISTS ({_MATCHING_PAYMENTS} AND payment_method IS NOT NULL) THEN 'no_category'
                    ELSE 'reported' END
        FROM {sql.with_order_date()} o)
    GROUP BY ALL"""

_ARRIVAL_LAGS = _union_all(
    [
        f"SELECT 'orders' AS table_name, (ingest_date - date)::INTEGER AS lag_days FROM {sql.with_order_date()}",
        *(
            f"""SELECT '{table}', (ingest_date - date)::INTEGER FROM landed_{table}
                JOIN (SELECT {join_key}, min(date) AS date FROM {sql.with_order_date()} GROUP BY ALL) USING ({join_key})"""
            for table, (_, join_key, _) in _JOINED_TABLES.items()
        ),
    ]
)

ARRIVAL_LAG_PROFILE = f"""
    SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY lag_days)
              / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
    FROM (SELECT *, count(*) AS row_count FROM ({_ARRIVAL_LAGS}) WHERE lag_days IS NOT NULL GROUP BY ALL)"""

ORDER_PAYMENT_RECONCILIATION = f"""
    SELECT payment_order_id, coalesce(due, 0) AS due_amount, coalesce(paid, 0) AS paid_amount,
           (round(paid_amount * 100) - round(due_amount * 100)) / 100 AS difference,
           CASE WHEN paid IS NULL THEN 'no_payment' WHEN due IS NULL THEN 'no_order'
                WHEN paid = due THEN 'settled' WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS outcome
    FROM (SELECT payment_order_id, {sql.money_sum("amount")} AS due
          FROM (SELECT *, unnest([order_amount, order_delivery_fee]) AS amount FROM {sql.latest("orders")})
          WHERE order_status = 'FINISHED' GROUP BY ALL)
    FULL JOIN (SELECT payment_order_id, {sql.money_sum("payment_amount")} AS paid
               FROM {sql.latest("payments")} WHERE payment_status = 'PAID' GROUP BY ALL)
    USING (payment_order_id)
    WHERE payment_order_id IS NOT NULL"""
