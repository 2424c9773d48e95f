"""DuckDB reference SQL for the output tables of `streams` once all rows have arrived."""

from dailylake.queries import sql_parts as sql
from dailylake.queries.reports_sql import PAYMENT_DAILY_REPORT

STREAM_PAYMENT_REPORT = PAYMENT_DAILY_REPORT

STREAM_CHANNEL_TOTALS = sql.summarize(
    sql.join_channels(sql.delivered_pairs()),
    ["date", "channel_type"],
    ["order_amount", "delivery_distance_meters"],
    counts=["count(*) AS pair_count"],
    statistics=["sum", "mean", "min", "max", "std"],
)

STREAM_DISTINCT_PAYMENTS = f"""
    SELECT {sql.clean_select_list(sql.COLUMNS["payments"])}, min(ingest_date) AS first_ingest_date
    FROM landed_payments GROUP BY ALL"""

STREAM_ORDER_DELIVERY_MATCH = f"""
    SELECT order_id, delivery_id, delivery_order_id, ingest_date AS order_ingest_date,
           (partner_date - ingest_date)::INTEGER AS wait_days,
           {sql.clean_select_list(["order_amount", "delivery_distance_meters"])}
    FROM {sql.delivered_pairs()} WHERE abs(wait_days) <= 7"""

STREAM_UNPAID_ORDERS = f"""
    SELECT order_id, payment_order_id, {sql.clean_select_list(["order_amount"])}, ingest_date, ingest_date + 7 AS deadline
    FROM landed_orders o
    WHERE order_status = 'FINISHED'
      AND deadline < (SELECT max(ingest_date) FROM landed_orders)
      AND deadline < (SELECT max(ingest_date) FROM landed_payments)
      AND NOT EXISTS (SELECT 1 FROM landed_payments p
                      WHERE p.payment_status = 'PAID' AND p.payment_order_id = o.payment_order_id
                        AND abs(p.ingest_date - o.ingest_date) <= 7)"""
