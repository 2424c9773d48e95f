"""DuckDB reference SQL for the queries in `reports`."""

from collections.abc import Sequence

from dailylake.queries import sql_parts as sql


def _channel_report(ingest_filter: str = "true", every_listing: bool = False) -> str:
    channels = sql.landed("channels", ingest_filter)
    pairs = sql.join_channels(
        sql.delivered_pairs(
            sql.landed("orders", ingest_filter), sql.landed("deliveries", ingest_filter)
        ),
        channels if every_listing else sql.latest_channels(channels),
    )
    return sql.summarize(pairs, sql.CHANNEL_KEYS, sql.DELIVERY_MEASURES)


def _payment_report(pairs: str) -> str:
    return sql.summarize(pairs, sql.PAYMENT_KEYS, sql.PAYMENT_MEASURES)


def _with_refreshed_flag(report_sql: str, affected_filter: str) -> str:
    return f"""
        SELECT r.*, a.year IS NOT NULL AS refreshed
        FROM ({report_sql}) r
        LEFT JOIN (SELECT DISTINCT year, month, day FROM {sql.with_order_date()} WHERE {affected_filter}) a
               ON (r.year, r.month, r.day) = (a.year, a.month, a.day)"""


def _join_run_windows(pairs: str, job_name: str) -> str:
    return f"""(
        SELECT * FROM {pairs} JOIN {sql.run_windows(job_name)}
        ON ingest_date BETWEEN window_start AND run_date AND partner_date BETWEEN window_start AND run_date)"""


def _replay_sql(pairs: str, keys: Sequence[str], measures: Sequence[str]) -> str:
    return f"""
        SELECT * EXCLUDE (run_date), run_date FROM ({sql.summarize(pairs, [*keys, "run_date"], measures)})
        QUALIFY run_date = max(run_date) OVER (PARTITION BY year, month, day)"""


_CHANNEL_MARK = sql.mark("channel_report")
_PAYMENT_MARK = sql.mark("payment_report")
_NEW_TO_CHANNELS = f"ingest_date >= {_CHANNEL_MARK}"
_NEW_TO_PAYMENTS = f"ingest_date >= {_PAYMENT_MARK}"

CHANNEL_DAILY_REPORT = _channel_report()

PAYMENT_DAILY_REPORT = _payment_report(sql.paid_pairs())

CHANNEL_WINDOW_REFRESH = _channel_report(_NEW_TO_CHANNELS, every_listing=True)

PAYMENT_WINDOW_REFRESH = _payment_report(
    sql.paid_pairs(
        sql.landed("orders", _NEW_TO_PAYMENTS), sql.landed("payments", _NEW_TO_PAYMENTS)
    )
)

CHANNEL_LATE_REFRESH = _with_refreshed_flag(
    CHANNEL_DAILY_REPORT,
    f"""{_NEW_TO_CHANNELS}
        OR delivery_order_id IN (SELECT delivery_order_id FROM landed_deliveries WHERE {_NEW_TO_CHANNELS})
        OR channel_id IN (
            SELECT channel_id FROM {sql.latest_channels()} n
            LEFT JOIN {sql.latest_channels(sql.landed("channels", f"NOT {_NEW_TO_CHANNELS}"))} b
            USING (channel_id)
            WHERE n.channel_type IS DISTINCT FROM b.channel_type)""",
)

PAYMENT_LATE_REFRESH = _with_refreshed_flag(
    PAYMENT_DAILY_REPORT,
    f"""{_NEW_TO_PAYMENTS}
        OR payment_order_id IN (SELECT payment_order_id FROM landed_payments WHERE {_NEW_TO_PAYMENTS})""",
)

CHANNEL_RUN_REPLAY = _replay_sql(
    f"""(SELECT p.*, c.channel_type FROM {_join_run_windows(sql.delivered_pairs(), "channel_report")} p
         JOIN landed_channels c ON p.channel_id = c.channel_id AND c.ingest_date BETWEEN window_start AND run_date)""",
    sql.CHANNEL_KEYS,
    sql.DELIVERY_MEASURES,
)

PAYMENT_RUN_REPLAY = _replay_sql(
    _join_run_windows(sql.paid_pairs(), "payment_report"),
    sql.PAYMENT_KEYS,
    sql.PAYMENT_MEASURES,
)

PAYMENT_CORRECTED_REPORT = _payment_report(
    sql.paid_pairs(sql.latest("orders"), sql.latest("payments"))
)

CHANNEL_REPORT_NULL_KEYS = sql.summarize(
    f"""(SELECT o.*, d.delivery_distance_meters, c.channel_type
         FROM {sql.with_order_date()} o
         JOIN landed_deliveries d ON o.delivery_order_id IS NOT DISTINCT FROM d.delivery_order_id
         JOIN (SELECT * FROM landed_channels
               QUALIFY row_number() OVER (PARTITION BY channel_id
                                          ORDER BY ingest_date DESC, channel_type DESC NULLS LAST) = 1) c
           ON o.channel_id IS NOT DISTINCT FROM c.channel_id
         WHERE order_status = 'FINISHED' AND delivery_status = 'DELIVERED')""",
    sql.CHANNEL_KEYS,
    sql.DELIVERY_MEASURES,
)

PAYMENT_REPORT_NULL_KEYS = _payment_report(
    sql.paid_pairs(equals="IS NOT DISTINCT FROM")
)

_CHANGED_STATISTIC_COUNT = " + ".join(
    f"(o.{measure}_{statistic} IS DISTINCT FROM n.{measure}_{statistic})::INTEGER"
    for measure in sql.DELIVERY_MEASURES
    for statistic in sql.STATISTICS
)

REPORT_RESTATEMENTS = f"""
    SELECT year, month, day, date, channel_type,
           CASE WHEN o.order_amount_sum IS NULL THEN 'added'
                WHEN n.order_amount_sum IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN {_CHANGED_STATISTIC_COUNT} END AS changed_statistics,
           o.order_amount_sum AS old_amount_sum, n.order_amount_sum AS new_amount_sum
    FROM ({_channel_report(f"ingest_date <= {_CHANNEL_MARK}")}) o
    FULL JOIN ({CHANNEL_DAILY_REPORT}) n USING (year, month, day, date, channel_type)
    WHERE {_CHANGED_STATISTIC_COUNT} > 0"""
