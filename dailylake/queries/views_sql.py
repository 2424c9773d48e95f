"""DuckDB reference SQL for the queries in `views` that have exact results."""

from dailylake.queries import sql_parts as sql

_DELIVERED_PAIRS = sql.join_channels(sql.delivered_pairs())
_PAID_PAIRS = f"(SELECT * FROM {sql.paid_pairs()} WHERE date IS NOT NULL AND payment_method IS NOT NULL)"
_PAIR_COUNT = ["count(*) AS pair_count"]

CHANNEL_MONTHLY_REPORT = sql.summarize(
    f"(SELECT * FROM {_DELIVERED_PAIRS} WHERE day IS NOT NULL AND date IS NOT NULL)",
    ["year", "month", "channel_type"],
    sql.DELIVERY_MEASURES,
    counts=_PAIR_COUNT,
)

PER_CHANNEL_DAILY_REPORT = sql.summarize(
    _DELIVERED_PAIRS,
    ["date", "channel_id", "channel_name", "channel_type"],
    sql.DELIVERY_MEASURES,
    counts=_PAIR_COUNT,
    may_be_null=["channel_name", "channel_type"],
)

CHANNEL_REPORT_HISTORIC_TYPE = sql.summarize(
    f"""(
        WITH drops AS (SELECT channel_id, ingest_date AS since, max(channel_type) AS kind
                       FROM landed_channels GROUP BY ALL),
             firsts AS (SELECT * FROM drops QUALIFY since = min(since) OVER (PARTITION BY channel_id))
        SELECT p.*, CASE WHEN d.since IS NULL THEN f.kind ELSE d.kind END AS channel_type
        FROM {sql.delivered_pairs()} p
        JOIN firsts f ON p.channel_id = f.channel_id
        ASOF LEFT JOIN drops d ON p.channel_id = d.channel_id AND p.date >= d.since)""",
    sql.CHANNEL_KEYS,
    sql.DELIVERY_MEASURES,
)

_ORDERS_WITH_DISTANCE = f"""(
    SELECT * FROM {sql.with_order_date(sql.latest("orders"))}
    JOIN (SELECT delivery_order_id, sum({sql.to_decimal("delivery_distance_meters")}) AS delivery_distance_meters
          FROM {sql.latest("deliveries")} WHERE delivery_status = 'DELIVERED' GROUP BY ALL)
    USING (delivery_order_id)
    WHERE order_status = 'FINISHED')"""

CHANNEL_REPORT_PER_ORDER = sql.summarize(
    sql.join_channels(_ORDERS_WITH_DISTANCE), sql.CHANNEL_KEYS, sql.DELIVERY_MEASURES
)

DELIVERY_MARGIN_BY_DISTANCE = sql.summarize(
    f"""(
        SELECT channel_type,
               CASE WHEN {sql.finite_or_null("delivery_distance_meters")} >= 0
                    THEN floor(delivery_distance_meters / 1000)::BIGINT END AS distance_km,
               {sql.to_decimal("order_delivery_fee")} - {sql.to_decimal("order_delivery_cost")} AS margin
        FROM {_DELIVERED_PAIRS})""",
    ["channel_type", "distance_km"],
    ["margin"],
    counts=[*_PAIR_COUNT, "count(*) FILTER (margin < 0) AS loss_count"],
    may_be_null=["distance_km"],
)

COST_PER_KM_SUMMARY = f"""
    SELECT date, channel_type, count(x) AS value_count, coalesce(sum(x), 0) AS cost_per_km_sum,
           avg(x) AS cost_per_km_mean, median(x) AS cost_per_km_median, min(x) AS cost_per_km_min,
           max(x) AS cost_per_km_max, stddev_samp(x) AS cost_per_km_std, var_samp(x) AS cost_per_km_var
    FROM (SELECT *, CASE WHEN isfinite(order_delivery_cost) AND {sql.finite_or_null("delivery_distance_meters")} > 0
                         THEN 1000 * order_delivery_cost / delivery_distance_meters END AS x
          FROM {_DELIVERED_PAIRS})
    WHERE date IS NOT NULL AND channel_type IS NOT NULL
    GROUP BY ALL"""

CHANNEL_PAYMENT_REPORT = sql.summarize(
    sql.join_channels(_PAID_PAIRS),
    ["date", "channel_type", "payment_method"],
    sql.PAYMENT_MEASURES,
    counts=_PAIR_COUNT,
)

PAYMENT_PERIOD_ROLLUP = sql.summarize(
    f"""(
        SELECT period, unnest([payment_method, NULL]) AS payment_method, payment_amount, payment_fee
        FROM (SELECT *, unnest([date::VARCHAR, left(date::VARCHAR, 7), left(date::VARCHAR, 4), 'ALL']) AS period
              FROM {_PAID_PAIRS}))""",
    ["period", "payment_method"],
    sql.PAYMENT_MEASURES,
    counts=_PAIR_COUNT,
    may_be_null=["payment_method"],
)

PAYMENT_ROLLING_WEEK = sql.summarize(
    f"""(
        SELECT d.date, d.payment_method, p.payment_amount
        FROM (SELECT DISTINCT date, payment_method FROM {_PAID_PAIRS}) d
        JOIN {_PAID_PAIRS} p ON d.payment_method = p.payment_method AND p.date BETWEEN d.date - 6 AND d.date)""",
    ["date", "payment_method"],
    ["payment_amount"],
    counts=_PAIR_COUNT,
)

DAILY_TOTAL_ANOMALIES = f"""
    SELECT *, abs(total - baseline_mean) > 3 * nullif(baseline_std, 0) AS unusual
    FROM (SELECT *, count(*) OVER earlier AS baseline_days, avg(total) OVER earlier AS baseline_mean,
                 stddev_samp(total) OVER earlier AS baseline_std
          FROM (SELECT date, payment_method, {sql.money_sum("payment_amount")} AS total
                FROM {_PAID_PAIRS} GROUP BY ALL)
          WINDOW earlier AS (PARTITION BY payment_method ORDER BY date
                             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

PAYMENT_FEE_RATES = """
    SELECT payment_method, count(*) AS row_count,
           CASE WHEN count(DISTINCT payment_amount) > 1
                THEN regr_intercept(payment_fee, payment_amount) END AS flat_fee,
           CASE WHEN count(DISTINCT payment_amount) > 1
                THEN regr_slope(payment_fee, payment_amount) END AS fee_rate,
           CASE WHEN count(DISTINCT payment_amount) > 1 AND count(DISTINCT payment_fee) > 1
                THEN regr_r2(payment_fee, payment_amount) END AS r_squared
    FROM landed_payments
    WHERE payment_status = 'PAID' AND payment_method IS NOT NULL
      AND isfinite(payment_amount) AND isfinite(payment_fee)
    GROUP BY ALL"""

_STORE_DAILY_SUMMARY = sql.summarize(
    sql.with_order_date(sql.landed("orders", "order_status = 'FINISHED'")),
    ["store_id", "date"],
    ["order_amount", "order_delivery_cost"],
)

ORDERED_STORE_SUMMARY = f"""
    SELECT store_id, date, row_number() OVER (ORDER BY store_id, date) AS position, * EXCLUDE (store_id, date)
    FROM ({_STORE_DAILY_SUMMARY}) ORDER BY store_id, date"""
