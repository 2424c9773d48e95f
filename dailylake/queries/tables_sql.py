"""DuckDB reference SQL for the queries in `tables`."""

from dailylake.queries import sql_parts as sql

FINISHED_ORDERS = f"""
    SELECT order_id, channel_id, delivery_order_id, payment_order_id, year, month, day, date,
           {sql.clean_select_list(["order_amount", "order_delivery_fee", "order_delivery_cost"])}
    FROM {sql.with_order_date()} WHERE order_status = 'FINISHED'"""

PARSE_ORDER_MOMENTS = f"""
    SELECT order_id, order_moment_created, {sql.CREATED_AT_EXPR} AS created_at, created_at::DATE AS date
    FROM landed_orders"""

LINKED_ORDER_GROUPS = """
    WITH RECURSIVE
    ties AS (SELECT a.order_id AS a, b.order_id AS b
             FROM landed_orders a JOIN landed_orders b USING (payment_order_id)
             UNION
             SELECT a.order_id, b.order_id
             FROM landed_orders a JOIN landed_orders b USING (delivery_order_id)),
    reach AS (SELECT order_id, order_id AS other FROM landed_orders WHERE order_id IS NOT NULL
              UNION
              SELECT order_id, b FROM reach JOIN ties ON other = a WHERE b IS NOT NULL)
    SELECT order_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

DELIVERED_ORDER_FACTS = f"""
    SELECT order_id, delivery_id, delivery_order_id, channel_id, channel_type, year, month, day, date,
           {sql.clean_select_list(sql.DELIVERY_MEASURES)}
    FROM {sql.join_channels(sql.delivered_pairs())}"""

PAID_ORDER_FACTS = f"""
    SELECT order_id, payment_id, payment_order_id, year, month, day, date, payment_method,
           {sql.clean_select_list(sql.PAYMENT_MEASURES)}
    FROM {sql.paid_pairs()}"""

CHANNEL_TYPE_HISTORY = """
    SELECT channel_id, ingest_date AS valid_from,
           lead(ingest_date) OVER (PARTITION BY channel_id ORDER BY ingest_date) AS valid_to, channel_type
    FROM (SELECT *
          FROM (SELECT channel_id, ingest_date, max(channel_type) AS channel_type
                FROM landed_channels WHERE channel_id IS NOT NULL GROUP BY ALL)
          WINDOW drops AS (PARTITION BY channel_id ORDER BY ingest_date)
          QUALIFY row_number() OVER drops = 1
               OR lag(channel_type) OVER drops IS DISTINCT FROM channel_type)"""

CURRENT_CHANNELS = f"""
    SELECT * FROM {sql.latest_channels()}
    JOIN (SELECT channel_id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
          FROM landed_channels GROUP BY ALL) USING (channel_id)"""

LATEST_ORDERS_UPSERT = f"SELECT * FROM {sql.latest('orders')}"

LANDING_RANGE_SCAN = (
    f"SELECT * FROM landed_deliveries WHERE ingest_date >= {sql.mark('channel_report')}"
)

ADVANCE_MARKS = """
    SELECT job_name, before::VARCHAR AS old_mark, greatest(before, tonight)::VARCHAR AS new_mark,
           CASE WHEN before IS NULL THEN 'inserted' WHEN tonight > before THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT job_name, max(run_date) AS before FROM job_runs GROUP BY ALL)
    FULL JOIN (SELECT unnest(['ingest', 'channel_report', 'payment_report']) AS job_name,
                      max(ingest_date) AS tonight
               FROM landed_orders HAVING count(*) > 0) USING (job_name)"""
