"""Batch DuckDB reference queries that the tests use to verify each stream's final table."""

from tillmart.cdc.sql import CURRENT_ORDERS_CTE, MESSAGES_CTE
from tillmart.loading.sql import INCOMING_LINES_CTE, INCOMING_USERS_CTE
from tillmart.plans.sql import (
    CUSTOMER_METRICS_CTE,
    DAILY_KPIS_SELECT,
    MART_SQL,
    SALES_CTE,
    SALES_CTE_TEMPLATE,
    CUSTOMER_SEGMENT_EXPR,
)

_CURRENT_SALES = (
    f"{CURRENT_ORDERS_CTE}, {SALES_CTE_TEMPLATE.format(orders='current_orders')}"
)

RAW_MESSAGES_SQL = "SELECT *, broker_time::DATE AS landing_date FROM order_changes"

ORDER_EVENTS_SQL = f"WITH {MESSAGES_CTE} SELECT * FROM changes"

QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, reason, msg_key, msg_value FROM messages WHERE reason IS NOT NULL
"""

LATEST_ORDERS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT order_id, user_id, order_timestamp, delivery_city, msg_partition, msg_offset
FROM latest WHERE NOT is_deleted
"""

MERGED_ORDERS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM current_orders"

CURRENT_SALES_SQL = f"""
WITH {_CURRENT_SALES}
SELECT sales_id, order_id, product_id, customer_id, order_date, delivery_city, quantity, revenue
FROM sales
"""

CURRENT_DAILY_SALES_SQL = f"WITH {_CURRENT_SALES} {DAILY_KPIS_SELECT}"

DAILY_SALES_WITH_LATE_LINES_SQL = f"""
WITH {INCOMING_LINES_CTE},
grown_lines AS (
    FROM shop_order_lines UNION ALL SELECT order_id, product_id, quantity FROM new_lines)
FROM (WITH shop_order_lines AS (FROM grown_lines), {SALES_CTE} {DAILY_KPIS_SELECT})
"""

CURRENT_CATEGORY_SALES_SQL = f"""
WITH {_CURRENT_SALES}
SELECT date_trunc('month', order_date)::DATE AS order_month, category,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS unique_products,
       sum(revenue)::DECIMAL(18, 2) AS total_revenue, sum(quantity)::BIGINT AS total_items_sold
FROM sales GROUP BY 1, 2
"""

CURRENT_SEGMENTS_SQL = f"""
WITH {_CURRENT_SALES}, {CUSTOMER_METRICS_CTE}
SELECT id AS user_id, coalesce(total_orders, 0) AS total_orders, last_order_date,
       coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent, {CUSTOMER_SEGMENT_EXPR} AS customer_segment
FROM shop_users LEFT JOIN buyers ON customer_id = id
"""

HOURLY_CHANGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', broker_time) AS hour_start,
       count(*) FILTER (reason IS NULL AND msg_value IS NOT NULL) AS writes,
       count(*) FILTER (reason IS NULL AND msg_value IS NULL) AS deletes,
       count(reason) AS malformed,
       count(DISTINCT order_id) FILTER (reason IS NULL) AS orders_touched,
       sum(copies - 1)::BIGINT AS redelivered
FROM messages GROUP BY 1
"""

NEW_USERS_SQL = f"""
WITH {INCOMING_USERS_CTE} SELECT seq, name, surname, email, birthdate, attempts FROM new_users
"""

LINE_MATCHES_SQL = f"""
WITH {MESSAGES_CTE},
sightings AS (
    SELECT order_id, min(broker_time) AS order_seen FROM changes WHERE NOT is_deleted GROUP BY 1)
SELECT DISTINCT seq, order_id, product_id, order_seen,
       if(order_seen IS NULL, 'waiting', 'matched') AS status,
       if(order_seen < batch_time, 0, (epoch_us(order_seen) - epoch_us(batch_time)) // 1000000)
           AS wait_seconds
FROM incoming_order_lines LEFT JOIN sightings USING (order_id)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
"""

_LINES_WITH_EARLY_ARRIVALS = """
lines_so_far AS (
    FROM shop_order_lines
    UNION ALL
    SELECT DISTINCT order_id, product_id, quantity
    FROM incoming_order_lines ANTI JOIN shop_order_lines USING (order_id, product_id)
    WHERE order_id IS NOT NULL AND product_id IN (SELECT id FROM shop_products)
      AND coalesce(quantity, 1) > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY order_id, product_id))
"""

# The full contents of each mart after applying the order changes and incoming order lines.
STREAMED_MART_SQL = {mart: f"""
    WITH {CURRENT_ORDERS_CTE}, {_LINES_WITH_EARLY_ARRIVALS}
    FROM (WITH shop_orders AS (FROM current_orders), shop_order_lines AS (FROM lines_so_far)
          FROM ({statement}))""" for mart, statement in MART_SQL.items()}

STREAMED_MART_SLICES_SQL = f"""
SELECT mart, slice, row_count, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue_total,
       orders::BIGINT AS order_count
FROM (
    SELECT 'fct_sales', season, count(*), sum(revenue), count(DISTINCT order_id)
    FROM ({STREAMED_MART_SQL["fct_sales"]}) GROUP BY 2
    UNION ALL SELECT 'dim_users', customer_segment, count(*), sum(total_spent), sum(total_orders)
    FROM ({STREAMED_MART_SQL["dim_users"]}) GROUP BY 2
    UNION ALL SELECT 'kpi_daily_sales', order_date::TEXT, 1, total_revenue, total_orders
    FROM ({STREAMED_MART_SQL["kpi_daily_sales"]})
    UNION ALL SELECT 'kpi_category_sales', category, 1, total_revenue, total_orders
    FROM ({STREAMED_MART_SQL["kpi_category_sales"]})
) slices (mart, slice, row_count, revenue, orders)
"""
