"""DuckDB reference queries that the tests use to verify batch job output."""

from tillmart.loading.sql import (
    INCOMING_LINES_CTE,
    INCOMING_ORDERS_CTE,
    INCOMING_USERS_CTE,
)
from tillmart.plans.sql import (
    CUSTOMER_METRICS_CTE,
    DIM_USERS_SQL,
    FCT_SALES_SQL,
    KPI_CATEGORY_SALES_SQL,
    KPI_DAILY_SALES_SQL,
    SALES_CTE,
    CUSTOMER_SEGMENT_EXPR,
)
from tillmart.quality.sql import TEST_REPORT_SQL
from tillmart.sources.schemas import SHOP_TABLES

EXTRACT_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, '{column.name}' AS column_name, {ordinal} AS ordinal,"
    f" '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,"
    f" count(*) - count({column.name}) AS null_count FROM {table.name}"
    for table in SHOP_TABLES
    for ordinal, column in enumerate(table.schema, 1)
)

MART_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart, count(*) AS row_count,"
    f" coalesce(sum({revenue_column}), 0)::DECIMAL(18, 2) AS revenue_total,"
    f" coalesce({order_count_expr}, 0)::BIGINT AS order_count FROM ({model_sql})"
    for mart, revenue_column, order_count_expr, model_sql in (
        ("fct_sales", "revenue", "count(DISTINCT order_id)", FCT_SALES_SQL),
        ("dim_users", "total_spent", "sum(total_orders)", DIM_USERS_SQL),
        ("kpi_daily_sales", "total_revenue", "sum(total_orders)", KPI_DAILY_SALES_SQL),
        (
            "kpi_category_sales",
            "total_revenue",
            "sum(total_orders)",
            KPI_CATEGORY_SALES_SQL,
        ),
    )
)

SELECTED_MODELS_SQL = f"""
WITH sizes(model, materialized, row_count) AS (
    SELECT mart, 'table', row_count FROM ({MART_TOTALS_SQL})
    UNION ALL SELECT 'stg_users', 'view', count(*) FROM shop_users
    UNION ALL SELECT 'stg_products', 'view', count(*) FROM shop_products WHERE price > 0
    UNION ALL SELECT 'stg_orders', 'view', count(*) FROM shop_orders
    UNION ALL SELECT 'stg_order_items', 'view', count(*) FROM shop_order_lines
    UNION ALL SELECT 'int_order_aggregates', 'ephemeral', NULL)
SELECT 'staging' AS selector, * FROM sizes WHERE materialized = 'view'
UNION ALL SELECT 'marts', * FROM sizes WHERE materialized = 'table'
UNION ALL SELECT '+kpi_daily_sales', * FROM sizes
          WHERE model NOT IN ('stg_users', 'dim_users', 'kpi_category_sales')
"""

RUN_SUMMARY_SQL = f"""
SELECT 'build' AS stage, mart AS target, row_count AS amount, 'pass' AS status
FROM ({MART_TOTALS_SQL})
UNION ALL
SELECT if(table_name IS NULL, 'run', 'test'), coalesce(table_name, 'all'),
       count(*) FILTER (failures > 0), if(max(failures) > 0, 'fail', 'pass')
FROM ({TEST_REPORT_SQL}) GROUP BY ROLLUP (table_name)
"""

GATED_RUNS_SQL = f"""
WITH report AS ({TEST_REPORT_SQL}),
gates(run_no, failed_tests) AS (
    SELECT 1, count(*) FROM report WHERE failures > 0 AND table_name = 'fct_sales'
    UNION ALL SELECT 2, count(*) FROM report WHERE failures > 0),
runs AS (
    SELECT *, failed_tests = 0 AS published,
           max(run_no) FILTER (failed_tests = 0) OVER (ORDER BY run_no) AS visible_run
    FROM gates)
SELECT run_no, mart, failed_tests, published, visible_run,
       if(visible_run IS NULL, NULL, row_count) AS visible_rows
FROM runs JOIN (SELECT *, unnest([1, 2]) AS run_no FROM ({MART_TOTALS_SQL})) USING (run_no)
"""

_MERGED_LINES_CTE = f"""
{INCOMING_LINES_CTE},
merged_lines AS (
    FROM shop_order_lines UNION ALL SELECT order_id, product_id, quantity FROM new_lines)
"""

MERGED_SALES_SQL = f"""
WITH {_MERGED_LINES_CTE}
SELECT sales_id, if(seq IS NULL, 'update', 'insert') AS action, order_id, product_id, revenue,
       order_total, unique_products_count, total_items_count
FROM ({FCT_SALES_SQL.replace("shop_order_lines", "merged_lines")})
LEFT JOIN new_lines USING (order_id, product_id)
WHERE order_id IN (SELECT order_id FROM new_lines)
"""

SALES_PER_DATE_SQL = f"""
WITH {SALES_CTE}
SELECT order_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       sum(revenue)::DECIMAL(18, 2) AS revenue, min(order_timestamp) AS first_timestamp,
       max(order_timestamp) AS last_timestamp
FROM sales GROUP BY 1
"""

SALES_PER_CUSTOMER_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, count(*) AS row_count, sum(revenue)::DECIMAL(18, 2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales GROUP BY 1
"""

EXPORTED_ROWS_SQL = f"""
SELECT mart, row_count AS source_rows, row_count AS exported_rows FROM ({MART_TOTALS_SQL})
"""

SEGMENTS_AFTER_LOAD_SQL = f"""
WITH {_MERGED_LINES_CTE}, {SALES_CTE.replace("shop_order_lines", "merged_lines")}, {CUSTOMER_METRICS_CTE},
{INCOMING_USERS_CTE}, {INCOMING_ORDERS_CTE},
accounts AS (
    SELECT spent, coalesce(total_orders, 0)
           + (SELECT count(*) FROM new_orders n WHERE n.user_id = u.id) AS orders
    FROM shop_users u LEFT JOIN buyers ON customer_id = id
    UNION ALL SELECT NULL, 0 FROM new_users)
SELECT {CUSTOMER_SEGMENT_EXPR} AS customer_segment, count(*) AS user_count,
       sum(orders)::BIGINT AS total_orders, coalesce(sum(spent), 0)::DECIMAL(18, 2) AS total_spent
FROM accounts GROUP BY 1
"""
