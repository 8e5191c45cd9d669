"""Reference DuckDB SQL for the models, run on the shop tables to cross-check results in tests."""

from tillmart.clock import DEFAULT_REPORTING_TIME

TODAY = f"DATE '{DEFAULT_REPORTING_TIME:%Y-%m-%d}'"
NOW = f"TIMESTAMP '{DEFAULT_REPORTING_TIME:%Y-%m-%d %H:%M:%S}'"

# Derives the customer segment from a column named ``spent``.
CUSTOMER_SEGMENT_EXPR = """
CASE WHEN spent >= 50000 THEN 'VIP' WHEN spent >= 10000 THEN 'Regular'
     WHEN spent >= 1000 THEN 'Occasional' WHEN spent IS NOT NULL THEN 'New' ELSE 'No purchases' END
"""

USERS_CTE = f"""
people AS (
    SELECT id AS user_id, name AS first_name, surname AS last_name,
           name || ' ' || surname AS full_name, email, birthdate,
           year(age({TODAY}, birthdate))::INT AS age,
           CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18-25'
                WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50'
                WHEN age >= 51 THEN '50+' ELSE 'Unknown' END AS age_group
    FROM shop_users)
"""

PRODUCTS_CTE = """
goods AS (
    SELECT id AS product_id, name AS product_name, category, price, description,
           CASE WHEN price < 1000 THEN 'Budget' WHEN price BETWEEN 1000 AND 5000 THEN 'Standard'
                WHEN price BETWEEN 5001 AND 20000 THEN 'Premium' ELSE 'Luxury' END AS price_category
    FROM shop_products WHERE price > 0)
"""

ALL_LINES_CTE = f"""
{PRODUCTS_CTE},
all_lines AS (
    SELECT order_id, product_id, product_name, category, price_category,
           if(l.quantity < 1, 1, l.quantity) AS quantity, price AS unit_price,
           (if(l.quantity < 1, 1, l.quantity) * price)::DECIMAL(18, 2) AS revenue
    FROM shop_order_lines l LEFT JOIN goods USING (product_id))
"""

# Orders with calendar attributes, and their sales, parameterized by the orders table name.
SALES_CTE_TEMPLATE = f"""
{ALL_LINES_CTE},
dated AS (
    SELECT id AS order_id, user_id AS customer_id, order_timestamp,
           order_timestamp::DATE AS order_date, hour(order_timestamp)::INT AS order_hour,
           dayofweek(order_timestamp)::INT AS order_day_of_week, delivery_city,
           CASE WHEN month(order_timestamp) IN (12, 1, 2) THEN 'Winter'
                WHEN month(order_timestamp) <= 5 THEN 'Spring'
                WHEN month(order_timestamp) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season
    FROM {{orders}}),
sales AS (
    SELECT md5(order_id || '-' || product_id) AS sales_id, *
    FROM dated JOIN all_lines USING (order_id) WHERE unit_price IS NOT NULL)
"""

SALES_CTE = SALES_CTE_TEMPLATE.format(orders="shop_orders")

ORDER_TOTALS_CTE = """
order_totals AS (
    SELECT order_id, sum(revenue)::DECIMAL(18, 2) AS order_total,
           count(DISTINCT product_id) AS unique_products_count,
           sum(quantity)::BIGINT AS total_items_count,
           sum(unit_price)::DOUBLE / count(unit_price) AS avg_product_price
    FROM all_lines GROUP BY ALL)
"""

CUSTOMER_METRICS_CTE = """
buyers AS (
    SELECT * FROM (
        SELECT customer_id, count(*) AS total_orders, min(order_date) AS first_order_date,
               max(order_date) AS last_order_date
        FROM dated GROUP BY ALL)
    LEFT JOIN (
        SELECT customer_id, sum(revenue)::DECIMAL(18, 2) AS spent,
               sum(revenue)::DOUBLE / count(DISTINCT order_id) AS mean_order
        FROM sales WHERE revenue IS NOT NULL GROUP BY ALL) USING (customer_id))
"""

DAILY_KPIS_SELECT = """
SELECT order_date, orders AS total_orders, customers AS unique_customers,
       takings::DECIMAL(18, 2) AS total_revenue, units::BIGINT AS total_items_sold,
       takings::DOUBLE / valued AS avg_revenue_per_order,
       units::DOUBLE / valued AS avg_items_per_order,
       takings::DOUBLE / customers AS revenue_per_customer
FROM (SELECT order_date, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS customers, sum(revenue) AS takings,
             sum(quantity) AS units, count(revenue) AS valued
      FROM sales GROUP BY ALL)
"""

STG_USERS_SQL = f"WITH {USERS_CTE} SELECT *, {NOW} AS loaded_at FROM people"

STG_PRODUCTS_SQL = f"WITH {PRODUCTS_CTE} SELECT *, {NOW} AS loaded_at FROM goods"

STG_ORDERS_SQL = f"WITH {SALES_CTE} SELECT *, {NOW} AS loaded_at FROM dated"

STG_ORDER_ITEMS_SQL = f"""
SELECT *, if(quantity < 1, 1, quantity) AS cleaned_quantity, {NOW} AS loaded_at
FROM shop_order_lines
"""

INT_ORDER_AGGREGATES_SQL = (
    f"WITH {ALL_LINES_CTE}, {ORDER_TOTALS_CTE} SELECT * FROM order_totals"
)

INT_USER_METRICS_SQL = f"""
WITH {SALES_CTE}, {CUSTOMER_METRICS_CTE}
SELECT customer_id, total_orders, spent AS total_spent, mean_order AS avg_order_value,
       first_order_date, last_order_date,
       date_trunc('month', last_order_date)::TIMESTAMP AS last_order_month
FROM buyers
"""

FCT_SALES_SQL = f"""
WITH {SALES_CTE}, {ORDER_TOTALS_CTE}
SELECT sales_id, order_id, customer_id, order_timestamp, order_date, order_hour, order_day_of_week,
       season, delivery_city, product_id, product_name, category, price_category, quantity,
       unit_price, revenue, order_total, unique_products_count, total_items_count,
       {NOW} AS updated_at
FROM sales JOIN order_totals USING (order_id)
"""

DIM_USERS_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE}, {CUSTOMER_METRICS_CTE}
SELECT people.*, coalesce(total_orders, 0) AS total_orders,
       coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent,
       coalesce(mean_order, 0) AS avg_order_value, first_order_date, last_order_date,
       {CUSTOMER_SEGMENT_EXPR} AS customer_segment, {NOW} AS loaded_at
FROM people LEFT JOIN buyers ON customer_id = user_id
"""

KPI_DAILY_SALES_SQL = f"WITH {SALES_CTE} {DAILY_KPIS_SELECT}"

KPI_CATEGORY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT category, orders AS total_orders, takings::DECIMAL(18, 2) AS total_revenue,
       units::BIGINT AS total_items_sold, takings::DOUBLE / valued AS avg_revenue_per_order,
       products AS unique_products, takings::DOUBLE / units AS avg_price_per_item
FROM (SELECT category, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
             sum(revenue) AS takings, sum(quantity) AS units, count(revenue) AS valued
      FROM sales GROUP BY ALL)
"""

MART_SQL = {
    "fct_sales": FCT_SALES_SQL,
    "dim_users": DIM_USERS_SQL,
    "kpi_daily_sales": KPI_DAILY_SALES_SQL,
    "kpi_category_sales": KPI_CATEGORY_SALES_SQL,
}
