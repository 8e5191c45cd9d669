"""Reference DuckDB SQL for the reports, used by the tests to cross-check results."""

from tillmart.loading.sql import CATALOG_CTE
from tillmart.plans.sql import (
    CUSTOMER_METRICS_CTE,
    USERS_CTE,
    SALES_CTE,
    CUSTOMER_SEGMENT_EXPR,
    TODAY,
)

_REVENUE = "sum(revenue)::DECIMAL(18, 2)"
_REVENUE_OR_ZERO = "coalesce(sum(revenue), 0)::DECIMAL(18, 2)"

CATEGORY_PROFILE_SQL = """
SELECT category, n AS product_count, low AS min_price, high AS max_price,
       (sign(cents) * ((abs(cents) + 50 * priced) // (100 * priced)))::BIGINT AS avg_price,
       (rank() OVER (ORDER BY n DESC))::INT AS size_rank
FROM (SELECT category, count(*) AS n, min(price) AS low, max(price) AS high,
             (sum(price) * 100)::HUGEINT AS cents, nullif(count(price), 0) AS priced
      FROM shop_products GROUP BY 1)
"""

FIRST_PRODUCTS_SQL = """
SELECT * EXCLUDE (description) FROM shop_products QUALIFY row_number() OVER (ORDER BY id) <= 10
"""

PRICE_RESTATEMENT_SQL = f"""
WITH {SALES_CTE}, {CATALOG_CTE}
SELECT g.product_id, g.price AS old_price, e.price AS new_price,
       coalesce(sold, 0)::BIGINT AS units, (units * g.price)::DECIMAL(18, 2) AS revenue_before,
       (units * e.price)::DECIMAL(18, 2) AS revenue_after
FROM goods g JOIN first_entries e ON e.name = g.product_name AND e.price <> g.price
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM sales GROUP BY 1) USING (product_id)
"""

TOP_PRODUCTS_SQL = f"""
WITH {SALES_CTE}
SELECT product_id, category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, product_id))::INT
           AS place,
       product_name, sum(quantity)::BIGINT AS total_items_sold, {_REVENUE} AS total_revenue,
       sum(revenue)::DOUBLE / sum(sum(revenue)) OVER (PARTITION BY category) AS category_share
FROM sales WHERE revenue IS NOT NULL GROUP BY product_id, category, product_name
QUALIFY place <= 10
"""

ABC_CLASSES_SQL = f"""
WITH {SALES_CTE},
earned AS (
    SELECT product_id, {_REVENUE_OR_ZERO} AS total_revenue
    FROM goods LEFT JOIN sales USING (product_id) GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER w AS place, sum(total_revenue) OVER w AS through,
           sum(total_revenue) OVER () AS total
    FROM earned WINDOW w AS (ORDER BY total_revenue DESC, product_id))
SELECT product_id, total_revenue, place, through::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN through - total_revenue < 0.80 * total THEN 'A'
            WHEN through - total_revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

DAYS_BY_DATE_DESC_SQL = f"""
WITH {SALES_CTE}
SELECT order_date, (row_number() OVER (ORDER BY order_date DESC))::INT AS row_no,
       count(DISTINCT order_id) AS total_orders, {_REVENUE} AS total_revenue
FROM sales GROUP BY 1 ORDER BY row_no
"""

CATEGORIES_BY_REVENUE_SQL = f"""
WITH {SALES_CTE}
SELECT category, (rank() OVER (ORDER BY sum(revenue) DESC NULLS FIRST))::INT AS revenue_rank,
       {_REVENUE} AS total_revenue, sum(quantity)::BIGINT AS total_items_sold
FROM sales GROUP BY 1 ORDER BY revenue_rank
"""

LATEST_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT sales_id, (row_number() OVER (ORDER BY order_timestamp DESC, sales_id))::INT AS row_no,
       order_id, customer_id, order_timestamp, product_id, product_name, quantity, unit_price,
       revenue
FROM sales QUALIFY row_no <= 20
"""

LATENESS_PROFILE_SQL = """
SELECT days_late, count(*) AS order_count, count(DISTINCT placed) AS order_dates,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT DISTINCT seq, order_timestamp::DATE AS placed,
             (batch_time::DATE - placed)::INT AS days_late
      FROM incoming_orders WHERE order_timestamp IS NOT NULL)
GROUP BY 1
"""

SALES_BY_CITY_SQL = f"""
WITH {SALES_CTE}
SELECT nullif(lower(trim(delivery_city, ' ')), '') AS city,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       {_REVENUE} AS total_revenue,
       sum(revenue)::DOUBLE / sum(sum(revenue)) OVER () AS revenue_share
FROM sales GROUP BY 1
"""

SALES_BY_WEEKDAY_HOUR_SQL = f"""
WITH {SALES_CTE},
week AS (
    SELECT (range // 24)::INT AS order_day_of_week, (range % 24)::INT AS order_hour FROM range(168))
SELECT order_day_of_week, order_hour, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_items_sold, {_REVENUE_OR_ZERO} AS total_revenue
FROM week LEFT JOIN sales USING (order_day_of_week, order_hour) GROUP BY 1, 2
"""

SALES_CUBE_SQL = f"""
WITH {SALES_CTE}
SELECT grouping(season, category, price_category)::INT AS rolled_up, season, category,
       price_category, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, {_REVENUE} AS total_revenue
FROM sales GROUP BY CUBE (season, category, price_category) HAVING count(*) > 0
"""

DAILY_TREND_SQL = f"""
WITH {SALES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM sales),
days AS (
    SELECT order_date, {_REVENUE_OR_ZERO} AS total_revenue
    FROM calendar LEFT JOIN sales USING (order_date) GROUP BY 1)
SELECT *, avg(total_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS mean_7d,
       (sum(total_revenue) OVER (PARTITION BY last_day(order_date) ORDER BY order_date))
           ::DECIMAL(18, 2) AS month_to_date,
       total_revenue::DOUBLE / nullif(lag(total_revenue, 7) OVER (ORDER BY order_date), 0)
           AS week_ratio
FROM days
"""

SALES_BY_SEGMENT_AND_AGE_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE}, {CUSTOMER_METRICS_CTE}
SELECT {CUSTOMER_SEGMENT_EXPR} AS customer_segment, age_group, category,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_id) AS total_orders,
       {_REVENUE} AS total_revenue
FROM sales JOIN buyers USING (customer_id) JOIN people ON user_id = customer_id GROUP BY 1, 2, 3
"""

COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
          FROM dated GROUP BY 1))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, {_REVENUE_OR_ZERO} AS total_revenue
FROM dated JOIN cohorts USING (customer_id) LEFT JOIN all_lines USING (order_id) GROUP BY 1, 2, 3
"""

RECENCY_FREQUENCY_SPEND_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, ({TODAY} - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS frequency, {_REVENUE_OR_ZERO} AS monetary
FROM sales GROUP BY 1
"""

RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RECENCY_FREQUENCY_SPEND_SQL})
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH {SALES_CTE},
days AS (
    SELECT customer_id, order_date AS move_date,
           sum(sum(revenue)) OVER (PARTITION BY customer_id ORDER BY order_date) AS spent
    FROM sales GROUP BY 1, 2)
SELECT customer_id, move_date,
       lag(segment, 1, 'No purchases') OVER (PARTITION BY customer_id ORDER BY move_date)
           AS from_segment,
       segment AS to_segment, spent::DECIMAL(18, 2) AS spent_so_far
FROM (SELECT *, {CUSTOMER_SEGMENT_EXPR} AS segment FROM days) QUALIFY from_segment <> to_segment
"""

DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE
accounts AS (
    SELECT id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(name, ' ')), '') AS name,
           nullif(lower(trim(surname, ' ')), '') AS surname,
           nullif(birthdate, DATE '1900-01-01') AS birthdate
    FROM shop_users),
links AS (
    SELECT a.id AS one, b.id AS other FROM accounts a JOIN accounts b USING (email)
    UNION SELECT a.id, b.id FROM accounts a JOIN accounts b USING (name, surname, birthdate)),
reached(user_id, id) AS (
    SELECT id, id FROM accounts UNION SELECT user_id, other FROM reached JOIN links ON one = id)
SELECT user_id, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM shop_order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       together / a.baskets AS confidence_ab, together / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.baskets, b.baskets HAVING together >= 5
"""

FREQUENT_SETS_SQL = """
WITH RECURSIVE
total AS (SELECT count(DISTINCT order_id) AS baskets FROM shop_order_lines),
needed AS (SELECT greatest(10, baskets * 0.002) FROM total),
common AS (
    SELECT order_id, product_id FROM shop_order_lines
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)),
found(order_id, product_ids, set_size, last_id) AS (
    SELECT order_id, product_id::VARCHAR, 1, product_id FROM common
    UNION ALL
    SELECT order_id, product_ids || ',' || product_id, set_size + 1, product_id
    FROM found JOIN common USING (order_id) WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM needed))
SELECT product_ids, set_size, count(*) AS basket_count, count(*) / (FROM total) AS support
FROM found WHERE set_size > 1 GROUP BY 1, 2
"""
