"""The data tests and audits in plain DuckDB SQL, as a cross-check for the tests."""

from tillmart.plans.sql import (
    CUSTOMER_METRICS_CTE,
    NOW,
    USERS_CTE,
    SALES_CTE,
    CUSTOMER_SEGMENT_EXPR,
)

_LINE_KEY = "order_id || '-' || product_id"

_NOT_NULL_COLUMNS = (
    *(("shop_users", name, "id") for name in ("id", "name", "email")),
    *(("shop_products", name, "id") for name in ("id", "price")),
    *(("shop_orders", name, "id") for name in ("id", "user_id", "order_timestamp")),
    *(
        ("shop_order_lines", name, _LINE_KEY)
        for name in ("order_id", "product_id", "quantity")
    ),
)
_UNIQUE_COLUMNS = (
    ("shop_users", "id"),
    ("shop_products", "id"),
    ("shop_products", "name"),
    ("shop_orders", "id"),
)

_union = "\nUNION ALL\n".join

NULL_CELLS_SQL = _union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, ({key})::VARCHAR AS row_key"
    f" FROM {table} WHERE {name} IS NULL"
    for table, name, key in _NOT_NULL_COLUMNS
)

DUPLICATE_VALUES_SQL = _union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS repeated_value,"
    f" count({name}) AS n_records FROM {table} GROUP BY {name} HAVING n_records > 1"
    for table, name in (*_UNIQUE_COLUMNS, ("shop_users", "email"))
)

_FAILURE_COUNTS_SQL = _union(
    [
        *(
            f"SELECT 'not_null', '{table}', '{name}', count(*) - count({name}) FROM {table}"
            for table, name, _ in _NOT_NULL_COLUMNS
        ),
        *(
            f"SELECT 'unique', '{table}', '{name}', count(*) FILTER (n > 1)"
            f" FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})"
            for table, name in (*_UNIQUE_COLUMNS, ("fct_sales", "sales_id"))
        ),
        "SELECT 'positive', 'fct_sales', 'revenue', count(*) FILTER (revenue <= 0) FROM fct_sales",
    ]
)

TEST_REPORT_SQL = f"""
WITH {SALES_CTE}, fct_sales AS (FROM sales),
tests(check_name, table_name, column_name, failures) AS ({_FAILURE_COUNTS_SQL})
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM tests
"""

NON_POSITIVE_CELLS_SQL = f"""
SELECT 'shop_products' AS table_name, id::VARCHAR AS row_key, 'price' AS column_name,
       price AS bad_value
FROM shop_products WHERE price <= 0
UNION ALL
SELECT 'shop_order_lines', {_LINE_KEY}, 'quantity', quantity::DECIMAL(12, 2)
FROM shop_order_lines WHERE quantity <= 0
"""

LONG_TEXTS_SQL = _union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, id AS row_id,"
    f" length({name})::INT AS text_length FROM {table} WHERE text_length > 50"
    for table, names in (
        ("shop_users", ("name", "surname", "email")),
        ("shop_products", ("name", "category")),
        ("shop_orders", ("delivery_city",)),
    )
    for name in names
)

ORPHANS_SQL = _union(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, ({key})::VARCHAR AS row_key,"
    f" {name} AS missing_id FROM {table} WHERE {name} NOT IN (SELECT id FROM {parent})"
    for table, name, key, parent in (
        ("shop_orders", "user_id", "id", "shop_users"),
        ("shop_order_lines", "order_id", _LINE_KEY, "shop_orders"),
        ("shop_order_lines", "product_id", _LINE_KEY, "shop_products"),
    )
)

NON_POSITIVE_REVENUE_SQL = f"""
WITH {SALES_CTE}
SELECT * FROM (
    SELECT 'raw' AS version, order_id, product_id, quantity, price AS unit_price,
           (quantity * price)::DECIMAL(18, 2) AS revenue
    FROM shop_order_lines JOIN shop_orders o ON o.id = order_id
    JOIN shop_products p ON p.id = product_id
    UNION ALL SELECT 'staged', order_id, product_id, quantity, unit_price, revenue FROM sales)
WHERE NOT revenue > 0
"""

DUPLICATE_SALES_IDS_SQL = f"""
SELECT md5({_LINE_KEY}) AS sales_id, count(*) AS duplicate_count
FROM (SELECT order_id, product_id FROM shop_order_lines
      UNION ALL SELECT order_id, product_id FROM incoming_order_lines)
WHERE order_id IN (SELECT id FROM shop_orders)
  AND product_id IN (SELECT id FROM shop_products WHERE price > 0)
GROUP BY 1 HAVING duplicate_count > 1
"""

_KEY_SUMMARY_SQL = _union(
    f"SELECT '{name}', count(*), count(*) - count(k), count(DISTINCT k),"
    f" count(DISTINCT k) FILTER (n > 1)"
    f" FROM (SELECT {key} AS k, count(*) OVER (PARTITION BY {key}) AS n FROM {table})"
    for name, table, key in (
        ("shop_users", "shop_users", "id"),
        ("shop_products", "shop_products", "id"),
        ("shop_orders", "shop_orders", "id"),
        ("shop_order_lines", "shop_order_lines", _LINE_KEY),
        ("incoming_order_lines", "incoming_order_lines", _LINE_KEY),
        ("incoming_users", "incoming_users", "email"),
        ("dim_users", "shop_users", "id"),
        ("fct_sales", "sales", "sales_id"),
    )
)

DECLARED_KEYS_SQL = f"""
WITH {SALES_CTE}, keys(table_name, row_count, null_key_rows, distinct_keys, repeated_keys) AS ({_KEY_SUMMARY_SQL})
SELECT *, if(null_key_rows = 0 AND repeated_keys = 0, 'pass', 'fail') AS status FROM keys
"""

ACCEPTED_VALUES_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE}, {CUSTOMER_METRICS_CTE},
found(model, column_name, found_value) AS (
    SELECT 'stg_users', 'age_group', age_group FROM people
    UNION ALL SELECT 'stg_orders', 'season', season FROM dated
    UNION ALL SELECT 'stg_products', 'price_category', price_category FROM goods
    UNION ALL SELECT 'stg_products', 'category', category FROM goods WHERE category IS NOT NULL
    UNION ALL SELECT 'dim_users', 'customer_segment', {CUSTOMER_SEGMENT_EXPR}
              FROM people LEFT JOIN buyers ON customer_id = user_id)
SELECT *, count(*) AS n_records,
       column_name <> 'category' OR found_value IN (
           'cables', 'covers', 'chargers', 'storage', 'earphones', 'networking', 'wearables',
           'lighting', 'displays', 'handsets', 'cameras', 'notebooks') AS accepted
FROM found GROUP BY ALL
"""

SOURCE_FRESHNESS_SQL = f"""
WITH latest(table_name, newest) AS (
    SELECT 'shop_orders', max(order_timestamp) FROM shop_orders
    UNION ALL SELECT 'incoming_users', max(batch_time) FROM incoming_users
    UNION ALL SELECT 'incoming_orders', max(batch_time) FROM incoming_orders
    UNION ALL SELECT 'incoming_order_lines', max(batch_time) FROM incoming_order_lines
    UNION ALL SELECT 'order_changes', max(broker_time) FROM order_changes)
SELECT *, floor((epoch_us({NOW}) - epoch_us(newest)) / 1000000)::BIGINT AS age_seconds,
       CASE WHEN newest IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM latest
"""

REVENUE_RECONCILIATION_SQL = """
SELECT CASE WHEN o.id IS NULL THEN 'unknown_order' WHEN p.id IS NULL THEN 'unknown_product'
            WHEN coalesce(price, 0) <= 0 THEN 'unpriced' WHEN quantity IS NULL THEN 'null_quantity'
            WHEN u.id IS NULL THEN 'unknown_user' ELSE 'complete' END AS outcome,
       count(*) AS line_count, count(*) FILTER (quantity < 1) AS repaired_lines,
       coalesce(sum(if(quantity < 1, 1, quantity)), 0)::BIGINT AS units,
       coalesce(sum(if(quantity < 1, 1, quantity) * price) FILTER (price > 0), 0)::DECIMAL(18, 2)
           AS line_value
FROM shop_order_lines LEFT JOIN shop_orders o ON o.id = order_id
LEFT JOIN shop_products p ON p.id = product_id LEFT JOIN shop_users u ON u.id = o.user_id
GROUP BY 1
"""

TABLE_COUNTS_SQL = _union(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, min({key}) AS min_id,"
    f" max({key}) AS max_id FROM {table}"
    for table, key in (
        ("shop_users", "id"),
        ("shop_products", "id"),
        ("shop_orders", "id"),
        ("shop_order_lines", "order_id"),
    )
)
