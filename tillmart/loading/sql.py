"""Reference DuckDB SQL for the rows each load must insert and reject, used as a test oracle."""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""

CATALOG_CTE = f"""
catalog_fields AS (
    SELECT line_no, regexp_full_match(line_text, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') AS whole,
           list_transform(
               list_transform([1, 2, 3, 4], lambda n: CASE n
                   WHEN 1 THEN regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},', 1)
                   WHEN 2 THEN regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},', 2)
                   WHEN 3 THEN regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},', 3)
                   ELSE regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 4) END),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM catalog_file),
catalog_status AS (
    SELECT *, CASE
        WHEN NOT whole THEN 'malformed'
        WHEN NOT regexp_full_match(f[3], '[0-9]{{1,10}}(\\.[0-9]{{1,2}})?')
             OR TRY_CAST(f[3] AS DECIMAL(12, 2)) = 0 THEN 'bad_price'
        WHEN length(f[1]) > 50 OR length(f[2]) > 50 THEN 'too_long' ELSE 'ok' END AS status
    FROM catalog_fields),
catalog AS (
    SELECT line_no, status, g[1] AS name, g[2] AS category, g[3]::DECIMAL(12, 2) AS price,
           g[4] AS description
    FROM (SELECT *, if(status = 'ok', f, NULL) AS g FROM catalog_status)),
first_entries AS (
    SELECT * FROM catalog WHERE status = 'ok'
    QUALIFY name IS NULL OR line_no = min(line_no) OVER (PARTITION BY name))
"""

INCOMING_USERS_CTE = """
offered_users AS (
    SELECT DISTINCT *, name IS NULL OR surname IS NULL
           OR greatest(length(name), length(surname), length(email)) > 50 AS rejected
    FROM incoming_users),
new_users AS (
    SELECT *, if(email IS NULL, 1, count(*) OVER (PARTITION BY email)) AS attempts
    FROM offered_users o
    WHERE NOT rejected AND NOT EXISTS (FROM shop_users s WHERE s.email = o.email)
    QUALIFY email IS NULL OR seq = min(seq) OVER (PARTITION BY email))
"""

INCOMING_ORDERS_CTE = """
offered_orders AS (
    SELECT DISTINCT *, order_timestamp IS NULL OR coalesce(length(delivery_city), 0) > 50
           OR NOT EXISTS (FROM shop_users u WHERE u.id = user_id) AS rejected
    FROM incoming_orders),
new_orders AS (SELECT * FROM offered_orders WHERE NOT rejected)
"""

INCOMING_LINES_CTE = """
offered_lines AS (
    SELECT DISTINCT *, coalesce(quantity, 1) < 1
           OR NOT EXISTS (FROM shop_orders o WHERE o.id = order_id)
           OR NOT EXISTS (FROM shop_products p WHERE p.id = product_id) AS rejected
    FROM incoming_order_lines),
new_lines AS (
    SELECT * FROM offered_lines ANTI JOIN shop_order_lines USING (order_id, product_id)
    WHERE NOT rejected QUALIFY seq = min(seq) OVER (PARTITION BY order_id, product_id))
"""

_NO_PRODUCTS = "NOT EXISTS (FROM shop_products)"

CATALOG_FILE_PARSE_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

LOAD_PRODUCTS_IF_EMPTY_SQL = f"""
WITH {CATALOG_CTE},
seeded AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS id, name, category, price, description
    FROM first_entries)
SELECT 'empty' AS target, * FROM seeded
UNION ALL SELECT 'stocked', * FROM seeded WHERE {_NO_PRODUCTS}
"""

LOAD_USERS_UPSERT_SQL = f"""
WITH {INCOMING_USERS_CTE}
SELECT seq, (SELECT greatest(max(id), 0) FROM shop_users) + row_number() OVER (ORDER BY seq) AS id,
       name, surname, email, birthdate
FROM new_users
"""

LOAD_ORDERS_APPEND_SQL = f"""
WITH {INCOMING_ORDERS_CTE}
SELECT seq, (SELECT greatest(max(id), 0) FROM shop_orders) + row_number() OVER (ORDER BY seq) AS id,
       user_id, order_timestamp, delivery_city
FROM new_orders
"""

LOAD_ORDER_LINES_UPSERT_SQL = f"""
WITH {INCOMING_LINES_CTE}
SELECT order_id, product_id, quantity, NULL::BIGINT AS seq FROM shop_order_lines
UNION ALL SELECT order_id, product_id, quantity, seq FROM new_lines
"""

LOAD_SOURCES_SQL = f"""
WITH {CATALOG_CTE}, {INCOMING_USERS_CTE}, {INCOMING_ORDERS_CTE}, {INCOMING_LINES_CTE},
counts(table_name, rows_before, offered, rejected, inserted) AS (
    SELECT 'shop_users', (SELECT count(*) FROM shop_users), count(*), count(*) FILTER (rejected),
           (SELECT count(*) FROM new_users) FROM offered_users
    UNION ALL
    SELECT 'shop_products', (SELECT count(*) FROM shop_products), count(*),
           count(*) FILTER (status <> 'ok' AND {_NO_PRODUCTS}),
           (SELECT count(*) FROM first_entries WHERE {_NO_PRODUCTS}) FROM catalog
    UNION ALL
    SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), count(*), count(*) FILTER (rejected),
           (SELECT count(*) FROM new_orders) FROM offered_orders
    UNION ALL
    SELECT 'shop_order_lines', (SELECT count(*) FROM shop_order_lines), count(*),
           count(*) FILTER (rejected), (SELECT count(*) FROM new_lines) FROM offered_lines)
SELECT table_name, rows_before, offered, rejected, offered - rejected - inserted AS skipped,
       inserted, rows_before + inserted AS rows_after
FROM counts
"""

ORDERS_BY_BATCH_DAY_SQL = f"""
WITH {INCOMING_ORDERS_CTE}
SELECT batch_time::DATE AS batch_date, count(*) AS offered,
       count(*) FILTER (o.rejected) AS rejected, count(*) FILTER (NOT o.rejected) AS stored
FROM offered_orders o GROUP BY 1
"""

_CONSTRAINT_VIOLATIONS = (
    ("incoming_users", "name", "not_null", "name IS NULL"),
    ("incoming_users", "surname", "not_null", "surname IS NULL"),
    ("incoming_users", "name", "max_length", "length(name) > 50"),
    ("incoming_users", "surname", "max_length", "length(surname) > 50"),
    ("incoming_users", "email", "max_length", "length(email) > 50"),
    ("incoming_orders", "user_id", "not_null", "user_id IS NULL"),
    ("incoming_orders", "order_timestamp", "not_null", "order_timestamp IS NULL"),
    ("incoming_orders", "delivery_city", "max_length", "length(delivery_city) > 50"),
    ("incoming_order_lines", "order_id", "not_null", "order_id IS NULL"),
    ("incoming_order_lines", "product_id", "not_null", "product_id IS NULL"),
    ("incoming_order_lines", "quantity", "positive", "quantity < 1"),
    *(
        (
            table,
            column,
            "reference",
            f"{column} NOTNULL AND {column} NOT IN (SELECT id FROM {parent})",
        )
        for table, column, parent in (
            ("incoming_orders", "user_id", "shop_users"),
            ("incoming_order_lines", "order_id", "shop_orders"),
            ("incoming_order_lines", "product_id", "shop_products"),
        )
    ),
)

LOAD_REJECTED_ROWS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, seq, '{column}' AS column_name, '{rule}' AS rule,"
    f" {column}::VARCHAR AS bad_value FROM {table} WHERE {violation_condition}"
    for table, column, rule, violation_condition in _CONSTRAINT_VIOLATIONS
)
