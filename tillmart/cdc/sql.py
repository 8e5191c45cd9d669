"""DuckDB SQL reference implementation of the CDC logic, used to cross-check results in tests."""

from tillmart.plans.sql import NOW


def _json_integer_sql(json_column: str, field: str) -> str:
    return (
        f"if(json_type({json_column}, '$.{field}') IN ('BIGINT', 'UBIGINT'),"
        f" TRY_CAST(json_extract_string({json_column}, '$.{field}') AS BIGINT), NULL)"
    )


MESSAGES_CTE = f"""
deliveries AS (
    SELECT msg_partition, msg_offset, broker_time, msg_key, msg_value, count(*) AS copies,
           TRY_CAST(msg_key AS JSON) AS k, TRY_CAST(msg_value AS JSON) AS v
    FROM order_changes WHERE topic = 'pg.public.orders' GROUP BY ALL),
fields AS (
    SELECT *, {_json_integer_sql("k", "id")} AS order_id, {_json_integer_sql("v", "id")} AS value_id,
           {_json_integer_sql("v", "user_id")} AS user_id, {_json_integer_sql("v", "order_timestamp")} AS micros,
           json_extract_string(v, '$.delivery_city') AS delivery_city
    FROM deliveries),
messages AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'bad_key'
        WHEN msg_value IS NULL THEN NULL
        WHEN json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN value_id IS NULL OR user_id IS NULL OR micros IS NULL THEN 'bad_field'
        WHEN value_id <> order_id THEN 'id_mismatch' END AS reason
    FROM fields),
changes AS (
    SELECT msg_partition, msg_offset, broker_time, order_id, msg_value IS NULL AS is_deleted,
           user_id, make_timestamp(micros) AS order_timestamp, delivery_city
    FROM messages WHERE reason IS NULL),
latest AS (
    FROM changes QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY msg_partition DESC, msg_offset DESC))
"""

CURRENT_ORDERS_CTE = f"""
{MESSAGES_CTE},
current_orders AS (
    SELECT *, 'stored' AS origin FROM shop_orders WHERE id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT order_id, user_id, order_timestamp, delivery_city,
           if(order_id IN (SELECT id FROM shop_orders), 'replaced', 'added')
    FROM latest WHERE NOT is_deleted)
"""

ORDER_VERSIONS_SQL = f"""
WITH {MESSAGES_CTE},
events AS (
    FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY msg_partition, msg_offset)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER w
        OR lag(user_id) OVER w <> user_id OR lag(order_timestamp) OVER w <> order_timestamp
        OR lag(delivery_city) OVER w IS DISTINCT FROM delivery_city)
SELECT order_id, (count(*) FILTER (NOT is_deleted) OVER w)::INT AS version_no, user_id,
       order_timestamp, delivery_city, broker_time AS valid_from,
       lead(broker_time) OVER w AS valid_to,
       lead(if(is_deleted, 'delete', 'update')) OVER w AS ended_by
FROM events WINDOW w AS (PARTITION BY order_id ORDER BY msg_partition, msg_offset)
QUALIFY NOT is_deleted
"""

ORDERS_WEEK_AGO_SQL = f"""
FROM ({ORDER_VERSIONS_SQL})
WHERE valid_from <= {NOW} - INTERVAL 7 DAY AND coalesce(valid_to > {NOW} - INTERVAL 7 DAY, true)
QUALIFY version_no = max(version_no) OVER (PARTITION BY order_id)
"""

EXPORT_DRIFT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT order_id, 'changed' AS drift, l.user_id <> o.user_id AS user_differs,
       l.order_timestamp <> o.order_timestamp AS time_differs,
       l.delivery_city IS DISTINCT FROM o.delivery_city AS city_differs
FROM latest l JOIN shop_orders o ON id = order_id
WHERE NOT is_deleted AND (user_differs OR time_differs OR city_differs)
UNION ALL
SELECT order_id, if(is_deleted, 'deleted', 'missing'), NULL, NULL, NULL
FROM latest WHERE is_deleted = (order_id IN (SELECT id FROM shop_orders))
"""

OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
           coalesce(msg_offset - lag(msg_offset) OVER w - 1, 0) AS absent,
           broker_time < lag(broker_time) OVER w AS backwards
    FROM order_changes GROUP BY topic, msg_partition, msg_offset, broker_time
    WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset))
SELECT topic, msg_partition, sum(copies)::BIGINT AS delivered, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (absent > 0) AS gap_count, sum(absent)::BIGINT AS missing_offsets,
       max(absent) AS longest_gap, count(*) FILTER (backwards) AS clock_reversals
FROM steps GROUP BY 1, 2
"""
