"""Decode CDC messages. All functions support both batch and streaming DataFrames.

Message keys have the form ``{"id": 7}``. For inserts and updates, the value is the full row image
as flat JSON, with the timestamp in epoch microseconds. For deletes, it is null (a tombstone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.calendar import from_epoch_micros
from tillmart.functions.conditions import any_null, is_null
from tillmart.functions.records import extract_raw_json_field, parse_json_object
from tillmart.operators.dedup import last_per_key

ORDERS_TOPIC = "pg.public.orders"

# Columns that identify a message within a topic and sequence the changes to each order.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
# Order columns included in a message's row image.
ROW_IMAGE_COLUMNS = ("user_id", "order_timestamp", "delivery_city")

# Fast path for the connector's key format. Only other formats need the JSON parser.
_CANONICAL_KEY_PATTERN = r'\A\{"id":([1-9][0-9]*)\}\z'
_VALUE_FIELDS = (
    "id bigint, user_id bigint, order_timestamp bigint, delivery_city string"
)
# Prefixes indicating that the parser may have reserialized a non-string JSON value.
_RESERIALIZED_JSON_PATTERN = r'\A(-?[0-9]|[\[{]|"-?Infinity")'


def decode(feed: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Decode every delivered message in a topic, setting ``reason`` on malformed ones.

    The reason is the first of 'bad_key', 'bad_json', 'bad_field' and 'id_mismatch' that applies.
    Malformed messages never raise an error, so they cannot fail a streaming query.
    """
    key, value = F.col("msg_key"), F.col("msg_value")
    fast_path_id = F.nullif(
        F.regexp_extract(key, _CANONICAL_KEY_PATTERN, 1), F.lit("")
    ).try_cast("bigint")
    parsed = F.struct(
        F.coalesce(fast_path_id, parse_json_object(key, "id bigint")["id"]).alias(
            "order_id"
        ),
        parse_json_object(value, _VALUE_FIELDS).alias("row"),
    )
    has_missing_fields = any_null(["row.id", "row.user_id", "row.order_timestamp"])
    # Only failed values are reparsed, to distinguish malformed JSON from an invalid field.
    is_json_object = parse_json_object(value).isNotNull()
    reason = (
        F.when(is_null("order_id"), "bad_key")
        .when(value.isNull(), None)
        .when(
            has_missing_fields,
            F.when(is_json_object, "bad_field").otherwise("bad_json"),
        )
        .when(F.col("row.id") != F.col("order_id"), "id_mismatch")
    )
    return (
        feed.filter(F.col("topic") == topic)
        # Use a generator so Spark does not duplicate the parsing in every downstream filter.
        .select("*", F.inline(F.array(parsed))).select(
            *POSITION_COLUMNS,
            "broker_time",
            "msg_key",
            "msg_value",
            reason.alias("reason"),
            "order_id",
            value.isNull().alias("is_deleted"),
            "row.user_id",
            from_epoch_micros(F.col("row.order_timestamp")).alias("order_timestamp"),
            _parse_city(F.col("row.delivery_city"), value).alias("delivery_city"),
        )
    )


def _parse_city(parsed_city: Column, payload: Column) -> Column:
    """Return the decoded city if it is a JSON string, otherwise its raw JSON text."""

    def resolve_city(raw_json: Column) -> Column:
        return F.when(raw_json.startswith('"'), parsed_city).otherwise(raw_json)

    raw_json = F.array(extract_raw_json_field(payload, "delivery_city"))
    return F.when(
        parsed_city.rlike(_RESERIALIZED_JSON_PATTERN),
        F.transform(raw_json, resolve_city)[0],
    ).otherwise(parsed_city)


def filter_valid_changes(decoded_df: DataFrame) -> DataFrame:
    """Return the valid upserts and deletes, without removing duplicate deliveries."""
    columns = (
        *POSITION_COLUMNS,
        "broker_time",
        "order_id",
        "is_deleted",
        *ROW_IMAGE_COLUMNS,
    )
    return decoded_df.filter(is_null("reason")).select(*columns)


def filter_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return malformed messages with their rejection reason and raw key and value."""
    return decoded_df.filter(~is_null("reason")).select(
        *POSITION_COLUMNS, "reason", "msg_key", "msg_value"
    )


def parse_changes(feed: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Decode a topic's messages and return the valid changes."""
    return filter_valid_changes(decode(feed, topic))


def get_latest_changes(order_changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, including deletes.

    Changes are ordered by partition and offset because broker timestamps can be out of order.
    """
    return last_per_key(
        order_changes.drop("broker_time"), ["order_id"], POSITION_COLUMNS
    )
