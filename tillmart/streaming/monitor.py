"""Hourly health metrics for the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillmart.cdc.messages import ORDERS_TOPIC, POSITION_COLUMNS, decode
from tillmart.functions.calendar import truncate_to_hour
from tillmart.functions.conditions import is_null
from tillmart.sources.schemas import TIME, columns
from tillmart.sources.store import TableStore
from tillmart.streaming.runner import start_foreach_batch_stream
from tillmart.streaming.totals import sum_by

HOURLY_CHANGES = "hourly_changes"

_MESSAGE_TYPES = ("writes", "deletes", "malformed")
_COUNT_COLUMNS = (*_MESSAGE_TYPES, "orders_touched", "redelivered")
_SEEN_MESSAGES_TABLE = "seen_messages"


def start_hourly_changes_stream(
    feed: DataFrame, target: str, topic: str = ORDERS_TOPIC, every: str | None = None
) -> StreamingQuery:
    """Count writes, deletes, malformed messages, redeliveries and distinct orders per broker hour.

    A late message updates the hour it belongs to. Counts are updated incrementally from each
    batch, so no hour is ever recomputed from scratch.
    """
    is_valid = is_null("reason")
    message_type = (
        F.when(~is_valid, "malformed")
        .when(F.col("is_deleted"), "deletes")
        .otherwise("writes")
    )
    classified_df = decode(feed, topic).select(
        *POSITION_COLUMNS,
        truncate_to_hour(F.col("broker_time")).alias("hour_start"),
        message_type.alias("kind"),
        F.when(is_valid, F.col("order_id")).alias("order_id"),
    )

    def create_tables(store: TableStore) -> None:
        store.create(_SEEN_MESSAGES_TABLE, classified_df.schema)
        store.create(
            HOURLY_CHANGES,
            columns(hour_start=TIME, **dict.fromkeys(_COUNT_COLUMNS, LongType())),
        )

    return start_foreach_batch_stream(
        classified_df, target, create_tables, _update_hourly_counts, every
    )


def _update_hourly_counts(store: TableStore, batch: DataFrame) -> None:
    delivered_df = store.scratch(batch)
    seen_df = store.lookup(_SEEN_MESSAGES_TABLE, delivered_df, ["hour_start"])

    def filter_unseen(df: DataFrame, *key_columns: str) -> DataFrame:
        join_key = ["hour_start", *key_columns]
        return df.distinct().join(
            seen_df.select(*join_key).distinct(), join_key, "left_anti"
        )

    new_messages_df = store.upsert(
        _SEEN_MESSAGES_TABLE,
        filter_unseen(delivered_df, *POSITION_COLUMNS),
        ["hour_start", *POSITION_COLUMNS],
    )
    new_orders_df = filter_unseen(
        new_messages_df.select("hour_start", "order_id").dropna(), "order_id"
    )
    # Count redeliveries as all deliveries (+1 each) minus first deliveries (-1 each).
    type_flags = (
        (F.col("kind") == message_type).cast("int").alias(message_type)
        for message_type in _MESSAGE_TYPES
    )
    count_deltas = (
        delivered_df.select("hour_start", F.lit(1).alias("redelivered")),
        new_messages_df.select(
            "hour_start", F.lit(-1).alias("redelivered"), *type_flags
        ),
        new_orders_df.select("hour_start", F.lit(1).alias("orders_touched")),
    )
    # With one row per hour, the table is small enough to overwrite in full.
    store.replace(
        HOURLY_CHANGES,
        sum_by(["hour_start"], store.read(HOURLY_CHANGES), *count_deltas),
    )
