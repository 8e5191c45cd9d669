"""Match streamed order lines to orders that appear only in the change feed.

Spark's stream-stream outer join requires a watermark and drops rows that fall behind it. Lines
here may wait indefinitely, so the two streams are unioned and matched against stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmart.cdc.messages import ORDERS_TOPIC, parse_changes
from tillmart.functions.calendar import whole_seconds_between
from tillmart.functions.conditions import is_null
from tillmart.operators.joins import prune_by_batch_keys
from tillmart.sources.schemas import ID, TIME, columns
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables
from tillmart.streaming.runner import start_foreach_batch_stream

_HELD_LINES_TABLE = "held_lines"
_ORDER_FIRST_SEEN_TABLE = "order_sightings"
_LINE_COLUMNS = ("seq", "order_id", "product_id", "batch_time")


def start_line_matches_stream(
    lines: DataFrame,
    feed: DataFrame,
    target: str,
    shop: ShopTables,
    topic: str = ORDERS_TOPIC,
    every: str | None = None,
) -> StreamingQuery:
    """Buffer lines whose order is not in the export, and record when it first appears in the feed."""
    order_writes_df = parse_changes(feed, topic).filter(~F.col("is_deleted"))
    events_df = (
        lines.filter(~is_null("order_id"))
        .select(*_LINE_COLUMNS)
        .unionByName(
            order_writes_df.select(
                "order_id", F.col("broker_time").alias("order_seen")
            ),
            allowMissingColumns=True,
        )
    )

    def create_tables(store: TableStore) -> None:
        store.create(_HELD_LINES_TABLE, events_df.schema)
        store.create(_ORDER_FIRST_SEEN_TABLE, columns(order_id=ID, order_seen=TIME))

    return start_foreach_batch_stream(
        events_df,
        target,
        create_tables,
        lambda store, batch: _match_lines_to_orders(store, shop, batch),
        every,
    )


def get_line_matches(store: TableStore) -> DataFrame:
    """Return each buffered line as 'waiting', or as 'matched' with its wait time in seconds."""
    wait_seconds = F.greatest(
        whole_seconds_between(F.col("batch_time"), F.col("order_seen")), F.lit(0)
    )
    return store.read(_HELD_LINES_TABLE).select(
        "seq",
        "order_id",
        "product_id",
        "order_seen",
        F.when(is_null("order_seen"), "waiting").otherwise("matched").alias("status"),
        F.when(~is_null("order_seen"), wait_seconds).alias("wait_seconds"),
    )


def _match_lines_to_orders(
    store: TableStore, shop: ShopTables, batch: DataFrame
) -> None:
    min_order_seen = F.min("order_seen").alias("order_seen")
    events_df = store.scratch(batch)
    exported_orders_df = prune_by_batch_keys(
        shop.orders.select(F.col("id").alias("order_id")), events_df, ["order_id"]
    )
    events_df = store.scratch(
        events_df.join(exported_orders_df, "order_id", "left_anti")
    )

    # Every remaining order in the batch gets a row; order_seen is null until it appears in the feed.
    existing_df = store.lookup(_ORDER_FIRST_SEEN_TABLE, events_df, ["order_id"])
    first_seen_df = (
        events_df.select(*existing_df.columns)
        .unionByName(existing_df)
        .groupBy("order_id")
        .agg(min_order_seen)
    )
    first_seen_df = store.upsert(_ORDER_FIRST_SEEN_TABLE, first_seen_df, ["order_id"])

    buffered_df = store.lookup(
        _HELD_LINES_TABLE, events_df.filter(is_null("seq")), ["order_id"]
    )
    lines = (
        events_df.filter(~is_null("seq"))
        .unionByName(buffered_df)
        .select(*_LINE_COLUMNS)
        .distinct()
    )
    store.upsert(
        _HELD_LINES_TABLE, lines.join(first_seen_df, "order_id"), ["order_id", "seq"]
    )
