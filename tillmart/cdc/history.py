"""SCD Type 2 order history for audits and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.cdc.messages import ROW_IMAGE_COLUMNS, POSITION_COLUMNS
from tillmart.functions.calendar import timestamp_ntz_lit
from tillmart.functions.conditions import is_null
from tillmart.operators.dedup import last_per_key
from tillmart.operators.sequences import SortedRanges


def build_order_history(order_changes: DataFrame) -> DataFrame:
    """Return one row per order version with its validity interval.

    No-op updates and repeated deletes are dropped. Each remaining event closes the previous
    version. Range partitioning handles skew: even an order with a third of all messages is
    distributed across many tasks.
    """
    state = F.when(~F.col("is_deleted"), F.struct(*ROW_IMAGE_COLUMNS)).alias("state")
    messages = order_changes.select(
        "order_id", *POSITION_COLUMNS, "broker_time", state
    ).distinct()
    is_upsert = ~is_null("state")
    version_end = F.struct(
        F.col("broker_time").alias("valid_to"),
        F.when(is_upsert, "update").otherwise("delete").alias("ended_by"),
    )
    events = (
        SortedRanges.of(messages, POSITION_COLUMNS, group=["order_id"])
        .scan(previous={"state_before": F.col("state")})
        .keep(~F.col("state").eqNullSafe(F.col("state_before")), "broker_time", "state")
        .scan(
            running={"version_no": is_upsert.cast("int")},
            following={"ending": version_end},
        )
    )
    return events.rows.filter(is_upsert).select(
        "order_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("broker_time").alias("valid_from"),
        "ending.*",
    )


def orders_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's version valid at ``as_of``, taking the latest if intervals overlap."""
    as_of_ts = timestamp_ntz_lit(as_of)
    is_valid = (F.col("valid_from") <= as_of_ts) & (
        is_null("valid_to") | (F.col("valid_to") > as_of_ts)
    )
    return last_per_key(versions.filter(is_valid), ["order_id"], ["version_no"])
