"""Audit the CDC feed for completeness and reconcile it with the batch export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.cdc.messages import ROW_IMAGE_COLUMNS, get_latest_changes
from tillmart.functions.conditions import any_of, is_null
from tillmart.functions.numbers import or_zero

# Offsets are merged hierarchically: blocks of 2^16 offsets, then 2^16 blocks, and so on. Four
# levels cover all 64-bit offsets and limit each window partition to 65,536 rows.
_BLOCK_BITS = (16, 32, 48)

_TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")


def detect_export_drift(orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Return orders whose latest change differs from the export, with drift type and flags."""
    export_df = orders.select(
        F.col("id").alias("order_id"), F.struct(*ROW_IMAGE_COLUMNS).alias("exported")
    )
    flags = ("user_differs", "time_differs", "city_differs")
    mismatches = {
        flag: ~F.col(name).eqNullSafe(F.col(f"exported.{name}"))
        for flag, name in zip(flags, ROW_IMAGE_COLUMNS, strict=True)
    }
    drift_type = (
        F.when(F.col("is_deleted"), F.when(~is_null("exported"), "deleted"))
        .when(is_null("exported"), "missing")
        .when(any_of(mismatches.values()), "changed")
    )
    is_changed = F.col("drift") == "changed"
    return (
        get_latest_changes(order_changes)
        .join(export_df, "order_id", "left")
        .withColumn("drift", drift_type)
        .filter(~is_null("drift"))
        .select(
            "order_id",
            "drift",
            *(F.when(is_changed, mismatches[flag]).alias(flag) for flag in flags),
        )
    )


def audit_offsets(feed: DataFrame) -> DataFrame:
    """Report offset gaps, duplicate deliveries and out-of-order timestamps per topic partition.

    One partition can hold most of the feed, so it is never sorted in a single task. Each message
    starts as a single-offset range, and adjacent ranges are merged block by block.
    """
    offset_ranges = (
        feed.groupBy(*_TOPIC_PARTITION_COLUMNS, "msg_offset")
        .agg(F.count("*").alias("delivered"), F.min("broker_time").alias("first_time"))
        .withColumnRenamed("msg_offset", "first_offset")
        .withColumns(
            {"last_offset": F.col("first_offset"), "last_time": F.col("first_time")}
        )
        .withColumn("messages", F.lit(1))
        .withColumns(
            dict.fromkeys(("gap_count", "longest_gap", "clock_reversals"), F.lit(0))
        )
    )
    for bits in _BLOCK_BITS:
        offset_ranges = _merge_offset_ranges(
            offset_ranges, block=F.shiftright("first_offset", bits)
        )
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return _merge_offset_ranges(offset_ranges, block=F.lit(0)).select(
        *_TOPIC_PARTITION_COLUMNS,
        "delivered",
        "messages",
        "first_offset",
        "last_offset",
        "gap_count",
        (offset_span - F.col("messages")).alias("missing_offsets"),
        "longest_gap",
        "clock_reversals",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, block: Column) -> DataFrame:
    """Merge each block's offset ranges, counting gaps and clock reversals at range boundaries."""
    block_window = Window.partitionBy(*_TOPIC_PARTITION_COLUMNS, "block").orderBy(
        "first_offset"
    )
    boundary_columns = {
        "absent": or_zero(
            F.col("first_offset") - F.lag("last_offset").over(block_window) - 1
        ),
        "backwards": F.col("first_time") < F.lag("last_time").over(block_window),
    }
    return (
        offset_ranges.withColumn("block", block)
        .withColumns(boundary_columns)
        .groupBy(*_TOPIC_PARTITION_COLUMNS, "block")
        .agg(
            F.sum("delivered").alias("delivered"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_time", "first_offset").alias("first_time"),
            F.max_by("last_time", "last_offset").alias("last_time"),
            (F.sum("gap_count") + F.count_if(F.col("absent") > 0)).alias("gap_count"),
            F.max(F.greatest("longest_gap", "absent")).alias("longest_gap"),
            (F.sum("clock_reversals") + F.count_if("backwards")).alias(
                "clock_reversals"
            ),
        )
    )
