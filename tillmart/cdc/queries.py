"""CDC history and audit queries over a directory of shop tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmart.cdc import audits
from tillmart.cdc.history import build_order_history, orders_as_of
from tillmart.cdc.messages import parse_changes
from tillmart.clock import get_reporting_time
from tillmart.operators.sizing import repartition_to_cores
from tillmart.sources.schemas import ORDER_CHANGES
from tillmart.sources.tables import ShopTables, read_table


def cdc_orders_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every order in the CDC feed."""
    return build_order_history(_read_order_changes(spark, data_dir))


def cdc_orders_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's version as of one week before the reporting time."""
    as_of = get_reporting_time(spark) - timedelta(weeks=1)
    return orders_as_of(cdc_orders_history(spark, data_dir), as_of)


def cdc_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders missing from the export, exported despite a delete, or with differing values."""
    return audits.detect_export_drift(
        ShopTables.at(spark, data_dir).orders, _read_order_changes(spark, data_dir)
    )


def cdc_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate deliveries and out-of-order timestamps per topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, ORDER_CHANGES))


def _read_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, ORDER_CHANGES)
    return parse_changes(repartition_to_cores(feed, "msg_offset", "msg_key"))
