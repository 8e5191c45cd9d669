"""Replay each streaming job over a directory's tables, with restarts, and return its final table."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from tillmart.cdc.messages import ROW_IMAGE_COLUMNS, ORDERS_TOPIC, POSITION_COLUMNS
from tillmart.clock import get_reporting_time
from tillmart.jobs.build import control_totals
from tillmart.session import new_work_dir
from tillmart.sources import schemas
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables, read_table
from tillmart.streaming import bestsellers, monitor, signups
from tillmart.streaming.waiting_lines import start_line_matches_stream, get_line_matches


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.ORDER_CHANGES)
