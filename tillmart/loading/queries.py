"""Run loads against a copy of a directory's shop tables in the shared work directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.clock import get_reporting_time
from tillmart.loading import backlog
from tillmart.loading.generator import Generator
from tillmart.loading.synthetic import ROWS_PER_RUN, generate_and_load
from tillmart.operators.joins import union_all
from tillmart.session import new_work_dir, run_concurrently
from tillmart.sources.catalog import FIELDS, select_invalid_lines, parse_catalog
from tillmart.sources.schemas import (
    CATALOG_FILE,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    USERS,
    Table,
)
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables, read_table


def gen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many sign-ups as the shop has users, sampling existing names."""
    shop = ShopTables.at(spark, data_dir)
    return Generator(shop, get_reporting_time(spark)).users(shop.users.count())


def gen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many orders as the shop has, sampling existing users and cities."""
    shop = ShopTables.at(spark, data_dir)
    return Generator(shop, get_reporting_time(spark)).orders(shop.orders.count())


def gen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many order lines as the shop has, sampling existing orders and products."""
    shop = ShopTables.at(spark, data_dir)
    return Generator(shop, get_reporting_time(spark)).order_lines(shop.lines.count())


def generate_and_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load test: grow a copy of the shop by 10% with synthetic users, orders and lines."""
    shop = ShopTables.at(spark, data_dir)
    target = new_work_dir(spark, "load")
    row_counts = {table: shop[table].count() // 10 for table in ROWS_PER_RUN}
    return generate_and_load(
        spark, target, get_reporting_time(spark), row_counts, existing=shop
    )


def _select_inserted_rows(rows: DataFrame, table: Table) -> DataFrame:
    return rows.filter(F.col("seq").isNotNull()).select("seq", *table.schema.names)
