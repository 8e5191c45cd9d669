"""Batch job entry points that read a directory of shop tables and write to the shared work directory."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tillmart.cdc.messages import parse_changes
from tillmart.clock import get_reporting_time
from tillmart.functions.numbers import to_money, or_zero
from tillmart.jobs import layouts, refresh
from tillmart.jobs.build import (
    REVENUE_COLUMNS,
    build,
    control_totals,
    count_mart_rows,
    write_marts,
)
from tillmart.jobs.dictionary import write_dictionary
from tillmart.jobs.extract import extract_sources
from tillmart.loading.marker import LoadMarker
from tillmart.operators.joins import labelled_union
from tillmart.plans.lineage import MARTS, select_models
from tillmart.plans.warehouse import Warehouse
from tillmart.quality.suite import select_tests
from tillmart.session import (
    Scratch,
    is_single_process,
    new_work_dir,
    run_concurrently,
    create_small_dataframe,
)
from tillmart.sources.schemas import INCOMING_ORDER_LINES, ORDER_CHANGES, ORDERS
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables, read_table

OLAP_URL_SETTING = "spark.tillmart.olap.url"
SALES_BY_CUSTOMER_TABLE = "tillmart_fct_sales_by_customer"


def extract_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four source tables to the landing zone unchanged and return the manifest."""
    return extract_sources(spark, data_dir, new_work_dir(spark, "landing"))


def build_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return each mart's row count, revenue and order count."""
    target = new_work_dir(spark, "marts")
    return control_totals(build(spark, data_dir, target, get_reporting_time(spark)))


def build_and_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh and return a summary by stage."""
    target = new_work_dir(spark, "marts")
    now = get_reporting_time(spark)
    # Treat the tables in data_dir as this run's completed load.
    marker = LoadMarker(new_work_dir(spark, "markers"), run_id=now.isoformat())
    marker.set(spark, data_dir)
    run = refresh.refresh(spark, data_dir, target, now, load_marker=marker)
    return refresh.run_summary(TableStore(spark, target), run)


def load_and_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and test in one run, then return totals per customer segment."""
    tables_dir = new_work_dir(spark, "load")
    marts_dir = new_work_dir(spark, "marts")
    existing_tables = ShopTables.at(spark, data_dir)
    refresh.load_and_refresh(
        spark,
        data_dir,
        tables_dir,
        marts_dir,
        get_reporting_time(spark),
        existing_tables,
    )
    users = TableStore(spark, marts_dir).read("dim_users")
    return users.groupBy("customer_segment").agg(
        F.count("*").alias("user_count"),
        F.sum("total_orders").alias("total_orders"),
        to_money(F.sum("total_spent")).alias("total_spent"),
    )


def publish_marts_if_tests_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published state after a run gated on ``fct_sales`` tests, then one on all tests."""
    target = new_work_dir(spark, "marts")
    rows = []
    for tests in (select_tests("fct_sales"), select_tests()):
        run = refresh.publish_if_tests_pass(
            spark, data_dir, target, get_reporting_time(spark), tests
        )
        published_store = TableStore(spark, target)
        row_counts, published_run = count_mart_rows(
            published_store
        ), refresh.last_published_run(published_store)
        failed_count = len(run.report.failed)
        rows += [
            (
                run.number,
                mart,
                failed_count,
                run.published,
                published_run,
                row_counts.get(mart),
            )
            for mart in MARTS
        ]
    return create_small_dataframe(
        spark,
        rows,
        "run_no int, mart string, failed_tests bigint, published boolean, visible_run int,"
        " visible_rows bigint",
    )


def sink_fct_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``fct_sales`` partitioned by date, rebuild its latest date and return daily totals."""
    warehouse = Warehouse(ShopTables.at(spark, data_dir), get_reporting_time(spark))
    table = layouts.SalesByDate(spark, new_work_dir(spark, "sales-by-date"))
    table.write(warehouse["fct_sales"], dates=warehouse["stg_orders"])
    with Scratch(spark, "latest-date") as scratch:
        latest_date = scratch.keep(
            table.read().agg(F.max("order_date").alias("order_date"))
        )
        is_latest_date = F.col("order_timestamp").cast("date") == latest_date.scalar()
        orders = scratch.keep(warehouse.shop.orders.filter(is_latest_date))
        table.replace_dates(
            latest_date, warehouse.for_orders(orders, scratch.keep)["fct_sales"]
        )
    return (
        table.read()
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            to_money(F.sum("revenue")).alias("revenue"),
            F.min("order_timestamp").alias("first_timestamp"),
            F.max("order_timestamp").alias("last_timestamp"),
        )
    )


def sink_fct_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``fct_sales`` bucketed by customer and read back each customer's bucket and totals."""
    sales = Warehouse(ShopTables.at(spark, data_dir), get_reporting_time(spark))[
        "fct_sales"
    ]
    target = new_work_dir(spark, "sales-by-customer")
    layouts.write_by_customer(sales, SALES_BY_CUSTOMER_TABLE, target)
    # Read the files directly: a bucketed scan would send all of a skewed customer's rows to one task.
    written_sales = (
        spark.read.schema(sales.schema)
        .option("recursiveFileLookup", True)
        .parquet(target)
    )
    return written_sales.groupBy(
        "customer_id", layouts.bucket_id_from_filename().alias("bucket")
    ).agg(
        F.count("*").alias("row_count"),
        to_money(F.sum("revenue")).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
