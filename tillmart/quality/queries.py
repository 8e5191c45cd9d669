"""Entry points that run the data tests and audits on a directory of shop tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.clock import get_reporting_time
from tillmart.functions.bands import AGE_GROUPS, PRICE_BANDS, SEGMENTS
from tillmart.functions.calendar import SEASONS
from tillmart.functions.conditions import is_not_positive, is_null, is_too_long
from tillmart.functions.text import key_text
from tillmart.jobs.build import build
from tillmart.operators.joins import labelled_union
from tillmart.plans.marts import MART_KEYS
from tillmart.plans.warehouse import Warehouse
from tillmart.quality import audits, checks
from tillmart.quality.suite import TESTED_COLUMNS, run_tests
from tillmart.session import new_work_dir
from tillmart.sources import schemas
from tillmart.sources.schemas import ORDER_LINES, SHOP_TABLES, USERS, Table
from tillmart.sources.tables import ShopTables, read_table

# Valid product categories in the catalogue.
CATEGORIES = (
    "cables",
    "covers",
    "chargers",
    "storage",
    "earphones",
    "networking",
    "wearables",
    "lighting",
    "displays",
    "handsets",
    "cameras",
    "notebooks",
)

# Accepted values for the categorical columns of each model.
ACCEPTED_VALUES = {
    "stg_users": {"age_group": AGE_GROUPS.labels},
    "stg_orders": {"season": SEASONS},
    "dim_users": {"customer_segment": SEGMENTS.labels},
    "stg_products": {"price_category": PRICE_BANDS.labels, "category": CATEGORIES},
}


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each of the 17 data tests. Failures are reported, not raised."""
    return run_tests(spark, Warehouse.at(spark, data_dir)).to_frame(spark)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table, column and row key of each not-null violation."""
    cells = _find_failing_source_cells(
        spark, data_dir, lambda t: TESTED_COLUMNS[t.name]["not_null"], is_null
    )
    return cells.select("table_name", "column_name", "row_key")


def dq_check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and quantities that are zero or negative."""
    cells = _find_failing_source_cells(
        spark, data_dir, lambda table: table.positive, is_not_positive
    )
    bad_value = F.col("value").cast(schemas.PRICE).alias("bad_value")
    return cells.select("table_name", "row_key", "column_name", bad_value)


def dq_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the maximum length in the source schema."""
    cells = _find_failing_source_cells(
        spark, data_dir, lambda table: table.short_text, is_too_long
    )
    row_id = F.col("row_key").cast("bigint").alias("row_id")
    return cells.select(
        "table_name", "column_name", row_id, F.length("value").alias("text_length")
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, emails and product names."""
    shop = ShopTables.at(spark, data_dir)
    duplicates = (
        (
            table.name,
            checks.find_duplicate_values(shop[table], name).select(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("repeated_value"),
                "n_records",
            ),
        )
        for table in SHOP_TABLES
        if table.has_serial_id
        for name in (*table.key, *table.conflict_key)
    )
    return labelled_union("table_name", duplicates)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and order lines that reference a missing user, order or product."""
    shop = ShopTables.at(spark, data_dir)
    orphans = (
        (
            table.name,
            checks.find_orphans(
                shop[table], name, shop[parent], min(set(table.key) - {name})
            ).select(
                F.lit(name).alias("column_name"),
                key_text(*table.key).alias("row_key"),
                F.col(name).alias("missing_id"),
            ),
        )
        for table in SHOP_TABLES
        for name, parent in table.parents
    )
    return labelled_union("table_name", orphans)


def dq_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with zero or negative revenue in the 'raw' and 'staged' data."""
    return audits.find_non_positive_revenue(Warehouse.at(spark, data_dir))


def dq_unique_sales_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys that appending incoming lines without conflict handling would duplicate."""
    shop = ShopTables.at(spark, data_dir)
    incoming_lines = read_table(spark, data_dir, schemas.INCOMING_ORDER_LINES)
    all_lines = shop.lines.unionByName(incoming_lines.select(*ORDER_LINES.schema.names))
    warehouse = Warehouse(
        shop.replacing({ORDER_LINES: all_lines}), get_reporting_time(spark)
    )
    return audits.find_duplicate_sales_ids(warehouse)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category, band, season and segment in use and flag whether it is accepted."""
    warehouse = Warehouse.at(spark, data_dir)
    return labelled_union(
        "model",
        (
            (name, checks.check_accepted_values(warehouse[name], accepted))
            for name, accepted in ACCEPTED_VALUES.items()
        ),
    )


def dq_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest row in each timestamped source."""
    sources = {
        table: read_table(spark, data_dir, table) for table in audits.TIME_COLUMNS
    }
    return audits.source_freshness(sources, get_reporting_time(spark))


def dq_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order lines reach the marts, which are dropped, and why."""
    return audits.reconcile_revenue(Warehouse.at(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: nulls, blanks, maximum length and approximate distinct count."""
    shop = ShopTables.at(spark, data_dir)
    profiles = (
        (table.name, audits.profile_columns(shop[table])) for table in SHOP_TABLES
    )
    return labelled_union("table_name", profiles)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and id range of each source table, as a post-load check."""
    shop = ShopTables.at(spark, data_dir)
    counts = (
        (
            table.name,
            shop[table].agg(
                F.count("*").alias("row_count"),
                F.min(table.key[0]).alias("min_id"),
                F.max(table.key[0]).alias("max_id"),
            ),
        )
        for table in SHOP_TABLES
    )
    return labelled_union("table_name", counts)


def _find_failing_source_cells(
    spark: SparkSession,
    data_dir: str,
    columns_of: Callable[[Table], Sequence[str]],
    fails: Callable[[str], Column],
) -> DataFrame:
    shop = ShopTables.at(spark, data_dir)
    cells = (
        (
            table.name,
            checks.find_failing_cells(
                shop[table], table.key, columns_of(table), fails
            ).select("column_name", key_text(*table.key).alias("row_key"), "value"),
        )
        for table in SHOP_TABLES
        if columns_of(table)
    )
    return labelled_union("table_name", cells)
