"""Report entry points, each reading from a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.clock import get_reporting_time
from tillmart.plans.queries import kpi_daily_sales
from tillmart.plans.warehouse import Warehouse
from tillmart.reports import baskets, catalog, customers, sales
from tillmart.reports.cube import sales_cube
from tillmart.session import materialize
from tillmart.sources.schemas import CATALOG_FILE, INCOMING_ORDERS
from tillmart.sources.tables import ShopTables, read_table


def catalog_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and price range per category, largest category first."""
    return catalog.category_profile(ShopTables.at(spark, data_dir).products)


def catalog_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten products by id."""
    return catalog.first_products(ShopTables.at(spark, data_dir).products)


def catalog_price_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical revenue at the stored prices and at the catalog file's prices."""
    lines = read_table(spark, data_dir, CATALOG_FILE)
    return catalog.price_restatement(Warehouse.at(spark, data_dir).product_sales, lines)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return catalog.top_products(Warehouse.at(spark, data_dir).product_sales)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue."""
    return catalog.abc_classes(Warehouse.at(spark, data_dir).product_sales)


def daily_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily KPI mart and return it sorted by date descending."""
    return sales.sort_by_date_desc(
        materialize(kpi_daily_sales(spark, data_dir), "kpi_daily_sales")
    )


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue."""
    return sales.categories_by_revenue(Warehouse.at(spark, data_dir).product_sales)


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent sales."""
    return sales.newest_sales(Warehouse.at(spark, data_dir))


def late_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming orders by arrival delay in days."""
    return sales.lateness_profile(read_table(spark, data_dir, INCOMING_ORDERS))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by normalized delivery city."""
    return sales.by_city(Warehouse.at(spark, data_dir).order_sales)


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour."""
    return sales.by_weekday_and_hour(Warehouse.at(spark, data_dir).order_sales)


def sales_cube_season_category_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by season, category and price band, with all subtotals."""
    return sales_cube(Warehouse.at(spark, data_dir).sales)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling metrics."""
    return sales.daily_trend(Warehouse.at(spark, data_dir).order_sales)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return sales.order_value_quantiles(Warehouse.at(spark, data_dir).order_sales)


def sales_by_segment_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer segment, age group and category."""
    warehouse = Warehouse.at(spark, data_dir)
    orders = warehouse["stg_orders"]
    users = warehouse["stg_users"]
    return customers.by_segment_and_age(orders, warehouse.lines_by_order, users)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly customer cohort."""
    warehouse = Warehouse.at(spark, data_dir)
    return customers.cohort_retention(warehouse["stg_orders"], warehouse.lines_by_order)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with purchases."""
    return customers.rfm_scores(
        Warehouse.at(spark, data_dir).order_sales, get_reporting_time(spark)
    )


def customer_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which customers moved to a higher segment."""
    return customers.segment_transitions(Warehouse.at(spark, data_dir).order_sales)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, month and year from materialized daily sketches."""
    sketches = customers.daily_customer_sketches(
        Warehouse.at(spark, data_dir)["stg_orders"]
    )
    return customers.active_customers(materialize(sketches, "daily-customer-sketches"))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts that belong to the same person."""
    return customers.duplicate_accounts(ShopTables.at(spark, data_dir).users)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least five orders."""
    return baskets.frequently_bought_together(ShopTables.at(spark, data_dir).lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of products as bundle candidates."""
    return baskets.frequent_sets(ShopTables.at(spark, data_dir).lines)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.copurchase_rank(ShopTables.at(spark, data_dir).lines)
