"""Entry points that compute each model directly from a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans import marts
from tillmart.plans.warehouse import Warehouse


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with their full name, age and age group."""
    return Warehouse.at(spark, data_dir)["stg_users"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above zero, with their price band."""
    return Warehouse.at(spark, data_dir)["stg_products"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their date, hour, day of week and season."""
    return Warehouse.at(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with both raw and cleaned quantities."""
    return Warehouse.at(spark, data_dir)["stg_order_items"]


def int_order_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, product count and units per order."""
    return Warehouse.at(spark, data_dir)["int_order_aggregates"]


def int_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, and first and last order dates per customer."""
    return Warehouse.at(spark, data_dir)["int_user_metrics"]


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table."""
    return Warehouse.at(spark, data_dir)["fct_sales"]


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension table."""
    return Warehouse.at(spark, data_dir)["dim_users"]


def kpi_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs without building the full fact table."""
    return marts.daily_kpis(marts.day_totals(Warehouse.at(spark, data_dir).order_sales))


def kpi_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category KPIs without building the full fact table."""
    return marts.kpi_category_sales(Warehouse.at(spark, data_dir).sales)
