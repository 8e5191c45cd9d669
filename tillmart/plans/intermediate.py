"""Intermediate models: order- and customer-level aggregates that are never materialized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.calendar import utc_midnight
from tillmart.functions.numbers import from_cents, or_zero, safe_divide, to_cents
from tillmart.operators.joins import lookup_join

# Additive measures from ``sum_per_order`` that can be rolled up further.
AMOUNT_COLUMNS = ("revenue_cents", "quantity", "valued_lines")


def priced_lines(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich staged lines with product attributes, cleaned ``quantity`` and ``revenue_cents``.

    A left join keeps unpriced lines. The products table is broadcast when small; otherwise
    lines with a hot product key are distributed across tasks to avoid skew.
    """
    prices = products.select(
        "product_id",
        "product_name",
        "category",
        "price_category",
        F.col("price").alias("unit_price"),
        to_cents(F.col("price")).alias("price_cents"),
    )
    lines = items.drop("quantity", "loaded_at").withColumnRenamed(
        "cleaned_quantity", "quantity"
    )
    enriched_lines = lookup_join(lines, prices, "product_id", "order_id", how)
    return enriched_lines.withColumn(
        "revenue_cents", F.col("quantity") * F.col("price_cents")
    )


def total_revenue() -> Column:
    """Sum ``revenue_cents`` as a monetary amount, or return null if every value is null."""
    return from_cents(F.sum("revenue_cents"))


def total_revenue_or_zero() -> Column:
    """Sum revenue like ``total_revenue``, but return 0 instead of null."""
    return from_cents(or_zero(F.sum("revenue_cents")))


def int_order_aggregates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, products and units per order. Unpriced lines count but add no revenue."""
    return (
        priced_lines(items, products, "left")
        .groupBy("order_id")
        .agg(
            total_revenue().alias("order_total"),
            # Lines are keyed by (order_id, product_id), so no expensive distinct count is needed.
            F.count("product_id").alias("unique_products_count"),
            F.sum("quantity").alias("total_items_count"),
            safe_divide(F.sum("price_cents"), 100 * F.count("price_cents")).alias(
                "avg_product_price"
            ),
        )
    )


def int_user_metrics(orders: DataFrame, order_aggregates: DataFrame) -> DataFrame:
    """Compute each customer's lifetime order count, spend, and first and last order dates."""
    total_spent = from_cents(F.sum(to_cents(F.col("order_total"))))
    return (
        orders.join(order_aggregates, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            total_spent.alias("total_spent"),
            safe_divide(total_spent, F.count("order_total")).alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "last_order_month", utc_midnight(F.trunc("last_order_date", "month"))
        )
    )


def sum_per_order(sales: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Sum sales by order and any extra columns. ``valued_lines`` counts non-null quantities."""
    return sales.groupBy("order_id", *extra_group_columns).agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("valued_lines"),
    )
