"""Catalogue and product revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, rounded_mean, or_zero, safe_divide
from tillmart.operators.joins import null_safe_join
from tillmart.operators.sequences import SortedRanges
from tillmart.session import materialize
from tillmart.sources.catalog import select_valid_lines, parse_catalog

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def category_profile(products: DataFrame) -> DataFrame:
    """Return the product count and min, max and mean price per category, largest category first."""
    return (
        products.groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            rounded_mean(F.sum("price"), F.count("price")).alias("avg_price"),
        )
        # An unpartitioned window is safe here, as there is only one row per category.
        .withColumn("size_rank", F.rank().over(Window.orderBy(F.desc("product_count"))))
        .orderBy("size_rank", "category")
    )


def first_products(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the lowest ids, to preview a new load."""
    return products.select("id", "name", "category", "price").orderBy("id").limit(limit)


def price_restatement(product_sales: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Report how the prices in a new catalogue file would restate historical revenue.

    The shop stores only the current price and the fact table uses it for every sale, so loading
    new prices changes history. Each product is matched to the first valid line with its name.
    """
    new_prices = (
        select_valid_lines(parse_catalog(catalog_lines))
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.min_by("price", "line_no").alias("new_price"))
    )
    units = or_zero(F.col("units"))
    # Both sides come directly from storage or a shuffle, so Spark can split a skewed join key.
    matched = product_sales.join(materialize(new_prices, "new-prices"), "product_name")
    return matched.filter(F.col("new_price") != F.col("price")).select(
        "product_id",
        F.col("price").alias("old_price"),
        "new_price",
        units.alias("units"),
        to_money(units * F.col("price")).alias("revenue_before"),
        to_money(units * F.col("new_price")).alias("revenue_after"),
    )


def top_products(product_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, with their share of its revenue."""
    sold = product_sales.filter(F.col("revenue").isNotNull())
    sold = sold.select("product_id", "category", "product_name", "units", "revenue")
    sold = materialize(sold, "sold")
    category_totals = sold.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles only its
    # local top N rows, even for the largest category.
    by_revenue = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    top_n = sold.withColumn("place", F.row_number().over(by_revenue)).filter(
        F.col("place") <= limit
    )
    return null_safe_join(top_n, category_totals, ["category"], "inner").select(
        "product_id",
        "category",
        "place",
        "product_name",
        F.col("units").alias("total_items_sold"),
        F.col("revenue").alias("total_revenue"),
        safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
            "category_share"
        ),
    )


def abc_classes(product_sales: DataFrame) -> DataFrame:
    """Rank all products by descending revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = to_money(or_zero(F.col("revenue")))
    products = product_sales.select(
        "product_id", revenue.alias("total_revenue"), (-revenue).alias("falling")
    )
    ranges = SortedRanges.of(products, ["falling", "product_id"])
    ranked = ranges.scan(
        running={"place": F.lit(1), "through": F.col("total_revenue")}
    ).rows
    total = F.col("total")
    preceding = F.col("through") - F.col("total_revenue")
    classes = (
        F.when(preceding * 100 < total * pct, label)
        for label, pct in ABC_LIMITS.items()
    )
    return ranked.withColumn(
        "total", ranges.rows.agg(F.sum("total_revenue")).scalar()
    ).select(
        "product_id",
        "total_revenue",
        "place",
        safe_divide(F.col("through"), total).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )
