"""Market basket analysis. Every order line is included, regardless of quantity or price."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import safe_divide
from tillmart.operators.baskets import Baskets
from tillmart.operators.itemsets import frequent_itemsets
from tillmart.operators.joins import prune_by_batch_keys
from tillmart.operators.pagerank import basket_pagerank
from tillmart.session import materialize, run_concurrently


def frequently_bought_together(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` orders, with confidence and lift."""
    basket_items = _to_basket_items(lines)
    counts = basket_items.groupBy("item").agg(F.count("*").alias("with_item"))
    counts, num_baskets = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            counts.filter(F.col("with_item") >= min_baskets), "product-baskets"
        ),
        lambda: _count_baskets(lines),
    )
    # A product in fewer than min_baskets orders cannot be part of a frequent pair, so prune it.
    baskets = Baskets.of(prune_by_batch_keys(basket_items, counts, ["item"]))
    count_ab = F.col("together")
    count_a = F.col("with_item")
    count_b = F.col("with_other")
    return (
        baskets.frequent_pairs(min_baskets)
        .join(counts, "item")
        .join(counts.toDF("other", "with_other"), "other")
        .select(
            F.col("item").alias("product_a"),
            F.col("other").alias("product_b"),
            count_ab,
            safe_divide(count_ab, count_a).alias("confidence_ab"),
            safe_divide(count_ab, count_b).alias("confidence_ba"),
            (
                safe_divide(count_ab, count_a)
                * safe_divide(F.lit(num_baskets), count_b)
            ).alias("lift"),
        )
    )


def frequent_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``."""
    num_baskets = _count_baskets(lines)
    min_count = max(min_baskets, math.ceil(min_support * num_baskets))
    return frequent_itemsets(_to_basket_items(lines), min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        safe_divide(F.col("baskets"), F.lit(num_baskets)).alias("support"),
    )


def copurchase_rank(lines: DataFrame) -> DataFrame:
    """Return each product's neighbour count and PageRank in the co-purchase graph."""
    baskets = Baskets.of(_to_basket_items(lines))
    neighbour_counts, scores = run_concurrently(
        lines.sparkSession,
        lambda: materialize(baskets.neighbour_counts(), "neighbours"),
        lambda: basket_pagerank(baskets),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def _to_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )


def _count_baskets(lines: DataFrame) -> int:
    return lines.select("order_id").distinct().count()
