"""Level-wise mining of frequent itemsets of any size, adding one item per level.

Each level is an aggregation that can spill to disk. FP-growth would instead build one in-memory
tree per group of items, which grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import lookup_join, union_all
from tillmart.operators.sizing import repartition_to_cores
from tillmart.session import Scratch, materialize


def frequent_itemsets(members_df: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_support`` baskets.

    Each row holds the sorted ``items`` and their support count, ``baskets``. Infrequent items are
    pruned first. At most (row count / ``min_support``) items remain, which bounds the size of every
    basket. Identical baskets are then collapsed into one weighted row.
    """
    with Scratch(members_df.sparkSession, "itemsets") as scratch:
        item_counts_df = members_df.groupBy("item").count()
        frequent_items_df = scratch.keep(
            item_counts_df.filter(F.col("count") >= min_support)
        )
        baskets_df = (
            lookup_join(members_df, frequent_items_df, "item", "basket", "left_semi")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .filter(F.size("rest") > 1)
            .groupBy("rest")
            .agg(F.count("*").alias("weight"))
        )
        baskets_df = repartition_to_cores(scratch.keep(baskets_df), "rest")
        candidates_df = _extend_itemsets(
            baskets_df.withColumn("items", F.slice("rest", 1, 0))
        )
        levels = []
        while not levels or not candidates_df.isEmpty():
            candidates_df = _extend_itemsets(candidates_df)
            support_df = candidates_df.groupBy("items").agg(
                F.sum("weight").alias("baskets")
            )
            levels.append(
                materialize(
                    support_df.filter(F.col("baskets") >= min_support), "itemsets"
                )
            )
            # Apriori pruning: an infrequent itemset has no frequent superset.
            extensible_df = candidates_df.filter(F.size("rest") > 0)
            candidates_df = scratch.keep(
                extensible_df.join(levels[-1], "items", "left_semi")
            )
    return union_all(levels)


def _extend_itemsets(candidates_df: DataFrame) -> DataFrame:
    """Extend each candidate itemset with each subsequent item in its basket."""
    return candidates_df.select(
        "*", F.posexplode("rest").alias("index", "item")
    ).select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
