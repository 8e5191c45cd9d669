"""Sales cube over season, category and price band, with exact distinct counts.

A plain cube with two distinct counts expands each sale into 24 rows. However, seasons and price
bands are fixed lists with only 16 combinations (*cells*). A bitmask with one bit per cell records
where an order or customer occurs, so only the category has to be rolled up over the sales rows.
Season and band subtotals are then derived from the few distinct bitmasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.bands import PRICE_BANDS
from tillmart.functions.calendar import SEASONS
from tillmart.plans.intermediate import total_revenue

_CELLS = tuple(product(SEASONS, PRICE_BANDS.labels))


def sales_cube(sales: DataFrame) -> DataFrame:
    """Return distinct orders, distinct customers and revenue for all eight grouping sets.

    ``rolled_up`` is the grouping id: it adds 4 when the season is rolled up, 2 for the category
    and 1 for the price band.
    """
    season_index = F.array_position(F.lit(list(SEASONS)), F.col("season")) - 1
    band_index = (
        F.array_position(F.lit(list(PRICE_BANDS.labels)), F.col("price_category")) - 1
    )
    cell_index = (season_index * len(PRICE_BANDS.labels) + band_index).cast("int")
    sales = sales.withColumn("cell", F.call_function("shiftleft", F.lit(1), cell_index))

    group_keys = ("order_id", "customer_id", "cell")
    grouping_sets = [
        [key, *category] for key in group_keys for category in (["category"], [])
    ]
    masks_by_key = (
        sales.withColumn("bit", F.col("cell"))
        .groupingSets(grouping_sets, *group_keys, "category")
        .agg(
            F.grouping("category").alias("any_category"),
            F.bit_or("bit").alias("cells"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    totals_by_mask = masks_by_key.groupBy("any_category", "category", "cells").agg(
        F.count("order_id").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.sum(F.when(F.col("cell").isNotNull(), F.col("revenue_cents"))).alias(
            "revenue_cents"
        ),
    )
    grouping_id = (F.col("left_out") + 2 * F.col("any_category")).cast("int")
    return (
        totals_by_mask.select("*", F.inline(_cube_slices()))
        .filter(F.col("cells").bitwiseAND(F.col("slice")) != 0)
        .groupBy(grouping_id.alias("rolled_up"), "season", "category", "price_category")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("unique_customers"),
            total_revenue().alias("total_revenue"),
        )
    )


def _cube_slices() -> Column:
    """Build an array of all season and band slices, including rollups, with their cell bitmasks."""
    slices = []
    for season, band in product((*SEASONS, None), (*PRICE_BANDS.labels, None)):
        bits = (
            i
            for i, (s, b) in enumerate(_CELLS)
            if season in (s, None) and band in (b, None)
        )
        slices.append(
            F.struct(
                F.lit(season).cast("string").alias("season"),
                F.lit(band).cast("string").alias("price_category"),
                F.lit(4 * (season is None) + (band is None)).alias("left_out"),
                F.lit(sum(1 << bit for bit in bits)).alias("slice"),
            )
        )
    return F.array(*slices)
