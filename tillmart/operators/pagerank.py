"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets.

Edges are never materialized. An item's incoming contribution from a basket is the sum over all
members minus its own, so each iteration takes two aggregations over the basket rows. Regular
baskets are partitioned into *blocks* once and never reshuffled. Each iteration then shuffles one
value in each direction per (item, block), however many of the block's baskets contain the item.

An item contributes the same amount per unit of its weighted degree, or ``strength``. The graph is
undirected, so the linear system for these amounts is symmetric, and the conjugate gradient method
solves it in a fraction of the iterations that power iteration needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.operators.baskets import Baskets
from tillmart.operators.joins import find_hot_keys, salted_join
from tillmart.session import Scratch, materialize

DAMPING = 0.85
MAX_PASSES = 200

_MEMBERS_PER_BLOCK = 2**22


def basket_pagerank(baskets: Baskets, tolerance: float = 1e-3) -> DataFrame:
    """Compute the ``score`` of each ``item`` within a relative ``tolerance`` of the exact solution.

    The stopping criterion uses the largest per-item ``residual`` of the linear system, scaled by
    ``strength``, which bounds the error of every score.
    """
    blocks_df, num_blocks = _partition_into_blocks(baskets)
    try:
        with Scratch(blocks_df.sparkSession, "pagerank") as scratch:
            scores_df = _solve(
                baskets, blocks_df.persist(), num_blocks, tolerance, scratch
            )
            return materialize(scores_df, "scores")
    finally:
        blocks_df.unpersist()


def _partition_into_blocks(baskets: Baskets) -> tuple[DataFrame, int]:
    """Return regular basket members with one partition per ``block``, and the number of blocks."""
    regular_df = baskets.tiles.filter(F.col("size") <= baskets.large)
    num_members = regular_df.agg(F.sum("size")).first()[0] or 0
    num_cores = regular_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = num_cores * (num_members // (num_cores * _MEMBERS_PER_BLOCK) + 1)
    blocks_df = (
        regular_df.withColumn("block", F.pmod(F.hash("basket"), F.lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .select("block", "basket", "size", F.explode("items").alias("item"))
        .sortWithinPartitions("block", "basket")
    )
    return blocks_df, num_blocks


def _solve(
    baskets: Baskets,
    blocks_df: DataFrame,
    num_blocks: int,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    is_large = F.col("size") > baskets.large
    members_df = baskets.members.filter(is_large)
    tiles_df = baskets.tiles.filter(is_large)
    hot_items = find_hot_keys(members_df, "item") if baskets.any_large else {}
    hot_baskets = find_hot_keys(tiles_df, "basket") if baskets.any_large else {}
    strength, solution, residual, direction = map(
        F.col, ("strength", "sent", "residual", "direction")
    )

    def sum_regular_baskets(items_df: DataFrame) -> DataFrame:
        replicated_df = items_df.select(
            "item", direction, F.explode("blocks").alias("block")
        )
        replicated_df = replicated_df.repartitionById(num_blocks, "block").hint(
            "shuffle_hash"
        )
        basket_sum = F.sum(direction).over(Window.partitionBy("block", "basket"))
        return blocks_df.join(replicated_df, ["block", "item"]).select(
            "item", basket_sum.alias("pool")
        )

    def sum_large_baskets(items_df: DataFrame) -> DataFrame:
        contributions_df = salted_join(
            members_df, items_df, "item", "basket", hot=hot_items
        )
        basket_sums_df = contributions_df.groupBy("basket").agg(
            F.sum(direction).alias("pool")
        )
        joined_df = salted_join(
            tiles_df, basket_sums_df, "basket", "tile", hot=hot_baskets
        )
        return joined_df.select(F.explode("items").alias("item"), "pool")

    def apply_system_matrix(items_df: DataFrame) -> DataFrame:
        """Add ``effect``, the product of the system matrix and the ``direction`` vector."""
        basket_sums_df = sum_regular_baskets(items_df)
        if baskets.any_large:
            basket_sums_df = basket_sums_df.union(sum_large_baskets(items_df))
        incoming_df = basket_sums_df.groupBy("item").agg(F.sum("pool").alias("pools"))
        neighbour_sum = F.col("pools") - F.col("baskets") * direction
        matvec = (strength * direction - DAMPING * neighbour_sum).alias("effect")
        return scratch.keep(
            items_df.join(incoming_df, "item").select(*items_df.columns, matvec)
        )

    partial_aggs = (
        F.sum(F.col("size") - 1).alias("strength"),
        F.count("*").alias("baskets"),
    )
    partials_df = blocks_df.groupBy("block", "item").agg(*partial_aggs)
    partials_df = partials_df.unionByName(
        members_df.groupBy("item").agg(*partial_aggs), allowMissingColumns=True
    )
    final_aggs = (F.sum(name).alias(name) for name in ("strength", "baskets"))
    items_df = partials_df.groupBy("item").agg(
        *final_aggs, F.collect_list("block").alias("blocks")
    )
    items_df = scratch.keep(items_df)
    num_items, total_strength = items_df.agg(
        F.count("*"), F.sum(strength.cast("double"))
    ).first()
    if not num_items:
        return items_df.select("item", F.lit(0.0).alias("score"))

    # Without teleportation the solution is uniform: a close initial guess with a known residual.
    initial_residual = (1 - DAMPING) * (1 / num_items - strength / total_strength)
    initial_state = {
        "sent": F.lit(1 / total_strength),
        "residual": initial_residual,
        "direction": F.lit(0.0),
    }
    items_df = items_df.withColumns(initial_state)
    scaled_residual = residual / strength
    prev_norm_sq = float("inf")
    for _ in range(MAX_PASSES):
        norm_sq, max_scaled_residual, min_estimate = items_df.agg(
            F.sum(residual * scaled_residual),
            F.max(F.abs(scaled_residual)),
            F.min(solution + scaled_residual),
        ).first()
        error_bound = max_scaled_residual * DAMPING / (1 - DAMPING)
        if error_bound <= tolerance * (min_estimate - error_bound):
            return items_df.select(
                "item", (solution * strength + residual).alias("score")
            )

        next_direction = scaled_residual + norm_sq / prev_norm_sq * direction
        items_df = apply_system_matrix(items_df.withColumn("direction", next_direction))
        step_size = (
            norm_sq / items_df.agg(F.sum(direction * F.col("effect"))).first()[0]
        )
        updates = {
            "sent": solution + step_size * direction,
            "residual": residual - step_size * F.col("effect"),
        }
        items_df, prev_norm_sq = items_df.withColumns(updates).drop("effect"), norm_sq
    raise RuntimeError(f"PageRank did not reach {tolerance} in {MAX_PASSES} passes.")
