"""Exact item co-occurrence counts that avoid enumerating all pairs in very large baskets.

Regular baskets are exploded into pairs, at a per-item cost bounded by ``LARGE_BASKET``. For each
item, the few largest of its large baskets are *deferred* (listed in the ``aside`` column): their
contribution is computed with membership lookups instead of pair expansion. A basket holding a
third of all rows is the largest basket of all its items, so it takes only linear work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import or_zero
from tillmart.operators.joins import find_hot_keys, salted_join, union_all
from tillmart.operators.sizing import repartition_to_cores
from tillmart.session import materialize, shuffle_partitions

# Size threshold above which a basket is large. Also the approximate maximum item array length.
LARGE_BASKET = 512

_NEIGHBOUR_SET_ASIDE_LIMIT = 4
_PAIRS_PER_TASK = 2**21


@dataclass(frozen=True)
class Baskets:
    """Baskets with two or more items, stored as ``basket``, ``size``, ``tile`` and ``items``.

    A regular basket is one row with a sorted item array. A large basket is split by item hash
    into several rows, called *tiles*.
    """

    tiles: DataFrame
    large: int
    any_large: bool

    @classmethod
    def of(cls, members_df: DataFrame, size_threshold: int = LARGE_BASKET) -> Baskets:
        """Build baskets from distinct (``basket``, ``item``) rows."""
        sizes_df = members_df.groupBy("basket").agg(F.count("*").alias("size"))
        large_sizes_df = materialize(
            sizes_df.filter(F.col("size") > size_threshold), "large-baskets"
        )
        any_large = not large_sizes_df.isEmpty()
        hot_keys = find_hot_keys(members_df, "basket") if any_large else {}
        tiles_df = (
            salted_join(members_df, large_sizes_df, "basket", "item", "left", hot_keys)
            .groupBy("basket", "size", _tile_of_item(size_threshold).alias("tile"))
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .withColumn("size", F.coalesce("size", F.size("items")))
            .filter(F.col("size") > 1)
        )
        return cls(materialize(tiles_df, "baskets"), size_threshold, any_large)

    @property
    def members(self) -> DataFrame:
        """One row per ``basket`` and ``item``, with the basket's ``size``."""
        return self.tiles.select("basket", "size", F.explode("items").alias("item"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``item`` < ``other`` that co-occur in at least ``min_support`` baskets.

        Uses prefix filtering, as in set-similarity joins. If each item defers its
        ``min_support - 1`` largest baskets, a frequent pair is still generated from the smallest
        basket it shares. Only these candidate pairs are looked up in the deferred baskets.
        The ``together`` column holds the co-occurrence count.
        """
        is_frequent = F.col("together") >= min_support
        if not self.any_large:
            return _count_pairs(self._ordinary_pairs()).filter(is_frequent)

        deferred_df = self._set_aside(min_support - 1)
        prefix_df = self._not_set_aside(deferred_df)
        large_pairs_df = self._companions(prefix_df, prefix_df).filter(
            F.col("item") < F.col("other")
        )
        both_have_deferred = (
            F.col("aside").isNotNull() & F.col("other_aside").isNotNull()
        )
        max_extra_support = F.when(
            both_have_deferred, F.least(F.size("aside"), F.size("other_aside"))
        )
        candidates_df = (
            _count_pairs(self._ordinary_pairs().unionByName(large_pairs_df))
            .join(deferred_df, "item", "left")
            .join(deferred_df.toDF("other", "other_aside"), "other", "left")
            .filter(F.col("together") + or_zero(max_extra_support) >= min_support)
            .withColumn(
                "basket", F.explode_outer(F.array_union("aside", "other_aside"))
            )
        )
        for side in ("item", "other"):
            is_member = F.lit(True).alias(f"has_{side}")
            members_df = self._in_large.select(
                "basket", F.col("item").alias(side), is_member
            )
            candidates_df = candidates_df.join(members_df, ["basket", side], "left")
        support = F.max("together") + F.count_if(F.col("has_item") & F.col("has_other"))
        support_df = candidates_df.groupBy("item", "other").agg(
            support.alias("together")
        )
        return support_df.filter(is_frequent)

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` that each item shares at least one basket with.

        Items in deferred baskets are counted once per combination of baskets, since many items
        share the same combination. Neighbours outside the item's deferred baskets are then added.
        """
        reversed_pair = F.struct(
            F.col("other").alias("item"), F.col("item").alias("other")
        )
        both_directions = F.inline(F.array(F.struct("item", "other"), reversed_pair))
        edges_df = self._distinct_ordinary_pairs().select(both_directions)
        if not self.any_large:
            return edges_df.groupBy("item").agg(F.count("*").alias("neighbours"))

        deferred_df = self._set_aside(_NEIGHBOUR_SET_ASIDE_LIMIT)
        edges_df = edges_df.unionByName(
            self._companions(self._not_set_aside(deferred_df), self._in_large)
        )
        uncovered_edges_df = self._outside(
            edges_df.distinct().join(deferred_df, "item", "left"), F.col("aside")
        )

        # Each prefix of an item's deferred list adds the members found only in its last basket.
        prefixes = F.transform("aside", lambda _, index: F.slice("aside", 1, index + 1))
        prefixes_df = deferred_df.select("item", F.explode(prefixes).alias("step"))
        probe_df = (
            prefixes_df.select("step")
            .distinct()
            .withColumn("basket", F.element_at("step", -1))
        )
        probe_df = probe_df.join(
            self._in_large.select("basket", "size").distinct(), "basket"
        )
        members_df = self._companions(probe_df, self._in_large, who="step")
        added_df = self._outside(members_df, F.slice("step", 1, F.size("step") - 1))
        added_df = materialize(added_df.groupBy("step").count(), "basket-unions")

        partial_counts = (
            uncovered_edges_df.select("item", F.lit(1).alias("count")),
            prefixes_df.join(added_df, "step").select("item", "count"),
            # Subtract the item itself: it is in its own baskets but is not its own neighbour.
            deferred_df.select("item", F.lit(-1).alias("count")),
        )
        return (
            union_all(partial_counts)
            .groupBy("item")
            .agg(F.sum("count").alias("neighbours"))
        )

    @property
    def _in_large(self) -> DataFrame:
        return self.members.filter(F.col("size") > self.large)

    def _later_items(self) -> DataFrame:
        """Return each ``item`` of each regular basket with the items after it as ``others``."""
        regular_df = repartition_to_cores(self.tiles, "basket").filter(
            F.col("size") <= self.large
        )
        later_items = F.slice("items", F.col("index") + 2, self.large)
        exploded_df = regular_df.select(
            "items", F.posexplode("items").alias("index", "item")
        )
        return exploded_df.select("item", later_items.alias("others"))

    def _ordinary_pairs(self) -> DataFrame:
        return self._later_items().select("item", F.explode("others").alias("other"))

    def _distinct_ordinary_pairs(self) -> DataFrame:
        """Return the distinct item pairs in regular baskets.

        Pairs are shuffled as arrays into partitions sized to fit a task. A hot item's pairs are
        shuffled individually to avoid skew.
        """
        size = F.col("size")
        num_cores = self.tiles.sparkSession.sparkContext.defaultParallelism
        (num_pairs,) = (
            self.tiles.filter(size <= self.large)
            .agg(F.sum(size * (size - 1) / 2))
            .first()
        )
        is_hot = F.col("item").isin(list(find_hot_keys(self.members, "item")))
        salt = F.explode_outer(F.when(is_hot, F.col("others"))).alias("piece")
        others = F.when(is_hot, F.array("piece")).otherwise(F.col("others"))
        return (
            self._later_items()
            .filter(F.size("others") > 0)
            .select("*", salt)
            .withColumn("others", others)
            .repartition(
                max(num_cores, int(num_pairs or 0) // _PAIRS_PER_TASK), "item", "piece"
            )
            .select("item", "piece", F.explode("others").alias("other"))
            .distinct()
            .drop("piece")
        )

    def _set_aside(self, limit: int) -> DataFrame:
        """Return each item's top ``limit`` large baskets as ``aside``, by descending size."""
        # Spark also applies the rank filter before the shuffle, so popular items cause no skew.
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        largest_df = self._in_large.withColumn("rank", rank).filter(
            F.col("rank") <= limit
        )
        sorted_baskets = F.array_sort(F.collect_list(F.struct("rank", "basket")))[
            "basket"
        ]
        return materialize(
            largest_df.groupBy("item").agg(sorted_baskets.alias("aside")), "set-aside"
        )

    def _not_set_aside(self, deferred_df: DataFrame) -> DataFrame:
        deferred_members_df = deferred_df.select(
            "item", F.explode("aside").alias("basket")
        )
        return self._in_large.join(deferred_members_df, ["basket", "item"], "left_anti")

    def _companions(
        self, probe_df: DataFrame, members_df: DataFrame, who: str = "item"
    ) -> DataFrame:
        """Pair the ``who`` column of each probe row with every member of its basket as ``other``.

        The join runs per tile, so no single array or task holds an entire large basket.
        """
        # An explicit count stops Spark from coalescing partitions that are small until exploded.
        num_partitions = shuffle_partitions(members_df.sparkSession)
        tiles_df = (
            members_df.withColumn("tile", _tile_of_item(self.large))
            .repartition(num_partitions, "basket", "tile")
            .groupBy("basket", "tile")
            .agg(F.collect_list("item").alias("others"))
        )
        tile_ids = F.sequence(F.lit(0), F.ceil(F.col("size") / self.large) - 1)
        probe_df = probe_df.withColumn("tile", F.explode(tile_ids))
        joined_df = probe_df.join(tiles_df.hint("merge"), ["basket", "tile"])
        return joined_df.select(who, F.explode("others").alias("other"))

    def _outside(self, df: DataFrame, basket_ids: Column) -> DataFrame:
        """Return the rows whose ``other`` item is not in any of the given baskets."""
        members_df = self._in_large.select("basket", F.col("item").alias("other"))
        for index in range(_NEIGHBOUR_SET_ASIDE_LIMIT):
            probe_df = df.withColumn("basket", F.get(basket_ids, index))
            df = probe_df.join(members_df, ["basket", "other"], "left_anti").drop(
                "basket"
            )
        return df


def _tile_of_item(tile_size: int) -> Column:
    return F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item", "other").agg(F.count("*").alias("together"))
