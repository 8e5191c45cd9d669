"""Product recommendations based on popularity and per-customer category affinity.

A product's score is its share of all purchases times the customer's *affinity* for its category:
their purchase rate in that category relative to all customers, smoothed towards 1 when they have
few purchases. The score estimates the probability that this is the next new product they buy.

The top-n results are exact even though no customer is scored against the full catalogue. Products
in a category are ranked by popularity, so its top n unpurchased products are among its first
n + (products purchased in the category). Categories with no purchases all have the lowest affinity,
so the same bound applies to the overall ranking.

Most customers only need the top of these rankings, which is broadcast, so their candidates are
generated and ranked in one task. Only the candidates for heavy buyers are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import safe_divide
from tillmart.operators.joins import null_safe_join, lookup_join, salted_join, union_all
from tillmart.operators.sequences import with_row_numbers
from tillmart.session import materialize, run_concurrently, shuffle_partitions

# Smoothing strength: the global prior has the weight of this many of a customer's own purchases.
PRIOR_PURCHASES = 10.0

_RANKS_PER_ROW = 1000
# Maximum number of ranks to broadcast per ranking, and across all rankings.
_HEAD_RANKS = 2000
_ALL_HEAD_RANKS = 200_000
_CANDIDATES_PER_TASK = 2**20
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


class Recommender:
    """Recommender trained on sales before ``cutoff``. Later sales are used only for evaluation."""

    def __init__(self, sales: DataFrame, cutoff: date, count: int = 10) -> None:
        self._count = count
        first_purchases = sales.groupBy(*_CUSTOMER_PRODUCT_KEY, "category").agg(
            F.min("order_date").alias("first_bought")
        )
        first_purchases = materialize(first_purchases, "purchases")
        is_before_cutoff = F.col("first_bought") < cutoff.isoformat()
        self._bought = first_purchases.filter(is_before_cutoff)
        self._bought_later = first_purchases.filter(~is_before_cutoff)

        products = self._bought.groupBy("product_id", "category").agg(
            F.count("*").alias("buyers")
        )
        products = materialize(
            products.withColumn("falling", -F.col("buyers")), "popularity"
        )
        category_counts = self._bought.groupBy("customer_id", "category").agg(
            F.count("*").alias("there")
        )
        # Each window partition holds just one row per category.
        customer_total = F.sum("there").over(Window.partitionBy("customer_id"))
        popularity_order = ["falling", "product_id"]
        self._tastes, self._overall, self._by_category, self._purchases = (
            run_concurrently(
                sales.sparkSession,
                lambda: materialize(
                    category_counts.withColumn("anywhere", customer_total), "tastes"
                ),
                lambda: with_row_numbers(products, popularity_order, "rank"),
                lambda: with_row_numbers(
                    products, popularity_order, "rank", group=["category"]
                ),
                self._bought.count,
            )
        )
        self._categories = products.groupBy("category").agg(
            F.sum("buyers").alias("in_category")
        )

        self._depth = min(
            _HEAD_RANKS, _ALL_HEAD_RANKS // (self._categories.count() + 1)
        )
        needs_full_ranking = (F.col("anywhere") + count > self._depth) | F.isnull(
            "customer_id"
        )
        self._deep_tastes = materialize(
            self._tastes.filter(needs_full_ranking), "deep-tastes"
        )
        self._usual_customers = (
            self._tastes.filter(~needs_full_ranking).select("customer_id").distinct()
        )

    def recommendations(self) -> DataFrame:
        """Return each customer's top unpurchased products with ``place`` and ``score``."""
        prior_weight = PRIOR_PURCHASES * F.col("buyers") / F.lit(self._purchases)
        customer_weight = F.col("there") * F.col("buyers") / F.col("in_category")
        category_counts = null_safe_join(
            self._deep_tastes, self._categories, ["category"], "inner"
        )
        # Salt the join: every buyer in a category needs its top ranks, which makes them hot keys.
        join_key = F.to_json(F.struct("category", "rank"))
        candidate_ranks = self._first_ranks(category_counts, "there").withColumn(
            "place", join_key
        )
        ranked = self._by_category.select(
            join_key.alias("place"), "product_id", "buyers"
        )
        category_candidates = salted_join(
            candidate_ranks, ranked, "place", "customer_id"
        )

        def score_candidates(rows: DataFrame, weight: Column) -> DataFrame:
            score = weight / (PRIOR_PURCHASES + F.col("anywhere"))
            return rows.select(*_CUSTOMER_PRODUCT_KEY, score.alias("score"))

        def deduplicate(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
                F.max("score").alias("score")
            )

        regular_scores = score_candidates(
            self._unbought_heads(), prior_weight + customer_weight
        )
        popularity_scores = score_candidates(
            self._popular(self._deep_tastes), prior_weight
        )
        return self._best(
            deduplicate(regular_scores),
            deduplicate(
                score_candidates(
                    category_candidates, prior_weight + customer_weight
                ).unionByName(popularity_scores)
            ),
        )

    def quality(self, recommendations: DataFrame) -> DataFrame:
        """Compute the hit rate among existing customers who later buy a new product.

        The baseline recommends each customer the most popular products they have not purchased.
        """
        holdout_buyers = self._bought_later.select("customer_id").distinct()
        returning_heavy_buyers = self._deep_tastes.join(holdout_buyers, "customer_id")
        known_customers = self._tastes.select("customer_id").distinct()
        holdout = self._bought_later.join(known_customers, "customer_id")
        popular_candidates = (
            self._unbought_bestsellers(holdout_buyers),
            self._popular(returning_heavy_buyers),
        )
        baseline = self._best(
            *(df.withColumn("score", F.col("buyers")) for df in popular_candidates)
        )
        for hit_column, recommended in (
            ("hit", recommendations),
            ("baseline_hit", baseline),
        ):
            holdout = holdout.join(
                recommended.select(
                    *_CUSTOMER_PRODUCT_KEY, F.lit(True).alias(hit_column)
                ),
                _CUSTOMER_PRODUCT_KEY,
                "left",
            )
        customer_hits = holdout.groupBy("customer_id").agg(
            F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit")
        )
        return customer_hits.agg(
            F.count("*").alias("customers"),
            safe_divide(F.count("hit"), F.count("*")).alias("hit_share"),
            safe_divide(F.count("baseline_hit"), F.count("*")).alias(
                "baseline_hit_share"
            ),
        )

    def _unbought_bestsellers(self, customers: DataFrame) -> DataFrame:
        """Return unpurchased bestsellers for the ``customers`` covered by the broadcast rankings.

        Only purchases at the top of the overall ranking matter, and only their ranks are shuffled.
        """
        top_products = F.broadcast(self._overall.filter(F.col("rank") <= self._depth))
        purchases = self._bought.select(*_CUSTOMER_PRODUCT_KEY).join(
            top_products, "product_id"
        )
        ranks_by_customer = purchases.groupBy("customer_id").agg(
            F.collect_set("rank").alias("taken")
        )
        purchased_ranks = F.coalesce("taken", F.array())
        unpurchased_ranks = F.array_except(
            F.sequence(F.lit(1), F.size(purchased_ranks) + self._count), purchased_ranks
        )
        return (
            customers.join(self._usual_customers, "customer_id")
            .join(ranks_by_customer, "customer_id", "left")
            .select(
                "customer_id",
                F.explode(F.slice(unpurchased_ranks, 1, self._count)).alias("rank"),
            )
            .join(top_products, "rank")
        )

    def _unbought_heads(self) -> DataFrame:
        """Return unpurchased candidates for customers covered by the broadcast rankings.

        Candidates come from the overall ranking and from the ranking of each category the customer
        has purchased from. The result is partitioned by customer.
        """
        parallelism = self._bought.sparkSession.sparkContext.defaultParallelism
        estimated_candidates = 2 * self._purchases + self._count * self._tastes.count()
        category_stats = F.struct(
            F.lit(False).alias("overall"), "category", F.size("owned").alias("there")
        )
        customers = (
            self._bought_by_deep("left_anti")
            .dropna(subset="customer_id")
            .repartition(
                max(parallelism, estimated_candidates // _CANDIDATES_PER_TASK),
                "customer_id",
            )
            .groupBy("customer_id", "category")
            .agg(F.collect_list("product_id").alias("owned"))
            .groupBy("customer_id")
            .agg(
                F.flatten(F.collect_list("owned")).alias("owned"),
                F.collect_list(category_stats).alias("tastes"),
            )
            .withColumn("anywhere", F.size("owned"))
        )

        overall_key = (
            F.lit(True).alias("overall"),
            F.lit(None).cast("string").alias("category"),
        )
        rankings = F.concat(
            F.array(F.struct(*overall_key, F.lit(0).alias("there"))), "tastes"
        )
        total_purchases = F.lit(self._purchases).alias("in_category")
        top_products = self._overall.select(
            *overall_key, "rank", "product_id", "buyers", total_purchases
        )
        ranked = null_safe_join(
            self._by_category, self._categories, ["category"], "inner"
        )
        top_products = top_products.union(
            ranked.withColumn("overall", F.lit(False)).select(*top_products.columns)
        )
        top_products = F.broadcast(top_products.filter(F.col("rank") <= self._depth))
        max_rank = (
            F.when(F.col("overall"), F.col("anywhere")).otherwise(F.col("there"))
            + self._count
        )
        candidate_ranks = customers.select(
            "customer_id", "owned", "anywhere", F.inline(rankings)
        )
        candidate_ranks = candidate_ranks.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), max_rank))
        )
        candidates = null_safe_join(
            candidate_ranks, top_products, ["overall", "category", "rank"], "inner"
        )
        return candidates.filter(~F.array_contains("owned", F.col("product_id")))

    def _bought_by_deep(self, how: str) -> DataFrame:
        heavy_buyers = self._deep_tastes.select("customer_id").distinct()
        return lookup_join(self._bought, heavy_buyers, "customer_id", "product_id", how)

    def _popular(self, category_counts: DataFrame) -> DataFrame:
        customers = category_counts.select("customer_id", "anywhere").distinct()
        candidate_ranks = self._first_ranks(customers, "anywhere")
        return salted_join(candidate_ranks, self._overall, "rank", "customer_id")

    def _first_ranks(self, rows: DataFrame, purchase_count_column: str) -> DataFrame:
        """Explode each row into every ``rank`` that could hold one of its top unpurchased products.

        Rank ranges are split into chunks and repartitioned to avoid skew from customers who have
        purchased most of the catalogue.
        """
        max_rank = F.col(purchase_count_column) + self._count
        chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))
        chunks = rows.withColumn("start", F.explode(chunk_starts))
        chunks = chunks.repartition(
            shuffle_partitions(rows.sparkSession), "customer_id", "start"
        )
        ranks = F.sequence(
            "start", F.least(F.col("start") + _RANKS_PER_ROW - 1, max_rank)
        )
        return chunks.withColumn("rank", F.explode(ranks))

    def _best(
        self, regular_candidates: DataFrame, heavy_buyer_candidates: DataFrame
    ) -> DataFrame:
        """Return each customer's top-scoring unpurchased products from both candidate sets.

        ``regular_candidates`` come from the broadcast rankings and must already exclude purchases.
        """
        score_window = Window.partitionBy("customer_id").orderBy(
            F.desc("score"), "product_id"
        )
        return union_all(
            candidates.withColumn("place", F.row_number().over(score_window))
            .filter(F.col("place") <= self._count)
            .select("customer_id", "place", "product_id", "score")
            for candidates in (
                regular_candidates,
                heavy_buyer_candidates.join(
                    self._bought_by_deep("left_semi"),
                    _CUSTOMER_PRODUCT_KEY,
                    "left_anti",
                ),
            )
        )
