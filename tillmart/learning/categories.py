"""Predict a product's category from its name, description and price using naive Bayes.

The model is a table of counts, so it is trained in one aggregation and never has to fit on one
machine. Subtracting a product's own counts gives exact leave-one-out predictions, so a mislabelled
product cannot bias its prediction towards its own label.

Feature weights are computed only for labels that share a feature with the product. Any other
label's score depends only on the product's feature count and is computed once per distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import or_zero, safe_divide
from tillmart.functions.text import normalize_text, distinct_words
from tillmart.operators.joins import lookup_join, salted_join
from tillmart.operators.sizing import repartition_to_cores
from tillmart.session import materialize

# Additive smoothing, so that an unseen word does not give a category zero probability.
SMOOTHING = 0.3

# Constant feature added to every product, used to count products per label.
_ANY = "any"
# Sum log weights as fixed-point integers so that sums and ties are independent of row order.
_FIXED_POINT_SCALE = 1e9


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's current ``label``, ``predicted`` label and prediction ``confidence``."""
    product_features = repartition_to_cores(products, "id").select(
        F.col("id").alias("product_id"),
        normalize_text(F.col("category")).alias("label"),
        _extract_features().alias("features"),
    )
    product_features = repartition_to_cores(
        materialize(product_features, "product-features"), "product_id"
    )
    occurrences = product_features.select(
        "product_id",
        "label",
        F.size("features").alias("size"),
        F.explode("features").alias("feature"),
    )
    feature_counts = occurrences.groupBy(
        "feature", F.col("label").alias("candidate")
    ).count()
    feature_counts = materialize(feature_counts, "feature-counts")
    vocab_size = feature_counts.select("feature").distinct().count()
    feature_counts = feature_counts.dropna()
    label_totals = feature_counts.groupBy("candidate").agg(
        F.sum("count").alias("all_features"),
        F.sum(F.when(F.col("feature") == _ANY, F.col("count"))).alias("all_products"),
    )
    label_totals = materialize(label_totals, "label-totals")
    baselines_by_size = _baseline_label_scores(
        product_features, label_totals, vocab_size
    )

    is_own_label = F.col("label").eqNullSafe(F.col("candidate")).cast("int")
    weight = (
        F.log1p((F.col("count") - is_own_label) / SMOOTHING) * _FIXED_POINT_SCALE
    ).cast("bigint")
    informative_features = occurrences.filter(F.col("feature") != _ANY)
    key_columns = ("product_id", "size", "candidate", is_own_label.alias("own"))
    matched_features = salted_join(
        informative_features, feature_counts, "feature", "product_id"
    )
    default_labels = F.array_compact(F.array_append("leaders", F.col("label")))
    feature_sizes = product_features.select(
        "product_id", "label", F.size("features").alias("size")
    )
    default_candidates = lookup_join(
        feature_sizes, baselines_by_size, "size", "product_id"
    )
    default_candidates = default_candidates.withColumn(
        "candidate", F.explode(default_labels)
    )
    evidence = (
        matched_features.select(*key_columns, weight.alias("weight"))
        .unionByName(default_candidates.select(*key_columns, F.lit(0).alias("weight")))
        .groupBy("product_id", "size", "candidate", "own")
        .agg((F.sum("weight") / _FIXED_POINT_SCALE).alias("evidence"))
    )
    evidence = lookup_join(evidence, label_totals, "candidate", "product_id")
    scores = (
        lookup_join(evidence, baselines_by_size, "size", "product_id")
        .withColumn(
            "score", _baseline_score(F.col("own"), vocab_size) + F.col("evidence")
        )
        .withColumn("best", F.max("score").over(Window.partitionBy("product_id")))
    )
    # Avoid double-counting labels that are scored here and also included in trailing_score.
    double_counted = F.when(
        ~F.array_contains("leaders", F.col("candidate")),
        F.exp(_baseline_score(F.lit(0), vocab_size) - F.col("best")),
    )
    softmax_denominator = F.sum(F.exp(F.col("score") - F.col("best"))) - or_zero(
        F.sum(double_counted)
    )
    softmax_denominator += or_zero(
        F.max(F.exp(F.col("trailing_score") - F.col("best")))
    )
    predictions = scores.groupBy("product_id").agg(
        F.min(F.when(F.col("score") == F.col("best"), F.col("candidate"))).alias(
            "predicted"
        ),
        F.when(
            softmax_denominator.isNotNull(),
            1 / F.greatest(softmax_denominator, F.lit(1.0)),
        ).alias("confidence"),
    )
    return product_features.select("product_id", "label").join(
        predictions, "product_id", "left"
    )


def _baseline_score(is_own_label: Column, vocab_size: int) -> Column:
    """Return a label's log score before feature matches, or null if no other product has the label."""
    other_product_count = F.nullif(F.col("all_products") - is_own_label, F.lit(0))
    other_feature_count = F.col("all_features") - is_own_label * F.col("size")
    log_denominator = F.col("size") * F.log(
        other_feature_count / SMOOTHING + vocab_size
    )
    return (
        F.log(other_product_count)
        + F.log1p(other_product_count / SMOOTHING)
        - log_denominator
    )


def _baseline_label_scores(
    product_features: DataFrame, label_totals: DataFrame, vocab_size: int
) -> DataFrame:
    """Return the top two labels and the log-sum-exp of the other scores per feature count (``size``).

    At least one of the two is not the product's own label, so no other label can win without a
    feature match. Distinct sizes are few, since n of them require about n * n / 2 features in total.
    """
    sizes = product_features.agg(F.collect_set(F.size("features"))).scalar()
    rank_window = Window.partitionBy("size").orderBy(F.desc("score"), "candidate")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        label_totals.withColumn("sizes", sizes)
        .withColumn("size", F.explode("sizes"))
        .withColumn("score", _baseline_score(F.lit(0), vocab_size))
        .withColumn("leads", F.row_number().over(rank_window) <= 2)
        .withColumn("third", F.nth_value("score", 3).over(unbounded_window))
    )
    trailing_sum_exp = F.sum(
        F.when(~F.col("leads"), F.exp(F.col("score") - F.col("third")))
    )
    baselines_by_size = ranked.groupBy("size").agg(
        F.collect_list(F.when(F.col("leads"), F.col("candidate"))).alias("leaders"),
        (F.max("third") + F.log(trailing_sum_exp)).alias("trailing_score"),
    )
    return materialize(baselines_by_size, "label-priors")


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy on labelled products."""
    correct_count = F.count_if(F.col("label") == F.col("predicted"))
    return predictions.agg(
        F.count("label").alias("labelled_products"),
        safe_divide(correct_count, F.count("label")).alias("accuracy"),
    )


def _extract_features() -> Column:
    """Build the feature array from name tokens, description tokens and a log2 price bucket."""
    name_tokens = F.transform(
        distinct_words(F.col("name")), lambda word: F.concat(F.lit("name:"), word)
    )
    description_tokens = F.transform(
        distinct_words(F.col("description")),
        lambda word: F.concat(F.lit("text:"), word),
    )
    price_bucket = F.concat(F.lit("price:"), F.floor(F.log2("price")).cast("string"))
    return F.concat(
        F.array_compact(F.array(F.lit(_ANY), price_bucket)),
        name_tokens,
        description_tokens,
    )
