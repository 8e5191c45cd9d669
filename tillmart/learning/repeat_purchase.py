"""Repeat purchase prediction, used to identify customers at risk of churn.

The model is trained on a snapshot taken one horizon before the cutoff, where labels are already
known. Orders on or after the cutoff are used only as ground truth for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import safe_divide
from tillmart.operators.sequences import SortedRanges
from tillmart.session import materialize

HORIZON_DAYS = 90

# Lookback windows for the order count features, in days before the cutoff.
_LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_repeat_purchases(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the repeat order ``probability`` for each customer who ordered before the cutoff."""
    prior_orders = orders.filter(F.col("order_date") < cutoff.isoformat())
    training = materialize(
        _customer_snapshot(prior_orders, cutoff - timedelta(HORIZON_DAYS)),
        "repeat-training",
    )
    num_customers, num_positives = training.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    current_snapshot = _customer_snapshot(orders, cutoff)
    if num_positives in (0, num_customers):
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        scored = current_snapshot.withColumn(
            "probability", F.lit((num_positives + 1) / (num_customers + 2))
        )
    else:
        label = F.col("ordered_again").cast("double")
        labelled = _with_features(training).withColumn("label", label)
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(labelled)
        scored = model.transform(_with_features(current_snapshot))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "customer_id", "prior_orders", "recency_days", "ordered_again", "probability"
    )


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC along with the predicted and actual repeat rates."""
    counts_by_score = predictions.groupBy("probability").agg(
        F.count_if("ordered_again").alias("stayed"),
        F.count_if(~F.col("ordered_again")).alias("left"),
        F.sum("probability").alias("expected"),
    )
    counts_by_score = (
        SortedRanges.of(counts_by_score, ["probability"])
        .scan(running={"so_far": F.col("left")})
        .rows
    )
    negatives_below = F.col("so_far") - F.col("left") / 2
    positives = F.sum("stayed")
    negatives = F.sum("left")
    concordant_pairs = F.sum(F.col("stayed") * F.col("outranked"))
    return counts_by_score.withColumn("outranked", negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)).alias("customers"),
        safe_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_area"
        ),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(positives, positives + negatives).alias("repeat_share"),
    )


def _customer_snapshot(orders: DataFrame, cutoff: date) -> DataFrame:
    """Compute customer features as of the cutoff and label who reordered within the horizon."""
    days_ago = F.datediff(F.lit(cutoff.isoformat()).cast("date"), "order_date")
    prior_order_age = F.when(days_ago > 0, days_ago)
    history = orders.groupBy("customer_id").agg(
        F.count(prior_order_age).alias("prior_orders"),
        F.min(prior_order_age).alias("recency_days"),
        F.max(prior_order_age).alias("tenure_days"),
        *(
            F.count_if(prior_order_age <= days).alias(f"last_{days}_days")
            for days in _LOOKBACK_DAYS
        ),
        F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("ordered_again"),
    )
    return history.filter(F.col("prior_orders") > 0)


def _with_features(snapshot: DataFrame) -> DataFrame:
    feature_columns = (
        name
        for name in snapshot.columns
        if name not in ("customer_id", "ordered_again")
    )
    return snapshot.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, feature_columns)))
    )
