"""Cluster customers by recency, frequency and monetary value (RFM) to complement the fixed segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.session import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

_MAX_ITERATIONS = 50
# Training stops when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_customers(
    customers: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on log-transformed, standardised RFM features.

    The log transform stops outliers such as the guest account from forming their own clusters.
    Cluster IDs are ordered by ascending spend so they stay roughly comparable across runs.
    """
    customers = customers.withColumn(
        "recency_days", F.greatest("recency_days", F.lit(0))
    )
    customers = materialize(customers, "customers")
    log_features = [F.log1p(name) for name in RFM_COLUMNS]
    distinct_points, *feature_stats = customers.agg(
        F.approx_count_distinct(F.xxhash64(*RFM_COLUMNS)),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features),
    ).first()
    # K-means fails with more clusters than points. At such low cardinality the count is never overestimated.
    num_clusters = min(num_clusters, distinct_points)
    if num_clusters < 2:
        return customers.withColumn("cluster_id", F.lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    )
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    ).fit(customer_features)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(customer_features).select(
        *customers.columns, cluster_id.alias("cluster_id")
    )
