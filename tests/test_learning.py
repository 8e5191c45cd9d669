"""Tests for the ML models: performance on held-out data and absence of data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import NOW, clean_tables, make_df, collect_sorted_rows, write_tables
from tillmart.learning import queries, recommendations
from tillmart.learning.categories import (
    SMOOTHING,
    category_accuracy,
    predict_categories,
)
from tillmart.learning.forecast import backtest_forecast, forecast_quality
from tillmart.learning.recommendations import PRIOR_PURCHASES, Recommender
from tillmart.learning.repeat_purchase import (
    predict_repeat_purchases,
    prediction_quality,
)
from tillmart.plans.warehouse import Warehouse
from tillmart.reports.sql import RECENCY_FREQUENCY_SPEND_SQL
from tillmart.session import materialize, create_small_dataframe
from tillmart.sources.schemas import PRODUCTS
from tillmart.sources.tables import ShopTables

CUTOFF = date(2023, 10, 1)


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_recommendations_match_brute_force_top_k(spark, odd_data, either_plan):
    sales = Warehouse.at(spark, odd_data, NOW).sales
    train_sales = sales.filter(F.col("order_date") < CUTOFF)
    purchases = set(
        collect_sorted_rows(train_sales, "customer_id", "product_id", "category")
    )
    buyer_counts = Counter((product, category) for _, product, category in purchases)
    category_counts = Counter(category for *_, category in purchases)
    expected = {}
    for customer in {row[0] for row in purchases}:
        purchased = {
            (product, category)
            for buyer, product, category in purchases
            if buyer == customer
        }
        affinity = Counter(category for _, category in purchased)
        scores = (
            count
            * (
                PRIOR_PURCHASES / len(purchases)
                + affinity[category] / category_counts[category]
            )
            / (PRIOR_PURCHASES + len(purchased))
            for (product, category), count in buyer_counts.items()
            if (product, category) not in purchased
        )
        expected[customer] = sorted(scores, reverse=True)[:10]

    actual = defaultdict(list)
    for customer, rank, product, score in collect_sorted_rows(
        Recommender(sales, CUTOFF).recommendations()
    ):
        actual[customer].append(score)
        assert rank == len(actual[customer])
        assert not any(row[:2] == (customer, product) for row in purchases)
    assert {
        customer: pytest.approx(actual[customer]) for customer in expected
    } == expected


def test_broadcast_top_candidates_match_full_ranking(spark, odd_data, monkeypatch):
    sales = materialize(Warehouse.at(spark, odd_data, NOW).sales, "test")
    results = []
    for top_n in (0, 16):
        monkeypatch.setattr(recommendations, "_HEAD_RANKS", top_n)
        model = Recommender(sales, CUTOFF)
        assert model._unbought_heads().isEmpty() == (top_n == 0)
        recs_df = materialize(model.recommendations(), "test")
        results.append(
            (collect_sorted_rows(recs_df), collect_sorted_rows(model.quality(recs_df)))
        )
    assert results[0] == results[1]


def test_recommendation_hit_rate_meets_bestseller_baseline(spark, medium_data):
    sales = Warehouse.at(spark, medium_data, NOW).sales
    train = defaultdict(set)
    test = defaultdict(set)
    model_recs = defaultdict(set)
    for customer, product, day in collect_sorted_rows(
        sales, "customer_id", "product_id", "order_date"
    ):
        (train if day < CUTOFF else test)[customer].add(product)
    model = Recommender(sales, CUTOFF)
    recs_df = materialize(model.recommendations(), "test")
    for customer, product in collect_sorted_rows(recs_df, "customer_id", "product_id"):
        model_recs[customer].add(product)

    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    relevant = {
        buyer: test[buyer] - purchased
        for buyer, purchased in train.items()
        if test[buyer] - purchased
    }
    baseline_recs = {
        buyer: set(islice((p for p in bestsellers if p not in train[buyer]), 10))
        for buyer in relevant
    }
    hit_rates = [
        np.mean([bool(relevant[buyer] & recs[buyer]) for buyer in relevant])
        for recs in (model_recs, baseline_recs)
    ]
    assert len(relevant) >= 500 and hit_rates[0] >= hit_rates[1]
    assert tuple(model.quality(recs_df).first()) == pytest.approx(
        (len(relevant), *hit_rates)
    )


def test_clusters_are_compact_and_non_empty(spark, medium_data):
    customers = queries.customer_clusters(spark, medium_data)
    assert_matches_sql(
        customers.drop("cluster_id"), RECENCY_FREQUENCY_SPEND_SQL, medium_data
    )
    data = np.array(collect_sorted_rows(customers.drop("customer_id")), dtype=float)
    log_features = np.log1p(data[:, :3])
    labels = data[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        distances[range(len(points)), labels.astype(int)].sum()
        <= 0.4 * (points**2).sum()
    )


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(spark, medium_data):
    predictions = queries.repeat_purchase_prediction(spark, medium_data)
    rows = collect_sorted_rows(
        predictions, "customer_id", "ordered_again", "probability"
    )
    _, labels, probs = map(np.array, zip(*rows, strict=True))
    auc = (np.sign(probs[labels][:, None] - probs[~labels]).mean() + 1) / 2
    assert auc >= 0.75
    assert abs(probs.mean() - labels.mean()) <= 0.1
    assert prediction_quality(predictions).first().roc_area == pytest.approx(
        auc, abs=1e-12
    )

    orders = Warehouse.at(spark, medium_data, NOW)["stg_orders"]
    without_holdout = predict_repeat_purchases(
        orders.filter(F.col("order_date") < CUTOFF), CUTOFF
    )
    assert [
        row[1]
        for row in collect_sorted_rows(without_holdout, "customer_id", "probability")
    ] == pytest.approx(probs)


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    def run_backtest(held_out_factor):
        days = [date(2023, 6, 1) + timedelta(offset) for offset in range(140)]
        cents = [(300 if day.weekday() > 4 else 100) * 100 for day in days]
        cents[30] *= 50
        cents[-28:] = [amount * held_out_factor for amount in cents[-28:]]
        rows = [
            *zip(days, [None] * 140, cents, strict=True),
            (days[-1], "only held out", 5),
        ]
        return backtest_forecast(
            create_small_dataframe(
                spark, rows, "order_date date, category string, revenue_cents bigint"
            )
        )

    forecast = run_backtest(1)
    metrics = forecast_quality(forecast).first()
    assert (forecast.count(), metrics.days) == (28, 28)
    assert metrics.mean_absolute_error < 0.01 * metrics.baseline_error
    assert_same_rows(
        run_backtest(9).drop("actual_revenue"), forecast.drop("actual_revenue")
    )


def test_forecast_mae_does_not_exceed_flat_baseline(spark, medium_data):
    metrics = queries.daily_revenue_forecast_quality(spark, medium_data).first()
    assert metrics.mean_absolute_error <= metrics.baseline_error


def test_category_without_recent_sales_is_still_forecast(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(200)]
    rows = [
        *((day, "steady", 100) for day in days),
        *((day, "paused", 100) for day in days[:100]),
    ]
    sales = create_small_dataframe(
        spark, rows, "order_date date, category string, revenue_cents bigint"
    )
    forecasts = dict(
        collect_sorted_rows(backtest_forecast(sales), "category", "forecast_revenue")
    )
    assert 0 < forecasts["paused"] < forecasts["steady"] == pytest.approx(1)


def test_category_predictions_meet_accuracy_threshold(spark, medium_data):
    predictions = queries.product_category_prediction(spark, medium_data)
    predicted = dict(collect_sorted_rows(predictions, "product_id", "predicted"))
    products = collect_sorted_rows(
        ShopTables.at(spark, medium_data).products, "id", "category"
    )
    labels = {id_: (category or "").strip(" ").lower() for id_, category in products}
    correct = [predicted[id_] == label for id_, label in labels.items() if label]
    assert len(correct) >= 900 and np.mean(correct) >= 0.7
    assert tuple(category_accuracy(predictions).first()) == pytest.approx(
        (len(correct), np.mean(correct))
    )


def test_confidence_normalization_includes_labels_with_no_shared_features(
    spark, either_plan
):
    names_by_label = {
        "a": ["red cord", "red plug", "cord"],
        "b": ["lens", "red"],
        "c": ["lamp"],
    }
    names_by_label |= {
        "d": ["desk", "shelf"],
        "e": ["rug"],
        None: ["unheard of", "lamp"],
    }
    products = [
        (label, name.split())
        for label, names in names_by_label.items()
        for name in names
    ]
    vocab_size = len({word for _, words in products for word in words}) + 1

    def compute_score(label, product):
        train_docs = [
            words
            for category, words in products
            if category == label and words is not product
        ]
        counts = [
            len(train_docs),
            *(sum(word in words for words in train_docs) for word in product),
        ]
        total = sum(len(words) + 1 for words in train_docs) + SMOOTHING * vocab_size
        return len(train_docs) * np.prod(
            [(count + SMOOTHING) / total for count in counts]
        )

    rows = [
        (n, " ".join(words), label, None, None)
        for n, (label, words) in enumerate(products)
    ]
    predictions = collect_sorted_rows(
        predict_categories(make_df(spark, PRODUCTS, rows))
    )
    for (_, words), (*_, predicted, confidence) in zip(
        products, predictions, strict=True
    ):
        scores = {label: compute_score(label, words) for label in "abcde"}
        assert scores[predicted] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(scores[predicted] / sum(scores.values()))


def test_product_label_does_not_leak_into_its_prediction(spark, odd_data):
    products = ShopTables.at(spark, odd_data).products

    def predict_with_label(label):
        relabelled = F.when(F.col("id") == 1, F.lit(label)).otherwise(F.col("category"))
        predictions = predict_categories(products.withColumn("category", relabelled))
        return (
            predictions.filter(F.col("product_id") == 1)
            .select("predicted", "confidence")
            .first()
        )

    unlabelled, *labelled = map(predict_with_label, (None, "cameras", "never seen"))
    assert [row.predicted for row in labelled] == [unlabelled.predicted] * 2
    assert [row.confidence for row in labelled] == pytest.approx(
        [unlabelled.confidence] * 2
    )


@pytest.mark.parametrize(
    ("query", "rows_for_tiny_shop"),
    [
        (queries.product_recommendations, 0),
        (queries.customer_clusters, 2),
        (queries.repeat_purchase_prediction, 0),
        (queries.daily_revenue_forecast, 0),
        (queries.product_category_prediction, 2),
    ],
)
def test_models_handle_minimal_training_data(
    spark, tmp_path, query, rows_for_tiny_shop
):
    assert (
        query(spark, write_tables(tmp_path, clean_tables())).count()
        == rows_for_tiny_shop
    )
