"""Entry points that train models on the shop tables and return predictions or evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmart.clock import get_reporting_time
from tillmart.learning.categories import category_accuracy, predict_categories
from tillmart.learning.clusters import cluster_customers
from tillmart.learning.forecast import backtest_forecast, forecast_quality
from tillmart.learning.recommendations import Recommender
from tillmart.learning.repeat_purchase import (
    predict_repeat_purchases,
    prediction_quality,
)
from tillmart.learning.results import (
    PREDICTIONS_TABLE,
    QUALITY_TABLE,
    publish_with_quality,
)
from tillmart.plans.warehouse import Warehouse
from tillmart.reports.customers import recency_frequency_spend
from tillmart.session import new_work_dir
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables

# Models are evaluated on orders from the current month and this many preceding full months.
HOLDOUT_MONTHS = 3


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    return _recommend(spark, data_dir).read(PREDICTIONS_TABLE)


def product_recommendations_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer hit rate of the recommendations and of a bestseller baseline."""
    return _recommend(spark, data_dir).read(QUALITY_TABLE)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five clusters based on recency, frequency and spend."""
    order_sales = Warehouse.at(spark, data_dir).order_sales
    return cluster_customers(
        recency_frequency_spend(order_sales, get_reporting_time(spark))
    )


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days."""
    return _predict_repeats(spark, data_dir).read(PREDICTIONS_TABLE)


def repeat_purchase_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking and calibration metrics for the repeat purchase predictions."""
    return _predict_repeats(spark, data_dir).read(QUALITY_TABLE)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last four weeks."""
    return _forecast(spark, data_dir).read(PREDICTIONS_TABLE).drop("baseline_revenue")


def daily_revenue_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of the revenue forecast and of a constant baseline."""
    return _forecast(spark, data_dir).read(QUALITY_TABLE)


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category to fill missing values and flag mislabelled products."""
    return _predict_categories(spark, data_dir).read(PREDICTIONS_TABLE)


def product_category_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category prediction accuracy on labelled products."""
    return _predict_categories(spark, data_dir).read(QUALITY_TABLE)


def _training_cutoff(spark: SparkSession) -> date:
    now = get_reporting_time(spark)
    year, month_index = divmod(12 * now.year + now.month - 1 - HOLDOUT_MONTHS, 12)
    return date(year, month_index + 1, 1)


def _recommend(spark: SparkSession, data_dir: str) -> TableStore:
    model = Recommender(Warehouse.at(spark, data_dir).sales, _training_cutoff(spark))
    target = new_work_dir(spark, "recommendations")
    return publish_with_quality(model.recommendations(), model.quality, target)


def _predict_repeats(spark: SparkSession, data_dir: str) -> TableStore:
    orders = Warehouse.at(spark, data_dir)["stg_orders"]
    predictions = predict_repeat_purchases(orders, _training_cutoff(spark))
    return publish_with_quality(
        predictions, prediction_quality, new_work_dir(spark, "repeats")
    )


def _forecast(spark: SparkSession, data_dir: str) -> TableStore:
    forecast = backtest_forecast(Warehouse.at(spark, data_dir).sales)
    return publish_with_quality(
        forecast, forecast_quality, new_work_dir(spark, "forecast")
    )


def _predict_categories(spark: SparkSession, data_dir: str) -> TableStore:
    predictions = predict_categories(ShopTables.at(spark, data_dir).products)
    target = new_work_dir(spark, "categories")
    return publish_with_quality(predictions, category_accuracy, target)
