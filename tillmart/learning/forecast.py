"""Forecast daily revenue per category as the category's level times shop-wide weekly seasonality.

Seasonality is estimated across all categories, since a small category alone is too noisy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, or_zero, safe_divide
from tillmart.operators.joins import null_safe_join
from tillmart.plans.intermediate import total_revenue
from tillmart.session import materialize

HORIZON_DAYS = 28
# The full history is used, with weekly weights that decay exponentially at these half-lives.
LEVEL_HALF_LIFE_WEEKS = 2
SEASONALITY_HALF_LIFE_WEEKS = 52

_DAYS_PER_WEEK = 7


def backtest_forecast(sales: DataFrame) -> DataFrame:
    """Forecast the last 28 days from earlier history and return the forecast alongside actuals.

    ``baseline_revenue`` is a naive benchmark: the mean of the 28 days before the holdout period.
    """
    daily_revenue = sales.groupBy("order_date", "category").agg(
        total_revenue().alias("revenue")
    )
    daily_revenue = materialize(daily_revenue, "daily-revenue")
    holdout_start = F.date_sub(
        daily_revenue.agg(F.max("order_date")).scalar(), HORIZON_DAYS - 1
    )
    # Days are offsets from the start of the holdout period, so training days are negative.
    daily_revenue = daily_revenue.withColumn(
        "day", F.datediff("order_date", holdout_start)
    ).drop("order_date")
    history = daily_revenue.filter(F.col("day") < 0)

    levels = _estimate_levels(history)
    horizon = levels.withColumn("day", F.explode(F.lit(list(range(HORIZON_DAYS)))))
    seasonal_factor = F.get(
        F.lit(_estimate_weekly_seasonality(history)), F.col("day") % _DAYS_PER_WEEK
    )
    return null_safe_join(horizon, daily_revenue, ["category", "day"], "left").select(
        F.date_add(holdout_start, "day").alias("order_date"),
        "category",
        to_money(or_zero(F.col("revenue"))).alias("actual_revenue"),
        (F.col("level") * seasonal_factor).alias("forecast_revenue"),
        "baseline_revenue",
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of total daily revenue for the forecast and the baseline."""
    daily_errors = forecast.groupBy("order_date").agg(
        F.abs(F.sum("forecast_revenue") - F.sum("actual_revenue")).alias("forecast"),
        F.abs(F.sum("baseline_revenue") - F.sum("actual_revenue")).alias("baseline"),
    )
    return daily_errors.agg(
        F.count("*").alias("days"),
        F.avg("forecast").alias("mean_absolute_error"),
        F.avg("baseline").alias("baseline_error"),
    )


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Compute each category's exponentially weighted mean daily revenue and unweighted recent mean.

    The weighted mean (``level``) caps revenue at the 95th percentile to limit promotional spikes.
    """
    revenue_cap = F.percentile("revenue", 0.95).over(Window.partitionBy("category"))
    capped_revenue = F.least(or_zero(F.col("revenue")), revenue_cap)
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    # Days without sales count as 0, so the weights are summed over all days since the first sale.
    full_weeks = F.floor(-F.min("day") / _DAYS_PER_WEEK)
    remaining_days = -F.min("day") % _DAYS_PER_WEEK
    total_weight = _DAYS_PER_WEEK * (1 - F.pow(decay, full_weeks)) / (
        1 - decay
    ) + remaining_days * F.pow(decay, full_weeks)
    recent_revenue = F.sum(
        F.when(F.col("day") >= -HORIZON_DAYS, F.col("revenue"))
    ).cast("double")
    weighted_history = history.withColumn(
        "weighted", capped_revenue * F.pow(decay, _age_in_weeks())
    )
    return weighted_history.groupBy("category").agg(
        (F.sum("weighted") / total_weight).alias("level"),
        (or_zero(recent_revenue) / HORIZON_DAYS).alias("baseline_revenue"),
    )


def _age_in_weeks() -> Column:
    """Return a row's age in weeks, starting at 0 for the seven days before the holdout period."""
    return -1 - F.floor(F.col("day") / _DAYS_PER_WEEK)


def _estimate_weekly_seasonality(history: DataFrame) -> list[float]:
    """Estimate seven seasonal factors with mean 1 from each weekday's share of weekly revenue.

    A weighted median keeps the estimate robust to occasional promotional spikes.
    """
    day, revenue = F.col("day"), F.col("revenue")
    shares = (
        safe_divide(
            or_zero(F.sum(F.when(F.pmod(day, _DAYS_PER_WEEK) == weekday, revenue))),
            F.sum(revenue),
        )
        for weekday in range(_DAYS_PER_WEEK)
    )
    weekly_shares = history.groupBy(_age_in_weeks().alias("age")).agg(
        F.array(*shares).alias("shares")
    )
    weight = F.ceil(1000 * F.pow(0.5, F.col("age") / SEASONALITY_HALF_LIFE_WEEKS))
    median_exprs = (
        F.percentile(F.col("shares")[weekday], 0.5, weight)
        for weekday in range(_DAYS_PER_WEEK)
    )
    medians = weekly_shares.agg(*map(or_zero, median_exprs)).first()
    total = sum(medians)
    return [_DAYS_PER_WEEK * median / total if total else 1.0 for median in medians]
