"""Sales reports by time, location and product attribute.

Window functions here run only over rows that are already aggregated or limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import from_cents, to_money, or_zero, safe_divide
from tillmart.functions.text import normalize_text
from tillmart.plans.intermediate import total_revenue, total_revenue_or_zero
from tillmart.plans.marts import sales_id
from tillmart.plans.warehouse import Warehouse
from tillmart.session import materialize

HOURS_PER_DAY, DAYS_PER_WEEK = 24, 7

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def sort_by_date_desc(daily_sales: DataFrame) -> DataFrame:
    """Sort the daily KPI mart newest first for dashboards, since stored tables are unordered."""
    row_no = F.row_number().over(Window.orderBy(F.desc("order_date"))).alias("row_no")
    numbered = daily_sales.select("order_date", row_no, "total_orders", "total_revenue")
    return numbered.orderBy(F.desc("order_date"))


def categories_by_revenue(product_sales: DataFrame) -> DataFrame:
    """Rank categories by revenue descending, with nulls first to match the shop's database."""
    revenue_window = Window.orderBy(F.desc_nulls_first("total_revenue"))
    return (
        product_sales.filter("has_sales")
        .groupBy("category")
        .agg(
            to_money(F.sum("revenue")).alias("total_revenue"),
            F.sum("units").alias("total_items_sold"),
        )
        .withColumn("revenue_rank", F.rank().over(revenue_window))
        .select("category", "revenue_rank", "total_revenue", "total_items_sold")
        .orderBy("revenue_rank", "category")
    )


def newest_sales(warehouse: Warehouse, limit: int = 20) -> DataFrame:
    """Return the latest sales, breaking ties by ``sales_id``. Each task emits only its top N."""
    newest_first = (F.desc("order_timestamp"), sales_id())
    return (
        warehouse.sales.orderBy(*newest_first)
        .limit(limit)
        .select(
            sales_id().alias("sales_id"),
            F.row_number().over(Window.orderBy(*newest_first)).alias("row_no"),
            "order_id",
            "customer_id",
            "order_timestamp",
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            from_cents(F.col("revenue_cents")).alias("revenue"),
        )
    )


def by_city(order_sales: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by trimmed, lowercased delivery city."""
    cities = (
        order_sales.groupBy(
            normalize_text(F.col("delivery_city")).alias("city"), "customer_id"
        )
        .agg(
            F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
        )
        .groupBy("city")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("unique_customers"),
            total_revenue().alias("total_revenue"),
        )
    )
    cities = materialize(cities, "cities")
    grand_total = cities.agg(F.sum("total_revenue")).scalar()
    return cities.withColumn(
        "revenue_share", safe_divide(F.col("total_revenue"), grand_total)
    )


def by_weekday_and_hour(order_sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue for all 168 hours of the week, zero-filling gaps."""
    group_cols = ["order_day_of_week", "order_hour"]
    hours = order_sales.sparkSession.range(
        HOURS_PER_DAY * DAYS_PER_WEEK, numPartitions=1
    )
    hour_spine = hours.select(
        (F.col("id") / HOURS_PER_DAY).cast("int"),
        (F.col("id") % HOURS_PER_DAY).cast("int"),
    ).toDF(*group_cols)
    return (
        order_sales.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("order_id").alias("total_orders"),
            or_zero(F.sum("quantity")).alias("total_items_sold"),
            total_revenue_or_zero().alias("total_revenue"),
        )
    )


def daily_trend(order_sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with 7-day mean, month-to-date and week-over-week ratio."""
    day = F.col("order_date")
    revenue = F.col("total_revenue")
    date_window = Window.orderBy(day)
    # Fill date gaps by exploding each sales date into one row per day until the next sales date.
    gap_end = F.coalesce(F.date_sub(F.lead(day).over(date_window), 1), day)
    observed_revenue = F.when(F.col("later") == 0, F.col("revenue_cents"))
    daily_revenue = (
        order_sales.groupBy("order_date")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumn("empty_days", F.datediff(gap_end, day))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            F.date_add(day, "later").alias("order_date"),
            from_cents(or_zero(observed_revenue)).alias("total_revenue"),
        )
    )
    window_7d = date_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    month_window = Window.partitionBy(F.trunc(day, "month")).orderBy(day)
    return daily_revenue.select(
        day,
        revenue,
        safe_divide(
            F.sum(revenue).over(window_7d), F.count(revenue).over(window_7d)
        ).alias("mean_7d"),
        to_money(F.sum(revenue).over(month_window)).alias("month_to_date"),
        safe_divide(revenue, F.lag(revenue, DAYS_PER_WEEK).over(date_window)).alias(
            "week_ratio"
        ),
    )


def order_value_quantiles(order_sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of order value per month using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "revenue_cents", list(quantiles.values()), QUANTILE_ACCURACY
    )
    monthly = (
        order_sales.filter(F.col("revenue_cents").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.count("*").alias("order_count"), estimates.alias("values"))
    )
    quantile_cols = (
        from_cents(F.col("values")[i]).alias(name) for i, name in enumerate(quantiles)
    )
    return monthly.select("order_month", "order_count", *quantile_cols)


def lateness_profile(incoming_orders: DataFrame) -> DataFrame:
    """Count orders by arrival delay in days, to size the lookback window of a refresh."""
    orders = (
        incoming_orders.select("seq", "batch_time", "order_timestamp")
        .dropna()
        .distinct()
    )
    order_date, batch_date = (
        F.col(c).cast("date") for c in ("order_timestamp", "batch_time")
    )
    profile = orders.groupBy(F.datediff(batch_date, order_date).alias("days_late")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct(order_date).alias("order_dates"),
    )
    running_total = F.sum("order_count").over(Window.orderBy("days_late"))
    grand_total = F.sum("order_count").over(Window.partitionBy())
    return profile.withColumn(
        "cumulative_share", safe_divide(running_total, grand_total)
    )
