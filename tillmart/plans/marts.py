"""The four marts that dashboards read: the sales fact, the customer dimension and two KPI tables.

A *sale* is an order line with a matching order and a product priced above zero.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.bands import PRICE_BANDS, SEGMENTS
from tillmart.functions.calendar import timestamp_lit
from tillmart.functions.numbers import (
    from_cents,
    to_money,
    or_zero,
    safe_divide,
    to_cents,
)
from tillmart.functions.text import surrogate_key
from tillmart.operators.joins import find_hot_keys, null_safe_join, salt_join_inputs
from tillmart.operators.sizing import (
    repartition_for_join,
    is_small,
    repartition_to_cores,
)
from tillmart.plans.intermediate import AMOUNT_COLUMNS, priced_lines
from tillmart.plans.staging import ORDER_CALENDAR_COLUMNS, STAGING

# Primary key columns of the fact and dimension tables.
MART_KEYS = {"fct_sales": ("sales_id",), "dim_users": ("user_id",)}

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_timestamp",
    "order_date",
    "order_hour",
    "order_day_of_week",
    "season",
    "delivery_city",
)
_LINE_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "price_category",
    "quantity",
    "unit_price",
    "revenue",
)
_TOTAL_COLUMNS = ("order_total", "unique_products_count", "total_items_count")


def sales_id() -> Column:
    """Build the sales fact's surrogate key from ``order_id`` and ``product_id``."""
    return surrogate_key("order_id", "product_id")


def fct_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    order_aggregates: DataFrame,
    now: datetime,
) -> DataFrame:
    """Build the sales fact: one row per sale, with order and product attributes and order totals.

    Order totals repeat on every row of an order, so sum ``revenue``, never ``order_total``.
    Lines are joined to prices once and shuffled by order once; the totals use a window that
    reuses that shuffle. Only hot orders, which are salted across several tasks, take their
    totals from ``order_aggregates``.
    """
    hot_keys = find_hot_keys(items, "order_id")
    # A small products table is broadcast. Joining it last keeps its strings out of the shuffle.
    defer_price_join = is_small(products)
    join_prices = partial(priced_lines, products=products, how="left")
    lines = (
        repartition_to_cores(items, "order_id")
        if defer_price_join
        else join_prices(items)
    )
    lines, orders, join_keys = salt_join_inputs(
        lines, orders, "order_id", "product_id", hot_keys
    )
    lines = repartition_for_join(lines, *join_keys).join(orders, join_keys)
    lines = _recompute_derived_columns(
        join_prices(lines) if defer_price_join else lines
    )

    order_window = Window.partitionBy(*join_keys)
    totals = {
        "order_total": from_cents(F.sum("revenue_cents").over(order_window)),
        "unique_products_count": F.count("product_id").over(order_window),
        "total_items_count": F.sum("quantity").over(order_window),
    }
    if hot_keys:
        is_hot = F.col("order_id").isin(list(hot_keys))
        lines = lines.join(
            F.broadcast(order_aggregates.filter(is_hot)), "order_id", "left"
        )
        totals = {
            name: F.when(is_hot, F.col(name)).otherwise(expr)
            for name, expr in totals.items()
        }
    sales = lines.withColumns(totals).filter(F.col("unit_price").isNotNull())
    return sales.withColumn("revenue", from_cents(F.col("revenue_cents"))).select(
        sales_id().alias("sales_id"),
        *_ORDER_COLUMNS,
        *_LINE_COLUMNS,
        *_TOTAL_COLUMNS,
        timestamp_lit(now).alias("updated_at"),
    )


def _recompute_derived_columns(lines: DataFrame) -> DataFrame:
    """Recompute timestamp- and price-derived columns after the joins to avoid shuffling them."""
    order_exprs = STAGING["stg_orders"].columns
    return lines.withColumns(
        {
            **{name: F.expr(order_exprs[name]) for name in ORDER_CALENDAR_COLUMNS},
            "price_category": PRICE_BANDS.of(F.col("unit_price")),
            "revenue_cents": F.col("quantity") * F.col("price_cents"),
        }
    )


def dim_users(users: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Build the customer dimension: every user with their order metrics and spending segment.

    The segment is assigned before null spend is defaulted to 0, so a user whose orders have no
    line with both a price and a quantity is still classified as "No purchases".
    """
    profile_columns = [name for name in users.columns if name != "loaded_at"]
    metrics = user_metrics.withColumnRenamed("customer_id", "user_id")
    return users.join(metrics, "user_id", "left").select(
        *profile_columns,
        or_zero(F.col("total_orders")).alias("total_orders"),
        to_money(or_zero(F.col("total_spent"))).alias("total_spent"),
        or_zero(F.col("avg_order_value")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        SEGMENTS.of(F.col("total_spent")).alias("customer_segment"),
        "loaded_at",
    )


def kpi_daily_sales(fact: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and units for each day with sales.

    Amounts are pre-aggregated by date map-side, so only IDs are shuffled for the distinct counts.
    """
    amounts = fact.groupBy("order_date").agg(
        F.sum(to_cents(F.col("revenue"))).alias("revenue_cents"),
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("valued_lines"),
    )
    orders = fact.select("order_date", "customer_id", "order_id").distinct()
    counts = orders.groupBy("order_date").agg(
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers")
    )
    return daily_kpis(null_safe_join(counts, amounts, ["order_date"], "inner"))


def day_totals(order_sales: DataFrame) -> DataFrame:
    """Aggregate orders by date and customer, then by date, to avoid a distinct count."""
    sum_exprs = [F.sum(name).alias(name) for name in AMOUNT_COLUMNS]
    return (
        order_sales.groupBy("order_date", "customer_id")
        .agg(F.count("*").alias("orders"), *sum_exprs)
        .groupBy("order_date")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            *sum_exprs,
        )
    )


def daily_kpis(daily_totals: DataFrame) -> DataFrame:
    """Compute the published daily KPIs from the output of ``day_totals``.

    The two ``*_per_order`` averages are actually per sale; dashboards depend on these names.
    """
    revenue = from_cents(F.col("revenue_cents"))
    line_count = F.col("valued_lines")
    return daily_totals.select(
        "order_date",
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        revenue.alias("total_revenue"),
        F.col("quantity").alias("total_items_sold"),
        safe_divide(revenue, line_count).alias("avg_revenue_per_order"),
        safe_divide(F.col("quantity"), line_count).alias("avg_items_per_order"),
        safe_divide(revenue, F.col("customers")).alias("revenue_per_customer"),
    )


def kpi_category_sales(sales: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, units and prices for each category with sales, including null.

    A single pass pre-aggregates by (category, order) and by (category, product). This avoids skew
    from large categories and turns both distinct counts into plain counts.
    """
    if "revenue_cents" not in sales.columns:
        sales = sales.withColumn("revenue_cents", to_cents(F.col("revenue")))
    is_product_row = F.col("of_product")
    # Order-level rows far outnumber product-level rows and carry no amounts through the shuffle.
    partial_aggregates = (
        sales.withColumn("of_product", F.explode(F.lit([False, True])))
        .groupBy(
            "category",
            F.when(~is_product_row, F.col("order_id")).alias("order_id"),
            F.when(is_product_row, F.col("product_id")).alias("product_id"),
        )
        .agg(
            F.sum(F.when(is_product_row, F.col("revenue_cents"))).alias(
                "revenue_cents"
            ),
            F.sum(F.when(is_product_row, F.col("quantity"))).alias("quantity"),
            F.count(F.when(is_product_row, F.col("quantity"))).alias("valued_lines"),
        )
    )
    category_totals = partial_aggregates.groupBy("category").agg(
        F.count("order_id").alias("orders"),
        F.count("product_id").alias("products"),
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    return category_kpis(category_totals)


def category_kpis(category_totals: DataFrame) -> DataFrame:
    """Compute the published KPIs from each category's order count, product count and amounts.

    ``avg_revenue_per_order`` is the average per sale, as in the daily table.
    """
    revenue = from_cents(F.col("revenue_cents"))
    units = F.col("quantity")
    return category_totals.select(
        "category",
        F.col("orders").alias("total_orders"),
        revenue.alias("total_revenue"),
        units.alias("total_items_sold"),
        safe_divide(revenue, F.col("valued_lines")).alias("avg_revenue_per_order"),
        F.col("products").alias("unique_products"),
        safe_divide(revenue, units).alias("avg_price_per_item"),
    )
