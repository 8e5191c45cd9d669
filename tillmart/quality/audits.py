"""Cross-table audits: source freshness, invalid and dropped sales, and column profiling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.calendar import timestamp_ntz_lit, whole_seconds_between
from tillmart.functions.conditions import is_not_positive, is_null
from tillmart.functions.numbers import to_money, or_zero, to_cents
from tillmart.functions.sketches import distinct_estimate, distinct_sketch
from tillmart.operators.joins import labelled_union, lookup_join
from tillmart.plans.intermediate import total_revenue_or_zero
from tillmart.plans.marts import sales_id
from tillmart.plans.warehouse import Warehouse
from tillmart.sources import schemas

WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)

# Timestamp column used to measure each source's freshness.
TIME_COLUMNS = {
    schemas.ORDERS: "order_timestamp",
    schemas.INCOMING_USERS: "batch_time",
    schemas.INCOMING_ORDERS: "batch_time",
    schemas.INCOMING_ORDER_LINES: "batch_time",
    schemas.ORDER_CHANGES: "broker_time",
}


def source_freshness(
    sources: Mapping[schemas.Table, DataFrame], now: datetime
) -> DataFrame:
    """Run the ``freshness`` check on each of the given timestamped sources."""
    results = (
        (table.name, freshness(df, TIME_COLUMNS[table], now))
        for table, df in sources.items()
    )
    return labelled_union("table_name", results)


def freshness(
    df: DataFrame,
    time_column: str,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row with the latest timestamp, its age and 'pass', 'warn' or 'error' ('error' if empty)."""
    age = F.col("age_seconds")
    return (
        df.agg(F.max(time_column).alias("newest"))
        .withColumn(
            "age_seconds",
            whole_seconds_between(F.col("newest"), timestamp_ntz_lit(now)),
        )
        .withColumn(
            "status",
            F.when(age <= warn_after.total_seconds(), "pass")
            .when(age <= error_after.total_seconds(), "warn")
            .otherwise("error"),
        )
    )


def find_non_positive_revenue(warehouse: Warehouse) -> DataFrame:
    """Return 'raw' and 'staged' lines that have a matching order and zero or negative revenue.

    The raw version shows what staging cleans or drops; the staged version should have no rows.
    """
    shop = warehouse.shop
    columns = ("order_id", "product_id", "quantity", "unit_price")
    prices = shop.products.withColumnsRenamed(
        {"id": "product_id", "price": "unit_price"}
    )
    raw_lines = lookup_join(shop.lines, prices, "product_id", "order_id")
    versions = {"raw": raw_lines, "staged": warehouse.priced_lines}
    lines = labelled_union(
        "version", ((version, df.select(*columns)) for version, df in versions.items())
    )
    lines = lines.withColumn(
        "revenue", to_money(F.col("quantity") * F.col("unit_price"))
    )
    # Few lines fail, so filter before joining to orders.
    failing_lines = lines.filter(is_not_positive("revenue"))
    return failing_lines.join(warehouse["stg_orders"], "order_id").select(
        *lines.columns
    )


def find_duplicate_sales_ids(warehouse: Warehouse) -> DataFrame:
    """Return keys that would be duplicated in the sales fact, each with its ``duplicate_count``.

    The key is derived from order and product, so only duplicate pairs are joined and hashed.
    """
    return (
        warehouse.shop.lines.groupBy("order_id", "product_id")
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .join(warehouse["stg_products"], "product_id")
        .join(warehouse["stg_orders"], "order_id")
        .select(sales_id().alias("sales_id"), "duplicate_count")
    )


def reconcile_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate all order lines by the first reason that excludes them from a mart.

    The fact table excludes 'unknown_order', 'unknown_product' and 'unpriced' lines. It includes
    'null_quantity' lines, without revenue, and 'unknown_user' lines, which the customer dimension
    omits. All others are 'complete'. Lines are aggregated per order before joining to orders,
    and per customer before joining to users, so neither join can skew.
    """
    shop = warehouse.shop
    products = shop.products.select(
        F.col("id").alias("product_id"),
        F.when(F.col("price") > 0, to_cents(F.col("price"))).alias("price_cents"),
        F.lit(True).alias("listed"),
    )
    failure_reason = (
        F.when(is_null("listed"), "unknown_product")
        .when(is_null("price_cents"), "unpriced")
        .when(is_null("quantity"), "null_quantity")
    )
    order_totals = (
        lookup_join(
            warehouse["stg_order_items"], products, "product_id", "order_id", "left"
        )
        .groupBy("order_id", failure_reason.alias("line_fault"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_not_positive("quantity")).alias("repaired"),
            F.sum("cleaned_quantity").alias("units"),
            F.sum(F.col("cleaned_quantity") * F.col("price_cents")).alias(
                "revenue_cents"
            ),
        )
    )
    orders = shop.orders.select(F.col("id").alias("order_id"), "user_id")
    customer_totals = (
        order_totals.join(orders, "order_id", "left")
        .groupBy("user_id", "line_fault")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lines", "repaired", "units", "revenue_cents")
            )
        )
    )
    users = shop.users.select(
        F.col("id").alias("user_id"), F.lit(True).alias("registered")
    )
    outcome = F.coalesce(
        F.when(is_null("user_id"), "unknown_order"),
        F.col("line_fault"),
        F.when(is_null("registered"), "unknown_user"),
        F.lit("complete"),
    )
    return (
        customer_totals.join(users, "user_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("repaired").alias("repaired_lines"),
            or_zero(F.sum("units")).alias("units"),
            total_revenue_or_zero().alias("line_value"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and approximate distinct counts and max length per column in one scan."""
    profiles = []
    for name, data_type in df.dtypes:
        is_string = data_type == "string"
        blank_count = (
            F.count_if(F.trim(name) == "") if is_string else F.lit(None).cast("bigint")
        )
        max_length = F.max(F.length(name)) if is_string else F.lit(None).cast("int")
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(is_null(name)).alias("null_count"),
                blank_count.alias("blank_count"),
                max_length.alias("max_length"),
                distinct_estimate(distinct_sketch(name)).alias("approx_distinct"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
