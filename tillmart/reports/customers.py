"""Customer reports: segments, cohorts, RFM scores, activity and duplicate accounts.

The guest account can have a large share of all orders. To limit skew, every window partitioned by
customer runs over rows pre-aggregated by day, month or category.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.bands import SEGMENTS
from tillmart.functions.calendar import utc_date_lit
from tillmart.functions.conditions import any_null
from tillmart.functions.numbers import from_cents, safe_divide
from tillmart.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_sketches,
)
from tillmart.functions.text import normalize_text
from tillmart.operators.components import connected_components
from tillmart.operators.joins import labelled_union, salted_join, union_all
from tillmart.operators.scores import with_quantile_scores
from tillmart.operators.sizing import repartition_to_cores
from tillmart.plans.intermediate import (
    sum_per_order,
    total_revenue,
    total_revenue_or_zero,
)
from tillmart.session import Scratch, materialize

# Default stored by the sign-up form when no birthdate is given.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

# Two accounts are linked if they match on all columns of any one of these keys.
_IDENTITY_KEYS = (("email",), ("name", "surname", "birthdate"))


def by_segment_and_age(
    orders: DataFrame, priced_lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate sales by customer segment, age group and category, excluding unknown users."""
    purchases = (
        sum_per_order(priced_lines, "category")
        .join(orders, "order_id")
        .groupBy(F.col("customer_id").alias("user_id"), "category")
        .agg(
            F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
        )
    )
    total_spend = from_cents(F.sum("revenue_cents").over(Window.partitionBy("user_id")))
    return (
        purchases.withColumn("spent", total_spend)
        .join(users.select("user_id", "age_group"), "user_id")
        .groupBy(
            SEGMENTS.of(F.col("spent")).alias("customer_segment"),
            "age_group",
            "category",
        )
        .agg(
            F.count("*").alias("unique_customers"),
            F.sum("orders").alias("total_orders"),
            total_revenue().alias("total_revenue"),
        )
    )


def cohort_retention(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    customer_months = (
        orders.join(sum_per_order(priced_lines), "order_id", "left")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    year_diff, month_diff = (
        part("month") - part("cohort_month") for part in (F.year, F.month)
    )
    months_since = (12 * year_diff + month_diff).alias("months_since")
    cohorts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        total_revenue_or_zero().alias("total_revenue"),
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "total_revenue",
    )


def recency_frequency_spend(order_sales: DataFrame, now: datetime) -> DataFrame:
    """Return days since the last order, order count and spend for each customer with sales."""
    return order_sales.groupBy("customer_id").agg(
        F.datediff(utc_date_lit(now), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        total_revenue_or_zero().alias("monetary"),
    )


def rfm_scores(order_sales: DataFrame, now: datetime) -> DataFrame:
    """Score each customer from 1 to 5 per RFM metric, by the share of customers ranked lower."""
    customers = materialize(recency_frequency_spend(order_sales, now), "rfm")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return with_quantile_scores(customers, metrics, levels=5)


def segment_transitions(order_sales: DataFrame) -> DataFrame:
    """Return the dates on which a customer's cumulative spend moved them to a higher segment."""
    customer_window = Window.partitionBy("customer_id").orderBy("move_date")
    daily_spend = (
        order_sales.groupBy("customer_id", F.col("order_date").alias("move_date"))
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumn(
            "spent_so_far", from_cents(F.sum("revenue_cents").over(customer_window))
        )
        .withColumn("spent_before", F.lag("spent_so_far").over(customer_window))
    )
    transitions = daily_spend.select(
        "customer_id",
        "move_date",
        SEGMENTS.of(F.col("spent_before")).alias("from_segment"),
        SEGMENTS.of(F.col("spent_so_far")).alias("to_segment"),
        "spent_so_far",
    )
    return transitions.filter(F.col("from_segment") != F.col("to_segment"))


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's order count and a storable sketch of its distinct customers."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        distinct_sketch("customer_id").alias("customers"),
    )


def active_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month and year using only the daily sketches."""
    day = F.col("order_date")
    starts = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}
    periods = labelled_union(
        "grain",
        (
            (grain, daily_sketches.withColumn("period_start", start))
            for grain, start in starts.items()
        ),
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        distinct_estimate(merge_sketches("customers")).alias("approx_customers"),
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Group duplicate accounts, linked transitively by email or by full name and birthdate.

    Matching ignores case and leading or trailing spaces. Each account is linked only to the lowest
    id with the same identity, so the edge count stays linear even when many accounts share a
    placeholder email.
    """
    placeholder = F.lit(PLACEHOLDER_BIRTHDATE.isoformat()).cast("date")
    normalized_users = repartition_to_cores(users, "id").select(
        "id",
        *(
            normalize_text(F.col(name)).alias(name)
            for name in ("email", "name", "surname")
        ),
        F.nullif("birthdate", placeholder).alias("birthdate"),
    )
    match_keys = F.array(
        *(F.when(~any_null(c), F.to_json(F.struct(*c))) for c in _IDENTITY_KEYS)
    )
    identities = normalized_users.select(
        "id", F.explode(match_keys).alias("identity")
    ).dropna()
    with Scratch(users.sparkSession, "identities") as scratch:
        identities = scratch.keep(identities)
        id_bounds = identities.groupBy("identity").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        edges = salted_join(
            identities,
            id_bounds.filter(F.col("first") < F.col("last")),
            "identity",
            "id",
        )
        members = materialize(
            connected_components(edges.select("id", "first"), scratch), "groups"
        )

    sizes = members.groupBy("root").agg((F.count("*") + 1).alias("size"))
    components = union_all(
        [
            salted_join(members, sizes, "root", "node"),
            sizes.withColumn("node", F.col("root")),
        ]
    )
    return users.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("user_id"),
        F.coalesce("root", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
