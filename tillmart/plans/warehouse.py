"""All models for a shop at a given reporting time, plus sales at the grains used by reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.clock import get_reporting_time
from tillmart.functions.numbers import to_money
from tillmart.operators.joins import (
    find_hot_keys,
    prune_by_batch_keys,
    salted_join,
    prefilter_by_large_batch,
    semi_join,
)
from tillmart.operators.sizing import repartition_for_join
from tillmart.plans.intermediate import priced_lines, sum_per_order
from tillmart.plans.lineage import MODELS
from tillmart.session import materialize
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, SHOP_TABLES
from tillmart.sources.tables import ShopTables

_SOURCES = {table.name: table for table in SHOP_TABLES}


class Warehouse:
    """Provides source tables and models by name as lazy DataFrames: ``warehouse["dim_users"]``."""

    def __init__(self, shop: ShopTables, now: datetime) -> None:
        self.shop = shop
        self.now = now
        self._models: dict[str, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, source: str, now: datetime | None = None
    ) -> Warehouse:
        """Create a warehouse from the tables at ``source``. ``now`` defaults to the reporting time.

        Intended for exploration. Jobs that publish should use a verified ``ShopTables`` instead.
        """
        return cls(
            ShopTables.at(spark, source, verify=False), now or get_reporting_time(spark)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in _SOURCES:
            return self.shop[_SOURCES[name]]
        if name not in self._models:
            model = MODELS[name]
            clock_args = [self.now] if model.needs_clock else []
            self._models[name] = model.build(
                *(self[source] for source in model.inputs), *clock_args
            )
        return self._models[name]

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Register a materialized table so models built later read it instead of recomputing it."""
        self._models[name] = df

    def for_orders(
        self,
        orders: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Warehouse:
        """Return a warehouse restricted to the given orders, for recomputing part of a mart.

        Their lines are filtered once and materialized by ``materialize_fn`` or, by default, in the shared directory.
        """
        materialize_fn = materialize_fn or partial(materialize, label="lines-of-orders")
        order_ids = orders.select(F.col("id").alias("order_id"))
        lines = prefilter_by_large_batch(self.shop.lines, order_ids, ["order_id"])
        return self.over(
            orders, materialize_fn(semi_join(lines, order_ids, ["order_id"]))
        )

    def over(self, orders: DataFrame, lines: DataFrame) -> Warehouse:
        """Return a warehouse over a small materialized batch of orders and lines, plus their products."""
        product_ids = lines.select(F.col("product_id").alias("id"))
        products = prune_by_batch_keys(self.shop.products, product_ids, ["id"])
        shop_subset = self.shop.replacing(
            {ORDERS: orders, ORDER_LINES: lines, PRODUCTS: products}
        )
        return Warehouse(shop_subset, self.now)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """Order lines that have a price, including those with no matching order."""
        return priced_lines(self["stg_order_items"], self["stg_products"])

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """``priced_lines`` in partitions of bounded size, ready for aggregation by order.

        If there are hot order keys, repartitioning is skipped so lines are pre-aggregated map-side.
        """
        lines = self.priced_lines
        repartitioned = repartition_for_join(lines, "order_id")
        return (
            lines
            if repartitioned is lines or find_hot_keys(self.shop.lines, "order_id")
            else repartitioned
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Sales fact rows without the surrogate key and order totals."""
        hot_keys = find_hot_keys(self.shop.lines, "order_id")
        return salted_join(
            self.priced_lines,
            self["stg_orders"],
            "order_id",
            "product_id",
            hot=hot_keys,
        )

    @cached_property
    def order_sales(self) -> DataFrame:
        """One row per order that has sales, with its staging columns, revenue and quantity.

        Lines are aggregated before joining to orders, so the join is one-to-one and cannot skew.
        """
        return sum_per_order(self.lines_by_order).join(self["stg_orders"], "order_id")

    @cached_property
    def product_sales(self) -> DataFrame:
        """Each staged product with ``has_sales``, ``units`` and ``revenue``, all null if unsold.

        Only quantities are summed over the lines; the price is applied once per product.
        """
        items = self["stg_order_items"]
        orders = self["stg_orders"]
        units_sold = (
            salted_join(items, orders, "order_id", "product_id", "left_semi")
            .groupBy("product_id")
            .agg(
                F.sum("cleaned_quantity").alias("units"), F.lit(True).alias("has_sales")
            )
        )
        products = self["stg_products"].join(units_sold, "product_id", "left")
        return products.withColumn("revenue", to_money(F.col("units") * F.col("price")))
