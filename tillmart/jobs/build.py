"""Build staging models as views and marts as tables that are replaced together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.numbers import to_money, or_zero
from tillmart.jobs.late_lines import forget_late_lines
from tillmart.jobs.naming import Names
from tillmart.operators.joins import labelled_union
from tillmart.plans.intermediate import int_user_metrics
from tillmart.plans.lineage import MARTS, Model, select_models
from tillmart.plans.warehouse import Warehouse
from tillmart.session import run_concurrently
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables

# The column to sum for each mart's total revenue.
REVENUE_COLUMNS = {
    "fct_sales": "revenue",
    "dim_users": "total_spent",
    "kpi_daily_sales": "total_revenue",
    "kpi_category_sales": "total_revenue",
}

# Order-level values repeat in consecutive rows and compress better without dictionary encoding.
# Product names recur throughout a file and would exceed Parquet's default 1 MB dictionary page.
_FACT_ENCODING = {
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in (
            "sales_id",
            "order_id",
            "customer_id",
            "order_timestamp",
            "order_total",
        )
    },
    "parquet.dictionary.page.size": str(16 * 2**20),
}

# Store metadata key for each staging view's latest definition: prefix, source and run timestamp.
_STAGING_VIEWS = "staging_views"


def build(
    spark: SparkSession,
    source: str,
    target: str,
    now: datetime,
    selectors: Sequence[str] = (),
    names: Names | None = None,
) -> TableStore:
    """Build the selected models (all by default) from ``source`` and publish them to ``target``.

    Unselected models are left unchanged. If ``names`` is given, staging views and marts are
    registered in the catalog. A source with a missing column or a type mismatch raises
    ``SchemaError``, and nothing is published.
    """
    models = select_models(*selectors)
    store = TableStore(spark, target)
    write_marts(store, Warehouse(ShopTables.at(spark, source), now), models)
    if names:
        register_models(store, names, source, now, models)
    store.publish(built_at=now.isoformat())
    return store


def register_models(
    store: TableStore, names: Names, source: str, now: datetime, models: Sequence[Model]
) -> None:
    """Create the staging views in ``models`` and mark the marts for registration on publish."""
    if staging_views := [
        model.name for model in models if model.materialized == "view"
    ]:
        names.publish_staging(store.spark, source, now, staging_views)
        view_definitions = dict.fromkeys(
            staging_views, [names.prefix, source, now.isoformat()]
        )
        store.notes[_STAGING_VIEWS] = (
            store.notes.get(_STAGING_VIEWS, {}) | view_definitions
        )
    names.attach_marts(store)


def write_marts(
    store: TableStore, warehouse: Warehouse, models: Sequence[Model]
) -> None:
    """Write the models materialised as tables without publishing them.

    The fact table is written first and the rest are built from it concurrently, so order lines are
    priced only once. If the fact table is not selected, KPI tables read it from a previous build.
    """
    tables = [model.name for model in models if model.materialized == "table"]
    if "fct_sales" in tables:
        tables.remove("fct_sales")
        fact_df = store.replace("fct_sales", warehouse["fct_sales"], **_FACT_ENCODING)
        forget_late_lines(store)
        order_totals_df = fact_df.groupBy("order_id").agg(
            F.max("order_total").alias("order_total")
        )
        warehouse.use_stored(
            "int_user_metrics",
            int_user_metrics(warehouse["stg_orders"], order_totals_df),
        )
    if "fct_sales" in store:
        warehouse.use_stored("fct_sales", store.read("fct_sales"))
    run_concurrently(
        store.spark, *(partial(store.replace, name, warehouse[name]) for name in tables)
    )


def register_marts(spark: SparkSession, target: str, view_prefix: str = "") -> None:
    """Register the published tables at ``target`` as temporary views, all from the same build.

    Also restores their catalog entries, for sessions without a persistent metastore.
    """
    store = TableStore(spark, target)
    for name in store.tables:
        store.read(name).createOrReplaceTempView(view_prefix + name)
    store.point_views()
    for model, (prefix, source, now) in store.notes.get(_STAGING_VIEWS, {}).items():
        if not spark.catalog.tableExists(Names(prefix)[model]):
            Names(prefix).publish_staging(
                spark, source, datetime.fromisoformat(now), [model]
            )


def count_mart_rows(store: TableStore) -> dict[str, int]:
    """Return the row count of each mart in the store."""
    mart_names = [name for name in MARTS if name in store]
    counts = run_concurrently(
        store.spark, *(store.read(name).count for name in mart_names)
    )
    return dict(zip(mart_names, counts, strict=True))


def control_totals(
    store: TableStore, slice_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the row count, revenue and order count of each stored mart for reconciliation.

    ``slice_columns`` maps each mart to a grouping column, which is returned as ``slice``.
    """

    def aggregate_mart(name: str) -> DataFrame:
        order_count = (
            F.count_distinct("order_id")
            if name == "fct_sales"
            else F.sum("total_orders")
        )
        group_columns = (
            [F.col(slice_columns[name]).cast("string").alias("slice")]
            if slice_columns
            else []
        )
        grouped = store.read(name).groupBy(*group_columns)
        return grouped.agg(
            F.count("*").alias("row_count"),
            to_money(or_zero(F.sum(REVENUE_COLUMNS[name]))).alias("revenue_total"),
            or_zero(order_count).alias("order_count"),
        )

    return labelled_union(
        "mart", ((name, aggregate_mart(name)) for name in MARTS if name in store)
    )
