"""Generate synthetic shop data and load it through the same pipeline as real batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.calendar import epoch_micros
from tillmart.loading.generator import Generator
from tillmart.loading.loader import Loader, Outcome, load_report, row_counts
from tillmart.sources.schemas import (
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    USERS,
    Table,
)
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables

# Default number of rows to generate per table in each run.
ROWS_PER_RUN = {USERS: 5, ORDERS: 10, ORDER_LINES: 100}

_ROW_GENERATORS = {
    USERS: Generator.users,
    ORDERS: Generator.orders,
    ORDER_LINES: Generator.order_lines,
}


def generate_and_load(
    spark: SparkSession,
    target: str,
    now: datetime,
    rows_per_table: Mapping[Table, int] = ROWS_PER_RUN,
    catalog_df: DataFrame | None = None,
    existing: ShopTables | None = None,
) -> DataFrame:
    """Generate and load users, orders and order lines in one commit, and return the load report.

    Tables are loaded in that order, so foreign keys can reference both existing and new rows.
    A new shop is initialized from ``existing``, or starts with only the products in ``catalog_df``.
    ``now`` is also the random seed. Each timestamp gets its own sender ID, so sequence numbers
    never collide with those of real batches, and rerunning with the same timestamp adds no rows.
    """
    store = TableStore(spark, target)
    catalog_loader = Loader(store, {} if catalog_df is None else {PRODUCTS: catalog_df})
    catalog_loader.create_tables(existing)
    counts_before = row_counts(store)
    outcomes = dict.fromkeys(SHOP_TABLES, Outcome())
    seed = epoch_micros(now)
    sender = f"generator {seed}"
    if all(
        store.read(table.name).filter(F.col("sender") == sender).isEmpty()
        for table in _ROW_GENERATORS
    ):
        outcomes[PRODUCTS] = catalog_loader.load(PRODUCTS)
        for table, generate in _ROW_GENERATORS.items():
            batch_df = store.scratch(
                generate(
                    Generator(ShopTables.of_store(store), now, seed),
                    rows_per_table[table],
                )
            )
            outcomes[table] = Loader(store, {table: batch_df}, sender).load(table)
        store.publish()
    return load_report(store, counts_before, outcomes)
