"""Load a backlog of order batches in chunks, so an interruption loses only the current chunk."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.loading.loader import Loader, quarantine_of
from tillmart.operators.joins import labelled_union
from tillmart.sources.schemas import ORDERS
from tillmart.sources.store import TableStore

DEFAULT_PARTS = 4


def stage_order_days(
    store: TableStore, incoming: DataFrame, max_chunks: int
) -> Iterator[Sequence[str]]:
    """Stage the pending ``batch_time`` days in up to ``max_chunks`` chunks, oldest first.

    Yields each chunk's days once they are written but not yet published. A day is pending while
    any of its incoming rows is neither stored nor quarantined.
    """
    day = F.col("batch_time").cast("date").cast("string")
    # Safe to collect: one row per calendar day.
    pending = (
        Loader(store, {ORDERS: incoming})
        .unhandled(ORDERS)
        .select(day)
        .distinct()
        .collect()
    )
    for days in _split_days(
        sorted(batch_date for (batch_date,) in pending), max_chunks
    ):
        Loader(store, {ORDERS: incoming.filter(day.isin(*days))}).load(ORDERS)
        yield days


def load_order_backlog(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    max_chunks: int = DEFAULT_PARTS,
) -> int:
    """Load order batches into the shop tables at ``target`` and return the number of chunks loaded.

    Stored and quarantined rows act as the checkpoint, and each chunk publishes both atomically.
    After an interruption at any point, a rerun loads exactly the missing rows.
    """
    store = TableStore(spark, target)
    initial_version = store.version
    for _ in stage_order_days(store, incoming, max_chunks):
        store.publish()
    return store.version - initial_version


def orders_by_batch_day(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Count the incoming, quarantined and stored rows for each ``batch_time`` day."""
    sources = {"offered": incoming.select("seq", "batch_time").distinct()}
    if quarantine_of(ORDERS) in store:
        sources["rejected"] = store.read(quarantine_of(ORDERS))
    sources["stored"] = store.read(ORDERS.name).filter(F.col("seq").isNotNull())
    day = F.col("batch_time").cast("date").alias("batch_date")
    combined = labelled_union(
        "place", ((name, df.select(day)) for name, df in sources.items())
    )
    counts = (
        F.count_if(F.col("place") == n).alias(n)
        for n in ("offered", "rejected", "stored")
    )
    return combined.groupBy("batch_date").agg(*counts)


def _split_days(days: Sequence[str], max_chunks: int) -> list[Sequence[str]]:
    chunk_size = max(1, math.ceil(len(days) / max_chunks))
    return [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]
