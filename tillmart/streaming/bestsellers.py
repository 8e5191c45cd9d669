"""Track the most ordered products using bounded state, independent of catalogue size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillmart.operators.heavy_hitters import add_to_summary
from tillmart.sources.schemas import ID, columns
from tillmart.sources.store import TableStore
from tillmart.streaming.runner import start_foreach_batch_stream

# With this many counters, estimates undercount by at most 0.05% of all lines and never overcount.
NUM_COUNTERS = 2000
BESTSELLER_SHARE = 0.005

COUNTERS_TABLE = "product_counters"


def start_bestsellers_stream(
    lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a fixed number of product counters and an exact line count."""

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        store.replace(
            COUNTERS_TABLE,
            add_to_summary(
                store.read(COUNTERS_TABLE), batch, "product_id", NUM_COUNTERS
            ),
        )
        store.notes["total_lines"] = store.notes.get("total_lines", 0) + batch.count()

    def create_tables(store: TableStore) -> None:
        store.create(COUNTERS_TABLE, columns(product_id=ID, counter=LongType()))

    return start_foreach_batch_stream(
        lines.select("product_id"), target, create_tables, apply_batch, every
    )


def get_bestsellers(
    store: TableStore, min_share: float = BESTSELLER_SHARE
) -> DataFrame:
    """Return every product with at least ``min_share`` of all order lines.

    The result may include false positives just below the threshold.
    """
    total_lines = store.notes.get("total_lines", 0)
    return (
        store.read(COUNTERS_TABLE)
        .filter(F.col("counter") >= total_lines * (min_share - 1 / NUM_COUNTERS))
        .select(
            "product_id",
            F.col("counter").alias("approx_lines"),
            F.lit(total_lines).cast("bigint").alias("total_lines"),
        )
    )
