"""Shared Spark helpers for the corpus operators: input selection, Arrow UDFs and broadcasting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.llm.words import SLICE_BYTES, slice_by_bytes
from tillmart.llm.workers import prepare_workers, release_memory
from tillmart.operators.sizing import broadcast_limit, repartition_to_cores
from tillmart.session import Scratch

# Maps column names to numpy arrays, Arrow arrays or lists.
Columns = Mapping[str, Any]

# With two or three numeric columns, a hash table of this many rows stays under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. All other columns are ignored, regardless of their names."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return repartition_to_cores(texts, "doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a narrow, materialized DataFrame can be broadcast. Triggers a row count."""
    return broadcast_limit(df.sparkSession) >= 0 and df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it, so joins avoid shuffling the texts."""
    return F.broadcast(df) if can_broadcast(df) else df


def deduplicate_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text`` so that duplicate rows do not fan out joins by id.

    Rows with a null id are dropped. Texts are compared only for duplicate ids.
    """
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    duplicate_ids = (
        texts.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    duplicate_ids = broadcast_if_small(scratch.keep(duplicate_ids))
    deduplicated = texts.join(duplicate_ids, "doc_id", "left_semi").distinct()
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(run, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` per batch of about ``batch_bytes`` of ``text``."""
    return map_batches(
        docs,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``batch_bytes`` of ``text`` each. A longer text is never split."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], batch_bytes)
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF. Columns not passed to it stay in the JVM."""
    prepare_workers(SparkSession.active())

    def run(*arrays):
        release_memory()
        return func(*arrays)

    return F.arrow_udf(run, return_type)
