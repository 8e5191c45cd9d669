"""Estimate DataFrame input sizes from file statistics without running a Spark job."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.session import shuffle_partitions

# Minimum split size Spark uses for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20
# Below this many compressed bytes per task, startup overhead outweighs the added parallelism.
_MIN_TASK_BYTES = 256 * 2**10
# This many stored bytes per column hold under a million rows, which a task can sort in memory.
_COLUMN_BYTES_PER_TASK = 2**20
_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files. Sources of unknown size count as very large."""
    return sum(size for size, _ in _iter_source_sizes(df))


def _iter_source_sizes(df: DataFrame) -> Iterator[tuple[int, Any]]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        yield int(str(leaf.stats().sizeInBytes())), leaf


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Return whether the input is within the broadcast threshold, where skew is not a concern."""
    return input_bytes(df) <= broadcast_limit(df.sparkSession)


def repartition_to_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition an input with fewer splits than cores before expensive per-row work.

    ``key`` should be nearly unique. Larger inputs are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return df.repartition(num_tasks, *key) if num_tasks >= 2 * num_splits else df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks are needed for each task's input rows to fit in memory."""
    known_sizes = (
        (size, leaf) for size, leaf in _iter_source_sizes(df) if size < _UNKNOWN_BYTES
    )
    column_bytes = sum(
        size // max(leaf.output().size(), 1) for size, leaf in known_sizes
    )
    return column_bytes // _COLUMN_BYTES_PER_TASK


def repartition_for_join(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a large input by join key so partition sizes stay bounded as it grows.

    Spark sizes partitions by compressed bytes, which puts many millions of narrow rows in each.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(df)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(num_tasks, shuffle_partitions(spark)), *key)
