"""Limit memory usage in Spark's Python workers, which are reused and retain memory across tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

_T = TypeVar("_T")

# Objects shared by the tasks of this worker's latest stage, keyed by (stage id, key).
_stage_cache: dict[tuple[int | None, Hashable], Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session for Python text processing without overriding existing settings.

    Arrow batches are kept small because each has several copies outside the JVM heap, and Arrow
    shares numpy's allocator. The library's location is added to the workers' ``PYTHONPATH`` so
    that a source checkout works locally. On a cluster, distribute it with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_or_create_for_stage(key: Hashable, factory: Callable[[], _T]) -> _T:
    """Return the cached object for ``key``, creating it once per worker and stage."""
    cache_key = (_current_stage_id(), key)
    if cache_key not in _stage_cache:
        _stage_cache[cache_key] = factory()
    return _stage_cache[cache_key]


def release_memory() -> None:
    """Evict cache entries from other stages and release unused Arrow memory to the OS."""
    for cache_key in [key for key in _stage_cache if key[0] != _current_stage_id()]:
        del _stage_cache[cache_key]
    pa.default_memory_pool().release_unused()


def _current_stage_id() -> int | None:
    task_context = TaskContext.get()
    return task_context.stageId() if task_context else None
