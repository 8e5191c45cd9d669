"""Approximate distinct counts using compact HyperLogLog sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a sketch.

    Values are hashed first because ``hll_sketch_agg`` supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), REGISTER_BITS
    )


def merge_sketches(column: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return F.hll_union_agg(column)


def distinct_estimate(sketch: Column) -> Column:
    """Return the approximate distinct count from a sketch."""
    return F.hll_sketch_estimate(sketch)
