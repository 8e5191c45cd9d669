"""Keeping one row per key, by aggregation rather than by a window.

An aggregate is applied within every task before the shuffle, so a key with a billion rows reaches
its reducer as one row per task. ``row_number`` over the key would send all of them to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.functions.conditions import any_null


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str, totals: Sequence[str] = ()
) -> DataFrame:
    """The row with the lowest value of the unique column ``order`` for each key.

    As under a SQL unique constraint, a key that holds a null equals no other, so all such rows
    stay. The columns in ``totals`` are summed over all rows of the key.
    """
    own_group = F.when(any_null(key), F.col(order)).alias("_own_group")
    kept = F.struct(*(name for name in rows.columns if name not in totals))
    firsts = rows.groupBy(*key, own_group).agg(
        F.min_by(kept, order).alias("_first"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return firsts.select("_first.*", *totals)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row that sorts last by the ``order`` columns for each key. Works on streams too."""
    others = [name for name in rows.columns if name not in (*key, *order)]
    lasts = rows.groupBy(*key).agg(F.max(F.struct(*order, *others)).alias("_last"))
    return lasts.select(*key, "_last.*").select(*rows.columns)
