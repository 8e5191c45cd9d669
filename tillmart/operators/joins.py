"""Join helpers for cases that Spark's adaptive query execution (AQE) does not optimize.

AQE splits a skewed partition only if both join inputs come directly from a shuffle and the next
operator does not depend on their partitioning. It also still shuffles a large table when a small
batch is outer-joined to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillmart.functions.conditions import any_of
from tillmart.operators.sizing import (
    broadcast_limit,
    repartition_for_join,
    input_bytes,
    is_small,
    estimate_task_count,
)
from tillmart.session import shuffle_partitions

# Hot keys are split into salt buckets, sized so that this many fill one shuffle partition.
_SALTS_PER_PARTITION = 8
_SAMPLE_BYTES_PER_SALT = 2**10

_BYTES_PER_HASH = 8
# Below this size, a full scan is faster than running a job to determine which files to skip.
_MIN_PRUNING_BYTES = 2**30
# Beyond this many ranges, the filter costs more than file skipping saves.
_MAX_KEY_RANGES = 64
# Maximum number of 64-bit Bloom filter blocks. Keeps their hash table under 100 MB.
_FILTER_CELLS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label: str, named_dfs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union named DataFrames, prepending a ``label`` column with each row's source name."""
    return union_all(df.select(F.lit(name).alias(label), "*") for name, df in named_dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join on the ``key`` columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return a salt count for each ``key`` value that would fill over half a shuffle partition.

    Salt counts scale with a key's share of the rows, so the partition count bounds both the number
    of hot keys and the total number of salts. Shares are estimated from a sample, which affects
    only how a join is distributed, never its result. Small inputs are not sampled.
    """
    if is_small(df):
        return {}
    num_partitions = max(shuffle_partitions(df.sparkSession), estimate_task_count(df))
    num_buckets = _SALTS_PER_PARTITION * num_partitions
    fraction = min(1.0, num_buckets * _SAMPLE_BYTES_PER_SALT / max(input_bytes(df), 1))
    sample_df = df.select(key).dropna().sample(max(fraction, 1e-6), seed=0)
    counts_df = sample_df.rollup(key).agg(F.count("*").alias("_rows"))
    # The grand total has a null key and sorts first.
    top_counts = (
        counts_df.orderBy(F.desc("_rows"), key).limit(2 * num_partitions).collect()
    )
    shares = {value: count / top_counts[0]["_rows"] for value, count in top_counts[1:]}
    return {
        value: 2 ** math.ceil(math.log2(share * num_buckets))
        for value, share in shares.items()
        if 2 * share * num_partitions > 1
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: Mapping[Any, int] | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    ``salt_by`` is a column that varies within a key. Only lookup rows with hot keys are replicated.
    Pass ``hot`` if the hot keys can be sampled from a DataFrame cheaper to compute than ``df``.
    """
    df, lookup_df, join_keys = salt_join_inputs(df, lookup_df, key, salt_by, hot)
    return df.join(lookup_df, join_keys, how).drop(*join_keys[1:])


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    hot: Mapping[Any, int] | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs and the join keys for ``salted_join``, adding a salt column if needed."""
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df, lookup_df, [key]
    cases = (
        F.when(
            F.col(key).isin([value for value in hot if hot[value] == num_salts]),
            num_salts,
        )
        for num_salts in sorted(set(hot.values()))
    )
    salt_count = F.coalesce(*cases, F.lit(1))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df, replicated_df, [key, "_salt"]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast the lookup table if it ``is_small``, else use a salted join with bounded tasks."""
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    df, lookup_df, join_keys = salt_join_inputs(df, lookup_df, key, salt_by, None)
    return (
        repartition_for_join(df, *join_keys)
        .join(lookup_df, join_keys, how)
        .drop(*join_keys[1:])
    )


def semi_join(table: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return table rows whose key is in the batch (null-safe); see ``prune_by_batch_keys``."""
    keys_df = batch.select(*key) if is_small(batch) else batch.select(*key).distinct()
    return null_safe_join(
        prune_by_batch_keys(table, batch, key), keys_df, key, "left_semi"
    )


def prune_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune a large table at scan time to the rows that may match a batch's join keys.

    Hashes of the batch keys are broadcast if they fit the session's broadcast limit, and range
    predicates on the first key column enable Parquet file skipping. A job processing one minute of
    data therefore avoids reading or shuffling years of history, even if it touches one old row.
    """
    if is_small(table) or input_bytes(table) <= input_bytes(batch):
        return table
    keys_df = batch.select(
        *(F.col(name).cast(table.schema[name].dataType) for name in key)
    )
    if input_bytes(table) > _MIN_PRUNING_BYTES or not is_small(batch):
        keys_df = keys_df.distinct()
        num_keys, range_filter = _build_key_range_filter(keys_df)
        table = table.filter(range_filter)
        if num_keys * _BYTES_PER_HASH > broadcast_limit(table.sparkSession):
            return table
    key_hashes_df = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    return table.join(key_hashes_df, F.xxhash64(*key) == F.col("_wanted"), "left_semi")


def prefilter_by_large_batch(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Bloom-filter a table by a batch that is smaller than the table but too large to broadcast."""
    if is_small(batch) or input_bytes(table) <= input_bytes(batch):
        return table
    return split_by_keys(table, batch, key)[0]


def split_by_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that may match a batch key and rows that definitely do not.

    The table is not shuffled. The keys are broadcast as a blocked Bloom filter of bounded size, so
    more keys only add false positives to the first result, which an exact join must resolve.
    """
    keys_df = batch.select(
        *(F.col(name).cast(table.schema[name].dataType) for name in key)
    )
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    block_id = F.pmod(key_hash, F.lit(_FILTER_CELLS))
    bit_positions = (
        F.shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (40, 46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        keys_df.groupBy(block_id.alias("_cell")).agg(F.bit_or(mask).alias("_marks"))
    )
    may_match = [
        block_id == bloom_df["_cell"],
        bloom_df["_marks"].bitwiseAND(mask) == mask,
    ]
    return table.join(bloom_df, may_match, "left_semi"), table.join(
        bloom_df, may_match, "left_anti"
    )


def _build_key_range_filter(keys_df: DataFrame) -> tuple[int, Column]:
    """Return the key count and a predicate of a few ranges covering the first key column's values.

    Integer IDs are bucketed by the logarithm of their distance from the maximum, since most changes
    affect recent rows and only a few affect much older ones. Other key types use a single range.
    """
    first_key = F.col(keys_df.columns[0])
    data_type = keys_df.schema[0].dataType
    bucket = F.lit(0)
    if isinstance(data_type, IntegralType):
        distance_from_max = (
            keys_df.agg(F.max(first_key).cast("double")).scalar() - first_key
        )
        bucket = F.least(
            F.floor(1.5 * F.log2(distance_from_max + 1)), F.lit(_MAX_KEY_RANGES)
        )
    # Collect bounds as strings so the Python process's time zone and calendar cannot alter them.
    bounds = (agg_fn(first_key).cast("string") for agg_fn in (F.min, F.max))
    stats_df = (
        keys_df.select(first_key, bucket.alias("_group"))
        .groupBy("_group")
        .agg(F.count("*"), *bounds)
    )
    stats = stats_df.collect()
    predicates = (
        first_key.between(F.lit(row[2]).cast(data_type), F.lit(row[3]).cast(data_type))
        for row in stats
    )
    return sum(row[1] for row in stats), any_of([first_key.isNull(), *predicates])
