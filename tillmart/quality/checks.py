"""Generic checks for any table or model. The ``find_*`` checks return failing rows, if any."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.conditions import any_null, any_of
from tillmart.functions.numbers import or_zero
from tillmart.operators.joins import lookup_join, split_by_keys
from tillmart.operators.sizing import input_bytes, is_small

# Hashes do not compress, so truncate them to log2(table size in bytes) plus this many bits.
_EXTRA_HASH_BITS = 5
_MIN_HASH_BITS = 32


def status_of(failure_count: Column) -> Column:
    """Return 'pass' if the failure count is zero, otherwise 'fail'."""
    return F.when(failure_count == 0, "pass").otherwise("fail")


def find_failing_cells(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    fails: Callable[[str], Column],
) -> DataFrame:
    """Return the key, ``column_name`` and string ``value`` of each cell that matches ``fails``.

    All columns are checked in one scan. Filtering first lets predicate pushdown skip Parquet
    files with no failures.
    """
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            fails(name).alias("fails"),
        )
        for name in columns
    )
    failing_rows = rows.filter(any_of(fails(name) for name in columns))
    return (
        failing_rows.select(*key, F.inline(F.array(*cells)))
        .filter("fails")
        .drop("fails")
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their row count ``n_records``."""
    counts = (
        rows.select(column)
        .dropna()
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def has_large_text_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the key has a string column and the table is too large to shuffle cheaply."""
    return any(dict(rows.dtypes)[name] == "string" for name in key) and not is_small(
        rows
    )


def find_duplicate_keys_by_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count ``holders``, ignoring keys that contain a null.

    Truncated hashes are shuffled first, then only the keys whose hash is duplicated. The result
    is exact.
    """
    hash_bits = max(input_bytes(rows).bit_length() + _EXTRA_HASH_BITS, _MIN_HASH_BITS)
    key_hash = F.shiftrightunsigned(F.xxhash64(*key), max(64 - hash_bits, 0))
    hashed_keys = rows.select(*key, key_hash.alias("_hash")).filter(~any_null(key))
    duplicate_hashes = hashed_keys.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates, _ = split_by_keys(hashed_keys, duplicate_hashes, ["_hash"])
    return (
        candidates.groupBy(*key)
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )


def find_orphans(
    rows: DataFrame, column: str, parent: DataFrame, salt_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` matches no id in the parent table.

    ``salt_column`` should vary across the rows of one parent, so that skewed keys can be split.
    """
    ids = parent.select(F.col("id").alias(column))
    children = rows.filter(F.col(column).isNotNull())
    return lookup_join(children, ids, column, salt_column, "left_anti")


def key_summary(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Validate a candidate key and return a one-row summary with null and duplicate counts."""
    has_null = any_null(key)
    rows_per_key = F.col("holders")
    if has_large_text_key(rows, key):
        # Count each row with a non-null key as distinct, then subtract the duplicates.
        base_counts = rows.select(
            F.lit(1).alias("row_count"),
            has_null.cast("int").alias("null_key_rows"),
            (~has_null).cast("int").alias("distinct_keys"),
        )
        corrections = find_duplicate_keys_by_hash(rows, key).select(
            (1 - rows_per_key).alias("distinct_keys"), F.lit(1).alias("repeated_keys")
        )
        combined = base_counts.unionByName(corrections, allowMissingColumns=True)
        counts = combined.agg(
            *(or_zero(F.sum(name)).alias(name) for name in combined.columns)
        )
    else:
        key_counts = rows.groupBy(*key).agg(F.count("*").alias("holders"))
        counts = key_counts.agg(
            or_zero(F.sum(rows_per_key)).alias("row_count"),
            or_zero(F.sum(F.when(has_null, rows_per_key))).alias("null_key_rows"),
            F.count_if(~has_null).alias("distinct_keys"),
            F.count_if(~has_null & (rows_per_key > 1)).alias("repeated_keys"),
        )
    return counts.withColumn(
        "status", status_of(F.col("null_key_rows") + F.col("repeated_keys"))
    )


def check_accepted_values(
    rows: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each non-null value of the given string columns and flag whether it is accepted."""
    is_accepted = any_of(
        (F.col("column_name") == name) & F.col("found_value").isin(*values)
        for name, values in accepted.items()
    )
    return (
        rows.unpivot([], list(accepted), "column_name", "found_value")
        .groupBy("column_name", "found_value")
        .agg(F.count("found_value").alias("n_records"))
        .filter(F.col("n_records") > 0)
        .withColumn("accepted", is_accepted)
    )
