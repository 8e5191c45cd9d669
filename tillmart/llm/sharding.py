"""Deterministically shuffle a corpus into shards balanced by row count.

Rows are numbered in id order, and a seeded permutation maps each row number to its shuffled
position. Positions convert to and from (shard, slot) arithmetically, so a data loader can find the
row in any slot without a lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import make_arrow_udf, broadcast_if_small, unique_column_name
from tillmart.llm.words import mix64
from tillmart.operators.sequences import SortedRanges
from tillmart.session import materialize

_FEISTEL_ROUNDS = 8
_MIN_ID = -(2**63)


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of ``range(size)``, using a Feistel network with cycle walking.

    The network permutes integers of an even bit width. It is reapplied to out-of-range results,
    fewer than four times on average. Based on Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains" (2002).
    """

    size: int
    seed: int = 0

    def place_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Invert ``place_of``. The position of a slot is ``slot * shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"A number lies outside 0 to {self.size - 1}.")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            # Undo the final swap so that reversing the round keys inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``row_number``, a ``shard`` and a contiguous ``slot`` to every row.

    Shard row counts differ by at most one. The result depends on the ids, texts and seed, not on
    the physical layout of the input. Only the keys are sorted; the texts are shuffled once.

    Null ids sort first. Rows with the same id are ordered by text hash, and rows with the same id
    and text get consecutive numbers. Null, empty and long texts get no special treatment. Existing
    columns with the three output names are overwritten. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_docs, keys = _add_unique_key(docs.drop("row_number", "shard", "slot"))
    ranges = SortedRanges.of(keys, keys.columns)
    permutation = Permutation(ranges.rows.count(), seed)
    numbered_keys = ranges.scan(running={"row_number": F.lit(1)}).rows
    numbered_keys = numbered_keys.withColumn("row_number", F.col("row_number") - 1)

    position_udf = make_arrow_udf(
        lambda batch: pa.array(permutation.place_of(batch)), "bigint"
    )
    position_col = unique_column_name(docs, "place")
    return (
        keyed_docs.join(numbered_keys, keys.columns)
        .withColumn(position_col, position_udf("row_number"))
        .withColumn("shard", (F.col(position_col) % shards).cast("int"))
        .withColumn("slot", F.expr(f"{position_col} div {shards}"))
        .drop(position_col, *keys.columns)
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _add_unique_key(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a unique three-column sort key, and return the keyed rows and the keys alone.

    Rows with the same id and text are materialized with a surrogate id, so that later stages do not
    have to shuffle them into one partition to number them.
    """
    id_key, text_key, copy_key = (
        unique_column_name(docs, name) for name in ("id_key", "text_key", "copy")
    )
    content_keys = [id_key, text_key]
    default_copy_id = {copy_key: F.lit(0).cast("bigint")}
    keyed_docs = docs.withColumns(
        {
            id_key: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_ID)),
            text_key: F.xxhash64("doc_id", "text"),
            **default_copy_id,
        }
    )
    counts = materialize(keyed_docs.groupBy(*content_keys).count(), "row-counts")
    unique_keys = (
        counts.filter(F.col("count") == 1)
        .select(*content_keys)
        .withColumns(default_copy_id)
    )
    duplicate_keys = counts.filter(F.col("count") > 1).select(*content_keys)
    if duplicate_keys.isEmpty():
        return keyed_docs, unique_keys
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = keyed_docs.join(duplicate_keys, content_keys, "left_semi")
    duplicates = materialize(
        duplicates.withColumn(copy_key, F.monotonically_increasing_id()), "copies"
    )
    keyed_docs = keyed_docs.join(duplicate_keys, content_keys, "left_anti").unionByName(
        duplicates
    )
    return keyed_docs, unique_keys.union(duplicates.select(*unique_keys.columns))
