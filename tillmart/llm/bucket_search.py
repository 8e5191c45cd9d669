"""Find edges within MinHash buckets that were missed by comparing members only with the hub.

Only cross-group pairs matter, so members of a bucket's largest group are never compared with each
other. The remaining members are the *queries* (counted in the ``seekers`` column). Each task
compares a block of queries with a block of members using compact parity sketches, and emits only
the few nearest neighbors of each query.

Very large buckets are searched a few blocks at a time, starting with the most central member. Most
near-duplicates in a cluster then merge into one group in linear time and stop being queries. Only
outliers with very few similar members end up being compared with the whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.frames import Columns, map_batches
from tillmart.llm.minhash import MinHash, symmetric_difference_lower_bound
from tillmart.operators.joins import salted_join

# Queries only match groups with a lower id, so the largest group gets the lowest possible id.
_LARGEST_GROUP = -(2**63)
_WORDS_PER_BATCH = 2**20


def filter_multi_group_buckets(
    members: DataFrame, roots: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Return the members of buckets that contain more than one group.

    ``members`` must include the bucket ``size``. Adds each member's ``group``, plus the bucket's
    member count (``members``), query count (``seekers``) and ``centre``: the member with the
    largest total bucket size.
    """
    memberships = members.select("bucket", "doc_id", "size").join(
        roots, "doc_id", "left"
    )
    memberships = memberships.withColumn("group", F.coalesce("other", "doc_id"))
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    bucket_stats = (
        memberships.withColumn("company", total_bucket_size)
        .groupBy("bucket", "group")
        .agg(
            F.count("*").alias("count"),
            F.max(F.struct("company", "doc_id")).alias("centre"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "group")).alias("largest"),
            F.max("centre")["doc_id"].alias("centre"),
        )
        .withColumn("seekers", F.col("members") - F.col("largest.count"))
        .filter(F.col("seekers") > 0)
    )
    in_largest_group = F.col("group") == F.col("largest.group")
    group = F.when(in_largest_group, _LARGEST_GROUP).otherwise(F.col("group"))
    multi_group_members = salted_join(
        memberships, bucket_stats, "bucket", "doc_id", hot=hot_keys
    )
    return multi_group_members.withColumn("group", group).drop("other", "largest")


def nearest_outsiders(
    mixed: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    most: int,
    blocks: int,
    block_size: int,
) -> DataFrame:
    """Find up to ``most`` cross-group candidates (``other``) per block for each query (``doc_id``).

    Searches the first ``blocks`` blocks of each ``bucket``. ``has_more`` indicates that the
    candidates from a searched block were truncated.
    """
    num_rows, num_columns = (
        F.ceil(F.col(count_column) / block_size)
        for count_column in ("seekers", "members")
    )
    tile_row, tile_column = (
        F.pmod(F.xxhash64("doc_id"), count) for count in (num_rows, num_columns)
    )
    tile_column = F.when(F.col("doc_id") == F.col("centre"), 0).otherwise(tile_column)
    is_query = F.col("group") != _LARGEST_GROUP
    column_tiles = F.sequence(
        tile_column, (num_rows - 1) * num_columns + tile_column, num_columns
    )
    first_tile = tile_row * num_columns
    row_tiles = F.sequence(
        first_tile, first_tile + F.least(num_columns, F.lit(blocks)) - 1
    )
    tiles = F.array(
        F.when(is_query, row_tiles), F.when(tile_column < blocks, column_tiles)
    )
    tiles = F.array_distinct(F.flatten(F.array_compact(tiles)))

    members_with_sketches = mixed.join(
        sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    member = F.struct(
        "doc_id",
        "group",
        "n_shingles",
        "sketch",
        (is_query & (F.floor(F.col("tile") / num_columns) == tile_row)).alias("seeks"),
        (F.col("tile") % num_columns == tile_column).alias("is_sought"),
    )
    members_by_tile = (
        members_with_sketches.withColumn("tile", F.explode(tiles))
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(F.collect_list(member).alias("members"))
    )
    schema = "bucket bigint, doc_id bigint, other bigint, has_more boolean"
    return map_batches(
        members_by_tile, partial(map, partial(_search_tiles, minhash, most)), schema
    )


def _search_tiles(minhash: MinHash, most: int, tiles: pa.RecordBatch) -> Columns:
    flattened = tiles["members"].flatten()
    members = {
        f.name: flattened.field(f.name).to_numpy(zero_copy_only=False)
        for f in flattened.type
    }
    offsets = tiles["members"].offsets.to_numpy()
    offsets = offsets - offsets[0]
    edges = [np.empty((3, 0), np.int64)]
    for start, stop in pairwise(offsets.tolist()):
        queries_by_width, targets_by_width = (
            _group_sketches_by_width(
                members["sketch"], start + np.flatnonzero(members[role][start:stop])
            )
            for role in ("seeks", "is_sought")
        )
        for queries in queries_by_width:
            for targets in targets_by_width:
                edges.extend(
                    _find_nearest_neighbors(members, queries, targets, minhash, most)
                )
    query_indices, neighbor_indices, has_more = np.concatenate(edges, axis=1)
    return {
        "bucket": tiles["bucket"].take(
            np.searchsorted(offsets, query_indices, "right") - 1
        ),
        "doc_id": members["doc_id"][query_indices],
        "other": members["doc_id"][neighbor_indices],
        "has_more": has_more.astype(bool),
    }


def _group_sketches_by_width(
    sketches: np.ndarray, member_indices: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group the given members by sketch width into (indices, sketch matrix) pairs."""
    indices_by_width: dict[int, list[int]] = {}
    for index in member_indices.tolist():
        indices_by_width.setdefault(len(sketches[index]), []).append(index)
    return [
        (
            np.array(indices),
            np.frombuffer(b"".join(sketches[indices]), (np.uint64, width // 8)),
        )
        for width, indices in indices_by_width.items()
    ]


def _find_nearest_neighbors(
    members: Mapping[str, np.ndarray],
    queries: tuple[np.ndarray, np.ndarray],
    targets: tuple[np.ndarray, np.ndarray],
    minhash: MinHash,
    most: int,
) -> Iterator[np.ndarray]:
    """Yield arrays with one (query index, neighbor index, has_more) column per candidate pair."""
    target_indices, target_sketches = targets
    groups = members["group"]
    sizes = members["n_shingles"]
    batch_size = max(_WORDS_PER_BATCH // target_sketches.size, 1)
    for start in range(0, len(queries[0]), batch_size):
        query_indices, query_sketches = (
            values[start : start + batch_size, None] for values in queries
        )
        min_distances = symmetric_difference_lower_bound(
            query_sketches, target_sketches
        )
        min_distances = np.maximum(
            min_distances, np.abs(sizes[query_indices] - sizes[target_indices])
        )
        is_candidate = minhash.allows(
            min_distances, sizes[query_indices] + sizes[target_indices]
        )
        rows, columns = np.nonzero(
            is_candidate & (groups[query_indices] > groups[target_indices])
        )
        if len(rows):
            columns = columns[np.lexsort((min_distances[rows, columns], rows))]
            is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < most
            has_more = np.bincount(rows)[rows] > most
            yield np.stack([query_indices[rows, 0], target_indices[columns], has_more])[
                :, is_top_k
            ]
