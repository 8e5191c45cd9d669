"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are linked directly, and only the lowest id is bucketed.
2. Each bucket produces a star graph: an edge from every member to its lowest id, the hub.
3. Members can be similar to each other but not to the hub. If a bucket's non-hub members still span
   several components, each becomes the center of a small star; see ``bucket_search``. The stars are
   expanded until every pair that could merge two components has been checked.

Every edge is verified on the full shingle sets, computed only for members of shared buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.bucket_search import filter_multi_group_buckets, nearest_outsiders
from tillmart.llm.frames import (
    Columns,
    broadcast_if_small,
    deduplicate_texts,
    map_batches,
    map_texts,
    unique_column_name,
)
from tillmart.llm.minhash import (
    MinHash,
    symmetric_difference_lower_bound,
    parity_sketch,
)
from tillmart.llm.words import lengths_to_offsets
from tillmart.operators.components import connected_components
from tillmart.operators.joins import find_hot_keys, salted_join
from tillmart.session import Scratch, materialize

_PAIR_SCHEMA = "doc_id bigint, other bigint"
_FIRST_STAR_EDGES = 4
_EFFORT_GROWTH_FACTOR = 8
_EDGES_PER_TASK = 2_000_000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and a ``kept`` flag.

    ``component_id`` is the lowest id in a connected component of near duplicates, and that document
    is the one kept. A task compares at most about ``block_size`` by ``block_size`` bucket members.

    A null or blank text has no shingles and no edges. Rows with the same id are treated as one
    document, with the edges of all its texts and the largest shingle count. Rows with a null id are
    dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    schema = "doc_id bigint, n_shingles bigint, digest string, buckets array<bigint>"
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        texts = deduplicate_texts(docs, scratch)
        signatures = scratch.keep(
            map_texts(texts, partial(_compute_signatures, minhash), schema)
        )
        roots = _find_component_roots(
            texts,
            signatures.filter(F.col("n_shingles") > 0),
            minhash,
            block_size,
            scratch,
        )
        sizes = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = sizes.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("other", "doc_id").alias("component_id"),
            F.col("other").isNull().alias("kept"),
        )
        return materialize(groups, "groups")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one with the longest text is kept. Null-id rows are all kept.
    """
    groups = near_duplicate_groups(docs, minhash)
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
        .dropna()
    )
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    dropped_ids = groups.filter(~F.col("kept")).select("doc_id")
    retained_docs = _join_on_doc_ids(docs, dropped_ids, "left_anti")
    if duplicate_ids.isEmpty():
        return retained_docs
    # Spark applies the rank limit within each task, so a heavily duplicated id does not cause skew.
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.length("text").desc(), "text"
    )
    rank_col = unique_column_name(docs, "rank")
    top_ranked = _join_on_doc_ids(retained_docs, duplicate_ids, "left_semi")
    top_ranked = top_ranked.withColumn(
        rank_col, F.row_number().over(longest_first)
    ).filter(F.col(rank_col) == 1)
    return _join_on_doc_ids(retained_docs, duplicate_ids, "left_anti").union(
        top_ranked.drop(rank_col)
    )


def _join_on_doc_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs, "listed_id")
    return docs.join(
        broadcast_if_small(ids.toDF(join_key)), F.col("doc_id") == F.col(join_key), how
    )


def _find_component_roots(
    texts: DataFrame,
    signatures: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Map each non-root ``doc_id`` to the lowest id in its component, as ``other``."""
    representatives = scratch.keep(
        signatures.groupBy("digest", "buckets").agg(F.min("doc_id").alias("other"))
    )
    exact_edges = salted_join(signatures, representatives, "digest", "doc_id").select(
        "doc_id", "other"
    )

    members = representatives.select(
        F.explode("buckets").alias("bucket"), F.col("other").alias("doc_id")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("size")
    )
    hubs = hubs.filter(F.col("size") > 1)
    members = scratch.keep(salted_join(members, hubs, "bucket", "doc_id"))

    candidate_ids = broadcast_if_small(
        scratch.keep(members.select("doc_id").distinct())
    )
    schema = "doc_id bigint, n_shingles bigint, sketch binary, shingles array<bigint>"
    shingle_sets = map_texts(
        texts.join(candidate_ids, "doc_id", "left_semi"),
        partial(_compute_shingle_sets, minhash),
        schema,
    )
    spokes = members.filter(F.col("doc_id") != F.col("other"))
    verifier = _PairVerifier(
        scratch.keep(shingle_sets), minhash, find_hot_keys(spokes, "other")
    )

    star_edges = verifier.plausible(spokes.select("doc_id", "other").distinct())
    roots = _compute_components(
        verifier.confirmed(star_edges).union(exact_edges), scratch
    )

    # All pairs involving a hub have been checked, which fully covers buckets of size two.
    pending = spokes.filter(F.col("size") > 2)
    effort = 1
    hot_buckets = find_hot_keys(pending, "bucket")
    while not (
        unresolved := scratch.keep(
            filter_multi_group_buckets(pending, roots, hot_buckets)
        )
    ).isEmpty():
        max_edges = effort * _FIRST_STAR_EDGES
        candidates = nearest_outsiders(
            unresolved, verifier.sets, minhash, max_edges, effort, block_size
        )
        if not (candidates := scratch.keep(candidates)).isEmpty():
            edges = verifier.confirmed(candidates.select("doc_id", "other").distinct())
            roots = _compute_components(edges.union(roots), scratch)
        partly_searched = unresolved.filter(
            F.col("members") > effort * block_size
        ).select("bucket")
        remaining_buckets = (
            candidates.filter("has_more").select("bucket").union(partly_searched)
        )
        if remaining_buckets.isEmpty():
            break
        pending = salted_join(
            unresolved,
            remaining_buckets.distinct(),
            "bucket",
            "doc_id",
            "left_semi",
            hot_buckets,
        )
        effort *= _EFFORT_GROWTH_FACTOR
    return roots


@dataclass(frozen=True)
class _PairVerifier:
    """Filters (``doc_id``, ``other``) pairs using the sketches and shingles in ``sets``."""

    sets: DataFrame
    minhash: MinHash
    hot_others: Mapping[int, int]

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Prefilter pairs by their sketches, which avoids shuffling most full shingle sets."""
        with_sketches = self._with_both(pairs, "n_shingles", "sketch")
        return map_batches(
            with_sketches,
            partial(map, partial(_filter_candidate_pairs, self.minhash)),
            _PAIR_SCHEMA,
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the Jaccard threshold."""
        total_size = F.col("n_shingles") + F.col("other_n_shingles")
        overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        is_similar = (total_size > 0) & self.minhash.allows(
            total_size - 2 * overlap, total_size
        )
        with_shingles = self._with_both(pairs, "n_shingles", "shingles")
        return with_shingles.filter(is_similar).select("doc_id", "other")

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        left = self.sets.select("doc_id", *columns)
        right = left.toDF("other", *(f"other_{name}" for name in columns))
        with_left = pairs.join(left, "doc_id")
        return salted_join(with_left, right, "other", "doc_id", hot=self.hot_others)


def _filter_candidate_pairs(minhash: MinHash, pairs: pa.RecordBatch) -> Columns:
    columns = ("n_shingles", "sketch", "other_n_shingles", "other_sketch")
    values = (pairs[name].to_numpy(zero_copy_only=False) for name in columns)
    mask = np.fromiter(
        map(partial(_passes_sketch_filter, minhash), *values), bool, pairs.num_rows
    )
    return {name: pairs[name].filter(mask) for name in ("doc_id", "other")}


def _passes_sketch_filter(
    minhash: MinHash, size: int, sketch: bytes, other_size: int, other: bytes
) -> bool:
    min_diff_size = symmetric_difference_lower_bound(
        np.frombuffer(sketch, np.uint64), np.frombuffer(other, np.uint64)
    )
    return minhash.allows(min_diff_size, size + other_size)


def _compute_signatures(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    shingle_sets = minhash.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    keys = minhash.buckets([shingles for shingles in shingle_sets if len(shingles)])
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets],
        "buckets": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * minhash.bands), keys.ravel()
        ),
    }


def _compute_shingle_sets(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    shingle_sets = minhash.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "sketch": [parity_sketch(shingles) for shingles in shingle_sets],
        "shingles": pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
        ),
    }


def _compute_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute connected components, first contracting each bounded-size partition into stars."""
    edges = scratch.keep(edges.filter(F.col("doc_id") != F.col("other")))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), parallelism)
    # Range partitioning colocates most of a hub's edges while still splitting very large hubs.
    contracted = map_batches(
        edges.repartitionByRange(n_partitions, "other", "doc_id"),
        _contract,
        _PAIR_SCHEMA,
    )
    return connected_components(contracted, scratch).toDF("doc_id", "other")


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = np.concatenate(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)], 1
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"doc_id": nodes, "other": nodes[parents]}
