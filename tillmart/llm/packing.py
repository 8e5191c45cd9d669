"""Bin-pack documents into training sequences, splitting only those longer than one sequence.

Pieces are distributed over bounded-size partitions, each mirroring the overall length distribution,
and packed by best-fit decreasing. A partition that meets its lower bound is optimal and is final.
The others keep their full sequences, reshuffle the rest among themselves and repack. Packing uses
only the lengths; the token ids are joined back at the end.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.bins import best_fit, lower_bound
from tillmart.llm.frames import Columns, make_arrow_udf, select_id_and_text, map_texts
from tillmart.llm.tokenizer import ENCODE_BYTES, ID_TYPE, Tokenizer
from tillmart.llm.words import binary_array, lengths_to_offsets, flatten_to_bytes
from tillmart.llm.workers import prepare_workers
from tillmart.operators.joins import union_all
from tillmart.operators.sequences import SortedRanges
from tillmart.session import Scratch, materialize

# ``rank`` breaks length ties. ``lot``, the rank of a sequence's first item, is its shuffle key.
_LAYOUT_COLUMNS = (
    "item",
    "length",
    "rank",
    "sequence_id",
    "offset",
    "lot",
    "partition",
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "bound_gap")

_log = logging.getLogger(__name__)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    partition_items: int = 50_000,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``capacity`` tokens.

    A document is encoded as its token ids plus the EOS id. If it exceeds ``capacity``, it is split
    into pieces, all full except possibly the first. The output columns are ``doc_id``, ``piece``
    (zero-based), ``start`` in the document, ``length``, ``sequence_id``, ``offset`` in the
    sequence, ``bound_gap`` (see ``pack_items``), and ``ids`` as little-endian uint32 values. Which
    pieces share a sequence does not depend on input order or partitioning.

    A null or empty text is just the EOS id. Every row is packed, even with a null or duplicate id.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    split_batch = partial(_tokenize_and_split, tokenizer, capacity)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    pieces = map_texts(select_id_and_text(docs), split_batch, schema, ENCODE_BYTES)
    pieces = materialize(
        pieces.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )

    full_pieces = pieces.filter(F.col("length") == capacity)
    full_pieces = full_pieces.selectExpr(
        "*", "item AS sequence_id", "0L AS offset", "0L AS bound_gap"
    )
    short_pieces = pieces.filter(F.col("length") < capacity)
    items = short_pieces.select(
        "item", "length", F.xxhash64("doc_id", "length").alias("rank")
    )
    packed_pieces = short_pieces.join(
        pack_items(items, capacity, partition_items), "item"
    )

    upcast_udf = make_arrow_udf(
        partial(_upcast_token_ids, tokenizer.narrow_type), "binary"
    )
    return union_all([full_pieces, packed_pieces]).select(
        "doc_id",
        "piece",
        "start",
        "length",
        *_PLACEMENT_COLUMNS,
        upcast_udf("ids").alias("ids"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.offset").alias("offsets"),
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_items(
    items: DataFrame, capacity: int, partition_items: int = 50_000, exchanges: int = 3
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``item`` with ``length <= capacity``.

    ``rank`` is a hash of the item used as a tiebreaker. Partitions hold about ``partition_items``
    items. A repacking is accepted only if it uses fewer sequences. Reshuffling stops when fewer
    than two partitions exceed their lower bound, when a round saves no sequences, or after
    ``exchanges`` rounds. ``bound_gap`` is the number of sequences by which an item's final
    partition exceeded its lower bound; 0 proves that partition optimal.
    """
    prepare_workers(items.sparkSession)
    initial_layout = {"sequence_id": F.col("item"), "offset": F.lit(0).cast("bigint")}
    # Duplicate rows share a rank, so a reshuffle would send them all to one partition. ``turn``
    # preserves the ordering but is unique per row.
    initial_layout |= {"rank": F.col("turn"), "lot": F.col("turn")}
    schema = (
        ", ".join(f"{name} bigint" for name in (*_LAYOUT_COLUMNS, "bound_gap"))
        + ", is_open boolean"
    )
    is_open = F.col("is_open")
    is_first = F.col("offset") == 0

    with Scratch(items.sparkSession, "packing") as scratch:
        by_length = SortedRanges.of(
            items, ["length", "rank", "item"], keep=scratch.keep
        )
        n_items = n_sequences = by_length.rows.count()
        pending, finalized = (
            by_length.scan(running={"turn": F.lit(1)}).rows.withColumns(initial_layout),
            [],
        )
        for iteration in range(exchanges + 1):
            n_partitions = max(math.ceil(n_items / partition_items), 1)
            partition = F.pmod("turn", F.lit(n_partitions))
            partitioned = pending.withColumn("partition", partition).repartition(
                n_partitions, "partition"
            )
            packed = scratch.keep(
                partitioned.groupBy("partition").applyInArrow(
                    lambda t: _repack(t, capacity), schema
                )
            )
            n_packed_sequences, n_items, n_open_sequences, n_open_partitions = (
                packed.agg(
                    F.count_if(is_first),
                    F.count_if(is_open),
                    F.count_if(is_open & is_first),
                    F.count_distinct(F.when(is_open, F.col("partition"))),
                ).first()
            )
            _log.info(
                "Packed %d sequences into %d; %d of %d partitions miss their bound",
                *(n_sequences, n_packed_sequences, n_open_partitions, n_partitions),
            )
            finalized.append(packed.filter(~is_open))
            pending = packed.filter(is_open).withColumn(
                "turn", F.xxhash64("lot", F.lit(iteration))
            )
            if n_open_partitions < 2 or n_packed_sequences == n_sequences:
                break
            n_sequences = n_open_sequences
        placements = (
            df.select("item", *_PLACEMENT_COLUMNS) for df in (*finalized, pending)
        )
        return materialize(union_all(placements), "places")


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, marking non-full sequences as open if it exceeds its lower bound."""
    partition = partition.sort_by([("length", "descending"), ("rank", "ascending")])
    layout = {name: partition[name].to_numpy() for name in _LAYOUT_COLUMNS}
    bins, offsets = best_fit(layout["length"], capacity)
    if np.sum(offsets == 0) < np.sum(layout["offset"] == 0):
        layout.update(
            sequence_id=layout["item"][bins], lot=layout["rank"][bins], offset=offsets
        )

    sequence_ids, sequence_indices = np.unique(
        layout["sequence_id"], return_inverse=True
    )
    gaps = np.full(
        len(bins), len(sequence_ids) - lower_bound(layout["length"], capacity)
    )
    has_capacity = np.bincount(sequence_indices, layout["length"]) < capacity
    return pa.table(
        {
            **layout,
            "bound_gap": gaps,
            "is_open": (gaps > 0) & has_capacity[sequence_indices],
        }
    )


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = tokenizer.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
    piece_indices = (
        np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
    )
    stops = (
        doc_lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(stops - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": starts,
        "length": stops - starts,
        "ids": binary_array(ids, lengths_to_offsets(stops - starts)),
    }


def _upcast_token_ids(stored_type: np.dtype, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(ids)
    upcast_ids = binary_array(
        data.view(stored_type).astype(ID_TYPE), offsets // stored_type.itemsize
    )
    return upcast_ids.cast(pa.binary())
