"""Deduplicate passages across a corpus, keeping the first occurrence of each.

A word is removed if it falls in a sliding window (of the minimum passage length) that occurred
earlier. Texts are split into content-defined chunks, and the windows around each chunk form a block
(see ``chunking``). Most windows are resolved at the block level, so few need to be shuffled:

1. If a chunk is unique, all windows in its block are first occurrences.
2. If an entire block is a duplicate, so are all of its windows.
3. If a chunk appears in several distinct blocks, their windows are compared individually.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.llm.chunking import Chunker
from tillmart.llm.frames import (
    Columns,
    make_arrow_udf,
    can_broadcast,
    deduplicate_texts,
    map_texts,
    unique_column_name,
)
from tillmart.llm.words import Words, lengths_to_offsets, slice_by_bytes
from tillmart.operators.joins import salted_join, split_by_keys
from tillmart.session import Scratch, materialize

# Texts are keyed by id and text hash, to distinguish different texts that share an id.
_TEXT_KEY = ["doc_id", "version"]
_SPAN_KEY = [*_TEXT_KEY, "start", "stop"]
_HASHED_SPAN_SCHEMA = "wording bigint, doc_id bigint, version int, start int, stop int"

_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, preserving all rows and columns.

    A passage is a duplicate if it appears in a document with a lower id or earlier in the same
    document, ignoring whitespace differences. Replaces ``text`` and adds or overwrites two columns:
    ``n_removed_words`` and ``removed_spans`` (code point ranges in the original text).

    Null, empty and short texts are unchanged, as are rows with a null id. Rows with the same id and
    text count as one occurrence and get the same result; different texts that share an id are
    ordered by hash. A fully duplicated text becomes empty. Empty input produces empty output.
    """
    chunker = Chunker(min_words)
    schema = f"digest bigint, {_HASHED_SPAN_SCHEMA}"
    with Scratch(docs.sparkSession, "passages") as scratch:
        texts = (
            deduplicate_texts(docs, scratch)
            .dropna()
            .withColumn("version", F.hash("text"))
        )
        blocks = scratch.keep(map_texts(texts, partial(_hash_blocks, chunker), schema))
        candidate_blocks = scratch.keep(_filter_duplicate_blocks(blocks))
        distinct_blocks = scratch.keep(_firsts(candidate_blocks, "digest", "wording"))
        windows = scratch.keep(
            _build_window_hashes(
                _filter_duplicate_blocks(distinct_blocks), texts, min_words, scratch
            )
        )
        duplicate_spans = _exclude_first_occurrences(
            candidate_blocks, distinct_blocks
        ).union(_exclude_first_occurrences(windows, _firsts(windows, "wording")))
        runs = materialize(_merge_repeated_spans(duplicate_spans), "repeated-runs")

    temp_cols = [
        unique_column_name(docs, name)
        for name in ("run_id", "run_version", "runs", "cut")
    ]
    run_id, version, run_bounds, cleaned = map(F.col, temp_cols)
    text = F.col("text").cast("string")
    join_condition = [F.col("doc_id") == run_id, F.hash(text) == version]
    remove_spans_udf = make_arrow_udf(
        _remove_spans, f"struct<text:string,n_words:bigint,spans:{_SPANS_TYPE}>"
    )
    # Only shuffle texts that may contain duplicate spans for the join.
    join_key = unique_column_name(docs, "text_id")
    keyed_docs = docs.withColumn(join_key, F.col("doc_id").cast("bigint"))
    candidate_docs, unmatched_docs = split_by_keys(
        keyed_docs, runs.select(F.col("doc_id").alias(join_key)), [join_key]
    )
    return (
        candidate_docs.join(runs.toDF(*temp_cols[:-1]), join_condition, "left")
        .unionByName(unmatched_docs, allowMissingColumns=True)
        # Texts without a duplicate chunk are not sent to Python. The explode stops Spark from
        # duplicating the UDF call in a downstream filter.
        .withColumn(
            temp_cols[-1],
            F.explode(
                F.array(
                    remove_spans_udf(F.when(run_bounds.isNotNull(), text), run_bounds)
                )
            ),
        )
        .withColumn("text", F.coalesce(cleaned["text"], text))
        .withColumn("n_removed_words", cleaned["n_words"])
        .withColumn("removed_spans", cleaned["spans"])
        .drop(join_key, *temp_cols)
    )


def _hash_blocks(chunker: Chunker, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    digests, starts, stops = chunker.blocks(words)
    return {"digest": digests.view("int64"), **_hash_spans(batch, words, starts, stops)}


def _hash_windows(width: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    blocks = batch["blocks"].flatten()
    starts, stops = (blocks.field(name).to_numpy() for name in ("start", "stop"))
    counts = stops - starts - width + 1
    starts = starts + np.repeat(
        words.bounds[:-1], batch["blocks"].value_lengths().to_numpy()
    )
    window_starts = np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    ) + np.arange(counts.sum())
    return _hash_spans(batch, words, window_starts, window_starts + width)


def _hash_spans(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    row_indices = words.text_of[starts]
    return {
        "wording": words.span_hashes(starts, stops).view("int64"),
        **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
        "start": starts - words.bounds[row_indices],
        "stop": stops - words.bounds[row_indices],
    }


def _filter_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks whose ``digest`` occurs more than once."""
    digests = (
        blocks.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    return salted_join(blocks, digests, "digest", "doc_id", "left_semi")


def _firsts(spans: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest span in each group of ``keys``."""
    return (
        spans.groupBy(*keys)
        .agg(F.min(F.struct(*_SPAN_KEY)).alias("first"))
        .select(*keys, "first.*")
    )


def _exclude_first_occurrences(spans: DataFrame, first_spans: DataFrame) -> DataFrame:
    """Anti-join with ``first_spans`` on position, so that frequent passages cannot cause skew."""
    return spans.select(*_SPAN_KEY).join(
        first_spans.select(*_SPAN_KEY), _SPAN_KEY, "left_anti"
    )


def _build_window_hashes(
    blocks: DataFrame, texts: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Return the position and content hash (``wording``) of every window in the blocks."""
    block_list = F.collect_list(F.struct("start", "stop")).alias("blocks")
    blocks_by_text = scratch.keep(blocks.groupBy(*_TEXT_KEY).agg(block_list))
    if can_broadcast(doc_ids := blocks_by_text.select("doc_id")):
        texts = texts.join(F.broadcast(doc_ids), "doc_id", "left_semi")
    texts_with_blocks = texts.join(blocks_by_text.hint("shuffle_hash"), _TEXT_KEY)
    return map_texts(
        texts_with_blocks, partial(_hash_windows, width), _HASHED_SPAN_SCHEMA
    )


def _merge_repeated_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans into ``runs``, an array of alternating start and stop word indices."""
    # Spans are never nested, so ordering by start also orders by stop.
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    is_run_start = F.coalesce(
        F.lag("stop").over(text_window) < F.col("start"), F.lit(True)
    )
    is_run_end = F.coalesce(
        F.lead("start").over(text_window) > F.col("stop"), F.lit(True)
    )
    boundary_spans = spans.withColumns(
        {"opens": is_run_start, "closes": is_run_end}
    ).filter("opens OR closes")
    endpoints = F.array(
        F.when(F.col("opens"), F.col("start")), F.when(F.col("closes"), F.col("stop"))
    )
    run_bounds = boundary_spans.select(*_TEXT_KEY, F.explode(endpoints).alias("word"))
    return run_bounds.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list("word")).alias("runs")
    )


def _remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
    results = []
    for row_slice in slice_by_bytes(texts):
        words = Words(texts[row_slice])
        for row, bounds in enumerate(runs[row_slice].to_pylist()):
            passages = (
                list(zip(bounds[0::2], bounds[1::2], strict=True)) if bounds else []
            )
            results.append(
                _WordIndexedText(words, row).without(passages)
                if passages
                else (None, 0, [])
            )
    return pa.array(results, _CLEANED_TEXT_TYPE)


class _WordIndexedText:
    """A single text from a batch, indexed by word position."""

    def __init__(self, words: Words, row: int) -> None:
        offset = words.text_bounds[row]
        word_slice = slice(*words.bounds[row : row + 2])
        self._data = words.data[offset : words.text_bounds[row + 1] - 1].tobytes()
        self._starts = words.starts[word_slice] - offset
        self._ends = words.ends[word_slice] - offset

    def without(
        self, passages: list[tuple[int, int]]
    ) -> tuple[str, int, list[tuple[int, int]]]:
        """Return the remaining text, the removed word count and the removed code point ranges."""
        segments = []
        spans = []
        byte_offset = 0
        char_offset = 0
        for start, stop in passages:
            byte_start, byte_stop = self._bytes_to_cut(start, stop)
            segments.append(self._decoded(byte_offset, byte_start))
            char_offset += len(segments[-1])
            spans.append(
                (char_offset, char_offset + len(self._decoded(byte_start, byte_stop)))
            )
            byte_offset, char_offset = byte_stop, spans[-1][1]
        segments.append(self._decoded(byte_offset, len(self._data)))
        return "".join(segments), sum(stop - start for start, stop in passages), spans

    def _bytes_to_cut(self, start: int, stop: int) -> tuple[int, int]:
        """Return a passage's byte range plus whitespace on one side, preserving a line break."""
        previous_end = self._ends[start - 1] if start else 0
        if stop == len(self._starts):
            return previous_end, len(self._data)
        if start and b"\n" in self._data[self._ends[stop - 1] : self._starts[stop]]:
            return previous_end, self._ends[stop - 1]
        return self._starts[start], self._starts[stop]

    def _decoded(self, start: int, stop: int) -> str:
        return self._data[start:stop].decode(errors="replace")
