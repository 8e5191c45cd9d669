"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are converted to templates (see ``slots``), whose word windows (n-grams) are
hash-joined. Windows that match at the same offset form one alignment. An alignment counts if it
substitutes the item's slots consistently, which distinguishes a rewritten question from unrelated
text with the same structure. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    select_id_and_text,
    unique_column_name,
)
from tillmart.llm.slots import NAME, NUMBER, UNIT, is_slot, with_template
from tillmart.operators.joins import salted_join, union_all
from tillmart.session import Scratch, materialize


@dataclass(frozen=True)
class Overlap:
    """Match thresholds: a document must contain ``min_words`` or ``min_share`` of an item's words.

    Words are matched in n-grams of length ``window``. Shorter items must match in full, and items
    with fewer than ``shortest_item`` words are ignored as too generic. A list-like window (all
    slots, or mostly slots of one kind) has the same template as unrelated lists, so at least half
    of its words must match exactly. Repeated numbers in a question are often coincidental, so up to
    ``split_numbers`` conflicting number substitutions are allowed.
    """

    min_words: int = 13
    min_share: float = 0.5
    window: int = 8
    shortest_item: int = 5
    split_numbers: int = 1


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where a document contains a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``matched_words`` is how many of the
    item's ``item_words`` were found, and ``reparameterised`` is true if any slot value differs.
    Case, punctuation and whitespace are ignored.

    Null and empty texts never match. Rows with the same id, including null, are aggregated.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        index = scratch.keep(_item_windows(benchmark, overlap))
        widths = index.agg(F.collect_set(F.size("item_values"))).first()[0] or [
            overlap.window
        ]
        windows = scratch.keep(
            _candidate_windows(select_id_and_text(docs), widths, index)
        )
        hits = salted_join(windows, index.hint("shuffle_hash"), "key", "doc_id")
        return materialize(
            _score_alignments(_align_hits(_drop_weak_list_hits(hits)), overlap),
            "benchmark-matches",
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and the matching ``item_ids``.

    ``matched_words`` is the maximum across items. Nulls, empty texts and duplicate ids are handled
    as in ``find_benchmark_matches``.
    """
    matches = find_benchmark_matches(docs, benchmark, overlap)
    docs_and_matches = docs.select(F.col("doc_id").cast("bigint")).unionByName(
        matches, True
    )
    return docs_and_matches.groupBy("doc_id").agg(
        (F.count("matched_words") > 0).alias("contaminated"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.coalesce(F.max("matched_words"), F.lit(0)).alias("matched_words"),
        F.coalesce(F.bool_or("reparameterised"), F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns.

    Each row is evaluated on its own text, even if it shares a ``doc_id`` with other rows.
    """
    row_key = F.xxhash64("doc_id", "text")
    match_key_column = unique_column_name(docs, "listed_key")
    matches = find_benchmark_matches(
        docs.select(row_key.alias("doc_id"), "text"), benchmark, overlap
    )
    contaminated_keys = broadcast_if_small(
        matches.select(F.col("doc_id").alias(match_key_column))
    )
    return docs.join(contaminated_keys, row_key == F.col(match_key_column), "left_anti")


def _with_positions(templates: DataFrame) -> DataFrame:
    """Explode to one row per window of ``width`` words, with its 1-based start ``position``."""
    last_start = F.array_size("values") - F.col("width") + 1
    return templates.withColumn(
        "position", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )


def _window(column_name: str) -> Column:
    return F.slice(column_name, F.col("position"), F.col("width"))


def _is_list(codes: Column) -> Column:
    """Check whether a window is all slots, or more than half of it is slots of one kind."""
    slot_kinds = (NUMBER, UNIT, NAME)
    non_dominant_count = F.least(
        *(F.size(F.array_remove(codes, kind)) for kind in slot_kinds)
    )
    return (2 * non_dominant_count < F.size(codes)) | (
        F.size(reduce(F.array_remove, slot_kinds, codes)) == 0
    )


def _template_keys(codes: Column, values: Column) -> Column:
    """Return the join keys for a window's template, as an array that may contain nulls.

    A list-like window gets one key per slot that includes the slot's value, so lists with no values
    in common are never joined.
    """
    template_hash = F.xxhash64(codes)
    slot_keys = F.transform(
        codes,
        lambda code, i: F.when(
            is_slot(code), F.xxhash64(template_hash, i, F.get(values, i))
        ),
    )
    return F.when(_is_list(codes), slot_keys).otherwise(F.array(template_hash))


def _candidate_windows(
    texts: DataFrame, widths: list[int], index: DataFrame
) -> DataFrame:
    """Return one row per document window and join ``key`` that may be in the index.

    Detecting a list and building its keys costs several times more than hashing a window, so it is
    done only for the few windows whose template or exact words match an item.
    """
    prefilter_keys = index.select("key").union(index.select(F.xxhash64("item_codes")))
    candidates = _bloom_filter_windows(
        _document_windows(texts, widths), prefilter_keys
    ).select(
        "key",
        "doc_id",
        "position",
        *(_window(n).alias(f"doc_{n}") for n in ("codes", "values")),
    )
    codes = F.col("doc_codes")
    values = F.col("doc_values")
    is_template_key = F.col("key") == F.xxhash64(codes)
    keys = F.when(is_template_key, _template_keys(codes, values)).otherwise(
        F.array("key")
    )
    keyed_windows = candidates.select(
        F.explode(keys).alias("key"), "doc_id", "position", values
    )
    return _bloom_filter_windows(keyed_windows, index)


def _document_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return each window keyed by its template hash and, if it has slots, by its literal hash."""
    windows = _with_positions(
        with_template(texts).withColumn("width", F.explode(F.lit(widths)))
    )
    hashes = {
        "template": F.xxhash64(_window("codes")),
        "wording": F.xxhash64(_window("values")),
    }
    has_slots = F.col("template") != F.col("wording")
    keys = F.when(has_slots, F.array("wording", "template")).otherwise(
        F.array("template")
    )
    return windows.withColumns(hashes).withColumn("key", F.explode(keys))


def _item_windows(benchmark: DataFrame, overlap: Overlap) -> DataFrame:
    """Index the windows of all benchmark items by every join ``key`` a document could match on."""
    # Names cannot be detected in a lowercased copy, so its template keeps them as literal words.
    case_variants = union_all(
        benchmark.select("item_id", text.alias("text"))
        for text in (F.col("text"), F.lower("text"))
    )
    items = with_template(case_variants).withColumn(
        "item_words", F.array_size("values")
    )
    is_long_enough = F.col("item_words") >= overlap.shortest_item
    width = F.when(is_long_enough, F.least("item_words", F.lit(overlap.window)))
    windows = _with_positions(items.withColumn("width", width)).select(
        "item_id",
        "item_words",
        F.col("position").alias("item_position"),
        _window("codes").alias("item_codes"),
        _window("values").alias("item_values"),
    )
    codes = F.col("item_codes")
    values = F.col("item_values")
    keys = F.concat(F.array(F.xxhash64(values)), _template_keys(codes, values))
    return windows.withColumn("key", F.explode(F.array_compact(keys))).distinct()


def _bloom_filter_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep windows whose ``key`` is in the index, plus a few false positives, to reduce shuffling.

    The keys are broadcast as a blocked Bloom filter, whose row count is bounded regardless of the
    number of keys.
    """
    block_id = F.pmod("key", F.lit(MAX_BROADCAST_ROWS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(key >>> {n} & 63))" for n in (40, 46, 52, 58))
    )
    bloom_filter = index.groupBy(block_id.alias("cell")).agg(
        F.bit_or(bitmask).alias("marks")
    )
    might_contain = [
        block_id == F.col("cell"),
        F.col("marks").bitwiseAND(bitmask) == bitmask,
    ]
    return windows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _drop_weak_list_hits(hits: DataFrame) -> DataFrame:
    """Drop hits on list-like windows where more than half of the words differ."""
    exact_matches = F.array_remove(
        F.zip_with("item_values", "doc_values", lambda a, b: a == b), False
    )
    is_similar = 2 * F.size(exact_matches) >= F.size("item_values")
    return hits.filter(~_is_list(F.col("item_codes")) | is_similar)


def _align_hits(hits: DataFrame) -> DataFrame:
    """Collect matched word positions and slot substitutions per document, item and offset."""
    word_positions = F.sequence(
        "item_position", F.col("item_position") + F.size("item_values") - 1
    )
    substitutions = F.arrays_zip("item_codes", "item_values", "doc_values")
    offset = (F.col("position") - F.col("item_position")).alias("shift")
    return hits.groupBy("doc_id", "item_id", "item_words", offset).agg(
        _union_arrays(word_positions).alias("words"),
        _union_arrays(
            F.when(F.col("item_values") == F.col("doc_values"), word_positions)
        ).alias("literal_words"),
        _union_arrays(
            F.filter(substitutions, lambda slot: is_slot(slot["item_codes"]))
        ).alias("fillings"),
    )


def _score_alignments(alignments: DataFrame, overlap: Overlap) -> DataFrame:
    """Count matched words per document and item, and keep pairs that meet the overlap threshold.

    Consistent alignments count in full; inconsistent ones contribute only their literal matches.
    """

    def count_conflicts(kind: int, field_name: str) -> Column:
        values = F.filter("fillings", lambda slot: slot["item_codes"] == kind)[
            field_name
        ]
        return F.size(values) - F.size(F.array_distinct(values))

    is_consistent = (
        (count_conflicts(NAME, "item_values") == 0)
        & (count_conflicts(NAME, "doc_values") == 0)
        & (count_conflicts(UNIT, "item_values") == 0)
        & (count_conflicts(NUMBER, "item_values") <= overlap.split_numbers)
    )
    has_changed_slot = F.exists(
        "fillings", lambda slot: slot["item_values"] != slot["doc_values"]
    )
    matched_positions = F.when(is_consistent, F.col("words")).otherwise(
        F.col("literal_words")
    )
    matches = alignments.groupBy("doc_id", "item_id", "item_words").agg(
        F.size(_union_arrays(matched_positions)).alias("matched_words"),
        F.bool_or(is_consistent & has_changed_slot).alias("reparameterised"),
    )
    threshold = F.least(
        F.lit(overlap.min_words), overlap.min_share * F.col("item_words")
    )
    return matches.filter(F.col("matched_words") >= threshold)


def _union_arrays(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements, bounded here by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
