"""Quality filters that detect repetitive text.

The metrics and default thresholds follow Rae et al., "Scaling Language Models: Methods, Analysis &
Insights from Training Gopher" (2021). Each text is scored independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import Columns, select_id_and_text, map_texts
from tillmart.llm.words import (
    Words,
    lengths_to_offsets,
    dictionary_encode_strings,
    mix64,
    run_starts,
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must meet to pass the filter. The n-gram thresholds are keyed by n."""

    min_words: int = 10
    repeat_words_percent: int = 20
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def by_column(self) -> dict[str, float]:
        """Thresholds keyed by the ``*_share`` column they apply to."""
        return {
            "dup_line_share": self.dup_lines,
            "dup_line_char_share": self.dup_line_chars,
            **{
                f"top_{n}gram_char_share": limit
                for n, limit in self.top_ngram_chars.items()
            },
            **{
                f"dup_{n}gram_char_share": limit
                for n, limit in self.dup_ngram_chars.items()
            },
        }


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the ``doc_id``, repetition metrics and filter result for each input row.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated 5-word windows, including the first occurrence.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``dup_*_share``: fraction of lines or word characters in previously seen lines or n-grams.
    - ``top_*_share``: fraction of word characters in the most frequent n-gram, if it repeats.
    - ``broken_limits`` lists the fractions over their threshold; ``kept`` means all checks passed.

    Words are compared without normalization. Null or blank texts score 0 on all metrics and fail.
    Null and duplicate ids pass through, and other columns are ignored. Empty input produces empty
    output.
    """
    thresholds = limits.by_column
    metric_fields = [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in thresholds),
    ]
    schema = ", ".join(["doc_id bigint", *metric_fields])
    metrics = map_texts(
        select_id_and_text(docs), partial(_compute_batch_metrics, limits), schema
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_words_percent * F.col("n_words")
    )
    violations = F.array_compact(
        F.array(
            *(F.when(F.col(name) > limit, name) for name, limit in thresholds.items())
        )
    )
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_limits"),
        *thresholds,
    )


def _compute_batch_metrics(limits: RepetitionLimits, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    # Count code points by counting the UTF-8 bytes that are not continuation bytes.
    word_lengths = _segment_sums((words.letters & 0xC0) != 0x80, words.letter_bounds)
    word_chars = _segment_sums(word_lengths, words.bounds)

    def char_fraction(word_mask: np.ndarray) -> np.ndarray:
        return _segment_sums(word_lengths * word_mask, words.bounds) / np.maximum(
            word_chars, 1
        )

    n_lines, n_dup_lines, in_dup_line = _count_duplicate_lines(words)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(_SYMBOLS))[words.data])
    metrics = {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "dup_line_char_share": char_fraction(in_dup_line),
    }
    starts = np.arange(len(words))
    for n in sorted({_REPEAT_WINDOW, *limits.top_ngram_chars, *limits.dup_ngram_chars}):
        ngrams = _RepeatedNgrams(words, n, starts)
        # An n-gram can only repeat if its prefix does, so prune the candidates for the next n.
        starts = np.sort(ngrams.firsts)
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = _segment_sums(
                ngrams.cover(starts), words.bounds
            )
        if n in limits.top_ngram_chars:
            metrics[f"top_{n}gram_char_share"] = char_fraction(
                ngrams.cover(ngrams.most_frequent())
            )
        if n in limits.dup_ngram_chars:
            metrics[f"dup_{n}gram_char_share"] = char_fraction(
                ngrams.cover(ngrams.later())
            )
    return metrics


class _RepeatedNgrams:
    """Candidate n-grams, identified by start word index, that repeat within their text.

    ``firsts`` holds the start indices grouped by n-gram, and ``sizes`` holds each n-gram's count.
    """

    def __init__(self, words: Words, n: int, candidates: np.ndarray) -> None:
        self._words, self._n = words, n
        starts = candidates[words.remaining[candidates] >= n]
        hashes = words.span_hashes(starts, starts + n) ^ mix64(
            words.text_of[starts].view(np.uint64)
        )
        order = np.argsort(hashes, kind="stable")
        counts = np.diff(run_starts(hashes[order]), append=len(order))
        self.firsts = starts[order[np.repeat(counts > 1, counts)]]
        self.sizes = counts[counts > 1]

    def later(self) -> np.ndarray:
        """Return all occurrences of each n-gram except the first."""
        return np.delete(self.firsts, lengths_to_offsets(self.sizes)[:-1])

    def most_frequent(self) -> np.ndarray:
        """Return the occurrences of each text's most frequent n-gram. Ties go to the earliest."""
        first_starts = self.firsts[lengths_to_offsets(self.sizes)[:-1]]
        text_indices = self._words.text_of[first_starts]
        scores = self.sizes * len(self._words) - first_starts
        max_scores = np.zeros(len(self._words.counts), np.int64)
        np.maximum.at(max_scores, text_indices, scores)
        return self.firsts[np.repeat(scores == max_scores[text_indices], self.sizes)]

    def cover(self, starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by the n-grams at ``starts``."""
        word_mask = np.zeros(len(self._words), bool)
        for offset in range(self._n):
            word_mask[starts + offset] = True
        return word_mask


def _count_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text non-blank and duplicate line counts, and a word mask of duplicate lines."""
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    unique_lines, line_codes = dictionary_encode_strings(words.data, line_bounds)
    text_bounds = np.searchsorted(line_bounds, words.text_bounds)
    text_indices = np.repeat(np.arange(len(words.counts)), np.diff(text_bounds))
    words_per_line = np.diff(np.searchsorted(words.starts, line_bounds))

    is_duplicate = words_per_line > 0
    is_duplicate[
        np.unique(text_indices * len(unique_lines) + line_codes, return_index=True)[1]
    ] = False
    return (
        _segment_sums(words_per_line > 0, text_bounds),
        _segment_sums(is_duplicate, text_bounds),
        np.repeat(is_duplicate, words_per_line),
    )


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[bounds])
