"""Content-defined chunking of text at word boundaries, using a gear rolling hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillmart.llm.words import Words, mix64, run_starts

# The gear hash is ``(hash << _GEAR_SHIFT) + _GEAR[byte]`` in 32 bits, so it depends only on the
# last _GEAR_BYTES bytes.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT = 4
_GEAR_BYTES = 32 // _GEAR_SHIFT
# Chunks with fewer words than this often repeat by chance.
_TELLING_WORDS = 8


@dataclass(frozen=True)
class Chunker:
    """Splits texts so that all copies of a passage of ``passage_words`` words share a full chunk.

    A chunk ends after the word with the minimum gear hash in a sliding window of ``longest`` words.
    Unlike a bitmask test on the hash, this bounds the chunk size without forcing a boundary, so
    boundaries depend only on nearby words and insertions have only a local effect. Whitespace is
    ignored.
    """

    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.longest < 1:
            raise ValueError(f"A passage needs more than {_GEAR_BYTES} words.")

    @property
    def longest(self) -> int:
        """Maximum chunk size in words. Two such chunks fit in a passage after hash warm-up."""
        return (self.passage_words - _GEAR_BYTES + 1) // 2

    def chunks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and stop (exclusive) word index of each chunk.

        A very short chunk is extended to overlap the next one, or dropped at the end of its text.
        Texts shorter than ``passage_words`` produce no chunks.
        """
        return self._chunks(words, self._cuts_ahead(words))

    def blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's chunk digest and start (inclusive) and stop (exclusive) word index.

        A window is any ``passage_words`` consecutive words. Each window is anchored to one of the
        chunks it contains, based only on its own content, so identical windows map to identical
        chunks. A block spans all windows anchored to one chunk, and those windows are all distinct.
        """
        cut_points = self._cuts_ahead(words)
        starts, stops = self._chunks(words, cut_points)
        window_starts = np.flatnonzero(words.remaining >= self.passage_words)
        # From this word on, the gear hash no longer depends on bytes before the window.
        anchors = cut_points[window_starts + _GEAR_BYTES - 1]
        first_windows = run_starts(anchors)
        block_sizes = (
            np.diff(first_windows, append=len(window_starts)) + self.passage_words - 1
        )
        chunk_indices = np.searchsorted(starts, anchors[first_windows])
        digests = words.span_hashes(starts[chunk_indices], stops[chunk_indices])
        return (
            digests,
            window_starts[first_windows],
            window_starts[first_windows] + block_sizes,
        )

    def _cuts_ahead(self, words: Words) -> np.ndarray:
        """Return the cut point selected by each sliding window of ``longest`` words."""
        # Pack the word index into the low 32 bits so the sliding minimum also gives its position.
        word_indices = np.arange(len(words), dtype=np.uint64)
        minima = _gear_hashes(words).astype(np.uint64) << 32 | word_indices
        width = 1
        while width < self.longest:
            step = min(width, self.longest - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & 0xFFFFFFFF).astype(np.int64) + 1

    def _chunks(
        self, words: Words, cut_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_within_text = words.remaining[: len(cut_points)] >= self.longest
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[cut_points[is_within_text]] = True
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        stops = np.maximum(boundaries[1:], starts + min(_TELLING_WORDS, self.longest))
        is_valid = stops - starts <= words.remaining[starts]
        is_valid &= words.counts[words.text_of[starts]] >= self.passage_words
        return starts[is_valid], stops[is_valid]


def _gear_hashes(words: Words) -> np.ndarray:
    """Compute the rolling hash at the end of each word, resetting it for each text."""
    word_ends = words.letter_bounds[1:]
    offsets_in_text = word_ends - words.letter_bounds[words.bounds[words.text_of]]
    gear_values = _GEAR[words.letters]
    hashes = np.zeros(len(words), np.uint32)
    for lookback in range(_GEAR_BYTES, 0, -1):
        hashes <<= _GEAR_SHIFT
        hashes += gear_values.take(word_ends - lookback, mode="clip") * (
            lookback <= offsets_in_text
        )
    return hashes
