"""Shingling, MinHash LSH bucketing, and sketches that cheaply rule out dissimilar pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillmart.llm.words import Words, mix64, run_starts

_PARITY_BITS = (2**8, 2**16)

_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a similarity threshold and a target false negative rate.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. The number of bands, each of ``band_rows`` values, is
    chosen so that such a pair shares no bucket with probability at most about ``miss``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words is one shingle. A text without words has none.
        """
        words = Words(pc.ascii_lower(texts))
        is_start = words.remaining >= self.shingle_words
        is_start[words.bounds[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        stops = starts + np.minimum(words.remaining[starts], self.shingle_words)
        hashes = words.span_hashes(starts, stops)
        sorted_hashes = map(
            np.sort, np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each equal-width bin (one-permutation hashing).

        An empty bin copies the first non-empty bin in its own random probe order, which is the same
        for all sets. This is the optimal densification of Shrivastava (2017).
        """
        bin_edges, probe_order = _bin_bounds_and_probe_order(
            self.bands * self.band_rows
        )
        min_indices = np.searchsorted(shingles, bin_edges)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        if not is_filled.all():
            probes = probe_order[~is_filled]
            source_bins = probes[
                np.arange(len(probes)), is_filled[probes].argmax(axis=1)
            ]
            min_indices[~is_filled] = min_indices[source_bins]
        return shingles[min_indices]

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one bucket key per band for each shingle set. All sets must be non-empty."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        banded = signatures.reshape(len(shingle_sets), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)

    def allows(self, diff_size: _Counts, total_size: _Counts) -> _Counts:
        """Check the Jaccard threshold, given two sets' symmetric difference and summed sizes."""
        return (100 + self.percent) * diff_size <= (100 - self.percent) * total_size


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle.

    Bit i is set if an odd number of hashes have i as their low bits. Shared shingles cancel out, so
    the Hamming distance of two sketches is a lower bound on the size of the sets' symmetric
    difference, and is nearly tight for similar sets. Based on Sandes et al., "Bitmap Filter" (2017).
    """
    n_bits = int(np.clip(2 ** (2 * len(shingles)).bit_length(), *_PARITY_BITS))
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def symmetric_difference_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the symmetric difference size from sketches along the last axis."""
    width = min(left.shape[-1], right.shape[-1])
    return np.bitwise_count(_xor_fold(left, width) ^ _xor_fold(right, width)).sum(
        -1, np.int64
    )


def _xor_fold(sketches: np.ndarray, width: int) -> np.ndarray:
    if sketches.shape[-1] == width:
        return sketches
    return np.bitwise_xor.reduce(
        sketches.reshape(*sketches.shape[:-1], -1, width), axis=-2
    )


@cache
def _bin_bounds_and_probe_order(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's lower bound and its probe order for densification."""
    bin_edges = np.array([i * 2**64 // count for i in range(count)], np.uint64)
    sort_keys = mix64(np.arange(1, count * count + 1, dtype=np.uint64)).reshape(
        count, count
    )
    return bin_edges, sort_keys.argsort(axis=1)
