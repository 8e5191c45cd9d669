"""Convert the texts of an Arrow batch to flat numpy arrays of bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes`` each to limit memory usage."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    slice_size = sizes.sum() // max(round(sizes.sum() / target_bytes), 1) + 1
    starts = run_starts(np.cumsum(sizes) // slice_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def flatten_to_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return flat bytes and offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if suffix:
        texts = pc.binary_join_element_wise(
            texts, *pa.array([suffix, b""], pa.large_binary())
        )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Encode the byte strings delimited by ``offsets``, returning the dictionary and indices."""
    encoded = binary_array(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """A tokenised batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated bytes with a newline after each text. ``text_bounds`` holds the
    byte offsets of the texts, and ``starts`` and ``ends`` hold those of the words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = flatten_to_bytes(texts, b"\n")
        in_word = ~is_space(self.data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        # Concatenated word bytes with whitespace removed.
        self.letters = self.data[in_word]
        self.letter_bounds = lengths_to_offsets(self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text."""
        return self.bounds[1:][self.text_of] - np.arange(len(self))

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word span ``start:stop``.

        Uses a polynomial rolling hash, so each span takes constant time regardless of length.
        """
        sums, inverse_powers = self._prefix_sums
        return mix64((sums[stops] - sums[starts]) * inverse_powers[starts])

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, indices = dictionary_encode_strings(
            self.letters, self.letter_bounds
        )
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(digests, np.uint64, len(vocabulary))
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(hashes[indices] * _powers(_HASH_BASE, len(self)), out=sums[1:])
        return sums, _powers(_INVERSE_HASH_BASE, len(self))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
