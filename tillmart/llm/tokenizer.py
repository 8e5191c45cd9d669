"""Tokenize text with the ``tokenizers`` library, using a cache to avoid re-encoding words."""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tillmart.llm.words import (
    dictionary_encode_strings,
    flatten_to_bytes,
    is_space,
    slice_by_bytes,
)
from tillmart.llm.workers import get_or_create_for_stage

# Decode binary token id columns with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")
# Larger batches contain more repeated words, which are encoded only once.
ENCODE_BYTES = 3 * 2**20

_DEFAULT_FILE = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 32 * 2**20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Tokenizer:
    """Wraps a tokenizer's JSON definition, which is sent to executors, and its end-of-text id."""

    def __init__(self, definition: str, end_id: int = 0) -> None:
        self.definition, self.end_id = definition, end_id
        max_id = max(tokenizers.Tokenizer.from_str(definition).get_vocab().values())
        # Minimum bit width and narrowest NumPy dtype that can hold every token id.
        self.bits = max(max_id, end_id, 1).bit_length()
        self.narrow_type = np.dtype("<u2") if self.bits <= 16 else ID_TYPE
        self._cutter = _TextSplitter(json.loads(definition))

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Tokenizer:
        """Load a ``tokenizers`` file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets.

        Each text is followed by the end-of-text id. Null texts are treated as empty.
        """
        data, text_bounds = flatten_to_bytes(texts)
        split_offsets = self._cutter.cuts(data, text_bounds)
        unique_segments, segment_codes = dictionary_encode_strings(data, split_offsets)
        cache_key = (self.definition, self.narrow_type)
        segment_tokens = (
            get_or_create_for_stage(cache_key, partial(_CachingEncoder, *cache_key))
            .ids_of(unique_segments)
            .take(segment_codes)
        )
        bounds = segment_tokens.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_bounds)
        ]
        ids = np.insert(segment_tokens.values.to_numpy(), bounds[1:], self.end_id)
        return ids, bounds + np.arange(len(bounds))


class _CachingEncoder:
    """Encodes text segments with ``tokenizers`` and stores their ids in a size-limited cache."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def ids_of(self, words: pa.Array) -> pa.Array:
        words = words.cast(self._known.type)
        while self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be more frequent.
            n_retained = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        matches = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = [
            self._encode_each(new_words[row_slice])
            for row_slice in slice_by_bytes(new_words)
        ]
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)


class _TextSplitter:
    """Finds split points that byte-level BPE never merges across. Other tokenizers get whole texts.

    Splits occur before the last whitespace character preceding a word, and between a letter and
    punctuation, unless a special token could be involved.
    """

    def __init__(self, definition: dict) -> None:
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        added_tokens = definition.get("added_tokens", [])
        special_tokens = [token["content"].encode() for token in added_tokens]
        self._splits_at_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not definition.get("normalizer")
            and not definition["model"].get("dropout")
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
            and all(token.split() == [token] for token in special_tokens)
        )
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        ] = False
        self._is_punctuation = np.zeros(256, bool)
        self._is_punctuation[
            list(set(punctuation.encode()) - set(b"".join(special_tokens)))
        ] = True
        # Lookup table of whether the last two bytes end a Latin, Greek or Cyrillic letter.
        self._ends_letter = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, map(chr, range(0x500))):
            self._ends_letter[(..., *letter.encode())] = True

    def cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            space_offsets = np.flatnonzero(is_space(data[:-1]))
            is_boundary[space_offsets] = self._opens_word[data[space_offsets + 1]]
            punct_offsets = np.flatnonzero(self._is_punctuation[data[2:]]) + 2
            is_boundary[punct_offsets] = self._ends_letter[
                data[punct_offsets - 2], data[punct_offsets - 1]
            ]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)
