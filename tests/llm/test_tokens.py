"""Tests for tokenization, bit packing and token file round trips."""

from __future__ import annotations

import io
import os
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm import tokenizer as tokenizer_module
from tillmart.llm.bitpack import TokenFile, TokenFileWriter, pack, unpack
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokenizer import ID_TYPE, Tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　asé×я字7.,!'|<»😀",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def read_token_ids(spark, directory):
    rows = sorted(
        read_token_files(spark, str(directory)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=8,
    )
)
def test_word_splitting_preserves_token_ids(tokenizer, plain_ids, texts):
    assert encode_to_lists(tokenizer, texts) == [plain_ids(text) for text in texts]


def test_token_ids_are_correct_after_cache_eviction(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_BYTES", 4000)
    for seed in range(6):
        assert encode_to_lists(tokenizer, [random_text(seed, 300)]) == [
            plain_ids(random_text(seed, 300))
        ]


def test_other_tokenizer_types_encode_without_word_splitting():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = [
        [*hf_tokenizer.encode(text, add_special_tokens=False).ids, 49407]
        for text in texts
    ]
    assert encode_to_lists(Tokenizer.load(path, end_id=49407), texts) == expected


def test_packs_least_significant_bit_first():
    assert pack(np.array([0b101, 0b011, 0b110]), 3) == bytes([0b10_011_101, 0b1])
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_token_file_supports_random_access(bits):
    rng = np.random.default_rng(bits)
    ids = np.append(rng.integers(0, 2**bits, 499), 2**bits - 1).astype(np.uint32)
    assert len(pack(ids, bits)) == -(-500 * bits // 8)
    assert unpack(pack(ids, bits), bits, 500).tolist() == ids.tolist()

    writer = TokenFileWriter(stream := io.BytesIO(), bits)
    for block in np.split(ids, [3, 3, 100, 164, 499]):
        writer.add_block(block)
    writer.finish()
    file = TokenFile(stream)
    for start, stop in [
        (0, 500),
        (500, 500),
        *np.sort(rng.integers(0, 501, (60, 2))).tolist(),
    ]:
        assert file.read(start, stop - start).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file.read(499, 2)
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


def test_token_files_contain_all_ids_in_order(
    spark, tmp_path, tokenizer, plain_ids, as_if_large
):
    rows = [((n * 37) % 200, random_text(n, n)) for n in range(200)]
    write_token_files(make_documents(spark, rows), str(tmp_path), tokenizer)
    expected = [(doc_id, plain_ids(text)) for doc_id, text in sorted(rows)]
    assert read_token_ids(spark, tmp_path) == expected

    files = [
        TokenFile(io.BytesIO(p.read_bytes()))
        for p in sorted(tmp_path.glob("ids/*.tok"))
    ]
    assert len(files) > 1 and {file.bits for file in files} == {16}
    stored_ids = np.concatenate([file.read(0, len(file)) for file in files])
    assert stored_ids.tolist() == [token for _, ids in expected for token in ids]
    with pytest.raises(AnalysisException):
        write_token_files(make_documents(spark, rows), str(tmp_path), tokenizer)


def test_round_trip_preserves_edge_case_rows(spark, tmp_path, tokenizer, plain_ids):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path / "odd one"), tokenizer
    )
    actual = read_token_ids(spark, tmp_path / "odd one")
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [doc_id for doc_id, _ in actual] == [None, None, *non_null_ids]
    assert all((doc_id, plain_ids(text)) in actual for doc_id, text in EDGE_CASE_ROWS)

    write_token_files(make_documents(spark, []), str(tmp_path / "empty"), tokenizer)
    assert read_token_ids(spark, tmp_path / "empty") == []


class FailingOnce(Tokenizer):
    """Tokenizer that fails each task's first attempt after the task has opened its output file."""

    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return super().encode(texts)


def test_reader_ignores_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer, plain_ids
):
    rows = [(n, random_text(n, 20)) for n in range(10)]
    write_token_files(
        make_documents(spark, rows), str(tmp_path), FailingOnce(tokenizer.definition)
    )
    assert len(list(tmp_path.glob("ids/*.tok"))) > 1
    assert read_token_ids(spark, tmp_path) == [(n, plain_ids(text)) for n, text in rows]
