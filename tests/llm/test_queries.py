"""Check the digests from the built-in queries on the sample corpus against a Python reference."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.shops import collect_sorted_rows
from tillmart.llm import queries


@pytest.fixture(scope="module")
def texts(spark, small_data):
    return dict(
        collect_sorted_rows(
            queries.read_table(spark, small_data, "documents"), "doc_id", "text"
        )
    )


@pytest.fixture(scope="module")
def ids(texts, plain_ids):
    return {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()}


def test_token_export_lists_offsets_and_checksums(spark, small_data, ids):
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, next(offsets), len(token_ids), zlib.crc32(token_ids))
        for n, token_ids in ids.items()
    ]
    assert collect_sorted_rows(queries.token_export(spark, small_data)) == expected


def test_packed_pieces_have_correct_checksums_and_near_optimal_packing(
    spark, small_data, ids
):
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= -(-total_tokens // 2048) + 1


def test_shard_manifest_lists_sizes_and_checksums(spark, small_data, texts):
    rows = collect_sorted_rows(queries.shard_manifest(spark, small_data))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in rows] == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in encoded.items()
    ]
    assert sorted(8 * row[5] + row[4] for row in rows) == list(range(len(texts)))
