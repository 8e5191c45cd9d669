"""Tests for near-duplicate grouping, validated against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm import near_duplicates, queries
from tillmart.llm.minhash import (
    MinHash,
    symmetric_difference_lower_bound,
    parity_sketch,
)
from tillmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillmart.llm.sql import NEAR_DUPLICATE_GROUPS_SQL


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_groups(rows, percent):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        num_shared = len(left & right)
        if num_shared and 100 * num_shared >= percent * (
            len(left) + len(right) - num_shared
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    sizes = dict(
        sorted((doc_id, len(shingle_set)) for doc_id, shingle_set in shingle_sets)
    )
    return sorted(
        (doc_id, sizes[doc_id], root, doc_id == root) for doc_id, root in roots.items()
    )


def collect_groups(df, percent=80, **options):
    return sorted(
        map(tuple, near_duplicate_groups(df, MinHash(percent), **options).collect())
    )


def make_overlapping_hashes(rng, num_shared, num_unique):
    hashes = rng.integers(0, 2**64, num_shared + 2 * num_unique, np.uint64)
    return np.sort(hashes[: num_shared + num_unique]), np.sort(hashes[num_unique:])


@pytest.mark.parametrize("shared", [3, 60, 3000])
def test_signature_agreement_estimates_jaccard_similarity(shared):
    rng = np.random.default_rng(shared)
    minhash = MinHash()
    pairs = (make_overlapping_hashes(rng, shared, shared // 3) for _ in range(300))
    agreement = np.mean(
        [minhash.signature(a) == minhash.signature(b) for a, b in pairs]
    )
    assert agreement == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize("shared", [8, 80, 800])
def test_pairs_at_threshold_share_an_lsh_bucket(shared):
    rng = np.random.default_rng(shared)
    minhash = MinHash(percent=80)
    for _ in range(1000):
        left_buckets, right_buckets = minhash.buckets(
            make_overlapping_hashes(rng, shared, shared // 8)
        )
        assert (left_buckets == right_buckets).any()


def test_sketches_never_overestimate_symmetric_difference():
    rng = np.random.default_rng(5)
    for size in (1, 100, 127, 128, 500, 40_000):
        for num_added in (0, 1, size // 10, size):
            hashes = rng.integers(0, 2**64, size + num_added, np.uint64)
            sketches = (
                np.frombuffer(parity_sketch(s), np.uint64)
                for s in (hashes[:size], hashes)
            )
            assert (
                0.5 * num_added
                <= symmetric_difference_lower_bound(*sketches)
                <= num_added
            )


def test_case_folding_and_whitespace_splitting_are_ascii_only():
    texts = ["A b\tC\nd  e", "a b c d e", "É b", "é b", "é b"]
    shingle_sets = [tuple(hashes) for hashes in MinHash().shingle_sets(pa.array(texts))]
    assert shingle_sets[0] == shingle_sets[1] and len(set(shingle_sets)) == 4


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = random_text("chain", 200).split()
    # Nested sets of 100, 85, 73 and 62 shingles; adjacent similarities are 85%, 85.9% and 84.9%.
    rows = [
        (9 - n, " ".join(words[: size + 4])) for n, size in enumerate((100, 85, 73, 62))
    ]
    expected = [
        (6, 62, 6, True),
        (7, 73, 7, True),
        (8, 85, 7, False),
        (9, 100, 7, False),
    ]
    assert collect_groups(make_documents(spark, rows), percent=85) == expected


def test_skewed_buckets_lose_no_edges(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_EDGES_PER_TASK", 200)
    monkeypatch.setattr(near_duplicates, "_FIRST_STAR_EDGES", 1)
    rng = random.Random(6)
    texts = [random_text("root", 150)]
    # Mix incrementally edited copies, texts with a long common prefix and many exact duplicates.
    for n in range(150):
        texts.append(replace_random_words(rng.choice(texts), n, rng.randint(1, 4)))
    texts += [
        f"{random_text('frame', 240)} {random_text(n, 15 + n)}" for n in range(50)
    ]
    texts += [random_text("copied", 40)] * 100
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    assert collect_groups(
        make_documents(spark, rows), block_size=16
    ) == brute_force_groups(rows, 80)


def test_edges_are_distributed_across_tasks(spark, monkeypatch):
    original_contract = near_duplicates._contract

    def contract_with_edge_limit(batches):
        batches = list(batches)
        if (num_edges := sum(batch.num_rows for batch in batches)) > 150:
            raise ValueError(f"{num_edges} links met in one task.")
        return original_contract(iter(batches))

    monkeypatch.setattr(near_duplicates, "_contract", contract_with_edge_limit)
    rows = [(n, random_text(max(n // 5, 40), 30)) for n in range(300)]
    assert collect_groups(make_documents(spark, rows)) == brute_force_groups(rows, 80)


def test_copies_connected_only_through_original_need_one_block(spark, monkeypatch):
    source_text = random_text("original", 200)
    original_search = near_duplicates.nearest_outsiders
    search_calls = []

    def search_spy(mixed_buckets, *args):
        search_calls.append(args[-2])
        return original_search(mixed_buckets, *args)

    monkeypatch.setattr(near_duplicates, "nearest_outsiders", search_spy)
    rows = list(
        enumerate(
            [
                *(replace_random_words(source_text, n, 4) for n in range(1000)),
                source_text,
            ]
        )
    )
    assert {
        row[2] for row in collect_groups(make_documents(spark, rows), block_size=32)
    } == {0}
    assert search_calls == [1]


def test_finds_pair_when_all_bucket_hubs_are_non_duplicates(spark):
    minhash = MinHash(percent=80, band_rows=1, miss=0.1)
    base_text = random_text("base", 300)
    pair = [(50, base_text), (51, replace_random_words(base_text, 0, 2))]
    non_duplicates = [(n, f"{base_text} {random_text(n, 120)}") for n in range(12)]
    bucket_keys = minhash.buckets(
        minhash.shingle_sets(pa.array([t for _, t in (*pair, *non_duplicates)]))
    )
    assert set(bucket_keys[0]) & set(bucket_keys[1]) <= set(bucket_keys[2:].ravel())
    groups_df = near_duplicate_groups(
        make_documents(spark, [*pair, *non_duplicates]), minhash
    )
    assert groups_df.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (51, 50)
    ]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (20, "WORD"),
        (21, ""),
        (22, random_text("one text", 80)),
        (23, random_text("another text", 90)),
    ]
    extra_rows.append(
        (24, replace_random_words(random_text("very long", 120_000), 0, 900))
    )
    assert collect_groups(
        make_edge_case_documents(spark, *extra_rows)
    ) == brute_force_groups([*EDGE_CASE_ROWS, *extra_rows], 80)
    assert collect_groups(make_documents(spark, [])) == []


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark, (20, "WORD"), (21, ""))
    deduped_df = drop_near_duplicates(docs)
    expected = {*EDGE_CASE_ROWS, (21, "")} - {(2**62, random_text("one text", 80))}
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_matches_reference_sql_on_sample_corpus(spark, small_data):
    groups_df = queries.near_duplicates(spark, small_data)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, small_data)
