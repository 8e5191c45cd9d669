"""Tests comparing bin packing to exhaustive search and packed documents to reference token ids."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm.bins import best_fit, lower_bound
from tillmart.llm.packing import assemble_sequences, pack_documents, pack_items
from tillmart.llm.tokenizer import ID_TYPE
from tillmart.session import create_small_dataframe


def optimal_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    states = {
        (*free_space[:n], free - first, *free_space[n + 1 :])
        for n, free in enumerate(free_space)
    }
    states = {tuple(sorted(state)) for state in states if min(state) >= 0}
    return min(
        optimal_bin_count(rest, capacity, s)
        for s in (*states, (*free_space, capacity - first))
    )


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= capacity
    return list(sequences.values())


def test_best_fit_selects_fullest_bin_that_fits():
    bins, offsets = best_fit(np.array([8, 6, 3, 1, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1, 0], [0, 0, 6, 9, 8])


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, num_tight = random.Random(3), 0
    for _ in range(300):
        capacity = rng.randint(1, 24)
        lengths = sorted((rng.randint(1, capacity) for _ in range(8)), reverse=True)
        bound = lower_bound(np.array(lengths), capacity)
        optimum = optimal_bin_count(lengths, capacity)
        assert -(-sum(lengths) // capacity) <= bound <= optimum
        num_tight += bound == optimum
    assert num_tight > 280
    # Total length alone suggests four bins, but each bin fits at most two items.
    assert lower_bound(np.full(10, 34), 100) == 5


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(
    spark, as_if_large
):
    rng = random.Random(4)
    lengths = (int(rng.lognormvariate(3.3, 0.5)) % 100 + 1 for _ in range(2000))
    rows = [(n, length, rng.getrandbits(63)) for n, length in enumerate(lengths)]
    items = create_small_dataframe(
        spark, rows, "item bigint, length bigint, rank bigint"
    )

    def count_sequences(**options):
        packed_rows = items.join(pack_items(items, 100, **options), "item").collect()
        assert len(packed_rows) == len(rows)
        return len(validate_and_group_sequences(packed_rows, 100))

    assert (
        count_sequences()
        <= count_sequences(partition_items=100)
        < count_sequences(partition_items=100, exchanges=0)
    )

    uniform_df = pack_items(items.selectExpr("item", "25L AS length", "rank"), 100, 100)
    assert uniform_df.selectExpr(
        "count(DISTINCT sequence_id)", "max(bound_gap)"
    ).first() == (500, 0)


def test_pieces_preserve_tokens_of_edge_case_documents(spark, tokenizer, plain_ids):
    rows = pack_documents(make_edge_case_documents(spark), tokenizer).collect()
    validate_and_group_sequences(rows, 2048)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = plain_ids(text)
        for piece, stop in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(stop - 2048, 0)
            expected[doc_id, piece, start, stop - start, tuple(ids[start:stop])] += 1
    assert expected == Counter(
        (*row[:4], tuple(np.frombuffer(row.ids, ID_TYPE))) for row in rows
    )
    assert pack_documents(make_documents(spark, []), tokenizer).isEmpty()


def test_sequences_are_dense_and_independent_of_input_partitioning(
    spark, tokenizer, plain_ids
):
    # Including the EOS token, the last two texts fill exactly one and two sequences respectively.
    texts = [*(random_text(n, n % 40) for n in range(300)), " a" * 127, " a" * 255]
    docs = make_documents(spark, enumerate(texts))
    sequences, repartitioned = (
        assemble_sequences(
            pack_documents(df, tokenizer, 128, partition_items=100)
        ).collect()
        for df in (docs, docs.repartition(3))
    )
    assert Counter(row.ids for row in sequences) == Counter(
        row.ids for row in repartitioned
    )
    num_tokens = sum(len(plain_ids(text)) for text in texts)
    assert (
        sum(len(row.ids) for row in sequences) == 4 * num_tokens
        and len(sequences) <= 1.03 * num_tokens / 128
    )
    assert [row.offsets for row in sequences if row.doc_ids[0] >= 300] == [[0]] * 3
