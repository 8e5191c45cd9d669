"""Test skew-safe operators against brute-force results on inputs with a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import shuffled_columns
from tests.shops import collect_sorted_rows
from tillmart.operators import joins
from tillmart.operators.baskets import Baskets
from tillmart.operators.components import connected_components
from tillmart.operators.dedup import first_per_key
from tillmart.operators.heavy_hitters import add_to_summary
from tillmart.operators.itemsets import frequent_itemsets
from tillmart.operators.pagerank import DAMPING, basket_pagerank
from tillmart.operators.sequences import SortedRanges
from tillmart.operators.sizing import input_bytes
from tillmart.session import Scratch, materialize, create_small_dataframe

# These tests treat baskets with more items than this threshold as large.
LARGE = 6


def make_materialized_df(spark, rows, schema):
    return materialize(create_small_dataframe(spark, rows, schema), "test")


def largest_partition_share(df):
    sizes = df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def contents():
    """Map basket IDs to item sets of varying size, with one very large basket and hot item 0."""
    rng = random.Random(3)
    sizes = [1, 1, 2, 2, 3, 3, 4, 5, 6] * 6 + [7, 7, 8, 9, 9, 12, 15, 20, 20]
    random_baskets = [{0, *rng.sample(range(24), size)} for size in sizes]
    return dict(enumerate([*random_baskets, set(range(60)), {70, 71}, {72}]))


@pytest.fixture(scope="module")
def members(spark, contents):
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    return make_materialized_df(spark, rows, "basket bigint, item bigint")


@pytest.fixture(scope="module")
def together(contents):
    return Counter(
        pair for items in contents.values() for pair in combinations(sorted(items), 2)
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": 8})
    keys = [7 if n % 2 else n for n in range(4000)] + [None]
    skewed_df = make_materialized_df(spark, list(enumerate(keys)), "n int, key int")
    lookup_df = make_materialized_df(
        spark, [(key, -key) for key in range(3000)], "key int, value int"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", "n", "left")
    assert joins.find_hot_keys(skewed_df, "key") == {7: 32}
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize(("partitions", "salts"), [(4, {1: 16}), (100, {1: 512, 2: 8})])
def test_more_partitions_lower_hot_key_threshold(
    spark, as_if_large, settings, partitions, salts
):
    df = make_materialized_df(
        spark, [(key,) for key in [1] * 390 + [2] * 10 + list(range(3, 603))], "key int"
    )
    settings({"spark.sql.shuffle.partitions": partitions})
    assert joins.find_hot_keys(df, "key") == salts


@pytest.mark.parametrize("fitting", ["table", "keys", "nothing"])
def test_semi_join_respects_broadcast_threshold(spark, settings, capsys, fitting):
    table_df = make_materialized_df(
        spark, [(n, n) for n in (*range(5000), None)], "key int, value int"
    )
    batch_keys = [*range(97, 6000, 97), None]
    batch_df = make_materialized_df(
        spark, [(key,) for key in batch_keys * 50], "key int"
    )
    key_bytes = 8 * len(batch_keys)
    threshold = {
        "table": input_bytes(table_df),
        "keys": key_bytes,
        "nothing": key_bytes - 1,
    }[fitting]
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    result_df = joins.semi_join(table_df, batch_df, ["key"])
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert ("BroadcastHashJoin" in plan) == (fitting != "nothing")
    assert ("GreaterThanOrEqual(key,97)" in plan) == (fitting != "table")
    assert collect_sorted_rows(result_df, "key") == [
        (None,),
        *((key,) for key in range(97, 5000, 97)),
    ]


def test_pruning_skips_rows_between_old_and_recent_batch_keys(spark, as_if_large):
    table_df = make_materialized_df(spark, [(n,) for n in range(5000)], "key bigint")
    batch_df = make_materialized_df(spark, [(7,), (4998,), (4999,)], "key bigint")
    # Broadcasting is disabled here, so the result reflects only the pushed-down filter.
    assert collect_sorted_rows(
        joins.prune_by_batch_keys(table_df, batch_df, ["key"])
    ) == [(7,), (4998,), (4999,)]


def test_small_batch_prunes_table_without_shuffle(spark, settings, capsys):
    rows = [(n, str(n % 7)) for n in range(5000)] + [(None, "0"), (1, None)]
    table_df = make_materialized_df(spark, rows, "number bigint, text string")
    expected = [(None, "0"), (1, None), (8, "1")]
    batch_df = make_materialized_df(
        spark, [*expected, (8, "2")], "number int, text string"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": input_bytes(batch_df)})
    pruned_df = joins.prune_by_batch_keys(table_df, batch_df, ["number", "text"])
    pruned_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(pruned_df) == expected


def test_first_per_key_does_not_deduplicate_null_keys(spark):
    rows = [
        (5, "a", 1),
        (2, "a", 1),
        (3, None, 1),
        (4, None, 1),
        (9, "", 1),
        (8, "", 2),
    ]
    df = create_small_dataframe(spark, rows, "seq int, email string, tries int")
    deduplicated_df = first_per_key(df, ["email"], "seq", totals=["tries"])
    assert collect_sorted_rows(deduplicated_df) == [
        (2, "a", 2),
        (3, None, 1),
        (4, None, 1),
        (8, "", 3),
    ]


def test_scan_computes_running_sum_lag_and_lead_across_ranges(spark, as_if_large):
    rng = random.Random(1)
    group_sizes = {None: 70, "a": 1, "hot": 300, "z": 29}
    values_by_group = {
        g: [rng.choice([None, 1, 5]) for _ in range(n)] for g, n in group_sizes.items()
    }
    rows = [
        (g, position, value)
        for g, values in values_by_group.items()
        for position, value in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, place int, value int"
    )
    value = F.col("value")
    ranges = SortedRanges.of(df, ["place"], ["g"])
    scanned = ranges.scan(
        running={"sum": value}, previous={"p": value}, following={"f": value}
    )
    expected = []
    for g, values in values_by_group.items():
        running_sums = accumulate(value or 0 for value in values)
        window_rows = zip(
            running_sums, [None, *values[:-1]], [*values[1:], None], strict=True
        )
        expected += [(g, position, *row) for position, row in enumerate(window_rows)]
    assert collect_sorted_rows(scanned.rows, "g", "place", "sum", "p", "f") == expected
    assert ranges.ranged.groupBy("_range").count().agg(F.max("count")).first()[0] < 200


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:], strict=False), *((500, n) for n in range(200, 400))]
    edges += [(1, 1), (3, 2), (2, 3)]
    with Scratch(spark, "test") as scratch:
        edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
        actual = collect_sorted_rows(connected_components(edges_df, scratch))
    expected = [(3, 2), *((n, 100) for n in range(101, 140))]
    assert actual == [*expected, *((n, 200) for n in (*range(201, 400), 500))]


@pytest.mark.parametrize(
    ("least", "large"), [(1, LARGE), (3, LARGE), (5, LARGE), (3, 512)]
)
def test_frequent_pairs_are_exact_with_large_baskets(members, together, least, large):
    result_df = Baskets.of(members, large).frequent_pairs(least)
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, n) for pair, n in together.items() if n >= least
    )


@pytest.mark.parametrize("large", [LARGE, 512])
def test_neighbour_counts_are_exact_with_large_baskets(members, together, large):
    result_df = Baskets.of(members, large).neighbour_counts()
    assert collect_sorted_rows(result_df) == sorted(
        Counter(item for pair in together for item in pair).items()
    )


def test_frequent_itemsets_match_brute_force_counts(members, contents):
    min_support, expected = 6, {}
    candidates = {(item,) for items in contents.values() for item in items}
    while candidates:
        counts = {
            s: sum(items.issuperset(s) for items in contents.values())
            for s in candidates
        }
        frequent = {s: count for s, count in counts.items() if count >= min_support}
        expected |= {s: count for s, count in frequent.items() if len(s) > 1}
        candidates = {(*s, item) for s in frequent for item in range(s[-1] + 1, 24)}
    actual = collect_sorted_rows(frequent_itemsets(members, min_support))
    assert {tuple(items): count for items, count in actual} == expected
    assert max(map(len, expected)) > 3


def test_pagerank_matches_exact_solution_within_tolerance(members, together):
    items = sorted({item for pair in together for item in pair})
    weights = np.zeros((len(items), len(items)))
    for pair, count in together.items():
        i, j = map(items.index, pair)
        weights[i, j] = weights[j, i] = count
    coefficients = np.eye(len(items)) - DAMPING * weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        coefficients, np.full(len(items), (1 - DAMPING) / len(items))
    )
    actual = collect_sorted_rows(
        basket_pagerank(Baskets.of(members, LARGE), tolerance=1e-3)
    )
    assert [item for item, _ in actual] == items
    np.testing.assert_allclose([score for _, score in actual], expected, rtol=1e-3)


def test_pagerank_iterations_do_not_shuffle_regular_baskets(
    members, as_if_large, monkeypatch
):
    expected = dict(collect_sorted_rows(basket_pagerank(Baskets.of(members, LARGE))))
    original_keep, shuffles = Scratch.keep, []

    def keep_spy(scratch, df):
        shuffles.extend(shuffled_columns(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    assert dict(
        collect_sorted_rows(basket_pagerank(Baskets.of(members)))
    ) == pytest.approx(expected)
    assert shuffles and not any({"basket", "item"} <= columns for columns in shuffles)


def test_neighbour_counts_are_exact_with_hot_item(
    members, together, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": 8})
    baskets = Baskets.of(members)
    assert 0 in joins.find_hot_keys(baskets.members, "item")
    expected = Counter(item for pair in together for item in pair)
    assert collect_sorted_rows(baskets.neighbour_counts()) == sorted(expected.items())


def test_summary_bounds_size_and_error_when_heavy_hitter_spans_batches(spark):
    max_counters, exact_counts = 5, Counter()
    summary_df = create_small_dataframe(spark, [], "value int, counter bigint")
    for batch_id in range(4):
        values = [-1] * 10 + [100 * batch_id + n % 8 for n in range(8 * (batch_id + 1))]
        exact_counts.update(values)
        batch_df = create_small_dataframe(
            spark, [(value,) for value in values], "value int"
        )
        summary_df = materialize(
            add_to_summary(summary_df, batch_df, "value", max_counters), "test"
        )
    estimates = defaultdict(int, collect_sorted_rows(summary_df))
    assert len(estimates) <= max_counters
    assert all(
        0 <= n - estimates[value] <= exact_counts.total() / (max_counters + 1)
        for value, n in exact_counts.items()
    )
