"""Heavily duplicated rows must not cause partition skew or join explosion."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    replace_random_words,
    physical_plan,
    random_text,
)
from tillmart.llm import packing
from tillmart.llm.frames import deduplicate_texts
from tillmart.llm.near_duplicates import near_duplicate_groups
from tillmart.llm.passages import remove_repeated_passages
from tillmart.llm.sharding import assign_shards
from tillmart.llm.token_files import read_token_files, write_token_files
from tillmart.llm.tokenizer import ID_TYPE
from tillmart.session import Scratch, create_small_dataframe


def make_duplicate_rows(spark, doc_id, text, count):
    """Return `count` identical rows spread across eight partitions."""
    df = spark.range(count, numPartitions=8)
    return df.select(
        F.lit(doc_id).cast("bigint").alias("doc_id"), F.lit(text).alias("text")
    )


def test_deduplicates_only_rows_with_same_id_and_text(spark):
    rows = [(1, "a"), (2, "a"), (3, "a"), (3, "b"), (3, None), (4, None)]
    with Scratch(spark, "test") as scratch:
        deduplicated_df = deduplicate_texts(
            make_documents(spark, [*rows, *rows[2:], (None, "a")]), scratch
        )
        assert Counter(map(tuple, deduplicated_df.collect())) == Counter(rows)


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    # Without deduplication, the join would produce 400 million pairs.
    text = random_text("much repeated", 200)
    original_df = make_duplicate_rows(spark, 1, text, 20_000)
    groups = collect_by_id(
        near_duplicate_groups(
            original_df.union(
                make_duplicate_rows(spark, 2, replace_random_words(text, 0, 1), 20_000)
            )
        )
    )
    assert {n: row["component_id"] for n, row in groups.items()} == {1: 1, 2: 1}

    cleaned_df = remove_repeated_passages(
        original_df.union(make_duplicate_rows(spark, 2, f"quoted {text}", 20_000))
    )
    counts = cleaned_df.groupBy("doc_id", "text").count().collect()
    assert sorted(map(tuple, counts)) == [(1, text, 20_000), (2, "quoted", 20_000)]


def test_duplicates_get_consecutive_row_numbers_without_extra_window(
    spark, as_if_large
):
    unique_df = make_documents(spark, [(n, str(n)) for n in range(200) if n != 50])
    sharded_df = assign_shards(
        unique_df.union(make_duplicate_rows(spark, 50, "same", 101)), shards=8
    )
    rows = sorted(sharded_df.collect(), key=lambda row: row.row_number)
    assert [row.doc_id for row in rows] == sorted([*range(200), *[50] * 100])
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(300))
    windows = [
        line for line in physical_plan(sharded_df).splitlines() if "Window [" in line
    ]
    assert windows and all("_range" in line or "_pieces" in line for line in windows)


def test_duplicates_are_distributed_across_token_files(
    spark, as_if_large, tokenizer, plain_ids, tmp_path
):
    write_token_files(
        make_duplicate_rows(spark, 7, "the same text", 400), str(tmp_path), tokenizer
    )
    ids = plain_ids("the same text")
    token_counts = [
        row.n_tokens for row in spark.read.parquet(f"{tmp_path}/files").collect()
    ]
    assert max(token_counts) <= 200 * len(ids)
    rows = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(row.start for row in rows) == list(range(0, 400 * len(ids), len(ids)))
    assert all(np.frombuffer(row.ids, ID_TYPE).tolist() == ids for row in rows)


def test_repacking_bounds_partition_size_when_all_ranks_tie(spark, monkeypatch):
    original_repack = packing._repack

    def repack_with_size_check(partition, capacity):
        if partition.num_rows > 450:
            raise ValueError(f"{partition.num_rows} items met in one partition.")
        return original_repack(partition, capacity)

    monkeypatch.setattr(packing, "_repack", repack_with_size_check)
    # Best-fit decreasing uses eleven sequences for these lengths where nine is optimal, leaving gaps.
    lengths = [51, 27, 26, 23, 23] * 600
    rows = [(item, length, 0) for item, length in enumerate(lengths)]
    items_df = create_small_dataframe(
        spark, rows, "item bigint, length bigint, rank bigint"
    )
    placements = packing.pack_items(
        items_df, capacity=100, partition_items=300
    ).collect()
    assert sorted(row.item for row in placements) == list(range(len(lengths)))
    assert any(row.bound_gap for row in placements)
    assert all(row.offset + lengths[row.item] <= 100 for row in placements)
