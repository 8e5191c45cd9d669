"""Tests for chunking and passage deduplication, validated against a scan of all 50-word windows."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
    tokenize_words,
)
from tillmart.llm.chunking import Chunker
from tillmart.llm.passages import remove_repeated_passages
from tillmart.llm.words import Words


def chunk_digest_sets(*texts):
    words = Words(pa.array(texts))
    starts, stops = Chunker().chunks(words)
    digests = words.span_hashes(starts, stops)
    return [
        set(digests[words.text_of[starts] == row].tolist()) for row in range(len(texts))
    ]


def brute_force_dedup(rows, width=50):
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_indices = tokenize_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            duplicate_indices.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        words_by_id[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return words_by_id


def test_insertion_changes_only_nearby_chunks():
    head = random_text("head", 1000)
    tail = random_text("tail", 1000)
    before, after = chunk_digest_sets(
        f"{head} {tail}", f"shifted {head} two words\n{tail}"
    )
    assert len(before) > 150 and len(before - after) <= 8
    assert chunk_digest_sets("a", None, f"{head} {tail}")[2] == before


def test_fifty_word_duplicates_share_a_chunk():
    rng = random.Random(7)
    for n in range(500):
        letters = " ".join(rng.choices("abcdefghij", k=50))
        passage = random_text(n, 50) if n % 2 else letters
        text_a, text_b = (
            f"{random_text((n, k), n % 37)} {passage} {random_text((k, n), 30)}"
            for k in "ab"
        )
        assert set.intersection(*chunk_digest_sets(text_a, text_b, passage))


def test_removes_passages_at_exact_word_boundaries(spark, as_if_large):
    rng = random.Random(8)
    passages = [
        random_text(("passage", size), size)
        for size in (12, 40, 49, 50, 51, 60, 200, 900)
    ]
    rows = []
    for doc_id in rng.sample(range(10**6), 150):
        # One passage appears in over a third of the texts, and some texts contain a passage twice.
        sampled_passages = rng.choices(
            passages, [1, 1, 1, 1, 1, 5, 1, 1], k=rng.randint(0, 3)
        )
        fillers = [
            f"<{doc_id}.{n} {random_text((doc_id, n), n * 9)} {doc_id}.{n}>"
            for n in range(4)
        ]
        parts = [
            part
            for pair in zip(fillers, sampled_passages, strict=False)
            for part in pair
        ] + fillers[-1:]
        rows.append(
            (doc_id, " ".join(parts[doc_id % 2 : len(parts) - (doc_id % 3 == 0)]))
        )
    results = collect_by_id(remove_repeated_passages(make_documents(spark, rows)))
    texts = dict(rows)
    assert {
        n: tokenize_words(row["text"]) for n, row in results.items()
    } == brute_force_dedup(rows)
    for doc_id, row in results.items():
        text = texts[doc_id]
        assert row["n_removed_words"] == len(tokenize_words(text)) - len(
            tokenize_words(row["text"])
        )
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_removes_duplicate_passage_despite_earlier_partial_match(spark):
    texts = []
    for n in range(40):
        passage = random_text(("quoted", n), 55)
        # The first text contains the chunks near one end of the passage, but not its outermost words.
        fragment = " ".join(passage.split()[6:36] if n % 2 else passage.split()[-36:-6])
        for k, part in enumerate((fragment, passage, passage)):
            texts.append(
                f"{random_text((n, k), 30)} <{k} {part} {k}> {random_text((n, k, 'tail'), 30)}"
            )
    results = collect_by_id(
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
    )
    assert [results[n]["n_removed_words"] for n in range(len(texts))] == [0, 0, 55] * 40


@pytest.mark.parametrize("width", [9, 50])
def test_matches_brute_force_on_edited_spliced_and_periodic_texts(spark, width):
    rng = random.Random(9)
    source = random_text("source", 400)
    texts = [replace_random_words(source, n, n % 12) for n in range(30)]
    for n in range(60):
        starts = rng.choices(range(400), k=5)
        texts.append(
            " ".join(w for s in starts for w in source.split()[s : s + 20 + n])
        )
        texts.append(
            replace_random_words(
                " ".join([random_text(n % 20, 1 + n % 20)] * 70), n, n % 4
            )
        )
        texts.append(" ".join(rng.choices("ab", [20, 1], k=5 * n)))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    results = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), width)
    )
    assert {
        n: tokenize_words(row["text"]) for n, row in results.items()
    } == brute_force_dedup(rows, width)


def test_ignores_whitespace_differences_and_preserves_line_breaks(spark):
    passage = random_text("lines", 60)
    rewrapped = passage.replace(" ", "\n  ")
    texts = [
        passage,
        f"é {rewrapped} z",
        f"a\n{passage}\nb",
        f"c {passage}\nd",
        f" {passage} ",
    ]
    results = collect_by_id(
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
    )
    assert [results[n]["text"] for n in range(5)] == [
        passage,
        "é z",
        "a\nb",
        "c\nd",
        "",
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text("very long", 120_000)
    duplicate_text = random_text("twice", 80)
    extra_rows = [
        (20, f"new {long_text}"),
        (21, f"x {duplicate_text}"),
        (21, f"x {duplicate_text}"),
        (None, duplicate_text),
    ]
    docs = make_edge_case_documents(spark, *extra_rows).withColumn(
        "removed_spans", F.lit("old")
    )
    deduped_df = remove_repeated_passages(docs)
    # In the repeated-word text, every window after the first is a duplicate, leaving one word.
    expected = [(n, "again" if n == 7 else text) for n, text in EDGE_CASE_ROWS]
    expected += [(20, "new"), (21, "x"), (21, "x"), (None, duplicate_text)]
    rows = deduped_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert deduped_df.columns == [*docs.columns, "n_removed_words"]
    assert {(row.version, row.runs, row.cut) for row in rows} == {
        ("own version", "own runs", "own cut")
    }
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_texts_without_duplicates_are_not_shuffled(spark, as_if_large):
    docs = make_documents(
        spark, [*((n, random_text(n, 60)) for n in range(20)), (20, random_text(0, 60))]
    )
    deduped_df = remove_repeated_passages(docs.coalesce(1)).withColumn(
        "task", F.spark_partition_id()
    )
    results = collect_by_id(deduped_df)
    assert [results[n]["n_removed_words"] for n in range(21)] == [0] * 20 + [60]
    assert results[20]["task"] not in (
        partition_ids := {results[n]["task"] for n in range(20)}
    )
    assert len(partition_ids) == 1
