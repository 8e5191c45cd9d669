"""Per-stage and end-to-end tests for the corpus pipeline, plus CLI tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
)
from tests.llm.test_tool_calls import TURNS_SCHEMA
from tests.llm.test_toxicity import EXAMPLE_DOCS, LABELS_SCHEMA, EXAMPLE_LABELS
from tillmart.llm.__main__ import main
from tillmart.llm.tokenizer import ID_TYPE
from tillmart.session import materialize, create_small_dataframe

ITEM = random_text("item", 30)
PASSAGE = random_text("passage", 70)
ARTICLE = random_text("article", 300)
INJECTED_DOCS = [
    (1000, ARTICLE),
    (1001, ARTICLE),
    (1002, replace_random_words(ARTICLE, 0, 3)),
    (1003, f"{random_text('first', 90)} {PASSAGE}"),
    (1004, f"{PASSAGE}\n{random_text('second', 90)}"),
    (1005, PASSAGE),
    (1006, f"{random_text('leak', 90)} {ITEM}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(spark, [*EXAMPLE_DOCS, *INJECTED_DOCS]),
        "conversations": create_small_dataframe(
            spark, [(1, 0, "user", "made up")], TURNS_SCHEMA
        ),
        "labels": create_small_dataframe(spark, EXAMPLE_LABELS, LABELS_SCHEMA),
        "benchmark": create_small_dataframe(
            spark, [(1, ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_sequences_contain_exactly_the_cleaned_texts(spark, corpus, plain_ids):
    expected = {doc_id: text for doc_id, text in EXAMPLE_DOCS if doc_id % 5}
    expected |= {
        1000: ARTICLE,
        1003: INJECTED_DOCS[3][1],
        1004: random_text("second", 90),
    }
    pieces = corpus_pipeline.run(spark, corpus).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in pieces}
    assert actual == {doc_id: plain_ids(text) for doc_id, text in expected.items()}


def test_each_stage_drops_expected_docs_from_edge_case_input(spark, corpus):
    docs = make_edge_case_documents(spark, EXAMPLE_DOCS[0], *INJECTED_DOCS)
    docs = docs.withColumns(
        {"n_chars": F.length("text").cast("long"), "lang": F.lit(None)}
    )
    docs = materialize(docs.withColumn("lang", F.col("lang").cast("string")), "test")
    schema = docs.schema
    dropped_by_stage = []
    remaining_ids = {100, *dict(EDGE_CASE_ROWS), *dict(INJECTED_DOCS)}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus), "test")
        rows = docs.collect()
        assert docs.schema == schema
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{100}, {1001, 1002}, {1005}, {1006}]
    assert pack(spark, docs, corpus).filter("piece = 0").count() == docs.count()


def test_each_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert materialize(
            stage(spark, make_documents(spark, []), corpus), "test"
        ).isEmpty()


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("repetition", "*.parquet"),
        ("token-files", "ids/*.tok"),
        ("sequences --length 512", "*.parquet"),
        ("shards --count 2", "shard=1/*.parquet"),
        ("chats", "*.parquet"),
    ],
)
def test_cli_commands_write_output(spark, corpus, tmp_path, command, written):
    main([*command.split(), corpus, str(tmp_path / "out")], spark)
    assert list((tmp_path / "out").glob(written))
