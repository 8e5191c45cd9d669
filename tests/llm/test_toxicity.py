"""Tests for the toxicity classifier on held-out labels and edge-case rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm import queries
from tillmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from tillmart.llm.toxicity import drop_toxic, train_toxicity
from tillmart.session import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults for testing.
TOXIC_WORDS = ("grumpwit", "snarkhead", "dolthound")


def text_of(seed, is_toxic):
    words = random_text(seed, 40 + seed % 200).split()
    rng = random.Random(seed)
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


EXAMPLE_DOCS = [(n, text_of(n, n % 5 == 0)) for n in range(100, 400)]
EXAMPLE_LABELS = [(n, int(n % 5 == 0)) for n in range(100, 300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (10**9, 1),
        (0, 0),
        (1, 0),
    ]
    labels_df = create_small_dataframe(
        spark, [*EXAMPLE_LABELS, *edge_case_labels], LABELS_SCHEMA
    ).withColumn("text", F.lit("own"))
    return train_toxicity(make_edge_case_documents(spark, *EXAMPLE_DOCS), labels_df)


def collect_scores(spark, model, texts):
    scored_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 5))
    labels = rng.random(400) < sigmoid(features @ [2, -1, 0, 0, 1] - 2)
    rows, columns = np.nonzero(features)
    weights, bias = fit_logistic(
        SparseRows(rows, columns, features.ravel(), features.shape), labels, 1
    )
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    errors = sample_weights * (sigmoid(features @ weights + bias) - labels)
    assert (
        np.abs(features.T @ errors + weights).max() < 0.01 and abs(errors.sum()) < 0.01
    )


def test_frequency_weights_are_equivalent_to_duplicate_rows():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 4))
    counts = rng.integers(1, 9, 60)
    labels = rng.random(60) < sigmoid(features[:, 0])

    def fit(indices, *args):
        sample = features[indices]
        matrix = SparseRows(*np.nonzero(sample), sample.ravel(), sample.shape)
        return np.append(*fit_logistic(matrix, labels[indices], 1, *args))

    assert fit(np.arange(60), counts) == pytest.approx(
        fit(np.repeat(np.arange(60), counts))
    )


def test_learns_rare_toxic_word_despite_heavily_duplicated_text(spark):
    rng = random.Random(2)
    duplicate_text = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(1_200)
    )
    # The synthetic insult appears in a tenth as many documents as the duplicated text.
    rows = [(duplicate_text, 1)] * 300 + [
        (f"{random_text(n, 20)} blathersnipe", 1) for n in range(30)
    ]
    rows += [(duplicate_text[::-1], 0)] * 300 + [
        (random_text(n, 20), 0) for n in range(30)
    ]
    docs_df = make_documents(spark, enumerate(text for text, _ in rows))
    labels_df = create_small_dataframe(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(rows)], LABELS_SCHEMA
    )
    model = train_toxicity(docs_df, labels_df)
    scores = collect_scores(
        spark, model, [f"{random_text(99, 20)} blathersnipe", random_text(99, 20)]
    )
    assert [score >= 0.5 for score in scores] == [True, False]
    assert len(model.features) > 50_000


def test_classifies_unlabelled_texts(spark, model):
    non_toxic_rows = drop_toxic(
        make_documents(spark, EXAMPLE_DOCS[200:]), model
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        n for n in range(300, 400) if n % 5
    ]


def test_detects_spelling_variants_and_toxicity_at_end_of_long_text(spark, model):
    variant_text = f"{random_text(1, 30)} GRUMPWITS!! you dolthounding,snarkheaded {random_text(2, 30)}"
    long_text = random_text(3, 20_000)
    scores = collect_scores(
        spark,
        model,
        [variant_text, f"{long_text} {' '.join(TOXIC_WORDS * 100)}", long_text],
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    scores = collect_scores(spark, model, [text for _, text in EDGE_CASE_ROWS])
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score < 0.5 for score in scores
    )
    non_toxic_df = drop_toxic(make_edge_case_documents(spark), model)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        make_edge_case_documents(spark).columns,
        len(EDGE_CASE_ROWS),
    )
    assert drop_toxic(make_documents(spark, []), model).isEmpty()


def test_ratios_use_all_labels_regardless_of_sample_size_and_plan(
    spark, model, as_if_large
):
    labels_df = create_small_dataframe(spark, EXAMPLE_LABELS, LABELS_SCHEMA)
    sampled_model = train_toxicity(
        make_documents(spark, EXAMPLE_DOCS).repartition(3), labels_df, max_examples=20
    )
    assert sampled_model.features.tolist() == model.features.tolist()
    assert sampled_model.ratios == pytest.approx(model.ratios)


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0), ([(101, 0)], 0), ([(100, 1)], 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, verdicts, score):
    docs_df = make_documents(spark, EXAMPLE_DOCS if verdicts else [])
    model = train_toxicity(
        docs_df, create_small_dataframe(spark, verdicts, LABELS_SCHEMA)
    )
    assert collect_scores(spark, model, [None, "any text at all"]) == [score, score]


def test_held_out_accuracy_and_recall_on_sample_corpus(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "labels")
    rows = (
        queries.toxicity(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.6
