"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). N-gram counting and feature selection run
in Spark over all labelled texts. Only the weights are fitted on a bounded sample.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import (
    Columns,
    make_arrow_udf,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    map_texts,
    rebatch_by_text_size,
)
from tillmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from tillmart.llm.words import lengths_to_offsets, run_starts, slice_by_bytes
from tillmart.operators.joins import union_all
from tillmart.session import Scratch

_FEATURE_BITS = 22
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_SPACE = ord(" ")
# Keep slices small: n-grams use about 100 times the memory of their text.
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted n-gram hashes, their log-count ratios and weights, and a bias."""

    ngram_sizes: tuple[int, ...]
    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text uses only the bias."""
        return make_arrow_udf(self._scores, "double")(text.cast("string"))

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Encode texts as the square root of each feature's relative frequency times its ratio."""
        rows, hashes = _hash_char_ngrams(texts, self.ngram_sizes)
        # Smooth the denominator so that one word cannot dominate the score of a very short text.
        totals = np.bincount(rows, minlength=len(texts)) + 300
        feature_mask = self._is_feature[hashes]
        rows, hashes, counts = _count_row_features(
            rows[feature_mask], hashes[feature_mask]
        )
        columns = np.searchsorted(self.features, hashes)
        values = np.sqrt(counts / totals[rows]) * self.ratios[columns]
        return SparseRows(rows, columns, values, (len(texts), len(self.features)))

    @cached_property
    def _is_feature(self) -> np.ndarray:
        is_feature = np.zeros(2**_FEATURE_BITS, bool)
        is_feature[self.features] = True
        return is_feature

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), self.bias)
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            margins[rows] += self.vectors(texts[rows]).times(self.weights)
        return pa.array(sigmoid(margins))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngram_sizes: tuple[int, ...] = (5, 6, 7, 8),
    max_examples: int = 16_000,
    penalty: float = 0.003,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Log-count ratios use all labelled documents. Weights are fitted on at most ``max_examples``,
    half per class, sampled by a hash of the id. Every significant n-gram becomes a feature, so
    model size is bounded only by the hash space. Classes are weighted equally, and text is the
    only model input.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Each row
    with a duplicate id counts as an example. If no n-gram is significant, as when a class is
    missing, the model predicts the fraction of toxic labels, or 0 if there are no labels.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    )
    texts = select_id_and_text(docs)
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        doc_labels = scratch.keep(doc_labels)
        examples = texts.join(broadcast_if_small(doc_labels), "doc_id")
        counts = scratch.keep(_count_document_frequencies(examples, ngram_sizes))
        features, ratios = _select_significant_features(counts)
        model = ToxicityModel(
            ngram_sizes, features, ratios, np.zeros(len(features)), 0.0
        )
        if not len(features):
            prior = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
            with np.errstate(divide="ignore"):
                return replace(model, bias=float(np.log(prior) - np.log(1 - prior)))

        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = union_all(
            matched_labels.filter(in_class)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples // 2)
            for in_class in (F.col("toxic"), ~F.col("toxic"))
        )
        return _fit_weights(model, texts.join(F.broadcast(sample), "doc_id"), penalty)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and return those below ``threshold``, with all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _count_document_frequencies(
    examples: DataFrame, ngram_sizes: tuple[int, ...]
) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each ``feature``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((2**_FEATURE_BITS, 2), np.uint32)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            rows, hashes, _ = _count_row_features(
                *_hash_char_ngrams(batch["text"], ngram_sizes)
            )
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            np.add.at(counts.reshape(-1), 2 * hashes + toxic[rows], np.uint32(1))
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield {"feature": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}

    partial_counts = map_batches(
        examples, count_partition, "feature int, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic"))
    )


def _select_significant_features(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all features whose class counts pass the G-test, and their log-count ratios."""
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not all(totals):
        return np.zeros(0, np.int32), np.zeros(0)
    class_shares = {"clean": totals[0] / sum(totals), "toxic": totals[1] / sum(totals)}
    doc_frequency = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(label) * F.log(F.greatest(label, F.lit(1)) / (doc_frequency * share))
        for label, share in class_shares.items()
    )
    # A pseudocount of 1, split by class share, smooths the ratio towards 0.
    log_clean, log_toxic = (
        F.log1p(F.col(label) / share) for label, share in class_shares.items()
    )
    significant = counts.filter(g_statistic >= _SIGNIFICANCE_THRESHOLD)
    table = (
        significant.select("feature", (log_toxic - log_clean).alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["ratio"].to_numpy()


def _fit_weights(
    model: ToxicityModel, sample: DataFrame, penalty: float
) -> ToxicityModel:
    schema = "doc_id bigint, toxic boolean, columns array<int>, values array<float>"
    vectors = map_texts(
        sample, partial(_vectorize_examples, model), schema, _SLICE_BYTES
    )
    # Deduplicate by id to keep the sample within its size limit.
    max_vector = F.max(F.struct("columns", "values")).alias("vector")
    vectors = vectors.groupBy("doc_id", "toxic").agg(max_vector)
    # All n-grams of a heavily duplicated text become features, so collect its large vector once.
    duplicate_count = F.count("*").alias("copies")
    vectors = vectors.groupBy("toxic", "vector").agg(
        F.min("doc_id").alias("doc_id"), duplicate_count
    )
    table = (
        vectors.select("doc_id", "toxic", "copies", "vector.*")
        .toArrow()
        .sort_by("doc_id")
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    matrix = SparseRows(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (table.num_rows, len(model.features)),
    )
    toxic, counts = (table[name].to_numpy() for name in ("toxic", "copies"))
    weights, bias = fit_logistic(matrix, toxic, penalty, counts)
    return replace(model, weights=weights, bias=bias)


def _vectorize_examples(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    matrix = model.vectors(batch["text"])
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=batch.num_rows))
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "columns": pa.ListArray.from_arrays(offsets, matrix.columns),
        "values": pa.ListArray.from_arrays(offsets, matrix.values),
    }


def _hash_char_ngrams(
    texts: pa.Array, ngram_sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for the character n-grams of lower-cased, space-padded words."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.where(
        _word_char_mask().take(code_points, mode="clip"), code_points, np.uint32(_SPACE)
    )
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), list(map(len, padded))
    )

    is_word_char = code_points != _SPACE
    hashes = np.zeros(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    rows, features = [], []
    for n in range(1, max(ngram_sizes) + 1):
        count = max(len(code_points) - n + 1, 0)
        hashes = hashes[:count] + code_points[n - 1 :]
        hashes = (hashes ^ (hashes >> 15)) * 0x9E3779B1
        if n > 2:
            within_word = within_word[:count] & is_word_char[n - 2 : n - 2 + count]
        if n in ngram_sizes:
            starts = np.flatnonzero(
                within_word if n > 2 else is_word_char[:count] | is_word_char[n - 1 :]
            )
            rows.append(row_indices[starts])
            features.append(hashes[starts] >> (32 - _FEATURE_BITS))
    return np.concatenate(rows), np.concatenate(features)


def _count_row_features(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, hash) pairs in ascending order, with their counts."""
    pairs = np.sort(rows.astype(np.int64) << _FEATURE_BITS | hashes)
    starts = run_starts(pairs)
    counts = np.diff(starts, append=len(pairs))
    pairs = pairs[starts]
    return pairs >> _FEATURE_BITS, pairs & (2**_FEATURE_BITS - 1), counts


@cache
def _word_char_mask() -> np.ndarray:
    """Flag letters, marks and digits by code point. The last entry covers non-BMP, such as emoji."""
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(2**16)
    )
    return np.array([*(category in "LMN" for category in categories), True])
