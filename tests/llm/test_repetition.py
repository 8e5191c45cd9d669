"""Check the repetition metrics against a pure Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    tokenize_words,
)
from tillmart.llm.repetition import RepetitionLimits, measure_repetition


def reference_repetition_metrics(text):
    words = [word.decode() for word in tokenize_words(text)]
    total_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]

    def get_covered_positions(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    def compute_char_share(starts, n):
        return sum(len(words[pos]) for pos in get_covered_positions(starts, n)) / max(
            total_chars, 1
        )

    metrics = {
        "n_words": len(words),
        "word_chars": total_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len(
            b"".join(tokenize_words(" ".join(duplicate_lines))).decode()
        )
        / max(total_chars, 1),
    }
    for n in range(2, 11):
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        repeated = [starts for starts in starts_by_ngram.values() if len(starts) > 1]
        if n < 5:
            metrics[f"top_{n}gram_char_share"] = compute_char_share(
                max(repeated, key=len, default=[]), n
            )
        else:
            metrics[f"dup_{n}gram_char_share"] = compute_char_share(
                [s for starts in repeated for s in starts[1:]], n
            )
        if n == 5:
            metrics["n_repeat_words"] = len(
                get_covered_positions([s for starts in repeated for s in starts], n)
            )
    base_failed = len(words) < 10 or 100 * metrics["n_repeat_words"] > 20 * len(words)
    violations = [
        name
        for name, limit in RepetitionLimits().by_column.items()
        if metrics[name] > limit
    ]
    return {
        **metrics,
        "base_failed": base_failed,
        "broken_limits": violations,
        "kept": not (base_failed or violations),
    }


def test_all_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é#", "<c>", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(150)]
    texts += [
        f"{random_text(n, 12)}\n{random_text('body', 10 * n)}\n{random_text(n, 12)}"
        for n in range(20)
    ]
    actual = collect_by_id(measure_repetition(make_documents(spark, enumerate(texts))))
    assert actual == {
        n: {"doc_id": n, **reference_repetition_metrics(text)}
        for n, text in enumerate(texts)
    }
    outcomes = {(row["base_failed"], row["kept"]) for row in actual.values()}
    assert outcomes == {(True, False), (False, False), (False, True)}


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e\n \n \na b c d e\na b c d e \n#é"
    row = measure_repetition(make_documents(spark, [(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (16, 17, 1)
    # Blank lines are ignored, and the third non-blank line differs by a trailing space.
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 15)
    assert row.dup_5gram_char_share == pytest.approx(10 / 17)


def test_returns_one_row_per_edge_case_document(spark):
    actual = measure_repetition(make_edge_case_documents(spark)).toArrow().to_pylist()
    expected = [
        {"doc_id": doc_id, **reference_repetition_metrics(text)}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert len(actual) == len(expected) and all(row in actual for row in expected)
    assert measure_repetition(make_documents(spark, [])).isEmpty()
