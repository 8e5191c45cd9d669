"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.session import create_small_dataframe

_SYLLABLES = "ba ko mi re su ta vel nor ish un gé zö ла ви".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate random text in which five-word shingles are unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words on ASCII whitespace."""
    return (text or "").encode().split()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "  two\nwords  ",
    "no break here\x00 and é 😀 ß İ\x1c<|endoftext|>",
    "x" * 5_000,
    "again " * 3_000,
    random_text("very long", 120_000),
)

# One row per edge-case text, plus null ids, a duplicate row and an id with two different texts.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS),
    (None, random_text("no id", 80)),
    (None, None),
    (-(2**62), random_text("twice", 80)),
    (-(2**62), random_text("twice", 80)),
    (2**62, random_text("one text", 80)),
    (2**62, random_text("another text", 90)),
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    score kept n_words version digest start key values shingles rank place id_key runs cut others
    listed_id listed_key count other toxic item ids copy origin
""".split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_dataframe(spark, list(rows), "doc_id bigint, text string")


def make_edge_case_documents(
    spark: SparkSession, *extra_rows: Sequence[object]
) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` and ``extra_rows``, adding ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(
        extra_columns
    )


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
