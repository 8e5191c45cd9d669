"""Text normalisation and surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null surrogate key component, so that (null, 7) and (7, null) differ.
NULL_KEY_PART = "_null_"


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def key_text(*columns: str) -> Column:
    """Concatenate key columns into a readable, hyphen-separated string."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    )
    return F.concat_ws("-", *parts)


def surrogate_key(*columns: str) -> Column:
    """Generate a deterministic surrogate key as the MD5 hex digest of ``key_text``."""
    return F.md5(key_text(*columns))


def distinct_words(text: Column) -> Column:
    """Tokenise Unicode text into distinct lowercase words, returning an empty array for null."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.coalesce(F.array_distinct(tokens), F.array())
