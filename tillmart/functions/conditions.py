"""Predicates shared by load validation and data tests."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.sources.schemas import MAX_TEXT_LENGTH


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def is_null(column: str) -> Column:
    """Check whether a column is null. Empty strings do not count as null."""
    return F.col(column).isNull()


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(map(is_null, columns))


def is_too_long(column: str) -> Column:
    """Check whether a string has more code points than the source schema allows."""
    return F.length(column) > MAX_TEXT_LENGTH


def is_not_positive(column: str) -> Column:
    """Check whether a number is zero or negative. Nulls pass, as in a SQL check constraint."""
    return F.col(column) <= 0
