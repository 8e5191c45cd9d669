"""Column expressions for monetary amounts and ratios.

Amounts are multiplied and summed as integer cents. This is exact, so results do not depend on
partition aggregation order, and about twice as fast as decimals, whose sums exceed a machine
word. A bigint of cents has a wider range than the published decimal type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used in the marts."""
    return amount.cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY_TYPE`` amount."""
    return to_money(cents * F.lit(Decimal("0.01")))


def or_zero(value: Column) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division without converting to floating point."""
    return F.call_function("div", numerator, denominator)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to the nearest integer, ties away from zero; null if count is 0.

    Avoids the double rounding of a decimal ``avg``, whose scale of six turns x.4999996 into x.5.
    """
    magnitude = integer_divide(F.abs(total) * 2 + count, F.nullif(count * 2, F.lit(0)))
    return F.when(total < 0, -magnitude).otherwise(magnitude)
