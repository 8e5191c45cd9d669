"""Business rules for age groups, price bands and customer spend segments."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<": operator.lt, "<=": operator.le, ">=": operator.ge}

# Bounds that a value must satisfy, keyed by comparison operator.
Range = Mapping[str, int]


def below(upper: int) -> Range:
    """Return a range with an exclusive upper bound."""
    return {"<": upper}


def at_least(lower: int) -> Range:
    """Return a range with an inclusive lower bound."""
    return {">=": lower}


def within(lower: int, upper: int) -> Range:
    """Return a range with inclusive lower and upper bounds."""
    return {">=": lower, "<=": upper}


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges. A value gets the label of the first matching range."""

    ranges: Mapping[str, Range]
    otherwise: str
    if_null: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """All non-null labels that ``of`` can return."""
        all_labels = (*self.ranges, self.otherwise, self.if_null)
        return tuple(label for label in all_labels if label is not None)

    def of(self, value: Column) -> Column:
        """Map a value to its band label."""
        label_expr = F.when(value.isNull(), F.lit(self.if_null))
        for label, bounds in self.ranges.items():
            conditions = (
                _COMPARISONS[op](value, bound) for op, bound in bounds.items()
            )
            label_expr = label_expr.when(reduce(operator.and_, conditions), label)
        return label_expr.otherwise(self.otherwise)

    def sql(self, value: str) -> str:
        """Return the ``CASE`` expression equivalent to ``of`` for the SQL expression ``value``."""
        cases = [
            f"WHEN {value} IS NULL THEN "
            + (f"'{self.if_null}'" if self.if_null else "NULL")
        ]
        for label, bounds in self.ranges.items():
            conditions = (f"{value} {op} {bound}" for op, bound in bounds.items())
            cases.append(f"WHEN {' AND '.join(conditions)} THEN '{label}'")
        return f"CASE {' '.join(cases)} ELSE '{self.otherwise}' END"


# Age groups by completed years; "50+" starts at 51.
AGE_GROUPS = Bands(
    {
        "Under 18": below(18),
        "18-25": within(18, 25),
        "26-35": within(26, 35),
        "36-50": within(36, 50),
    },
    otherwise="50+",
    if_null="Unknown",
)

# Price bands. The bounds are integers, so a price strictly between 5000 and 5001 matches
# neither Standard nor Premium and falls through to Luxury.
PRICE_BANDS = Bands(
    {
        "Budget": below(1000),
        "Standard": within(1000, 5000),
        "Premium": within(5001, 20000),
    },
    otherwise="Luxury",
)

# Customer segments by lifetime spend.
SEGMENTS = Bands(
    {"VIP": at_least(50000), "Regular": at_least(10000), "Occasional": at_least(1000)},
    otherwise="New",
    if_null="No purchases",
)
