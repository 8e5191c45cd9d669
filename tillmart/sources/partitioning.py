"""Partitioning schemes that split a table into directories read and rewritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from tillmart.session import shuffle_partitions

# Narrower ranges make small updates cheaper but create more partition directories.
IDS_PER_RANGE_SETTING = "spark.tillmart.idsPerRange"
DAYS_PER_RANGE_SETTING = "spark.tillmart.daysPerRange"

# If no width is configured, a new table uses the smallest one that avoids near-empty partitions.
_RANGE_WIDTHS = {
    IDS_PER_RANGE_SETTING: tuple(2**bits for bits in range(22, 63, 4)),
    DAYS_PER_RANGE_SETTING: tuple(2**bits for bits in range(0, 31, 3)),
}
_MIN_ROWS_PER_RANGE = 2**16
_SPARE_RANGES = 8


@dataclass(frozen=True)
class Partitioning:
    """A SQL ``expression`` over ``columns`` that maps each row to a partition id."""

    columns: Sequence[str]
    expression: str

    @classmethod
    def for_key(cls, df: DataFrame, key: Sequence[str]) -> Partitioning:
        """Partition by range if the key starts with an integer, date or timestamp, else by hash."""
        spark, field = df.sparkSession, df.schema[key[0]]
        if isinstance(field.dataType, IntegralType):
            key_expr = field.name
            setting = IDS_PER_RANGE_SETTING
        elif isinstance(field.dataType, DateType | TimestampNTZType):
            key_expr = f"unix_date(CAST({field.name} AS date))"
            setting = DAYS_PER_RANGE_SETTING
        else:
            return cls(
                list(key),
                f"pmod(xxhash64({', '.join(key)}), {shuffle_partitions(spark)})",
            )
        width = spark.conf.get(setting, None) or _choose_range_width(
            df, key_expr, _RANGE_WIDTHS[setting]
        )
        return cls([field.name], f"{key_expr} div {int(width)}")

    @property
    def number(self) -> Column:
        """The partition id of each row. Rows with a null range key go to partition -1."""
        return F.coalesce(F.expr(self.expression), F.lit(-1))

    def follows(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` includes all partition columns."""
        return set(self.columns) <= set(columns)

    def touched_by(self, batch: DataFrame) -> set[int]:
        """Return the distinct partition ids of the rows in a batch."""
        return {
            part_id for (part_id,) in batch.select(self.number).distinct().collect()
        }


def _choose_range_width(df: DataFrame, key_expr: str, widths: Sequence[int]) -> int:
    """Return the first width that keeps sparse keys from creating too many small partitions."""
    ranges = df.groupBy(F.expr(f"{key_expr} div {widths[0]}").alias("range")).count()
    agg_exprs = (
        f"approx_count_distinct(range div {width // widths[0]}, 0.3)"
        for width in widths
    )
    total_rows, *counts = ranges.selectExpr(
        "coalesce(sum(count), 0)", *agg_exprs
    ).first()
    max_ranges = total_rows // _MIN_ROWS_PER_RANGE + _SPARE_RANGES
    return next(
        width
        for width, count in zip(widths, counts, strict=True)
        if count <= max_ranges
    )
