"""Running totals and lag/lead values over sequences too large for a single task.

A window function processes each window partition in one task, which does not scale for a global
ordering or a hot key. This module range-partitions the rows into evenly sized ranges and runs
windows within each one. The only state needed from other ranges, a total or an adjacent row, is
carried over from a summary of at most two rows per range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import or_zero
from tillmart.operators.joins import null_safe_join
from tillmart.session import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class SortedRanges:
    """Rows in ascending ``order`` within each ``group``; together these must form a unique key."""

    ranged: DataFrame
    order: Sequence[str]
    group: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        group: Sequence[str] = (),
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> SortedRanges:
        """Range-partition ``df`` and materialize it with ``keep``, or else in the shared directory.

        Materializing is required because Spark resamples the range boundaries on every evaluation.
        """
        ranged_df = df.repartitionByRange(*group, *order_cols).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
        return cls(
            keep(ranged_df) if keep else materialize(ranged_df, "ranges"),
            order_cols,
            group,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal range ID."""
        return self.ranged.drop(_RANGE_COLUMN)

    def keep(self, condition: Column, *columns: Column | str) -> SortedRanges:
        """Filter, project and materialize the rows for another scan, without sorting them again."""
        filtered_df = self.ranged.filter(condition).select(
            _RANGE_COLUMN, *self.group, *self.order, *columns
        )
        return replace(self, ranged=materialize(filtered_df, "ranges"))

    def scan(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> SortedRanges:
        """Add cumulative sum (``running``), lag (``previous``) and lead (``following``) columns."""
        partition_cols = [*self.group, _RANGE_COLUMN]
        sort_key = F.struct(*self.order)
        range_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        group_window = Window.partitionBy(*self.group).orderBy(_RANGE_COLUMN)
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_ranges_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, expr in (running or {}).items():
            summary_exprs[name] = F.sum(expr)
            carry_exprs[name] = F.sum(name).over(prior_ranges_window)
            output_exprs[name] = or_zero(F.sum(expr).over(running_window)) + or_zero(
                F.col(name)
            )
        for exprs, offset_fn, boundary_fn in (
            (previous, F.lag, F.max_by),
            (following, F.lead, F.min_by),
        ):
            for name, expr in (exprs or {}).items():
                summary_exprs[name] = boundary_fn(expr, sort_key)
                carry_exprs[name] = offset_fn(name).over(group_window)
                is_boundary = offset_fn(_RANGE_COLUMN).over(range_window).isNull()
                output_exprs[name] = F.when(is_boundary, F.col(name)).otherwise(
                    offset_fn(expr).over(range_window)
                )

        carry_df = (
            self.ranged.groupBy(*partition_cols)
            .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
            .withColumns(
                {
                    **carry_exprs,
                    "_pieces": F.count("*").over(Window.partitionBy(*self.group)),
                }
            )
            # Only the first and last group in a range can span multiple ranges, so the remaining
            # row count is bounded by the number of shuffle partitions.
            .filter(F.col("_pieces") > 1)
            .drop("_pieces")
        )
        joined_df = null_safe_join(
            self.ranged, F.broadcast(carry_df), partition_cols, "left"
        )
        return replace(self, ranged=joined_df.withColumns(output_exprs))


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1 in ascending order, globally or per group."""
    return (
        SortedRanges.of(df, order_cols, group).scan(running={output_col: F.lit(1)}).rows
    )
