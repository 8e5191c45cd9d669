"""Exact quantile scores, such as quintiles, without a global window."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.numbers import integer_divide
from tillmart.operators.sequences import SortedRanges


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each non-null numeric measure from 1 to ``levels`` by the fraction of rows below it.

    Ties get the same score. The distinct values of all measures are ranked in a single pass that
    collects only each score's lower threshold. Rows are compared against these few thresholds,
    which avoids a skewed join on a value that most rows may share.
    """
    measures_df = df.select(*(value.alias(name) for name, value in measures.items()))
    unpivoted_df = measures_df.unpivot([], list(measures), "measure", "value")
    ranges = SortedRanges.of(
        unpivoted_df.groupBy("measure", "value").count(), ["value"], ["measure"]
    )
    count_below = F.col("through") - F.col("count")
    score = integer_divide(levels * count_below, F.lit(df.count())) + 1
    thresholds = (
        ranges.scan(running={"through": F.col("count")})
        .rows.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("begins_at"))
        .collect()
    )
    score_exprs = {}
    for name, value in measures.items():
        cases = (
            F.when(value >= threshold, level)
            for measure, level, threshold in thresholds
            if measure == name
        )
        score_exprs[name] = F.array_max(F.array(F.lit(1), *cases))
    return df.withColumns(score_exprs)
