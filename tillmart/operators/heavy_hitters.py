"""Track the most frequent values of an unbounded stream in a fixed-size summary.

Implements the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With
k counters, each value's count is underestimated by at most 1/(k+1) of the total row count,
regardless of input order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.numbers import or_zero


def add_to_summary(
    summary_df: DataFrame, batch_df: DataFrame, column: str, k: int
) -> DataFrame:
    """Merge a batch into a summary of ``column`` and ``counter``, keeping at most ``k`` rows."""
    counts_df = batch_df.select(column, F.lit(1).alias("counter")).unionByName(
        summary_df
    )
    merged_df = counts_df.groupBy(column).agg(F.sum("counter").alias("counter"))
    top_df = merged_df.orderBy(F.desc("counter"), column).limit(k + 1)
    # Subtracting the (k+1)th largest count reduces it and all lower-ranked counts to zero or less.
    global_window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(global_window) > k, F.min("counter").over(global_window)
    )
    decremented_df = top_df.withColumn("counter", F.col("counter") - or_zero(decrement))
    return decremented_df.filter(F.col("counter") > 0)
