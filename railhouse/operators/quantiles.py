"""Exact quantiles of integers, computed from a histogram instead of sorting every row.

Each group is aggregated to one row per distinct value before sorting, so the work per task scales
with the cardinality of the values rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and value, with its frequency and any ``extra_aggs``.

    ``last_place`` is the cumulative frequency up to and including the value, and ``group_size`` is
    the group's row count. Group the result by ``keys`` and apply ``percentile`` or ``median``.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"), *extra_aggs)
        .withColumns(
            {
                "last_place": F.sum("frequency").over(running_window),
                "group_size": F.sum("frequency").over(group_window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the rows at or below it."""
    return F.min(
        F.when(
            F.col("last_place") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper = F.min(
        F.when(F.col("last_place") * 2 > F.col("group_size"), F.col(value_col))
    )
    return percentile(value_col, 50) / 2 + upper / 2
