"""Skew-resistant window operations for groups of any size.

A standard window sends an entire group to one task. These operators split each group into ordered
slices, process the slices in parallel, and exchange only one or two rows per slice. The result is
identical to that of the standard window. ``slice_expr`` must be non-null and non-decreasing with
respect to ``order_by``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_expr: Column
) -> DataFrame:
    """Add the preceding row as the struct ``previous``, dropping the first row of each group.

    ``order_by`` must be unique within a group. Select the needed columns first, as every non-key
    column is copied into the struct.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def lag_row(window: WindowSpec) -> Column:
        return F.struct(*(F.lag(name).over(window).alias(name) for name in value_cols))

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    flagged = df.withColumn("_slice", slice_expr).withColumns(
        {
            "previous": lag_row(slice_window),
            "_opens": F.lag("_slice").over(slice_window).isNull(),
            "_closes": F.lead("_slice").over(slice_window).isNull(),
        }
    )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    has_previous = F.lag("_slice").over(group_window).isNotNull()
    boundary_rows = (
        flagged.filter("_opens OR _closes")
        .withColumns({"previous": lag_row(group_window), "_follows": has_previous})
        .filter("_opens AND _follows")
    )
    columns = [*df.columns, "previous"]
    return (
        flagged.filter("NOT _opens")
        .select(*columns)
        .union(boundary_rows.select(*columns))
    )


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    value_col: str,
) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``value_col`` in the group.

    ``order_by`` must be unique within a group. Null keys are grouped like any other value.
    """

    def nearest_non_null(offset_fn: str, column: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_fn}({column}) IGNORE NULLS").over(window)

    sliced = df.withColumns({"_group": F.struct(*keys), "_slice": slice_expr})
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    group_window = Window.partitionBy("_group").orderBy("_slice")
    boundary_values = (
        sliced.groupBy("_group", "_slice")
        .agg(
            F.min_by(value_col, sort_key).alias("_first"),
            F.max_by(value_col, sort_key).alias("_last"),
        )
        .withColumn("_last", nearest_non_null("lag", "_last", group_window))
        .withColumn("_first", nearest_non_null("lead", "_first", group_window))
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    return sliced.join(boundary_values, ["_group", "_slice"]).select(
        *df.columns,
        F.coalesce(nearest_non_null("lag", value_col, slice_window), "_last").alias(
            "before"
        ),
        F.coalesce(nearest_non_null("lead", value_col, slice_window), "_first").alias(
            "after"
        ),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the named columns with their running sum or running maximum within each group.

    The window frame includes the current row and any rows tied with it on ``order_by``. Null values
    are ignored, and keys must not be null.
    """
    aggs = {name: F.sum(name) for name in sums} | {name: F.max(name) for name in maxima}
    sliced = df.withColumn("_slice", slice_expr)
    slice_keys = [*keys, "_slice"]

    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        sliced.groupBy(*slice_keys)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumns({name: agg.over(prior_slices) for name, agg in aggs.items()})
        .select(*slice_keys, F.struct(*aggs).alias("_carried"))
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    zero, prior = F.lit(0), F.col("_carried")
    return (
        sliced.withColumns({name: agg.over(slice_window) for name, agg in aggs.items()})
        .join(prior_totals, slice_keys)
        .withColumns(
            {n: F.coalesce(n, zero) + F.coalesce(prior[n], zero) for n in sums}
        )
        .withColumns({n: F.greatest(n, prior[n]) for n in maxima})
        .select(*df.columns)
    )
