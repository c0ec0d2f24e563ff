"""Global row numbering, with parallelism that scales with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railhouse.sources.scratch import Scratch

ROWS_PER_TASK = 100_000


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    scratch: Scratch,
    first: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Add the column ``name`` with consecutive row numbers starting at ``first``.

    ``order_by`` must be unique, and nulls sort first. Rows are range-partitioned, numbered within
    each partition, and offset by the size of the preceding partitions. Range bounds are sampled,
    so the sorted rows are materialised: the result is valid only while ``scratch`` is open.

    ``at_most`` is an upper bound on the row count, measured by the caller. If it is small, a single
    partition is used, which needs neither sampling nor offsets.
    """
    if at_most is not None and at_most <= ROWS_PER_TASK:
        window = Window.partitionBy("_range").orderBy(*order_by)
        partitioned = rows.coalesce(1).withColumn("_range", F.spark_partition_id())
        return partitioned.withColumn(
            name, F.row_number().over(window) + (first - 1)
        ).drop("_range")

    row_id = F.monotonically_increasing_id()
    partitioned = scratch.pin(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_place": row_id})
    ).frame
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_row_id
        first += row_count
    row_number = F.col("_place") + F.get(F.lit(offsets), F.col("_range"))
    return partitioned.withColumn(name, row_number.cast("int")).drop("_range", "_place")
