"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the full row with the highest ``version_col`` per key. Ties must be exact duplicates.

    Spark plans this as a window group limit on both sides of the shuffle. Each task first reduces
    its input to one row per key, so hot keys do not cause skew. Rows are sorted by ``keys``, which
    is fastest when the key order roughly matches the existing sort order of the data.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(version_col))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
