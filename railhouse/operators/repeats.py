"""Filter out rows with unique keys before expensive processing of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.sources.scratch import pin


def find_duplicate_candidates(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus rare false positives from hash collisions.

    Counting shuffles eight bytes per key. ``df`` is read twice.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = pin(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    ).frame
    return hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
