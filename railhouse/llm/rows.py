"""DataFrame and session helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.session import temporarily_enable
from railhouse.sources.scratch import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def temp_column_name(purpose: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def deduplicate_by_id(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per remaining key.

    Among duplicates, keep the first row by ``order_by``, ascending with nulls last. Keys are usually
    unique, so the key column is checked for duplicates first to avoid shuffling the wide rows.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null
    sort_order = [
        *map(F.asc_nulls_last, order_by),
        F.xxhash64(F.to_json(F.struct("*"))),
    ]
    rank_column = temp_column_name("place")
    ranked = non_null.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(key).orderBy(*sort_order))
    )
    return ranked.filter(F.col(rank_column) == 1).drop(rank_column)


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` to ``df`` as a top-level column."""
    temp_column = temp_column_name("result")
    df = df.withColumn(temp_column, struct_column)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the corpus."""
    return df.hint("merge")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless a size is already configured.

    Several copies of each batch are held off-heap, so Spark's 64 MB default can cost an executor a
    gigabyte. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Provide scratch space for a job that materializes several intermediate results.

    A step's shuffle files are not read again once its result is materialized, so they are cleaned
    up immediately. Peak disk usage is then that of the largest step, not the sum of all steps.
    """
    limit_arrow_batch_size(spark)
    with temporarily_enable(spark, _SHUFFLE_CLEANUP), Scratch(
        spark, purpose
    ) as scratch:
        yield scratch
