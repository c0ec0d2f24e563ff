"""Natural keys and key comparison."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.times import to_local_timestamp


def event_key_text(null_token: str | None = None) -> Column:
    """Build a typed row's natural key from its train, station, event type and scheduled UTC time.

    Nulls are skipped by default to match existing stored keys, so rows with nulls in different
    columns can collide. If ``null_token`` is given, it replaces each null instead.
    """
    key_cols = [*map(F.col, ("train_number", "station_short_code", "event_type"))]
    string_cols = (
        col.cast("string") for col in (*key_cols, to_local_timestamp("scheduled_time"))
    )
    return F.concat_ws(
        "||", *(F.coalesce(col, F.lit(null_token)) for col in string_cols)
    )


def hash_natural_key(key: Column | str) -> Column:
    """Hash a natural key to its stored form, a lowercase SHA-256 hex digest."""
    return F.sha2(key, 256)


def with_event_key(df: DataFrame) -> DataFrame:
    """Recompute ``event_nk``, which is dropped before shuffles as it dominates the row size."""
    return df.withColumn("event_nk", hash_natural_key(event_key_text()))


def null_safe_join_condition(left: str, right: str, join_keys: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    conditions = (
        F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in join_keys
    )
    return reduce(and_, conditions)
