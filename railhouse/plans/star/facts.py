"""Transform silver rows into fact rows."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.flags import is_true
from railhouse.functions.times import utc_date
from railhouse.plans.events import drop_nulls
from railhouse.plans.star.dimensions import (
    DIMENSIONS,
    NATURAL_KEY_COLUMNS,
    with_surrogate_key,
)
from railhouse.sources.warehouse import Warehouse


def strict_match_failures(
    calendar_start: date, calendar_end: date
) -> dict[str, Column]:
    """Return, per dimension, the condition under which a strict load drops a typed row."""
    null_key_conditions = {
        dimension.name: reduce(or_, (F.col(key).isNull() for key in dimension.keys))
        for dimension in DIMENSIONS
    }
    return null_key_conditions | {
        "date": ~is_true(F.col("departure_date").between(calendar_start, calendar_end))
    }


def join_calendar(
    silver_df: DataFrame, warehouse: Warehouse, strict: bool
) -> DataFrame:
    """Inner join silver rows to the stored calendar on service date, adding ``date_id``.

    A ``strict`` load also drops rows with a null in any natural key column. Otherwise those rows
    are kept and match the dimension member with the same nulls.
    """
    calendar_df = warehouse.dim_date.read().select("date", "date_id")
    if strict:
        silver_df = drop_nulls(silver_df, *NATURAL_KEY_COLUMNS)
        calendar_df = drop_nulls(calendar_df, "date")
    return silver_df.join(
        calendar_df, _day_join_key("departure_date") == _day_join_key("date")
    ).drop("date")


def _day_join_key(date_col: str) -> Column:
    """Encode a date as a long join key, mapping null to a sentinel outside the date range.

    With a single long key, Spark's join hash table is as small as the calendar. A null-safe join
    would allocate a full memory page, on top of those for the other dimensions in the same task.
    """
    return F.coalesce(F.unix_date(date_col).cast("long"), F.lit(2**31))


def fact_rows(events_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the remaining surrogate keys to ``join_calendar`` output, which must have a ``load_no``.

    ``scheduled_date`` is in UTC, so near midnight it can differ from the service date (``date_id``).
    """
    derived_cols = {
        "scheduled_date": utc_date("scheduled_time"),
        "first_load": F.col("load_no"),
    }
    fact_df = events_df.withColumns(derived_cols)
    for dimension in DIMENSIONS:
        fact_df = with_surrogate_key(fact_df, dimension, warehouse)
    return fact_df
