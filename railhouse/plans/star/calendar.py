"""Build and maintain the calendar (date) dimension."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import is_weekend
from railhouse.plans.silver.watermarks import get_current_watermark
from railhouse.plans.star import parameters
from railhouse.settings import AS_OF, CALENDAR_START
from railhouse.sources.feed import Feed
from railhouse.sources.warehouse import CALENDAR_ROW, Warehouse

UNKNOWN_DATE_ID = 0

_DATE_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.dayofweek,
    "weekday_name": lambda date_col: F.date_format(date_col, "EEEE"),
    "is_weekend": is_weekend,
    "week_number": F.weekofyear,
    "quarter": F.quarter,
}


def build_calendar_days(
    spark: SparkSession, start_date: date, end_date: date, first_id: int = 1
) -> DataFrame:
    """Build one calendar row per date in the inclusive range, with ``end_date`` as ``added_on``."""
    offset = F.col("id").cast("int")
    dates_df = spark.range(
        0, max(0, (end_date - start_date).days + 1), numPartitions=1
    ).select(
        F.date_add(F.lit(start_date.isoformat()).cast("date"), offset).alias("date"),
        (offset + first_id).alias("date_id"),
    )
    return _with_date_attributes(dates_df, end_date)


def build_unknown_day(spark: SparkSession) -> DataFrame:
    """Build the unknown member row, referenced by facts with an invalid date."""
    unknown_cols = F.lit(None).cast("date").alias("date"), F.lit(UNKNOWN_DATE_ID).alias(
        "date_id"
    )
    return _with_date_attributes(
        spark.range(0, 1, numPartitions=1).select(*unknown_cols), None
    )


def _with_date_attributes(dates_df: DataFrame, added_on: date | None) -> DataFrame:
    audit_cols = {
        "added_on": F.lit(added_on).cast("date"),
        "updated_at": F.current_timestamp(),
    }
    return dates_df.withColumns(
        {name: extract("date") for name, extract in _DATE_PARTS.items()} | audit_cols
    )


def maintain_calendar(
    warehouse: Warehouse, as_of: date, start: date = CALENDAR_START
) -> None:
    """Run the daily job that populates the calendar from ``start`` through ``as_of``.

    Rebuild the calendar if its first-run flag is set or it has no dates. Otherwise append the
    dates after the latest stored one, so reruns are idempotent and missed runs are backfilled.
    """
    spark = warehouse.spark
    calendar = warehouse.dim_date
    max_date = max_id = None
    if not parameters.is_flag_set(warehouse.parameters, parameters.CALENDAR_FIRST_RUN):
        max_date, max_id = calendar.read().agg(F.max("date"), F.max("date_id")).first()
    if max_date is None:
        calendar.overwrite(build_calendar_days(spark, start, as_of))
        parameters.clear(warehouse.parameters, parameters.CALENDAR_FIRST_RUN)
    elif max_date < as_of:
        calendar.append(
            build_calendar_days(spark, max_date + timedelta(days=1), as_of, max_id + 1)
        )


def extend_calendar(df: DataFrame, warehouse: Warehouse) -> None:
    """Extend the calendar to cover the service dates in ``df``; add the unknown member if missing.

    Existing dates keep their ids, so dates added before the stored range get higher ids.
    """
    spark = warehouse.spark
    calendar = warehouse.dim_date
    one_day = timedelta(days=1)
    min_date, max_date = df.agg(
        F.min("departure_date"), F.max("departure_date")
    ).first()
    calendar_aggs = (
        F.min("date"),
        F.max("date"),
        F.max("date_id"),
        F.count_if(F.col("date").isNull()),
    )
    stored_min, stored_max, max_id, unknown_count = (
        calendar.read().agg(*calendar_aggs).first()
    )
    missing_ranges = [(min_date, max_date)] if min_date and not stored_min else []
    if min_date and stored_min and min_date < stored_min:
        missing_ranges.append((min_date, stored_min - one_day))
    if max_date and stored_max and max_date > stored_max:
        missing_ranges.append((stored_max + one_day, max_date))

    new_dfs = [] if unknown_count else [build_unknown_day(spark)]
    next_id = (max_id or 0) + 1
    for start, end in missing_ranges:
        new_dfs.append(build_calendar_days(spark, start, end, next_id))
        next_id += (end - start).days + 1
    # Clear the first-run flag: a later rebuild would reassign date ids that stored facts reference.
    if warehouse.parameters.exists():
        parameters.clear(warehouse.parameters, parameters.CALENDAR_FIRST_RUN)
    if new_dfs:
        calendar.append(reduce(DataFrame.union, new_dfs).coalesce(1))


def calendar_first_build(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the calendar job on an empty warehouse and return the stored calendar."""
    warehouse = Warehouse.temporary(spark)
    warehouse.parameters.append(Feed(spark, data_dir).parameters())
    maintain_calendar(warehouse, as_of)
    return warehouse.dim_date.read().select(*CALENDAR_ROW.names)


def calendar_daily_append(
    spark: SparkSession, data_dir: str, run_days: tuple[int, ...] = (0, 1, 1, 4)
) -> DataFrame:
    """Run the calendar job at each day offset from the feed's watermark and return the calendar.

    The default covers an initial build, a normal run, a rerun and a run after two missed days.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.parameters.append(feed.parameters())
    first_run_date = max(
        get_current_watermark(feed.silver_log()) or CALENDAR_START, CALENDAR_START
    )
    for day_offset in run_days:
        maintain_calendar(warehouse, first_run_date + timedelta(days=day_offset))
    return warehouse.dim_date.read().drop("updated_at")
