"""Drill-down queries that look up a few events without deduplicating the whole table first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.times import parse_time
from railhouse.plans.events import EVENT_KEY, drop_nulls, latest_events
from railhouse.sources.feed import Feed


def get_station_day_events(bronze: DataFrame, station: str, day: date) -> DataFrame:
    """Return the events for an exact station code on one service day, including cancellations."""
    station_df = bronze.filter(F.col("stationShortCode") == station)
    # A correction may move an event to another service day, so filter by day after deduplication.
    # Prefiltering on the day's scheduled time range is safe, as that time is part of the event key.
    scheduled_times = _distinct_scheduled_times(
        station_df.filter(F.col("departureDate") == day.isoformat())
    )
    return (
        latest_events(_filter_to_time_range(station_df, scheduled_times))
        .filter(F.col("departure_date") == day)
        .select(
            "train_number",
            "event_type",
            "scheduled_time",
            "actual_time",
            DELAY,
            "cancelled",
            "train_category",
            "operator_short_code",
        )
    )


def station_day_lookup(
    spark: SparkSession,
    data_dir: str,
    station: str = "OND",
    day: date = date(2025, 3, 14),
) -> DataFrame:
    """Look up a station's arrivals and departures on one day, to drill down from an aggregate."""
    return get_station_day_events(Feed(spark, data_dir).rows(), station, day)


def last_scheduled(bronze: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` events by scheduled time, ranked from 1."""
    valid_df = drop_nulls(bronze, "stationShortCode", "type")
    # The latest n events fall within the latest n distinct scheduled times.
    latest_times = (
        _distinct_scheduled_times(valid_df)
        .orderBy(F.desc("scheduledTime"))
        .limit(count)
    )
    sort_order = [F.desc("scheduled_time"), F.desc("row_id")]
    return (
        latest_events(_filter_to_time_range(valid_df, latest_times))
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select("rank", "row_id", "file_path", *EVENT_KEY, "actual_time")
    )


def newest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events as a data freshness check after a load."""
    return last_scheduled(Feed(spark, data_dir).rows())


def _distinct_scheduled_times(df: DataFrame) -> DataFrame:
    return (
        df.select("scheduledTime")
        .filter(parse_time("scheduledTime").isNotNull())
        .distinct()
    )


def _filter_to_time_range(df: DataFrame, scheduled_times: DataFrame) -> DataFrame:
    """Filter rows to the range covered by ``scheduled_times``.

    Valid timestamps sort lexicographically, so comparing them as strings allows data skipping.
    """
    min_time, max_time = scheduled_times.agg(
        F.min("scheduledTime"), F.max("scheduledTime")
    ).first()
    return df.filter(F.col("scheduledTime").between(F.lit(min_time), F.lit(max_time)))
