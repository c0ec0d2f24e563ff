"""Punctuality reports by operator, line, hour and service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late
from railhouse.functions.flags import is_missing, is_true
from railhouse.functions.times import month_start, to_local_timestamp, week_start
from railhouse.plans.events import RUN_KEY, STATION, drop_nulls, is_arrival, read_events
from railhouse.settings import LOCAL_TIMEZONE

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def final_punctuality(events: DataFrame) -> DataFrame:
    """Compute the monthly on-time rate at the final station per operator and train category.

    Only the last arrival of a run is used. It counts as measured if it has a non-null delay and
    is not cancelled.
    """
    arrivals = drop_nulls(events, "departure_date").filter(is_arrival())
    measured_delay = F.when(~is_true("cancelled"), F.col(DELAY)).alias("delay")
    arrival = F.struct(
        "scheduled_time",
        STATION,
        "operator_short_code",
        "train_category",
        measured_delay,
    )
    final_arrivals = arrivals.groupBy(*RUN_KEY).agg(F.max(arrival).alias("last"))
    on_time_count = F.count_if(~is_late("delay"))
    return (
        final_arrivals.select(month_start("departure_date").alias("month"), "last.*")
        .groupBy("month", "operator_short_code", "train_category")
        .agg(
            F.count("*").alias("runs"),
            F.count("delay").alias("measured_runs"),
            on_time_count.alias("on_time_runs"),
            F.try_divide(on_time_count, F.count("delay")).alias("punctuality"),
            F.avg("delay").alias("mean_delay"),
        )
    )


def operator_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's monthly punctuality KPI, measured at the final station."""
    return final_punctuality(read_events(spark, data_dir))


def delay_heat_map(events: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Pivot mean delay by local hour (rows) and weekday (columns) for each train category."""
    measured_events = drop_nulls(events, DELAY)
    local_time = to_local_timestamp(F.coalesce("actual_time", "scheduled_time"), zone)
    weekday_means = (
        F.avg(F.when(F.col("weekday") == index, F.col(DELAY))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        measured_events.withColumn("moment", local_time)
        .withColumns({"local_hour": F.hour("moment"), "weekday": F.weekday("moment")})
        .groupBy("train_category", "local_hour")
        .agg(F.count("*").alias("events"), *weekday_means)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean delay by local weekday and hour for each train category."""
    return delay_heat_map(read_events(spark, data_dir))


def line_weeks(events: DataFrame) -> DataFrame:
    """Compute run count and mean delay per commuter line and ISO week, with prior-week values."""
    weekly_stats = (
        drop_nulls(events, "departure_date")
        .filter(~is_missing("commuter_line_id"))
        .groupBy("commuter_line_id", week_start("departure_date").alias("monday"))
        .agg(F.count_distinct(*RUN_KEY).alias("runs"), F.avg(DELAY).alias("mean_delay"))
    )
    line_window = Window.partitionBy("commuter_line_id").orderBy("monday")
    has_prior_week = F.datediff("monday", F.lag("monday").over(line_window)) == 7
    return weekly_stats.select(
        "commuter_line_id",
        F.extract(F.lit("YEAROFWEEK"), "monday").alias("iso_year"),
        F.weekofyear("monday").alias("iso_week"),
        "runs",
        "mean_delay",
        F.when(has_prior_week, F.lag("runs").over(line_window)).alias("previous_runs"),
        F.when(has_prior_week, F.lag("mean_delay").over(line_window)).alias(
            "previous_mean_delay"
        ),
    )


def commuter_line_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week metrics per commuter line, including across year boundaries."""
    return line_weeks(read_events(spark, data_dir))


def late_streaks(events: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive late runs per train number.

    A run's delay is the maximum over its events. Days with no run, or with only null delays, do
    not break a streak.
    """
    measured_events = drop_nulls(events, "departure_date", DELAY)
    runs = measured_events.groupBy(*RUN_KEY).agg(F.max(DELAY).alias("delay"))
    # Each train has one row per day here; its running count of on-time runs is the streak ID.
    train_window = Window.partitionBy("train_number").orderBy("departure_date")
    return (
        runs.withColumn("streak", F.count_if(~is_late("delay")).over(train_window))
        .filter(is_late("delay"))
        .groupBy("train_number", "streak")
        .agg(
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
            F.count("*").alias("runs"),
            F.max("delay").alias("worst_delay"),
        )
        .filter(F.col("runs") >= min_runs)
        .drop("streak")
    )


def late_run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report services with consecutive late runs, a sign of an unrealistic timetable."""
    return late_streaks(read_events(spark, data_dir))
