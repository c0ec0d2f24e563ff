"""Reports on time lost between adjacent stations and during station stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.flags import is_true
from railhouse.functions.times import seconds_between
from railhouse.operators.quantiles import histogram, median
from railhouse.plans.events import STATION, drop_nulls, legs, read_events, stops

SECTION_KEY = ["from_station", "to_station"]
SLOW_LEG_SECONDS = 60
OVERRUN_SECONDS = 30


def _durations() -> dict[str, Column]:
    return {
        "planned": seconds_between("previous.scheduled_time", "scheduled_time"),
        "actual": seconds_between("previous.actual_time", "actual_time"),
    }


def running_times(events: DataFrame) -> DataFrame:
    """Compare planned and actual running times per directed section, excluding cancelled legs."""
    all_legs = legs(events, "actual_time", "cancelled")
    operated_legs = all_legs.filter(
        ~is_true("cancelled") & ~is_true("previous.cancelled")
    )
    loss_seconds = F.col("actual") - F.col("planned")
    return (
        drop_nulls(operated_legs.withColumns(_durations()), "actual")
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("*").alias("legs"),
            F.avg("planned").alias("mean_planned_seconds"),
            F.avg("actual").alias("mean_actual_seconds"),
            F.max(loss_seconds).alias("max_loss_seconds"),
            F.count_if(loss_seconds > SLOW_LEG_SECONDS).alias("slow_legs"),
        )
    )


def section_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running times and time lost between adjacent stations."""
    return running_times(read_events(spark, data_dir))


def delay_carry_over(events: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay per directed section.

    A slope below 1 means that trains recover time on the section. Sections with a constant
    departure delay are excluded because the regression is undefined.
    """
    delays = legs(events, DELAY).select(
        *SECTION_KEY, F.col(f"previous.{DELAY}").alias("x"), F.col(DELAY).alias("y")
    )
    return (
        drop_nulls(delays, "x", "y")
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("*").alias("legs"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.when(F.min("y") < F.max("y"), F.regr_r2("y", "x")).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )


def section_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much departure delay propagates to the arrival on each section."""
    return delay_carry_over(read_events(spark, data_dir))


def dwell_times(events: DataFrame) -> DataFrame:
    """Compare planned and actual dwell times per station and train category."""
    stop_durations = (
        stops(events, "actual_time", "train_stopping", "train_category")
        .filter("previous.train_stopping")
        .withColumns(
            {"train_category": F.col("previous.train_category"), **_durations()}
        )
    )
    group_keys = [STATION, "train_category"]
    dwell_histogram = histogram(
        drop_nulls(stop_durations, "actual"),
        group_keys,
        "actual",
        F.sum("planned").alias("planned_sum"),
        F.count_if(F.col("actual") - F.col("planned") > OVERRUN_SECONDS).alias(
            "overruns"
        ),
    )
    return dwell_histogram.groupBy(*group_keys).agg(
        F.sum("frequency").alias("stops"),
        (F.sum("planned_sum") / F.sum("frequency")).alias("mean_planned_seconds"),
        median("actual").alias("median_actual_seconds"),
        F.sum("overruns").alias("overruns"),
    )


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dwell times and overruns per station."""
    return dwell_times(read_events(spark, data_dir))
