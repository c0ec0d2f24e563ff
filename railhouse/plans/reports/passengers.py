"""Passenger reports on headways, waiting times and connections between trains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.flags import first_matching_rule_name, is_true
from railhouse.functions.times import HOUR, MINUTE, month_start, utc_date
from railhouse.plans.events import (
    STATION,
    drop_nulls,
    is_arrival,
    is_departure,
    read_events,
)
from railhouse.settings import TRANSFER_SECONDS

BUNCHED_SECONDS = 120

# Minimum and maximum time between an arrival and its planned connecting departure.
MIN_CONNECTION_SECONDS = 5 * MINUTE
MAX_CONNECTION_SECONDS = 30 * MINUTE

OUTCOMES = ["cancelled", "unknown", "missed", "made"]


def departure_gaps(events: DataFrame) -> DataFrame:
    """Compute actual passenger departure headways and the mean wait per station and UTC day.

    Departures are pre-aggregated by second, so each window partition sorts at most 86,400 rows.
    """
    departures = drop_nulls(events, "actual_time").filter(
        is_departure() & F.col("commercial_stop") & ~is_true("cancelled")
    )
    counts_per_second = departures.groupBy(
        STATION,
        utc_date("actual_time").alias("day"),
        F.unix_seconds("actual_time").alias("second"),
    ).agg(F.count("*").alias("together"))
    previous_second = F.lag("second").over(
        Window.partitionBy(STATION, "day").orderBy("second")
    )
    gap = F.col("gap")
    zero_gap_count = F.sum(F.col("together") - 1)
    return (
        counts_per_second.withColumn("gap", F.col("second") - previous_second)
        .groupBy(STATION, "day")
        .agg(
            F.sum("together").alias("departures"),
            F.when(zero_gap_count > 0, 0).otherwise(F.min(gap)).alias("min_gap"),
            F.coalesce(F.max(gap), F.lit(0)).alias("max_gap"),
            (zero_gap_count + F.count_if(gap < BUNCHED_SECONDS)).alias("bunched"),
            F.try_divide(F.sum(gap * gap), 2 * F.sum(gap)).alias("expected_wait"),
        )
        .filter(F.col("departures") >= 2)
    )


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual headway regularity and the expected passenger wait at each station."""
    return departure_gaps(read_events(spark, data_dir))


def connection_outcomes(events: DataFrame) -> DataFrame:
    """Count planned connections per station and month, in total and for each of ``OUTCOMES``."""
    available_seconds = F.col("onward.actual") - F.col("actual")
    outcome = first_matching_rule_name(
        {
            "cancelled": F.col("cancelled") | F.col("onward.cancelled"),
            "unknown": available_seconds.isNull(),
            "missed": available_seconds < TRANSFER_SECONDS,
        },
        otherwise="made",
    )
    return (
        find_planned_connections(events)
        .withColumn("outcome", outcome)
        .groupBy(STATION, month_start(utc_date("scheduled_time")).alias("month"))
        .agg(
            F.count("*").alias("connections"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often delays and cancellations break the next planned connection per station."""
    return connection_outcomes(read_events(spark, data_dir))


def find_planned_connections(events: DataFrame) -> DataFrame:
    """Match each passenger arrival to the first eligible departure of another train, as ``onward``.

    Uses window functions to avoid a join. Arrivals are shifted by the minimum connection time and
    partitioned with departures by station and hour; departures early in an hour are also copied
    into the previous bucket. Scanning in descending time order gives each arrival the next
    departure and, in case that is the same train, the first later departure of a different train.
    """
    scheduled_seconds = F.unix_seconds("scheduled_time")
    lookahead_seconds = MAX_CONNECTION_SECONDS - MIN_CONNECTION_SECONDS
    first_bucket = F.floor(
        (F.col("second") - F.when(F.col("leaves"), lookahead_seconds).otherwise(0))
        / HOUR
    )
    timeline = (
        events.filter((is_arrival() | is_departure()) & F.col("commercial_stop"))
        .select(
            STATION,
            "train_number",
            "scheduled_time",
            "cancelled",
            F.unix_seconds("actual_time").alias("actual"),
            is_departure().alias("leaves"),
            F.when(is_departure(), scheduled_seconds)
            .otherwise(scheduled_seconds + MIN_CONNECTION_SECONDS)
            .alias("second"),
        )
        .withColumn(
            "slot", F.explode(F.sequence(first_bucket, F.floor(F.col("second") / HOUR)))
        )
    )

    lookahead_window = (
        Window.partitionBy(STATION, "slot")
        .orderBy(*map(F.desc, ["second", "leaves", "train_number", "scheduled_time"]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    departure = F.when(
        F.col("leaves"), F.struct("train_number", "second", "actual", "cancelled")
    )
    next_if_other_train = F.when(
        F.col("next.train_number") != F.col("train_number"), F.col("next")
    )
    fallback_departure = F.last(
        F.when(F.col("leaves"), next_if_other_train), ignorenulls=True
    ).over(lookahead_window)
    return (
        timeline.withColumn(
            "next", F.last(departure, ignorenulls=True).over(lookahead_window)
        )
        .withColumn("onward", F.coalesce(next_if_other_train, fallback_departure))
        .filter(
            ~F.col("leaves")
            & (F.col("onward.second") <= F.col("second") + lookahead_seconds)
        )
        .select(
            STATION, "train_number", "scheduled_time", "actual", "cancelled", "onward"
        )
    )
