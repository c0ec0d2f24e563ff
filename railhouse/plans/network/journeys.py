"""Timetable-based journey routing with transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import HOUR, add_seconds, utc_midnight
from railhouse.plans.events import (
    RUN_KEY,
    STATION,
    is_arrival,
    is_departure,
    filter_passenger_stops,
    read_events,
)
from railhouse.plans.network.topology import find_busiest_station
from railhouse.settings import TRANSFER_SECONDS
from railhouse.sources.scratch import Scratch, pin

FIRST_DEPARTURE = 4 * HOUR

_STATION_DAY_KEY = ["departure_date", STATION]


def find_earliest_arrivals(stops: DataFrame, source: str | None) -> DataFrame:
    """Find the earliest ``arrival_time`` per service day and station, processing all days at once.

    Round n finds journeys of n trips, as in RAPTOR (Delling, Pajor and Werneck, 2012): board each
    run as early as possible at a station improved in the previous round, and alight at any later
    stop. Both joins are many-to-one, so boarding and alighting pairs are never enumerated.
    """
    departures = stops.filter(is_departure())
    arrivals = stops.filter(is_arrival())
    is_source = F.col(STATION) == F.lit(source)
    # Start one transfer time before the first departure so the source needs no special handling.
    start_time = add_seconds(
        utc_midnight("departure_date"), FIRST_DEPARTURE - TRANSFER_SECONDS
    )
    initial_df = (
        departures.filter(is_source)
        .select(*_STATION_DAY_KEY, start_time.alias("arrival_time"))
        .distinct()
    )

    with Scratch(stops.sparkSession, "journeys") as scratch:
        earliest_df = frontier_df = scratch.pin(initial_df).frame
        while True:
            boardings = scratch.pin(
                departures.join(frontier_df, _STATION_DAY_KEY)
                .filter(
                    F.col("scheduled_time")
                    >= add_seconds("arrival_time", TRANSFER_SECONDS)
                )
                .groupBy(*RUN_KEY)
                .agg(F.min("scheduled_time").alias("boarded_at"))
            )
            if not boardings.rows:
                return pin(earliest_df.filter(~is_source)).frame
            candidates = arrivals.join(boardings.frame, RUN_KEY).filter(
                "scheduled_time > boarded_at"
            )
            merged_df = scratch.pin(
                _merge_earliest_arrivals(earliest_df, candidates)
            ).frame
            earliest_df, frontier_df = merged_df.drop("improved"), merged_df.filter(
                "improved"
            )


def _merge_earliest_arrivals(
    earliest_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    best_time = F.min("arrival_time")
    candidate_time = F.min("scheduled_time")
    return (
        earliest_df.unionByName(
            candidates.select(*_STATION_DAY_KEY, "scheduled_time"),
            allowMissingColumns=True,
        )
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            F.least(best_time, candidate_time).alias("arrival_time"),
            (best_time.isNull() | (candidate_time < best_time)).alias("improved"),
        )
    )


def reach_from_hub(events: DataFrame) -> DataFrame:
    """Run ``find_earliest_arrivals`` from the station with the most passenger stops.

    That station is returned in the ``source`` column.
    """
    stops = filter_passenger_stops(events)
    with Scratch(events.sparkSession, "timetable") as scratch:
        stops = scratch.pin(
            stops.select(*RUN_KEY, STATION, "event_type", "scheduled_time")
        ).frame
        source = find_busiest_station(stops)
        earliest_df = find_earliest_arrivals(stops, source)
    return earliest_df.select(
        *_STATION_DAY_KEY, F.lit(source).cast("string").alias("source"), "arrival_time"
    )


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest arrival at each station reachable from the busiest one, with transfers."""
    return reach_from_hub(read_events(spark, data_dir))
