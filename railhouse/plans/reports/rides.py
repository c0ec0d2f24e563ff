"""Direct rides: a departure paired with any later arrival of the same run at another station.

The number of rides in a run is quadratic in its stop events, so they are never all materialized.
Events are joined only within a chunk of bounded size (the ``stretch`` column). A typical run fits
in one chunk. A longer run is split into several, and each chunk also gets one row per origin that
aggregates all departures from that origin in earlier chunks. The result is exact in both cases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.times import HOUR
from railhouse.operators.sequences import running_totals
from railhouse.plans.events import (
    RUN_KEY,
    STATION,
    is_arrival,
    is_departure,
    filter_passenger_stops,
    read_events,
)
from railhouse.sources.scratch import pin

STOPS_PER_CHUNK = 200

_CHUNK_KEY = [*RUN_KEY, "stretch"]


def direct_rides(
    events: DataFrame, calls_per_stretch: int = STOPS_PER_CHUNK
) -> DataFrame:
    """Aggregate rides, service days, planned times and arrival delay per origin and destination.

    Timestamps are truncated to whole seconds, and a ride must last at least one second.
    """
    epoch_seconds = F.unix_seconds("scheduled_time").alias("second")
    stops = filter_passenger_stops(events).select(
        *RUN_KEY, epoch_seconds, "event_type", STATION, DELAY
    )
    stops = pin(stops).frame
    long_runs = pin(
        stops.groupBy(*RUN_KEY).count().filter(F.col("count") > calls_per_stretch)
    )
    chunks = stops.withColumn("stretch", F.lit(0).cast("long"))
    departures = _departure_totals(chunks)
    if long_runs.rows:
        split_runs = pin(
            _assign_chunks(stops.join(long_runs.frame, RUN_KEY), calls_per_stretch)
        ).frame
        short_runs = chunks.join(long_runs.frame, RUN_KEY, "left_anti")
        chunks = short_runs.unionByName(split_runs.drop("last_stretch"))
        departures = _departure_totals(chunks).unionByName(
            _prior_departure_totals(split_runs)
        )

    arrivals = chunks.filter(is_arrival()).withColumnRenamed(STATION, "destination")
    arrival_time = F.col("second")
    ride_count = F.col("rides")
    daily_totals = (
        arrivals.join(departures, _CHUNK_KEY)
        .filter(
            (F.col("last_start") < arrival_time)
            & (F.col("origin") != F.col("destination"))
        )
        .groupBy("origin", "destination", "departure_date")
        .agg(
            F.sum(ride_count).alias("rides"),
            F.min(arrival_time - F.col("last_start")).alias("fastest"),
            F.sum(
                (ride_count * arrival_time - F.col("start_sum")).cast("double")
            ).alias("seconds"),
            F.sum(ride_count * F.col(DELAY).cast("double")).alias("delay"),
            F.sum(F.when(F.col(DELAY).isNotNull(), ride_count)).alias("measured"),
        )
    )
    return daily_totals.groupBy("origin", "destination").agg(
        F.sum("rides").alias("rides"),
        F.count("*").alias("service_days"),
        F.min("fastest").alias("fastest_seconds"),
        (F.sum("seconds") / F.sum("rides")).alias("mean_seconds"),
        (F.sum("delay") / F.sum("measured")).alias("mean_arrival_delay"),
    )


def _assign_chunks(stops: DataFrame, chunk_size: int) -> DataFrame:
    """Assign chunk IDs within each run. ``stops`` must include its run's event ``count``."""
    # Within a second, arrivals sort before departures, since such a pair is not a ride.
    order_by = ["second", "event_type", STATION]
    hour = F.floor(F.col("second") / HOUR)
    ranked = running_totals(
        stops.withColumn("place", F.lit(1)), RUN_KEY, order_by, hour, ["place"]
    )
    positions = {"stretch": F.col("place"), "last_stretch": F.col("count")}
    chunk_ids = {
        name: F.floor((position - 1) / chunk_size)
        for name, position in positions.items()
    }
    return ranked.withColumns(chunk_ids).drop("place", "count")


def _departure_totals(stops: DataFrame, *extra_columns: str) -> DataFrame:
    """Represent each departure as a one-ride aggregate, with its start time in epoch seconds."""
    start_time = F.col("second")
    return stops.filter(is_departure()).select(
        *_CHUNK_KEY,
        *extra_columns,
        F.col(STATION).alias("origin"),
        F.lit(1).cast("long").alias("rides"),
        start_time.alias("start_sum"),
        start_time.alias("last_start"),
    )


def _prior_departure_totals(split_runs: DataFrame) -> DataFrame:
    """For each chunk and origin, aggregate all departures in the run's earlier chunks."""
    aggs = {
        "rides": F.sum("rides"),
        "start_sum": F.sum("start_sum"),
        "last_start": F.max("last_start"),
    }
    window = Window.partitionBy(*RUN_KEY, "origin").orderBy("stretch")
    # Forward-fill each running total through the next chunk with a departure from the same origin.
    end_chunk = F.coalesce(F.lead("stretch").over(window), "last_stretch")
    return (
        _departure_totals(split_runs, "last_stretch")
        .groupBy(*_CHUNK_KEY, "last_stretch", "origin")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumns(
            {"until": end_chunk}
            | {name: agg.over(window) for name, agg in aggs.items()}
        )
        .filter(F.col("stretch") < F.col("until"))
        .withColumn("stretch", F.explode(F.sequence(F.col("stretch") + 1, "until")))
        .select(*_CHUNK_KEY, "origin", *aggs)
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides, travel time and arrival delay for each directly connected station pair."""
    return direct_rides(read_events(spark, data_dir))
