"""Match arrivals with departures into completed stops, regardless of ingestion order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railhouse.functions.times import HOUR, add_seconds, seconds_between, time_bucket
from railhouse.operators.merge import append_new_rows
from railhouse.plans.events import (
    EVENT_KEY,
    RAW_EVENT_KEY,
    STATION,
    is_arrival,
    is_departure,
    typed_rows,
)
from railhouse.schemas import LONG, STRING, TIMESTAMP, struct
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import BY_SCHEDULED_DAY, EVENT_IDENTITY, Warehouse
from railhouse.streaming.runtime import (
    batch_sink,
    batch_table,
    write_batch,
    replay_rows,
)

MAX_STOP_SECONDS = HOUR

_INPUT_COLUMNS = [*RAW_EVENT_KEY, "actualTime", "trainStopping"]

COMPLETED_STOP = struct(
    train_number=LONG,
    station_short_code=STRING,
    scheduled_arrival=TIMESTAMP,
    scheduled_departure=TIMESTAMP,
    actual_arrival=TIMESTAMP,
    actual_departure=TIMESTAMP,
    dwell_seconds=LONG,
)


def completed_stops(warehouse: Warehouse) -> Table:
    """Return the table of matched stops, each stored under the micro-batch that completed it."""
    return batch_table(warehouse, "completed_stops", COMPLETED_STOP)


def stop_halves(warehouse: Warehouse) -> Table:
    """Return the state table of all distinct arrivals and departures seen so far.

    Every event is retained because it may still match a corrected version of its counterpart.
    """
    schema = struct(EVENT_IDENTITY, actual_time=TIMESTAMP, batch_id=LONG)
    return warehouse.table("stop_halves", schema, BY_SCHEDULED_DAY)


def store_stops(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Append previously unseen events to the state table, then write the stops they complete."""
    state_table = stop_halves(warehouse)
    append_new_rows(state_table, batch, batch_id=F.lit(batch_id))

    time_bounds = (
        add_seconds("scheduled_time", sign * MAX_STOP_SECONDS) for sign in (-1, 1)
    )
    partitions = state_table.partitions_of(
        batch.select(F.explode(F.array(*time_bounds)).alias("scheduled_time"))
    )
    candidates_df = state_table.read(partitions)
    with Scratch(warehouse.spark, "stops") as scratch:
        new_df = scratch.pin(candidates_df.filter(F.col("batch_id") == batch_id)).frame
        old_df = candidates_df.filter(F.col("batch_id") < batch_id)
        # Pairs of events from earlier batches were already matched, so do not join them again.
        stops_df = _join_arrivals_to_departures(new_df, candidates_df).union(
            _join_arrivals_to_departures(old_df, new_df)
        )
        write_batch(completed_stops(warehouse), stops_df, batch_id)


def _join_arrivals_to_departures(
    arrival_source_df: DataFrame, departure_source_df: DataFrame
) -> DataFrame:
    """Join on train, station and hourly bucket, so only events close in time are compared."""

    def build_projection(event_type: str, *buckets: Column) -> list[Column | str]:
        return [
            "train_number",
            STATION,
            F.explode(F.array(*buckets)).alias("slot"),
            F.col("scheduled_time").alias(f"scheduled_{event_type}"),
            F.col("actual_time").alias(f"actual_{event_type}"),
            F.col("batch_id").alias(f"{event_type}_batch"),
        ]

    bucket = time_bucket("scheduled_time", MAX_STOP_SECONDS)
    arrivals_df = arrival_source_df.filter(is_arrival()).select(
        *build_projection("arrival", bucket, bucket + 1)
    )
    departures_df = departure_source_df.filter(is_departure()).select(
        *build_projection("departure", bucket)
    )
    return (
        arrivals_df.join(departures_df, ["train_number", STATION, "slot"])
        .filter(
            seconds_between("scheduled_arrival", "scheduled_departure").between(
                0, MAX_STOP_SECONDS
            )
        )
        .withColumn(
            "dwell_seconds", seconds_between("actual_arrival", "actual_departure")
        )
    )


def match_stops(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Emit each stop, and each corrected version, once both its arrival and departure are received."""
    stopping_df = typed_rows(rows, *EVENT_KEY, "actual_time").filter(
        (is_arrival() | is_departure()) & F.col("train_stopping")
    )
    timestamp_columns = ("scheduled_time", "actual_time")
    truncated_timestamps = {
        name: F.timestamp_seconds(F.unix_seconds(name)) for name in timestamp_columns
    }
    events_df = stopping_df.select(*EVENT_KEY, "actual_time").withColumns(
        truncated_timestamps
    )
    return batch_sink(events_df, warehouse, "stops", store_stops)


def stream_stop_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the stop-matching stream and return the completed stops."""
    warehouse = replay_rows(Feed(spark, data_dir), match_stops, _INPUT_COLUMNS)
    return completed_stops(warehouse).read().drop("batch_id")
