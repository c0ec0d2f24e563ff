"""Streaming upserts into a fact table and its station dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from railhouse.operators.merge import upsert
from railhouse.plans.events import EVENT_SORT_KEY, RAW_EVENT_KEY, keyed_rows
from railhouse.plans.star.dimensions import (
    STATIONS,
    extend_dimension,
    with_surrogate_key,
)
from railhouse.schemas import INT, struct
from railhouse.sources.feed import Feed
from railhouse.sources.table import Table
from railhouse.sources.warehouse import (
    BY_SCHEDULED_DAY,
    EVENT_IDENTITY,
    EVENT_VERSION,
    Warehouse,
)
from railhouse.streaming.runtime import batch_sink, replay_rows

_INPUT_COLUMNS = [
    *RAW_EVENT_KEY,
    "row_id",
    "actualTime",
    "differenceInMinutes",
    "cancelled",
]


def live_events(warehouse: Warehouse) -> Table:
    """Return the table of each event's latest version, with its station's surrogate key."""
    schema = struct(EVENT_IDENTITY, struct(station_id=INT), EVENT_VERSION)
    return warehouse.table("fact_live_events", schema, BY_SCHEDULED_DAY)


def store_events(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Add the batch's new stations in one pass, then upsert its events in a second."""
    extend_dimension(STATIONS, batch, warehouse, load_no=batch_id + 1)
    upsert(
        live_events(warehouse),
        with_surrogate_key(batch, STATIONS, warehouse),
        EVENT_SORT_KEY,
        "row_id",
    )


def upsert_events(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add new stations to the dimension, then upsert events, keeping the highest ``row_id``."""
    return batch_sink(
        keyed_rows(rows.select(*_INPUT_COLUMNS)), warehouse, "live_events", store_events
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows into the fact table, applying corrections, and return the table."""
    return live_events(
        replay_rows(Feed(spark, data_dir), upsert_events, _INPUT_COLUMNS)
    ).read()
