"""Core entities shared by most jobs: rows, events, runs, legs and stops.

* A *row* is one feed record of an arrival or departure. The feed has duplicates and corrections.
* An *event* is the latest row for a train number, station, type and scheduled time.
* A *run* is the events of one train number and service day, in travel order.
* A *leg* is a departure directly followed in its run by an arrival at another station.
* A *stop* is an arrival directly followed in its run by a departure from the same station.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.flags import is_missing, is_true
from railhouse.functions.times import HOUR, parse_date, parse_time, time_bucket
from railhouse.operators.latest import latest_per_key
from railhouse.operators.merge import deduplicate_for_table
from railhouse.operators.sequences import with_previous_row
from railhouse.sources.feed import Feed
from railhouse.sources.table import Table
from railhouse.sources.warehouse import EVENT_IDENTITY

STATION = "station_short_code"
OPERATOR = "operator_short_code"
EVENT_KEY = EVENT_IDENTITY.names
RUN_KEY = ["train_number", "departure_date"]
EVENT_ORDER = ["scheduled_time", "event_type", STATION]

# The event key using source column names, and in the sort order most incoming data already has.
RAW_EVENT_KEY = ["trainNumber", "stationShortCode", "type", "scheduledTime"]
EVENT_SORT_KEY = ["train_number", *EVENT_ORDER]

# Maps feed column names to warehouse column names.
COLUMN_NAMES = {
    "departureDate": "departure_date",
    "trainNumber": "train_number",
    "trainCategory": "train_category",
    "trainType": "train_type",
    "commuterLineID": "commuter_line_id",
    "stationShortCode": "station_short_code",
    "type": "event_type",
    "trainStopping": "train_stopping",
    "commercialStop": "commercial_stop",
    "scheduledTime": "scheduled_time",
    "actualTime": "actual_time",
    "differenceInMinutes": "difference_in_minutes",
    "operatorUICCode": "operator_uic_code",
    "operatorShortCode": "operator_short_code",
    "cancelled": "cancelled",
}

_PARSERS = {
    "departure_date": parse_date,
    "scheduled_time": parse_time,
    "actual_time": parse_time,
}


def is_arrival() -> Column:
    """Return whether a typed row is an arrival, using an exact match on the event type."""
    return F.col("event_type") == "ARRIVAL"


def is_departure() -> Column:
    """Return whether a typed row is a departure, using an exact match on the event type."""
    return F.col("event_type") == "DEPARTURE"


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that can be pushed down."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def typed_rows(bronze: DataFrame, *required_columns: str) -> DataFrame:
    """Rename the landing columns and parse dates and times; other columns pass through.

    Rows with a null in any of ``required_columns`` (given by their new names) are dropped.
    """
    df = bronze.withColumnsRenamed(COLUMN_NAMES)
    columns_to_parse = [name for name in df.columns if name in _PARSERS]
    df = df.withColumns({name: _PARSERS[name](name) for name in columns_to_parse})
    # The explode blocks predicate pushdown below the projection, which would parse strings twice.
    for name in filter(_PARSERS.get, required_columns):
        df = df.withColumn(name, F.explode(F.array(name)))
    return drop_nulls(df, *required_columns) if required_columns else df


def keyed_rows(bronze: DataFrame) -> DataFrame:
    """Return typed rows with a non-null station, event type and scheduled time."""
    return typed_rows(bronze, STATION, "event_type", "scheduled_time")


def latest_events(bronze: DataFrame, target_table: Table | None = None) -> DataFrame:
    """Deduplicate to the latest row per event, matching the layout of ``target_table`` if given."""
    if target_table:
        return deduplicate_for_table(
            target_table, keyed_rows(bronze), EVENT_SORT_KEY, "row_id"
        )
    return latest_per_key(keyed_rows(bronze), EVENT_SORT_KEY, "row_id")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed in ``data_dir`` and return its deduplicated events."""
    return latest_events(Feed(spark, data_dir).rows())


def filter_passenger_stops(events: DataFrame) -> DataFrame:
    """Keep events at commercial stops that have a departure date and are not cancelled."""
    return drop_nulls(events, "departure_date").filter(
        F.col("commercial_stop") & ~is_true("cancelled")
    )


def legs(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per leg: the arrival's ``columns``, with the departure's in ``previous``."""
    station_changed = F.col(STATION) != F.col(f"previous.{STATION}")
    return (
        _pair_consecutive_events(events, columns)
        .filter(
            is_arrival()
            & (F.col("previous.event_type") == "DEPARTURE")
            & station_changed
        )
        .withColumn("from_station", F.col(f"previous.{STATION}"))
        .withColumnRenamed(STATION, "to_station")
    )


def stops(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stop: the departure's ``columns``, with the arrival's in ``previous``."""
    same_station = F.col(STATION) == F.col(f"previous.{STATION}")
    after_arrival = F.col("previous.event_type") == "ARRIVAL"
    return _pair_consecutive_events(events, columns).filter(
        is_departure() & after_arrival & same_station
    )


def _pair_consecutive_events(events: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    run_events = drop_nulls(events, "departure_date").select(
        *RUN_KEY, *EVENT_ORDER, *columns
    )
    return with_previous_row(
        run_events, RUN_KEY, EVENT_ORDER, time_bucket("scheduled_time", HOUR)
    )


def station_names(stations: DataFrame, output_col: str = "station_name") -> DataFrame:
    """Return the lexicographically smallest non-empty name for each station code."""
    named_stations = stations.filter(~is_missing("stationName"))
    by_code = named_stations.groupBy(F.col("stationShortCode").alias(STATION))
    return by_code.agg(F.min("stationName").alias(output_col))
