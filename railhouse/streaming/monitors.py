"""Live metrics per station and per train run, computed as stateful aggregations.

Each micro-batch emits the results that it updated. A result's report count increases
monotonically, so it serves as the version column for upserts into the target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railhouse.functions.delays import DELAY, is_late
from railhouse.operators.merge import upsert
from railhouse.plans.events import RUN_KEY, STATION, typed_rows
from railhouse.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from railhouse.sources.feed import Feed
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse, by_week_of_day, by_week_of_time
from railhouse.streaming.runtime import (
    batch_sink,
    batch_table,
    write_batch,
    replay_rows,
)

_WINDOW_INPUT_COLUMNS = ["stationShortCode", "actualTime", "differenceInMinutes"]
_STATUS_INPUT_COLUMNS = [
    *_WINDOW_INPUT_COLUMNS,
    "row_id",
    "trainNumber",
    "departureDate",
    "type",
]

STATION_WINDOW = struct(
    station_short_code=STRING,
    window_start=TIMESTAMP,
    reports=LONG,
    late_reports=LONG,
    mean_delay=DOUBLE,
    max_delay=LONG,
)

RUN_STATUS = struct(
    train_number=LONG,
    departure_date=DATE,
    last_station=STRING,
    last_type=STRING,
    last_time=TIMESTAMP,
    current_delay=LONG,
    worst_delay=LONG,
    reports=LONG,
)


def station_windows(warehouse: Warehouse) -> Table:
    """Return the table of the latest metrics per station and window."""
    return warehouse.table(
        "station_windows", STATION_WINDOW, by_week_of_time("window_start")
    )


def store_windows(changed: DataFrame, _batch_id: int, warehouse: Warehouse) -> None:
    """Upsert the windows updated by a batch."""
    upsert(station_windows(warehouse), changed, ["window_start", STATION], "reports")


def monitor_stations(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate reported delays per station over 60-minute windows sliding every 30 minutes."""
    window = F.window("actual_time", "60 minutes", "30 minutes")
    window_metrics = (
        typed_rows(rows, STATION, "actual_time")
        .select(STATION, DELAY, window.alias("window"))
        .groupBy(STATION, F.col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_late()).alias("late_reports"),
            F.avg(DELAY).alias("mean_delay"),
            F.max(DELAY).alias("max_delay"),
        )
    )
    return batch_sink(
        window_metrics, warehouse, "station_windows", store_windows, mode="update"
    )


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows through the station monitor, and return the stored windows."""
    warehouse = replay_rows(
        Feed(spark, data_dir), monitor_stations, _WINDOW_INPUT_COLUMNS
    )
    return station_windows(warehouse).read()


def status_board(warehouse: Warehouse) -> Table:
    """Return the table of each train run's latest status."""
    return warehouse.table("status_board", RUN_STATUS, by_week_of_day("departure_date"))


def status_changes(warehouse: Warehouse) -> Table:
    """Return the status board's per-batch changelog table, for downstream consumers."""
    return batch_table(warehouse, "status_changes", RUN_STATUS)


def store_statuses(changed: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Write a batch's updated runs to the changelog, then upsert them into the status board."""
    changelog = status_changes(warehouse)
    write_batch(changelog, changed, batch_id)
    upsert(status_board(warehouse), changelog.read([batch_id]), RUN_KEY, "reports")


def track_runs(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track each run's last known position and delay in the status board and its changelog."""
    latest = F.max(F.struct("actual_time", "row_id", STATION, "event_type", DELAY))
    statuses = (
        typed_rows(rows, STATION, "departure_date", "actual_time")
        .groupBy(*RUN_KEY)
        .agg(
            latest[STATION].alias("last_station"),
            latest["event_type"].alias("last_type"),
            latest["actual_time"].alias("last_time"),
            latest[DELAY].alias("current_delay"),
            F.max(DELAY).alias("worst_delay"),
            F.count("*").alias("reports"),
        )
    )
    return batch_sink(
        statuses, warehouse, "status_board", store_statuses, mode="update"
    )


def stream_train_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows through the run tracker, and return the final status board."""
    return status_board(
        replay_rows(Feed(spark, data_dir), track_runs, _STATUS_INPUT_COLUMNS)
    ).read()
