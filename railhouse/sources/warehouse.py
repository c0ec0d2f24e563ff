"""Schemas and partitioning for the tables of the bronze, silver, star and gold layers."""

import hashlib
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from railhouse import schemas
from railhouse.functions.times import utc_date, week_start
from railhouse.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LINEAGE,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from railhouse.sources.scratch import create_retained_scratch
from railhouse.sources.table import Partitioning, Table

SILVER_ROW = struct(
    cancelled=BOOLEAN,
    departure_date=DATE,
    train_number=LONG,
    train_category=STRING,
    train_type=STRING,
    commuter_line_id=STRING,
    station_short_code=STRING,
    train_stopping=BOOLEAN,
    commercial_stop=BOOLEAN,
    event_type=STRING,
    scheduled_time=TIMESTAMP,
    actual_time=TIMESTAMP,
    difference_in_minutes=INT,
    operator_uic_code=INT,
    operator_short_code=STRING,
    event_nk=STRING,
    actual_hour=INT,
)

STATION_ROW = struct(station_short_code=STRING, station_id=INT, stationName=STRING)

OPERATOR_ROW = struct(operator_short_code=STRING, operator_id=INT)

TRAIN_ROW = struct(
    train_number=LONG,
    train_category=STRING,
    train_type=STRING,
    commuter_line_id=STRING,
    train_id=INT,
)

CALENDAR_ROW = struct(
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    weekday=INT,
    weekday_name=STRING,
    is_weekend=BOOLEAN,
    week_number=INT,
    quarter=INT,
    date_id=INT,
)

FACT_ROW = struct(
    event_nk=STRING,
    cancelled=BOOLEAN,
    event_type=STRING,
    train_stopping=BOOLEAN,
    commercial_stop=BOOLEAN,
    scheduled_date=DATE,
    scheduled_time=TIMESTAMP,
    actual_time=TIMESTAMP,
    difference_in_minutes=INT,
    actual_hour=INT,
    station_id=INT,
    operator_id=INT,
    train_id=INT,
    date_id=INT,
)

# The natural key of an arrival or departure, stable across redeliveries.
EVENT_IDENTITY = struct(
    train_number=LONG,
    station_short_code=STRING,
    event_type=STRING,
    scheduled_time=TIMESTAMP,
)

# Columns that a later delivery of the same event may update.
EVENT_VERSION = struct(
    row_id=LONG, actual_time=TIMESTAMP, difference_in_minutes=LONG, cancelled=BOOLEAN
)

DAILY_ROW = struct(
    departure_date=DATE,
    station_short_code=STRING,
    operator_short_code=STRING,
    train_category=STRING,
    event_type=STRING,
    events=LONG,
    cancelled_events=LONG,
    measured_events=LONG,
    late_events=LONG,
    delay_sum=LONG,
    delay_max=LONG,
)

CUBE_ROW = struct(
    level=INT,
    operator_short_code=STRING,
    train_category=STRING,
    month=DATE,
    is_weekend=BOOLEAN,
    events=LONG,
    runs=LONG,
    cancelled_events=LONG,
    mean_delay=DOUBLE,
)

STATION_YEAR_ROW = struct(
    level=INT,
    station_short_code=STRING,
    year=INT,
    station_name=STRING,
    row_count=LONG,
    mean_delay=DOUBLE,
)

STATION_DAY = struct(station_short_code=STRING, scheduled_date=DATE)
STATION_DAY_MEASURES = struct(
    events=LONG, measured_events=LONG, delay_sum=LONG, delay_max=LONG
)

# Partial aggregates per scheduled week and report page bar, with the source fact files' version.
PAGE_SUMS = struct(
    week=DATE,
    panel=STRING,
    label=STRING,
    events=LONG,
    cancelled_events=LONG,
    measured_events=LONG,
    late_events=LONG,
    delay_sum=LONG,
    delay_max=INT,
    fact_version=LONG,
)

# A silver batch version submitted to the star load, and its service days missing from the calendar.
_BATCH_LOG = struct(
    batch=STRING,
    version=LONG,
    first_waiting=DATE,
    last_waiting=DATE,
    load_no=INT,
    waiting_days=ArrayType(DATE),
)

_LOAD_LOG = struct(file_path=STRING, processed_at=TIMESTAMP, load_no=INT)
_AUDIT_COLUMNS = struct(load_no=INT, updated_at=TIMESTAMP)


def file_key() -> Column:
    """Hash each row's landing file path into a value that is safe as a directory name."""
    return F.md5("file_path")


def file_keys(paths: Iterable[str]) -> list[str]:
    """Compute the ``file_key`` of each path on the driver."""
    return [
        hashlib.md5(path.encode(), usedforsecurity=False).hexdigest() for path in paths
    ]


def by_week_of_time(column: str) -> Partitioning:
    """Partition by the week (Monday to Sunday, UTC) of a timestamp column."""
    return Partitioning(
        "week", DATE, lambda: week_start(utc_date(column)), regroup=True
    )


def by_week_of_day(column: str) -> Partitioning:
    """Partition by the week (Monday to Sunday) of a date column."""
    return Partitioning("week", DATE, lambda: week_start(column), regroup=True)


def by_day_of_time(column: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", DATE, lambda: utc_date(column), regroup=True)


def weeks_between(start_date: date, end_date: date) -> list[date]:
    """Return the weekly partition values (Mondays) covering an inclusive date range."""
    monday = start_date - timedelta(days=start_date.weekday())
    return [
        monday + timedelta(days=days)
        for days in range(0, (end_date - monday).days + 1, 7)
    ]


# Each load writes its own partitions, so retrying an interrupted load creates no duplicates.
BY_FILE = Partitioning("file_key", STRING, file_key)
BY_BATCH = Partitioning("batch", STRING)

# The scheduled time is part of the natural key, so an event never changes partition and a merge
# needs only the partitions that its batch touches. Scan-heavy tables are partitioned by week, and
# frequently updated tables by day.
BY_SCHEDULED_WEEK = by_week_of_time("scheduled_time")
BY_SCHEDULED_DAY = by_day_of_time("scheduled_time")

# Event keys make a silver file several times larger than its task's bronze input. As a single row
# group it would be read by one task, regardless of the scan's split size.
_SILVER_ROW_GROUP_BYTES = 4 << 20


class Warehouse:
    """All tables under one root directory."""

    portable = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parameters = self.table("run_parameters", schemas.RUN_PARAMETERS)

        self.bronze = self.table("bronze", schemas.BRONZE, BY_FILE)
        self.bronze_log = self.table(
            "bronze_log", struct(schemas.BRONZE_LOG, last_row_id=LONG)
        )

        silver = self.table(
            "silver", struct(LINEAGE, SILVER_ROW, batch=STRING), BY_BATCH
        )
        self.silver = replace(silver, row_group_bytes=_SILVER_ROW_GROUP_BYTES)
        self.silver_log = self.table(
            "silver_log", struct(schemas.SILVER_LOG, file_path=STRING)
        )

        self.dim_stations = self.table(
            "dim_stations", struct(STATION_ROW, _AUDIT_COLUMNS)
        )
        self.dim_operators = self.table(
            "dim_operators", struct(OPERATOR_ROW, _AUDIT_COLUMNS)
        )
        self.dim_trains = self.table("dim_trains", struct(TRAIN_ROW, _AUDIT_COLUMNS))
        self.dim_date = self.table(
            "dim_date", struct(CALENDAR_ROW, added_on=DATE, updated_at=TIMESTAMP)
        )

        self.fact_trains = self.table(
            "fact_trains",
            struct(LINEAGE, FACT_ROW, load_no=INT, first_load=INT),
            BY_SCHEDULED_WEEK,
        )
        self.star_log = self.table("star_log", _LOAD_LOG)
        self.star_offers = self.table("star_offers", _BATCH_LOG)

        self.fact_events = self.table(
            "fact_events",
            struct(
                EVENT_IDENTITY,
                EVENT_VERSION,
                file_path=STRING,
                load_no=INT,
                action=STRING,
            ),
            BY_SCHEDULED_DAY,
        )
        self.fact_events_log = self.table("fact_events_log", _LOAD_LOG)

        self.gold_daily = self.table("gold_daily", DAILY_ROW)
        self.gold_cube = self.table("gold_cube", CUBE_ROW)
        self.gold_station_year = self.table("gold_station_year", STATION_YEAR_ROW)
        self.gold_station_days = self.table(
            "gold_station_days",
            struct(STATION_DAY, STATION_DAY_MEASURES, load_no=INT, state=STRING),
            by_week_of_day("scheduled_date"),
        )
        self.gold_page = self.table("gold_page", PAGE_SUMS, Partitioning("week", DATE))
        self.gold_log = self.table("gold_log", _LOAD_LOG)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, create_retained_scratch(spark, "warehouse").folder)

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Define a table under the warehouse root."""
        return Table(self.spark, self.root, name, schema, partitioning, self.portable)

    def publish(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite the derived table ``name`` with ``df`` and read it back."""
        table = self.table(name, struct(df.schema), partitioning)
        table.overwrite(df)
        return table.read()

    def star(self) -> list[Table]:
        """Return the fact table and its four dimension tables."""
        dimensions = [
            self.dim_stations,
            self.dim_operators,
            self.dim_trains,
            self.dim_date,
        ]
        return [self.fact_trains, *dimensions]

    def layers(self) -> list[Table]:
        """Return the tables of all four layers, including logs and run parameters."""
        return [table for table in vars(self).values() if isinstance(table, Table)]


class LandingZone(Warehouse):
    """A directory of datasets shared with other tools, written as Snappy Parquet for compatibility."""

    portable = True
