"""Gold tables that are rebuilt with a full refresh."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import (
    DELAY,
    imputed_delay_minutes,
    is_late,
    observed_minutes,
    observed_seconds,
)
from railhouse.functions.times import is_weekend, month_start
from railhouse.plans.events import (
    RUN_KEY,
    STATION,
    drop_nulls,
    latest_events,
    read_events,
    station_names,
    typed_rows,
)
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.warehouse import Warehouse

DAILY_GRAIN = [
    "departure_date",
    STATION,
    "operator_short_code",
    "train_category",
    "event_type",
]
REPORT_FILTERS = ["operator_short_code", "train_category", "month", "is_weekend"]


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def build_daily_aggregate(events: DataFrame) -> DataFrame:
    """Compute counts, sums and maxima at ``DAILY_GRAIN`` that roll up to any coarser grain."""
    return (
        drop_nulls(events, "departure_date")
        .groupBy(*DAILY_GRAIN)
        .agg(
            F.count("*").alias("events"),
            F.count_if("cancelled").alias("cancelled_events"),
            F.count(DELAY).alias("measured_events"),
            F.count_if(is_late()).alias("late_events"),
            _sum_or_zero(DELAY).alias("delay_sum"),
            F.max(DELAY).alias("delay_max"),
        )
    )


def gold_daily_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily aggregate of all events and return the stored table."""
    table = Warehouse.temporary(spark).gold_daily
    table.overwrite(build_daily_aggregate(read_events(spark, data_dir)))
    return table.read()


def build_report_cube(events: DataFrame) -> DataFrame:
    """Build a cube over ``REPORT_FILTERS``; ``level`` is the bitmask of rolled-up columns.

    Events are pre-aggregated by run because the cube expands each input row into sixteen.
    """
    runs = (
        drop_nulls(events, "departure_date")
        .groupBy(*RUN_KEY, "operator_short_code", "train_category")
        .agg(
            F.count("*").alias("events"),
            F.count_if("cancelled").alias("cancelled_events"),
            F.count(DELAY).alias("measured"),
            F.sum(F.col(DELAY).cast("double")).alias("delay_sum"),
        )
        .withColumn("month", month_start("departure_date"))
        .withColumn("is_weekend", is_weekend("departure_date"))
    )
    cube = runs.cube(*REPORT_FILTERS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("events").alias("events"),
        F.count_distinct(*RUN_KEY).alias("runs"),
        F.sum("cancelled_events").alias("cancelled_events"),
        F.try_divide(F.sum("delay_sum"), F.sum("measured")).alias("mean_delay"),
    )
    return cube.select(
        "level", *REPORT_FILTERS, "events", "runs", "cancelled_events", "mean_delay"
    )


def gold_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's filter cube, with exact run counts, and return the stored table."""
    table = Warehouse.temporary(spark).gold_cube
    table.overwrite(build_report_cube(read_events(spark, data_dir)))
    return table.read()


def build_station_year_rollup(bronze: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up row count and mean delay by station and year (level 0), station (1) and overall (2).

    Only one scan is needed: rows with no delay are counted, then imputed with the global mean.
    """
    known_delay = F.coalesce(DELAY, observed_minutes())
    station_year_totals = (
        typed_rows(bronze)
        .withColumns({"known": known_delay, "seconds": observed_seconds()})
        .groupBy(STATION, F.year("departure_date").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("known").isNull()).alias("unknown"),
            _sum_or_zero(F.col("known").cast("double")).alias("known_sum"),
            F.sum(F.col("seconds").cast("double")).alias("second_sum"),
            F.count("seconds").alias("timed"),
        )
    )
    materialized = pin(
        station_year_totals,
        fill=imputed_delay_minutes(F.try_divide(F.sum("second_sum"), F.sum("timed"))),
    )
    delay_sum = F.sum("known_sum") + F.sum("unknown") * float(
        materialized.figures["fill"]
    )
    return (
        materialized.frame.rollup(STATION, "year")
        .agg(
            (F.grouping(STATION) + F.grouping("year")).cast("int").alias("level"),
            F.sum("row_count").alias("row_count"),
            (delay_sum / F.sum("row_count")).alias("mean_delay"),
        )
        .join(station_names(stations), STATION, "left")
        .select("level", STATION, "year", "station_name", "row_count", "mean_delay")
    )


def gold_station_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station and year rollup of all rows and return the stored table."""
    feed = Feed(spark, data_dir)
    table = Warehouse.temporary(spark).gold_station_year
    table.overwrite(build_station_year_rollup(feed.rows(), feed.stations()))
    return table.read()


def rebuild_gold(bronze: DataFrame, stations: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite all three gold tables, deduplicating rows into events only once."""
    with Scratch(warehouse.spark, "events") as scratch:
        events = scratch.pin(latest_events(bronze)).frame
        warehouse.gold_daily.overwrite(build_daily_aggregate(events))
        warehouse.gold_cube.overwrite(build_report_cube(events))
    warehouse.gold_station_year.overwrite(build_station_year_rollup(bronze, stations))
