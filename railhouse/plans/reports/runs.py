"""Reports based on train runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.flags import is_true
from railhouse.functions.times import DAY, HOUR, time_bucket, week_start
from railhouse.plans.events import (
    OPERATOR,
    RUN_KEY,
    STATION,
    EVENT_ORDER,
    drop_nulls,
    is_departure,
    read_events,
)


def summarize_runs(events: DataFrame) -> DataFrame:
    """Summarize each run's endpoints, route (station codes joined by ``>``), delays and counts.

    Events are pre-aggregated by hour, so only route segments, rather than all of a run's events,
    are collected into a single row.
    """
    event = F.struct(*EVENT_ORDER, DELAY)
    hourly_stats = (
        drop_nulls(events, "departure_date")
        .groupBy(*RUN_KEY, time_bucket("scheduled_time", HOUR).alias("slot"))
        .agg(
            F.sort_array(F.collect_list(event)).alias("ordered"),
            F.max(DELAY).alias("max_delay"),
            F.count("*").alias("events"),
            F.count_if("cancelled").alias("cancelled_events"),
        )
    )
    segment = F.struct(
        "slot",
        _drop_consecutive_duplicates(F.col("ordered")).alias("visits"),
        F.element_at("ordered", 1).alias("first"),
        F.element_at("ordered", -1).alias("last"),
    )
    runs = hourly_stats.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.max("max_delay").alias("max_delay"),
        F.sum("events").alias("events"),
        F.sum("cancelled_events").alias("cancelled_events"),
    )
    first_event = F.element_at("pieces", 1)["first"]
    last_event = F.element_at("pieces", -1)["last"]
    return runs.withColumn("visits", F.flatten("pieces.visits")).select(
        *RUN_KEY,
        first_event[STATION].alias("origin"),
        last_event[STATION].alias("destination"),
        F.array_join(_drop_consecutive_duplicates(F.col("visits"))[STATION], ">").alias(
            "route"
        ),
        first_event["scheduled_time"].alias("scheduled_start"),
        last_event["scheduled_time"].alias("scheduled_end"),
        first_event[DELAY].alias("start_delay"),
        last_event[DELAY].alias("end_delay"),
        "max_delay",
        "events",
        "cancelled_events",
    )


def _drop_consecutive_duplicates(visits: Column) -> Column:
    def station_changed(visit: Column, index: Column) -> Column:
        return ~visit[STATION].eqNullSafe(F.get(visits, index - 1)[STATION])

    return F.transform(
        F.filter(visits, station_changed), lambda x: F.struct(x[STATION].alias(STATION))
    )


def train_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row per run with its route, scheduled times, and start and end delays."""
    return summarize_runs(read_events(spark, data_dir))


def weekly_cancellations(events: DataFrame) -> DataFrame:
    """Count fully and partly cancelled runs and cancelled departures per week and operator.

    Each run is attributed to the operator of its first event.
    """
    is_cancelled_departure = (
        is_departure() & F.col("cancelled") & F.col("commercial_stop")
    )
    runs = (
        drop_nulls(events, "departure_date")
        .groupBy(*RUN_KEY)
        .agg(
            F.min_by(OPERATOR, F.struct(*EVENT_ORDER)).alias(OPERATOR),
            F.bool_and(is_true("cancelled")).alias("all_cancelled"),
            F.bool_or(is_true("cancelled")).alias("some_cancelled"),
            F.count_if(is_cancelled_departure).alias("lost_departures"),
        )
    )
    return runs.groupBy(week_start("departure_date").alias("week_start"), OPERATOR).agg(
        F.count("*").alias("runs"),
        F.count_if("all_cancelled").alias("fully_cancelled"),
        F.count_if(F.col("some_cancelled") & ~F.col("all_cancelled")).alias(
            "partly_cancelled"
        ),
        F.sum("lost_departures").alias("lost_departures"),
    )


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cancellations of scheduled traffic per operator."""
    return weekly_cancellations(read_events(spark, data_dir))


def daily_peaks(events: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trains, and its time, per operator and UTC day.

    Starts and ends are aggregated to a net change per second before the running sum, so a window
    partition has at most 86,400 rows regardless of how many trains the operator runs.
    """
    epoch_seconds = F.unix_seconds("scheduled_time")
    run_intervals = (
        drop_nulls(events, OPERATOR, "departure_date")
        .filter(~is_true("cancelled"))
        .groupBy(OPERATOR, *RUN_KEY)
        .agg(F.min(epoch_seconds).alias("start"), F.max(epoch_seconds).alias("end"))
        .filter(F.col("start") < F.col("end"))
    )

    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    midnight = F.col("day") * DAY
    start_delta = F.struct(
        F.greatest("start", midnight).alias("second"), F.lit(1).alias("change")
    )
    end_delta = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    deltas = (
        run_intervals.withColumn("day", F.explode(days))
        .select(OPERATOR, "day", F.inline(F.array(start_delta, end_delta)))
        .filter(F.col("second") < midnight + DAY)
        .groupBy(OPERATOR, "day", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
    )

    active_trains = F.sum("change").over(
        Window.partitionBy(OPERATOR, "day").orderBy("second")
    )
    peak_second = F.min_by("second", F.struct(-F.col("under_way"), "second"))
    return (
        deltas.withColumn("under_way", active_trains)
        .groupBy(OPERATOR, "day")
        .agg(
            F.sum("entered").alias("trains"),
            F.max("under_way").alias("peak_trains"),
            F.timestamp_seconds(peak_second).alias("peak_time"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
    )


def peak_trains_in_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's daily peak number of concurrently scheduled trains."""
    return daily_peaks(read_events(spark, data_dir))
