"""Station-level delay reports.

Every report pre-aggregates events per station and day, month or delay value before sorting, so
busy stations do not cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late, non_negative_delay
from railhouse.functions.times import month_start
from railhouse.operators.quantiles import histogram, percentile
from railhouse.plans.events import (
    STATION,
    drop_nulls,
    is_arrival,
    read_events,
    station_names,
)
from railhouse.sources.feed import Feed

TRAILING_DAYS = (7, 28)


def rank_stations_by_delay(
    events: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` stations by arrival delay, with their share of the total."""
    arrivals = drop_nulls(events, "departure_date", DELAY).filter(is_arrival())
    monthly_totals = arrivals.groupBy(
        month_start("departure_date").alias("month"), STATION
    ).agg(
        F.count("*").alias("arrivals"),
        F.sum(non_negative_delay()).alias("delay_minutes"),
    )
    month_window = Window.partitionBy("month")
    ranking_columns = {
        "rank": F.row_number().over(
            month_window.orderBy(F.desc("delay_minutes"), STATION)
        ),
        "month_share": F.try_divide(
            "delay_minutes", F.sum("delay_minutes").over(month_window)
        ),
    }
    return (
        monthly_totals.withColumns(ranking_columns)
        .filter(F.col("rank") <= top_n)
        .join(station_names(stations), STATION, "left")
        .select(
            "month",
            "rank",
            STATION,
            "station_name",
            "arrivals",
            "delay_minutes",
            "month_share",
        )
    )


def worst_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten stations with the highest total arrival delay in each month."""
    return rank_stations_by_delay(
        read_events(spark, data_dir), Feed(spark, data_dir).stations()
    )


def delay_distribution(events: DataFrame) -> DataFrame:
    """Compute min, max and exact, non-interpolated delay percentiles per station and event type."""
    group_keys = [STATION, "event_type"]
    delay_histogram = histogram(drop_nulls(events, DELAY), group_keys, DELAY)
    return delay_histogram.groupBy(*group_keys).agg(
        F.sum("frequency").alias("events"),
        F.min(DELAY).alias("min_delay"),
        *(percentile(DELAY, percent).alias(f"p{percent}") for percent in (50, 90, 99)),
        F.max(DELAY).alias("max_delay"),
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail delays per station, which the mean alone does not show."""
    return delay_distribution(read_events(spark, data_dir))


def trailing_punctuality(events: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day on-time arrival rates per station and day."""
    arrivals = drop_nulls(events, "departure_date", DELAY).filter(is_arrival())
    daily = arrivals.groupBy(STATION, "departure_date").agg(
        F.count("*").alias("arrivals"), F.count_if(~is_late()).alias("on_time")
    )

    # Fill date gaps with zero-count rows up to the next day that has arrivals.
    station_window = Window.partitionBy(STATION)
    next_day = F.lead("departure_date").over(station_window.orderBy("departure_date"))
    has_arrivals = (F.col("offset") == 0).cast("long")
    gap_filled = (
        daily.withColumn(
            "days", F.coalesce(F.datediff(next_day, "departure_date"), F.lit(1))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("day", F.date_add("departure_date", "offset"))
        .withColumns(
            {name: F.col(name) * has_arrivals for name in ("arrivals", "on_time")}
        )
    )

    count_columns, rate_columns = [], []
    for days in TRAILING_DAYS:
        window = station_window.orderBy("day").rowsBetween(1 - days, 0)
        arrival_count = F.sum("arrivals").over(window)
        on_time_count = F.sum("on_time").over(window)
        count_columns.append(arrival_count.alias(f"arrivals_{days}d"))
        rate_columns.append(
            F.try_divide(on_time_count, arrival_count).alias(f"on_time_{days}d")
        )
    return gap_filled.select(STATION, "day", "arrivals", *count_columns, *rate_columns)


def rolling_station_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling punctuality per station, including days without arrivals."""
    return trailing_punctuality(read_events(spark, data_dir))


def unusual_days(events: DataFrame, threshold: float = 5) -> DataFrame:
    """Find outlier days on which a station's total delay is far above its daily median.

    The score is the deviation from the median divided by the median absolute deviation (MAD).
    The divisor is clamped to a minimum of one minute.
    """
    measured_events = drop_nulls(events, "departure_date", DELAY)
    daily = measured_events.groupBy(STATION, "departure_date").agg(
        F.sum(non_negative_delay()).alias("delay_minutes")
    )
    station_window = Window.partitionBy(STATION)
    deviation = F.col("delay_minutes") - F.col("median_minutes")
    return (
        daily.withColumn(
            "median_minutes", F.percentile("delay_minutes", 0.5).over(station_window)
        )
        .withColumn("mad", F.percentile(F.abs(deviation), 0.5).over(station_window))
        .withColumn("score", deviation / F.greatest("mad", F.lit(1.0)))
        .filter(F.col("score") > threshold)
    )


def station_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days with an anomalously high total delay at each station."""
    return unusual_days(read_events(spark, data_dir))
