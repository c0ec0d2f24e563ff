"""Approximate delay statistics from bronze: single scan, no deduplication, bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late
from railhouse.functions.times import utc_hour, week_start
from railhouse.plans.events import STATION, typed_rows
from railhouse.sources.feed import Feed

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def weekly_quantiles(bronze: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate delay quantiles per operator and week, within a relative ``rank_error``."""
    rows = typed_rows(bronze, DELAY, "departure_date")
    estimates = F.percentile_approx(
        DELAY, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    weekly = rows.groupBy(
        "operator_short_code", week_start("departure_date").alias("week_start")
    )
    return weekly.agg(
        F.count("*").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost estimate of each operator's weekly median and tail delays."""
    return weekly_quantiles(Feed(spark, data_dir).rows())


def frequent_late_hours(bronze: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the (station, UTC hour) pairs that account for at least ``share`` of all late rows.

    A frequent-items sketch with n counters has an error of at most 3.5/n of the row count. It is
    sized for an error of ``share / 4`` and filtered at ``0.75 * share``, so no pair that reaches
    ``share`` is missed and no pair below ``share / 2`` is reported.
    """
    rows = typed_rows(bronze, STATION, "scheduled_time")
    item = F.concat(
        F.lpad(utc_hour("scheduled_time").cast("string"), 2, "0"), F.col(STATION)
    )
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(3.5 / (share / 4))
    sketch = rows.filter(is_late()).agg(
        F.call_function("approx_top_k", item, F.lit(top_k), F.lit(num_counters)).alias(
            "top"
        ),
        F.count("*").alias("total_rows"),
    )
    return (
        sketch.select(F.inline("top"), "total_rows")
        .filter(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .select(
            F.substr("item", F.lit(3)).alias(STATION),
            F.left("item", F.lit(2)).cast("int").alias("hour"),
            F.col("count").alias("late_rows"),
            "total_rows",
        )
    )


def approx_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations and hours where trains are most often reported late, in bounded memory."""
    return frequent_late_hours(Feed(spark, data_dir).rows())
