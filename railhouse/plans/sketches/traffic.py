"""Distinct train and run counts for any period, from one HyperLogLog sketch per station and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import month_start
from railhouse.plans.events import STATION, typed_rows
from railhouse.sources.feed import Feed
from railhouse.sources.warehouse import Warehouse

# Each sketch has at most 2**14 registers (16 kB), giving a standard error of 0.8%.
LOG2_REGISTERS = 14


def build_daily_train_sketches(bronze: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of train numbers per station and service day."""
    rows = typed_rows(bronze, STATION, "departure_date")
    sketch = F.hll_sketch_agg("train_number", LOG2_REGISTERS)
    return rows.groupBy(STATION, "departure_date").agg(sketch.alias("sketch"))


def estimate_traffic(sketches: DataFrame) -> DataFrame:
    """Estimate distinct runs and trains per station, by month and over the whole input period.

    A run is one train on one day, so run counts are additive across days, while distinct train
    counts require a union of the sketches.
    """
    by_month = sketches.withColumn("month", month_start("departure_date"))
    return by_month.groupingSets([[STATION, "month"], [STATION]], STATION, "month").agg(
        F.sum(F.hll_sketch_estimate("sketch")).alias("runs"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trains"),
    )


def approx_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily sketches, then estimate monthly and all-time counts from them alone."""
    sketches = build_daily_train_sketches(Feed(spark, data_dir).rows())
    return estimate_traffic(
        Warehouse.temporary(spark).publish("station_day_trains", sketches)
    )
