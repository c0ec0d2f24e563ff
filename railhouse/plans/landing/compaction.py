"""Compact many small daily files into a few large files per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.errors import RowCountMismatch
from railhouse.functions.times import parse_date
from railhouse.operators.concurrency import run_concurrently
from railhouse.schemas import DATE, INT
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Partitioning
from railhouse.sources.warehouse import LandingZone, Warehouse

BY_DAY = Partitioning("day", DATE, lambda: parse_date("departureDate"), regroup=True)
BY_YEAR = Partitioning("year", INT, regroup=True)


def compact_by_year(daily: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``yearly`` table with the rows of ``daily`` and return the stored table.

    Files are split at Spark's advisory partition size, so a large year is written by many tasks
    to many files and a small year to one. Rows without a valid date go to the null year partition.
    """
    with_year = daily.withColumn("year", F.year(parse_date("departureDate")))
    landing_zone = LandingZone(warehouse.spark, warehouse.root)
    input_count, yearly = run_concurrently(
        daily.count, lambda: landing_zone.publish("yearly", with_year, BY_YEAR)
    )
    if (output_count := yearly.count()) != input_count:
        raise RowCountMismatch(
            f"compaction read {input_count} rows and stored {output_count}"
        )
    return yearly


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows as daily files, compact them, and return summary statistics per year."""
    with Scratch(spark, "daily") as scratch:
        rows = Feed(spark, data_dir).rows()
        daily = LandingZone(spark, scratch.folder).publish("daily", rows, BY_DAY)
        yearly = compact_by_year(daily, Warehouse.temporary(spark))
    runs = yearly.groupBy("year", "departureDate", "trainNumber").agg(
        F.count("*").alias("row_count"), F.sum("differenceInMinutes").alias("delay_sum")
    )
    departure_date = parse_date("departureDate")
    return runs.groupBy("year").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct(departure_date).alias("days"),
        F.min(departure_date).alias("first_date"),
        F.max(departure_date).alias("last_date"),
        F.count_distinct("trainNumber").alias("trains"),
        F.coalesce(F.sum("delay_sum"), F.lit(0)).alias("delay_sum"),
    )
