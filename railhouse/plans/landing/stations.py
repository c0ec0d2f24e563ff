"""Export the lookup table that provides names for the station dimension."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.sources.feed import Feed
from railhouse.sources.scratch import create_retained_scratch
from railhouse.sources.station_csv import read_station_csv, write_station_csv


def export_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write station names and codes to CSV, then read them back and return the result."""
    stations = Feed(spark, data_dir).table("stations")
    output_dir = create_retained_scratch(spark, "lookup").folder
    return read_station_csv(spark, write_station_csv(stations, output_dir))
