"""Find station codes missing from the station register and suggest corrections.

Codes are matched exactly everywhere else, so each misspelling is reported as a separate station.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.events import STATION, typed_rows
from railhouse.schemas import STRING
from railhouse.sources.feed import Feed


def unknown_codes(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Return each unregistered station code with its row count and service date range.

    ``suggested_code`` is the smallest registered code that matches after trimming and normalizing
    case and Unicode form. If it is null, the station is missing from the register.
    """
    registered_codes = register.select(F.col("stationShortCode").alias(STATION))
    suggested_codes = (
        registered_codes.withColumn("plain", _normalised_station_code())
        .groupBy("plain")
        .agg(F.min(STATION).alias("suggested_code"))
    )
    return (
        typed_rows(bronze, STATION)
        .groupBy(STATION)
        .agg(
            F.count("*").alias("row_count"),
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
        )
        .join(registered_codes, STATION, "left_anti")
        .withColumn("plain", _normalised_station_code())
        .join(suggested_codes, "plain", "left")
        .drop("plain")
    )


def _normalised_station_code() -> Column:
    # Spark has no built-in Unicode normalization. The UDF only sees distinct codes, not every row.
    @F.pandas_udf(STRING)
    def normalize_nfc(codes: pd.Series) -> pd.Series:
        return codes.str.normalize("NFC")

    return F.upper(normalize_nfc(F.trim(STATION)))


def station_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelled and unregistered station codes to fix upstream or in the register."""
    feed = Feed(spark, data_dir)
    return unknown_codes(feed.rows(), feed.stations())
