"""Read and write the station name lookup CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.conform import conform
from railhouse.schemas import STATION_LOOKUP
from railhouse.sources import files

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_station_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the station reference data from a JSON array, inferring the schema."""
    return spark.read.json(files.escape_glob(path), multiLine=True)


def write_station_csv(stations_df: DataFrame, folder: str) -> str:
    """Write station names and codes as a CSV dataset in ``folder`` and return its path.

    Raises ``SchemaMismatch`` if either column is missing from ``stations_df``.
    """
    path = f"{folder}/station_names.csv"
    lookup_df = conform(stations_df, STATION_LOOKUP, strict=True)
    lookup_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as strings. CSV cannot distinguish null from empty, so both become null."""
    reader = spark.read.schema(STATION_LOOKUP).options(**_CSV_OPTIONS)
    lookup_df = reader.csv(files.escape_glob(path), multiLine=True, enforceSchema=False)
    return lookup_df.select(
        *(F.nullif(name, F.lit("")).alias(name) for name in lookup_df.columns)
    )
