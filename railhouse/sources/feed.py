"""Reader for the recorded feed, a directory with one Parquet dataset per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse import schemas
from railhouse.sources import files


class Feed:
    """Snapshot of the source data, with the file listing, load logs and flags at capture time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(files.escape_glob(f"{self.folder}/{name}.parquet"))

    def rows(self) -> DataFrame:
        """Read the flattened rows of all landing files, with lineage columns."""
        return self.table("train_events", schemas.BRONZE)

    def logged_rows(self) -> DataFrame:
        """Return rows from files already in the bronze load log."""
        return self.rows().join(self.bronze_log(), "file_path", "left_semi")

    def pending_rows(self) -> DataFrame:
        """Return rows from files not yet in the bronze load log."""
        return self.rows().join(self.bronze_log(), "file_path", "left_anti")

    def rows_marked_logged(self) -> DataFrame:
        """Return all rows, with a ``logged`` flag for those from files in the bronze load log."""
        logged_df = (
            self.bronze_log()
            .select("file_path", F.lit(True).alias("logged"))
            .distinct()
        )
        return (
            self.rows().join(logged_df, "file_path", "left").fillna(False, ["logged"])
        )

    def documents(self) -> DataFrame:
        """Read the parsed train documents, one per fetched version of a train run."""
        return self.table("train_documents", schemas.TRAIN_DOCUMENT)

    def responses(self) -> DataFrame:
        """Read the saved source responses, each with its raw JSON body."""
        return self.table("train_responses", schemas.RESPONSE)

    def stations(self) -> DataFrame:
        """Read the lookup of station names and codes."""
        return self.table("stations", schemas.STATION_LOOKUP)

    def listing(self) -> DataFrame:
        """Read the landing file listing, with upload times and declared columns."""
        return self.table("landing_files", schemas.LANDING_LISTING)

    def bronze_log(self) -> DataFrame:
        """Read the log of previous bronze loads."""
        return self.table("bronze_log", schemas.BRONZE_LOG)

    def silver_log(self) -> DataFrame:
        """Read the log of previous silver loads."""
        return self.table("silver_log", schemas.SILVER_LOG)

    def parameters(self) -> DataFrame:
        """Read the first-run flags."""
        return self.table("run_parameters", schemas.RUN_PARAMETERS)

    def stored_fact(self) -> DataFrame:
        """Read the fact table of the star schema written by previous loads."""
        return self.table("stored_fact", schemas.STORED_FACT)

    def stored_dimensions(self) -> dict[str, DataFrame]:
        """Read the stored dimension tables, keyed by singular dimension name."""
        dim_schemas = schemas.STORED_DIMENSIONS.items()
        return {
            name: self.table(f"stored_{name}s", schema) for name, schema in dim_schemas
        }
