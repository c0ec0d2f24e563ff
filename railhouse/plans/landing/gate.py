"""Validate landing files, rejecting those that are empty or have missing or extra columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.flags import first_matching_rule_name
from railhouse.schemas import LANDING
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin
from railhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileValidationResult:
    """Per-file validation results and the rows of the files that passed."""

    findings: DataFrame
    admitted: DataFrame


def check_file_schemas(file_listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the status, missing and extra columns, and row count of each listed file."""
    expected_cols = F.lit(LANDING.names)
    declared_cols = F.array_compact(F.coalesce("column_names", F.array()))
    missing = F.array_except(expected_cols, declared_cols)
    extra = F.array_except(declared_cols, expected_cols)
    status = first_matching_rule_name(
        {
            "empty": F.col("row_count") == 0,
            "mismatch": F.array_size(F.concat(missing, extra)) > 0,
        },
        otherwise="ok",
    )
    row_counts = rows.groupBy("file_path").agg(F.count("*").alias("row_count"))
    return (
        file_listing.join(row_counts, "file_path", "left")
        .fillna(0, ["row_count"])
        .select(
            "file_path",
            status.alias("status"),
            F.sort_array(missing).alias("missing_columns"),
            F.sort_array(extra).alias("extra_columns"),
            "row_count",
        )
    )


def validate_files(
    file_listing: DataFrame, rows: DataFrame, warehouse: Warehouse
) -> FileValidationResult:
    """Validate the files and record the rejected ones in the ``refused_files`` table."""
    results = pin(check_file_schemas(file_listing, rows)).frame
    is_valid = F.col("status") == "ok"
    warehouse.publish("refused_files", results.filter(~is_valid))
    return FileValidationResult(
        results, rows.join(results.filter(is_valid), "file_path", "left_semi")
    )


def landing_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of valid files into bronze and return the validation result for every file."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    validation = validate_files(feed.listing(), feed.rows(), warehouse)
    warehouse.bronze.replace_partitions(validation.admitted)
    return validation.findings
