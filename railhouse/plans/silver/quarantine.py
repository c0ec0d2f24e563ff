"""Quarantine invalid rows so that a single bad value never fails a load."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railhouse.functions.flags import is_missing, is_true, matching_rule_names
from railhouse.functions.times import parse_date, parse_time
from railhouse.operators.concurrency import run_concurrently
from railhouse.plans.events import typed_rows
from railhouse.plans.silver.loads import build_file_batches
from railhouse.schemas import BRONZE, STRING, struct
from railhouse.sources.feed import Feed
from railhouse.sources.table import Table
from railhouse.sources.warehouse import BY_FILE, Warehouse


def rejection_rules() -> dict[str, Column]:
    """Return the named predicates that flag invalid bronze rows. They never evaluate to null."""
    return {
        "bad_date": parse_date("departureDate").isNull(),
        "no_station": is_missing("stationShortCode"),
        "bad_type": ~is_true(F.col("type").isin("ARRIVAL", "DEPARTURE")),
        "bad_scheduled": parse_time("scheduledTime").isNull(),
        "bad_actual": F.col("actualTime").isNotNull()
        & parse_time("actualTime").isNull(),
    }


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table that holds raw rejected rows and their rejection reasons."""
    schema = struct(BRONZE, reasons=ArrayType(STRING))
    return warehouse.table("silver_quarantine", schema, BY_FILE)


def load_with_quarantine(bronze: DataFrame, silver: Table, quarantine: Table) -> None:
    """Write valid rows to silver and quarantine the raw invalid rows with their reasons.

    ``bronze`` must contain complete files.
    """
    rules = rejection_rules()
    is_invalid = reduce(or_, rules.values())
    rejected = bronze.filter(is_invalid).withColumn(
        "reasons", matching_rule_names(rules)
    )
    run_concurrently(
        lambda: silver.replace_partitions(
            build_file_batches(typed_rows(bronze.filter(~is_invalid)))
        ),
        lambda: quarantine.replace_partitions(rejected),
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed between the silver and quarantine tables and return the rejected rows."""
    warehouse = Warehouse.temporary(spark)
    quarantine = quarantine_table(warehouse)
    load_with_quarantine(Feed(spark, data_dir).rows(), warehouse.silver, quarantine)
    raw_columns = [
        "departureDate",
        "stationShortCode",
        "type",
        "scheduledTime",
        "actualTime",
    ]
    return quarantine.read().select("row_id", "file_path", "reasons", *raw_columns)
