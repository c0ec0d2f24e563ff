"""Incremental archive ingestion: each batch is landed and loaded before the next one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import month_start, parse_date, utc_date
from railhouse.plans.bronze.loads import load_pending_files
from railhouse.plans.landing.responses import (
    LandingResult,
    archive_manifest,
    land_archive,
)
from railhouse.schemas import DATE, STRING, struct
from railhouse.sources import files
from railhouse.sources.feed import Feed
from railhouse.sources.landing_folder import LandingFolder
from railhouse.sources.local_rows import local_frame
from railhouse.sources.response_files import write_response_files
from railhouse.sources.scratch import Scratch, create_retained_scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse


def load_incrementally(
    source_dir: str, landing: LandingFolder, bronze: Table, log: Table
) -> LandingResult:
    """Land the JSON files in ``source_dir``, then load any pending files into bronze."""
    result = land_archive(landing.spark, source_dir, landing.root)
    if files.exists(landing.spark, landing.root):
        load_pending_files(landing, bronze, log)
    return result


def instalment_counts(landing: LandingFolder, bronze: Table) -> DataFrame:
    """Count files, landing rows and bronze rows per ``data_set`` and ``archive_year``."""
    manifest = archive_manifest(Warehouse(landing.spark, landing.root)).read()
    file_counts = manifest.groupBy("data_set", "archive_year").agg(
        F.count("*").alias("files"), F.count_if("rejected").alias("rejected_files")
    )
    landing_counts = (
        landing.read_all().groupBy("file_path").agg(F.count("*").alias("landed_rows"))
    )
    departure_date = parse_date("departureDate")
    bronze_stats = (
        bronze.read()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.min(departure_date).alias("first_date"),
            F.max(departure_date).alias("last_date"),
        )
    )
    return (
        file_counts.withColumn(
            "file_path", F.concat_ws("/archive_year=", "data_set", "archive_year")
        )
        .join(landing_counts, "file_path", "left")
        .join(bronze_stats, "file_path", "left")
        .fillna(0, ["landed_rows", "bronze_rows"])
        .drop("file_path")
    )


def archive_top_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the responses one fetch month at a time, and return each month's counts."""
    responses = Feed(spark, data_dir).responses()
    warehouse = Warehouse.temporary(spark)
    landing = LandingFolder(spark, create_retained_scratch(spark, "landing").folder)
    data_sets = []
    files.make_folder(spark, landing.root)
    with Scratch(spark, "archive") as archive:
        write_response_files(
            responses, archive.folder, month_start(utc_date("fetched_at"))
        )
        for month in files.list_dir(spark, archive.folder):
            source_dir = f"{archive.folder}/{month}"
            result = load_incrementally(
                source_dir, landing, warehouse.bronze, warehouse.bronze_log
            )
            data_sets.append((month, result.name))
    months = local_frame(spark, data_sets, struct(instalment=STRING, data_set=STRING))
    counts = months.join(instalment_counts(landing, warehouse.bronze), "data_set")
    return counts.withColumn("instalment", F.col("instalment").cast(DATE)).drop(
        "data_set"
    )
