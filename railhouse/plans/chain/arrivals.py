"""Pipeline triggered by file arrival: landing to bronze to silver to the star schema.

Each layer loads all pending files in a single pass. The result is the same as loading them one
at a time in arrival order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.plans.bronze.loads import load_pending_files
from railhouse.plans.chain.progress import (
    count_by_file,
    log_silver_files,
    build_file_log_rows,
    unfinished,
)
from railhouse.plans.events import typed_rows
from railhouse.plans.silver.loads import build_file_batches
from railhouse.plans.silver.watermarks import compute_file_watermarks
from railhouse.plans.star import parameters
from railhouse.plans.star.loads import load_star, prepare_warehouse
from railhouse.settings import AS_OF, INITIAL_WATERMARK
from railhouse.sources.feed import Feed
from railhouse.sources.landing_folder import LandingFolder, RecordedLanding
from railhouse.sources.scratch import Scratch
from railhouse.sources.warehouse import Warehouse, file_keys


def run_arrivals(
    landing: LandingFolder, register: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load all pending files through each layer and return each file's status.

    Empty files and files with a schema mismatch stay pending. Rows after the watermark are loaded
    into silver and counted in ``silver_rows``; only new event keys are inserted into the fact
    table. An interrupted run is safe to retry.
    """
    outcomes = load_pending_files(landing, warehouse.bronze, warehouse.bronze_log)
    arrivals = landing.listing().select("file_path", "modified_at")
    with Scratch(warehouse.spark, "arrivals") as scratch:
        _update_silver(arrivals, warehouse, scratch)
        _update_star(arrivals, register, warehouse, scratch)
    counts = warehouse.silver_log.read().select(
        "file_path", F.col("row_count").alias("silver_rows")
    )
    return outcomes.join(counts, "file_path", "left").fillna(0, ["silver_rows"])


def _update_silver(arrivals: DataFrame, warehouse: Warehouse, scratch: Scratch) -> None:
    paths = unfinished(warehouse.bronze_log.read(), warehouse.silver_log)
    if not paths:
        return
    start_watermark = (
        warehouse.silver_log.greatest("latest_data_date") or INITIAL_WATERMARK
    )
    rows = typed_rows(warehouse.bronze.read(file_keys(paths)), "departure_date")
    pending_files = build_file_log_rows(warehouse.spark, paths).join(
        arrivals, "file_path", "left"
    )
    watermarks = scratch.pin(
        compute_file_watermarks(pending_files, rows, start_watermark)
    ).frame
    new_rows = rows.join(watermarks, "file_path").filter(
        F.col("departure_date") > F.col("watermark")
    )
    warehouse.silver.replace_partitions(build_file_batches(new_rows))
    log_silver_files(warehouse, paths)


def _update_star(
    arrivals: DataFrame, register: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> None:
    log = warehouse.star_log
    # The first-run flag forces a full rebuild of the star schema, so reprocess every file.
    if log.exists() and parameters.is_flag_set(
        warehouse.parameters, parameters.STAR_FIRST_RUN
    ):
        log.clear()
    paths = unfinished(warehouse.silver_log.read(), log)
    if not paths:
        return
    last_load_no = log.greatest("load_no") or 0
    # The unpartitioned window is cheap because there is only one row per pending file.
    load_no = last_load_no + F.row_number().over(
        Window.orderBy("modified_at", "file_path")
    )
    pending_files = build_file_log_rows(warehouse.spark, paths).join(
        arrivals, "file_path", "left"
    )
    loads = scratch.pin(pending_files.withColumn("load_no", load_no)).frame
    # The initial load reads all of silver to include batches written by other silver loaders.
    silver = warehouse.silver.read(file_keys(paths) if last_load_no else None).join(
        loads, "file_path"
    )
    load_star(silver, register, warehouse, last_load_no + 1)
    log.append(loads)


def layer_counts(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each listed file's arrival order, row count per layer and resulting watermark."""
    layers = {
        "bronze_rows": warehouse.bronze.read(),
        "silver_rows": warehouse.silver.read(),
        "fact_rows": warehouse.fact_trains.read(),
    }
    return (
        compute_file_watermarks(listing, layers["silver_rows"], INITIAL_WATERMARK)
        .join(count_by_file(layers), "file_path", "left")
        .fillna(0, list(layers))
        .select(
            "file_path",
            F.col("turn").alias("run_no"),
            "bronze_rows",
            "silver_rows",
            F.col("watermark_after").alias("watermark"),
            "fact_rows",
        )
    )


def file_arrival_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load all feed files into an empty warehouse and return per-file row counts for each layer."""
    feed = Feed(spark, data_dir)
    warehouse = prepare_warehouse(feed, as_of)
    with Scratch(spark, "landing") as scratch:
        run_arrivals(RecordedLanding(feed, scratch.folder), feed.stations(), warehouse)
    return layer_counts(feed.listing(), warehouse)
