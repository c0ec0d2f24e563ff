"""Weekly pipeline from source files to the report page.

Every step reads persisted state and is idempotent, so an interrupted run is safe to retry.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.chain.progress import log_silver_files, unfinished
from railhouse.plans.chain.weekly import store_new_files
from railhouse.plans.events import latest_events
from railhouse.plans.gold.report_page import build_page, refresh_page
from railhouse.plans.silver.refine import batch_fill_value, to_silver
from railhouse.plans.star.calendar import extend_calendar
from railhouse.plans.star.catch_up import (
    EventBatch,
    catch_up_star,
    get_pending_batches,
    summarize_batch,
)
from railhouse.sources.catalog import register_database
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.warehouse import Warehouse, file_keys


def run_to_report(
    source_df: DataFrame,
    register: DataFrame,
    warehouse: Warehouse,
    database: str | None = None,
) -> None:
    """Load ``source_df``, which must include lineage columns, through all four layers.

    Files not yet in silver are loaded as one batch, deduplicated to the latest row per event.
    """
    store_new_files(source_df, warehouse)
    with Scratch(warehouse.spark, "summary") as scratch:
        new_batch = None
        if paths := unfinished(warehouse.bronze_log.read(), warehouse.silver_log):
            new_batch = summarize_batch(
                warehouse, _write_silver_batch(warehouse, paths), scratch
            )
            log_silver_files(warehouse, paths, new_batch.summary)
        refresh_star_and_report(register, warehouse, database, new_batch)


def _write_silver_batch(warehouse: Warehouse, paths: list[str]) -> str:
    """Write the events from the given bronze files as one silver batch and return its name."""
    # Name the batch after the log's row count so that a retry overwrites an unlogged batch
    # instead of duplicating it.
    batch_name = f"run-{warehouse.silver_log.read().count()}"
    with Scratch(warehouse.spark, "events") as scratch:
        rows = warehouse.bronze.read(file_keys(paths))
        events = scratch.pin(
            latest_events(rows, warehouse.fact_trains), fill=batch_fill_value()
        )
        silver_df = to_silver(events.frame, events.figures["fill"])
        warehouse.silver.replace_partitions(
            silver_df.withColumn("batch", F.lit(batch_name))
        )
    return batch_name


def refresh_star_and_report(
    register: DataFrame,
    warehouse: Warehouse,
    database: str | None = None,
    new_batch: EventBatch | None = None,
) -> None:
    """Merge pending silver batches into the star schema and refresh the report page aggregates.

    If ``database`` is given, register all tables in that catalog database with all rows visible.
    ``new_batch`` avoids extra silver scans when it is the only pending batch; it does not affect
    the result.
    """
    batches = get_pending_batches(warehouse)
    rows = (
        new_batch.summary
        if new_batch and new_batch.is_all_of(batches)
        else warehouse.silver.read(batches)
    )
    new_dates = rows.select("departure_date")
    pending_dates = F.explode(F.array("first_waiting", "last_waiting"))
    extend_calendar(
        new_dates.union(warehouse.star_offers.read().select(pending_dates)), warehouse
    )
    catch_up_star(register, warehouse, fresh=new_batch)
    for table in warehouse.star():
        if not table.exists():
            table.clear()
    refresh_page(warehouse)
    if database:
        register_database(warehouse, database)


def weekly_run_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged files, then the rest, reading the report from the catalog after each run."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    database = f"railhouse_{uuid.uuid4().hex}"
    pages = []
    for run_no, source_df in enumerate([feed.logged_rows(), feed.rows()], 1):
        run_to_report(source_df, feed.stations(), warehouse, database)
        aggregates = spark.table(f"{database}.gold_page")
        page = build_page(aggregates, spark.table(f"{database}.dim_stations"))
        pages.append(pin(page.select(F.lit(run_no).alias("run_no"), "*")).frame)
    return reduce(DataFrame.union, pages).drop("punctuality", "max_delay")
