"""Restartable weekly pipeline that applies corrections and keeps late data (no watermark).

Each layer writes idempotently and then logs the load. A restart needs no other state: it
processes whatever is missing from the logs.
"""

import logging
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.bronze.loads import store_files
from railhouse.plans.chain.progress import (
    count_by_file,
    log_load,
    log_silver_files,
    next_load_no,
    unfinished,
)
from railhouse.plans.events import typed_rows
from railhouse.plans.silver.loads import (
    enforce_bronze_schema,
    build_file_batches,
    build_file_log_entries,
    summarize_files,
)
from railhouse.plans.silver.quarantine import load_with_quarantine, quarantine_table
from railhouse.plans.star.corrections import merge_corrections
from railhouse.session import temporarily_enable
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse, file_keys

logger = logging.getLogger(__name__)

STEPS = (
    "bronze logged",
    "silver written",
    "silver logged",
    "fact written",
    "fact logged",
)

# Maximum number of logged files in a scan filter, to keep the predicate small as the log grows.
_MAX_FILTERED_FILES = 200

# By default, Spark does not push longer NOT IN lists down to Parquet.
_IN_LIST_SIZE = 10


class RunStopped(Exception):
    """Raised by a progress callback to abort a run at the current step."""


def stop_after(last_step: str) -> Callable[[str], None]:
    """Return a progress callback that aborts the run after ``last_step`` completes."""

    def on_step(step: str) -> None:
        if step == last_step:
            raise RunStopped(step)

    return on_step


def run_weekly(
    source_df: DataFrame,
    warehouse: Warehouse,
    on_step: Callable[[str], None] = logger.info,
) -> None:
    """Load ``source_df``, with its lineage columns, into bronze, silver and the event fact table.

    ``on_step`` is called with each of ``STEPS`` that the run completes.
    """
    if store_new_files(source_df, warehouse):
        on_step("bronze logged")
    propagate_from_bronze(warehouse, on_step)


def store_new_files(source_df: DataFrame, warehouse: Warehouse) -> list[str]:
    """Write and log the files in ``source_df`` not yet in bronze, and return their paths."""
    source_df = enforce_bronze_schema(source_df)
    if paths := unfinished(
        _prune_logged_files(source_df, warehouse.bronze_log), warehouse.bronze_log
    ):
        rows = source_df.filter(F.col("file_path").isin(paths))
        store_files(rows, paths, warehouse.bronze, warehouse.bronze_log)
    return paths


def _prune_logged_files(source_df: DataFrame, log: Table) -> DataFrame:
    """Filter out the largest logged files, using predicate pushdown to skip their row groups.

    Other logged files remain, so the result must still be checked against the full log.
    """
    largest = (
        log.read()
        .dropna(subset="file_path")
        .orderBy(F.desc("new_rows"))
        .limit(_MAX_FILTERED_FILES)
    )
    paths = [path for (path,) in largest.select("file_path").collect()]
    for start in range(0, len(paths), _IN_LIST_SIZE):
        is_logged = F.col("file_path").isin(paths[start : start + _IN_LIST_SIZE])
        source_df = source_df.filter(~is_logged)
    return source_df


def propagate_from_bronze(
    warehouse: Warehouse,
    on_step: Callable[[str], None] = logger.info,
    quarantine: bool = False,
) -> None:
    """Load pending files from the bronze log into silver and the event fact table.

    Silver receives every row with a valid service date or, with ``quarantine``, only rows that
    pass all validation rules.
    """
    if paths := unfinished(warehouse.bronze_log.read(), warehouse.silver_log):
        with Scratch(warehouse.spark, "summary") as scratch:
            summary = None
            if quarantine:
                rows = warehouse.bronze.read(file_keys(paths))
                load_with_quarantine(
                    rows, warehouse.silver, quarantine_table(warehouse)
                )
            else:
                summary = _store_dated_rows(warehouse, paths, scratch)
            on_step("silver written")
            log_silver_files(warehouse, paths, summary)
        on_step("silver logged")

    log = warehouse.fact_events_log
    if paths := unfinished(warehouse.silver_log.read(), log):
        load_no = next_load_no(log)
        merge_corrections(
            warehouse.silver.read(file_keys(paths)), warehouse.fact_events, load_no
        )
        on_step("fact written")
        log_load(log, paths, load_no)
        on_step("fact logged")


def _store_dated_rows(
    warehouse: Warehouse, paths: list[str], scratch: Scratch
) -> DataFrame:
    """Write rows with a valid service date to silver; return their ``summarize_files`` result."""

    def read_dated_rows(partition_keys: set[str]) -> DataFrame:
        return typed_rows(warehouse.bronze.read(partition_keys), "departure_date")

    batches = set(file_keys(paths))
    summary = scratch.pin(summarize_files(read_dated_rows(batches))).frame
    if missing := batches - _find_complete_batches(warehouse.silver, batches, summary):
        warehouse.silver.replace_partitions(
            build_file_batches(read_dated_rows(missing), summary)
        )
    return summary


def _find_complete_batches(
    silver: Table, batches: set[str], summary: DataFrame
) -> set[str]:
    """Return the ``batches`` written by an interrupted run whose row counts match ``summary``."""
    if not (existing_batches := batches.intersection(silver.stored_partitions())):
        return set()
    # A corrupt file contributes no rows, so its batch fails the count check and is rewritten.
    with temporarily_enable(silver.spark, "spark.sql.files.ignoreCorruptFiles"):
        file_stats = build_file_log_entries(silver.read(existing_batches))
        complete_files = file_stats.join(
            summary, ["file_path", "row_count"], "left_semi"
        )
        return set(
            file_keys(path for (path,) in complete_files.select("file_path").collect())
        )


def weekly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: load the logged files, interrupt the next run, then restart it.

    The run aborts after writing silver but before logging it. Return per-file row counts by layer.
    """
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_weekly(feed.logged_rows(), warehouse)
    with suppress(RunStopped):
        run_weekly(feed.rows(), warehouse, stop_after("silver written"))
    run_weekly(feed.rows(), warehouse)
    return count_by_file(
        {
            "bronze_rows": warehouse.bronze.read(),
            "silver_rows": warehouse.silver.read(),
            "fact_rows": warehouse.fact_events.read(),
            "log_entries": warehouse.silver_log.read(),
        }
    )
