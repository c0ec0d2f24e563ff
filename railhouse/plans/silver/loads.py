"""Silver loads: incremental by watermark, incremental with a lookback, and full backfill.

Every load writes a batch, which is a partition of the silver table, and logs it afterwards.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.flags import is_true
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.conform import conform, require_exact_columns
from railhouse.plans.bronze.loads import payload_columns
from railhouse.plans.events import EVENT_KEY, typed_rows
from railhouse.plans.silver.refine import batch_fill_value, to_silver, to_silver_by_file
from railhouse.plans.silver.watermarks import get_current_watermark, get_rows_after
from railhouse.schemas import BRONZE, LANDING
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Table, rebuilding
from railhouse.sources.warehouse import SILVER_ROW, Warehouse, file_key

LOOKBACK_DAYS = 7


def enforce_bronze_schema(bronze: DataFrame) -> DataFrame:
    """Cast to the bronze schema; raise ``SchemaMismatch`` if the landing columns do not match."""
    require_exact_columns(payload_columns(bronze.columns), LANDING.names)
    return conform(bronze, BRONZE)


def log_batch(log: Table, max_date: date, row_count: int) -> None:
    """Append a log entry for a load that brought silver up to ``max_date``."""
    entry = log.spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias("processed_at"),
        F.lit(max_date).alias("latest_data_date"),
        F.lit(row_count).alias("row_count"),
    )
    log.append(conform(entry, log.schema))


def build_file_log_entries(silver_rows: DataFrame) -> DataFrame:
    """Build one log entry per source file of the stored silver rows.

    ``silver_rows`` may be pre-aggregated, with each row representing ``row_count`` silver rows.
    """
    row_count = (
        F.sum("row_count") if "row_count" in silver_rows.columns else F.count("*")
    )
    return silver_rows.groupBy("file_path").agg(
        F.current_timestamp().alias("processed_at"),
        F.max("departure_date").alias("latest_data_date"),
        row_count.alias("row_count"),
    )


def summarize_files(rows: DataFrame) -> DataFrame:
    """Aggregate typed rows per file for ``build_file_batches`` and ``build_file_log_entries``."""
    return rows.groupBy("file_path").agg(
        batch_fill_value(),
        _last_day().alias("departure_date"),
        F.count("*").alias("row_count"),
    )


def build_file_batches(rows: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Transform typed ``rows`` into silver rows, with one batch per source file.

    Pass the materialized result of ``summarize_files`` as ``summary`` to avoid an extra scan.
    """
    return to_silver_by_file(rows, fills=summary).withColumn("batch", file_key())


def load_new_days(bronze: DataFrame, silver: Table, log: Table) -> DataFrame:
    """Load the service days after the watermark and return the rows written.

    Nothing is written if there are no new rows or the log has no watermark. The batch ID is
    derived from the watermark, so retrying a load that failed before logging overwrites its
    partition instead of creating duplicates.
    """
    bronze = enforce_bronze_schema(bronze)
    watermark = log.greatest("latest_data_date")
    if watermark is None:
        return silver.read([])
    rows = get_rows_after(bronze, watermark)
    batch_id = f"after-{watermark}"
    row_count, max_date, fill = rows.agg(
        F.count("*"), _last_day(), batch_fill_value()
    ).first()
    if not row_count:
        return silver.read([])
    silver.replace_partitions(
        to_silver(rows, fill).withColumn("batch", F.lit(batch_id))
    )
    log_batch(log, max_date, row_count)
    return silver.read([batch_id])


def load_with_lookback(
    bronze: DataFrame, silver: Table, log: Table, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Load and return the rows missing from silver, looking back ``days`` from the watermark.

    ``is_late`` flags late-arriving rows that a strict watermark would have skipped. Without a
    watermark, all days are considered. The batch ID is derived from the log's entry count, so a
    load that failed before logging is rerun in full and then logged.
    """
    watermark, log_count = (
        log.read().agg(F.max("latest_data_date"), F.count("*")).first()
    )
    cutoff_date = watermark and watermark - timedelta(days=days)
    batch_id = f"lookback-{log_count}"
    existing = silver.read().filter(F.col("batch") != batch_id)
    if cutoff_date:
        existing = existing.filter(F.col("departure_date") > cutoff_date)
    missing = get_rows_after(enforce_bronze_schema(bronze), cutoff_date).join(
        existing, "row_id", "left_anti"
    )
    with Scratch(silver.spark, "lookback") as scratch:
        new_batch = scratch.pin(missing, last_day=_last_day(), fill=batch_fill_value())
        if new_batch.rows:
            silver_rows = to_silver(new_batch.frame, new_batch.figures["fill"])
            silver.replace_partitions(silver_rows.withColumn("batch", F.lit(batch_id)))
            log_batch(
                log,
                max(new_batch.figures["last_day"], watermark or date.min),
                new_batch.rows,
            )
    is_late_arriving = is_true(F.col("departure_date") <= F.lit(watermark).cast("date"))
    return silver.read([batch_id]).withColumn("is_late", is_late_arriving)


def backfill(bronze: DataFrame, silver: Table, log: Table) -> None:
    """Rebuild silver and its log from all of bronze, transforming each file independently."""
    rows = build_file_batches(typed_rows(enforce_bronze_schema(bronze)))
    with rebuilding(silver, log):
        silver.overwrite(rows)
        log.overwrite(build_file_log_entries(silver.read()))


def _last_day() -> Column:
    return F.max("departure_date")


def _copy_log(feed: Feed, log: Table) -> None:
    log.append(conform(feed.silver_log(), log.schema))


def silver_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows after the feed's recorded watermark and return the rows written."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _copy_log(feed, warehouse.silver_log)
    loaded_rows = load_new_days(
        feed.table("train_events"), warehouse.silver, warehouse.silver_log
    )
    return loaded_rows.select(*SILVER_ROW.names)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the feed's full history and return the rows written."""
    warehouse = Warehouse.temporary(spark)
    backfill(Feed(spark, data_dir).rows(), warehouse.silver, warehouse.silver_log)
    return warehouse.silver.read().drop("batch")


def silver_lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver with the state recorded in the feed's logs, then run a lookback load."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    watermark = F.lit(get_current_watermark(feed.silver_log())).cast("date")
    history = typed_rows(feed.logged_rows()).filter(
        F.col("departure_date") <= watermark
    )
    run_concurrently(
        lambda: warehouse.silver.append(
            to_silver(history).withColumn("batch", F.lit("history"))
        ),
        lambda: _copy_log(feed, warehouse.silver_log),
    )
    loaded_rows = load_with_lookback(
        feed.rows(), warehouse.silver, warehouse.silver_log
    )
    return loaded_rows.select(
        "row_id", "departure_date", *EVENT_KEY, "actual_time", "is_late"
    )
