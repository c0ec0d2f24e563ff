"""Completeness audits for files, load logs, missing days and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.flags import first_matching_rule_name, is_true
from railhouse.plans.events import EVENT_KEY, EVENT_SORT_KEY, drop_nulls, typed_rows
from railhouse.plans.silver.watermarks import compute_file_watermarks
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin


def reconcile(listing: DataFrame, log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row per file found in any input, with its first failed check or ``ok``."""
    listed = listing.select("file_path", F.lit(True).alias("listed"))
    logged = log.groupBy("file_path").agg(
        F.count("*").alias("log_entries"),
        F.max(F.struct("processed_at", "new_rows"))["new_rows"].alias("logged_rows"),
    )
    bronze_counts = bronze.groupBy("file_path").agg(F.count("*").alias("found_rows"))
    status = first_matching_rule_name(
        {
            "unlisted": F.col("listed").isNull(),
            "unlogged": F.col("log_entries") == 0,
            "logged_twice": F.col("log_entries") > 1,
            "count_differs": ~F.col("logged_rows").eqNullSafe(F.col("found_rows")),
        },
        otherwise="ok",
    )
    return (
        listed.join(logged, "file_path", "full")
        .join(bronze_counts, "file_path", "full")
        .fillna(0, ["log_entries", "found_rows"])
        .select(
            "file_path",
            "log_entries",
            "logged_rows",
            "found_rows",
            status.alias("status"),
        )
    )


def bronze_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listing, log and bronze rows to find skipped, duplicated and miscounted files."""
    feed = Feed(spark, data_dir)
    return reconcile(feed.listing(), feed.bronze_log(), feed.rows())


def operator_gaps(bronze: DataFrame) -> DataFrame:
    """Return each operator's date gaps, and how many of those days are missing feed-wide.

    Days missing from the whole feed suggest a failed fetch rather than a pause in service.
    """
    events = drop_nulls(typed_rows(bronze), "operator_short_code")
    operator_days = pin(
        events.select("operator_short_code", "departure_date").distinct()
    ).frame
    operator_days = drop_nulls(operator_days, "departure_date")
    # The unpartitioned window is safe because there is only one row per calendar day.
    feed_days = (
        operator_days.select("departure_date")
        .distinct()
        .withColumn("feed_day", F.row_number().over(Window.orderBy("departure_date")))
    )
    operator_window = Window.partitionBy("operator_short_code").orderBy(
        "departure_date"
    )
    next_date = F.lead("departure_date").over(operator_window)
    missing_days = F.datediff(next_date, "departure_date") - 1
    other_operator_days = (
        F.lead("feed_day").over(operator_window) - F.col("feed_day") - 1
    )
    return (
        operator_days.join(feed_days, "departure_date")
        .select(
            "operator_short_code",
            F.date_add("departure_date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (missing_days - other_operator_days).alias("feed_missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing days per operator, to identify what needs a backfill."""
    return operator_gaps(Feed(spark, data_dir).rows())


def watermark_losses(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Measure the effect of a strict date watermark on each file.

    Returns the rows skipped, the events permanently lost, and the lookback needed to load them.
    """
    events = typed_rows(bronze)
    watermarks = pin(
        compute_file_watermarks(listing, events).select("file_path", "watermark")
    ).frame
    classified = (
        drop_nulls(events, "departure_date")
        .join(watermarks, "file_path")
        .withColumn("skipped", is_true(F.col("departure_date") <= F.col("watermark")))
    )
    skipped_stats = (
        classified.filter("skipped")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("skipped_rows"),
            F.max(F.datediff("watermark", "departure_date") + 1).alias("lookback_days"),
        )
    )

    # Deduplicate each event to one row per file that skipped it, plus one if any file loaded it.
    skipped_in_file = F.when(F.col("skipped"), F.col("file_path")).alias("file_path")
    is_loaded = F.bool_or(F.col("file_path").isNull()).over(
        Window.partitionBy(*EVENT_SORT_KEY)
    )
    lost_counts = (
        drop_nulls(classified, *EVENT_KEY)
        .select(*EVENT_KEY, skipped_in_file)
        .distinct()
        .withColumn("loaded", is_loaded)
        .filter(~F.col("loaded"))
        .groupBy("file_path")
        .agg(F.count("*").alias("lost_events"))
    )
    # The grouping key is nearly unique, so materialise with ``pin`` to keep task sizes bounded.
    lost_counts = pin(lost_counts).frame
    return (
        watermarks.join(skipped_stats, "file_path", "left")
        .join(lost_counts, "file_path", "left")
        .select(
            "file_path", "watermark", "skipped_rows", "lost_events", "lookback_days"
        )
        .fillna(0)
    )


def watermark_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows and events lost to a strict watermark, to help size a lookback."""
    feed = Feed(spark, data_dir)
    return watermark_losses(feed.listing(), feed.rows())
