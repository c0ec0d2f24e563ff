"""Event versions: deduplication to the latest version and change detection between versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.operators.repeats import find_duplicate_candidates
from railhouse.operators.sequences import with_previous_row
from railhouse.plans.events import EVENT_KEY, keyed_rows
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin

# Row IDs are unique, so a slice of one event's versions holds at most 2**20 rows.
_SLICE_BITS = 20

# Columns that a correction may change, mapped to their names in the change feed.
_TRACKED_COLUMNS = {
    "actual_time": "actual_time",
    DELAY: "delay",
    "cancelled": "cancelled",
}


def newest_deliveries(bronze: DataFrame) -> DataFrame:
    """Return the values of each event's latest row, including nulls, and its delivery count."""
    latest = (
        F.max_by(name, "row_id").alias(name)
        for name in ("departure_date", *_TRACKED_COLUMNS)
    )
    events = (
        keyed_rows(bronze)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max("row_id").alias("row_id"),
            *latest,
            F.count("*").alias("deliveries"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    # The grouping key is nearly unique, so materialize with pin() to keep task sizes bounded.
    return pin(events).frame


def dedup_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the latest version of each event."""
    return newest_deliveries(Feed(spark, data_dir).rows())


def corrections(bronze: DataFrame) -> DataFrame:
    """Return the event versions that differ from the previous one, with old and new values."""
    rows = keyed_rows(bronze).select(*EVENT_KEY, "row_id", *_TRACKED_COLUMNS)
    candidates = find_duplicate_candidates(rows, *EVENT_KEY)
    versions = with_previous_row(
        candidates, EVENT_KEY, ["row_id"], F.shiftright("row_id", _SLICE_BITS)
    )
    previous = F.col("previous")
    return versions.filter(
        F.struct(*_TRACKED_COLUMNS) != previous.dropFields("row_id")
    ).select(
        "row_id",
        previous["row_id"].alias("previous_row_id"),
        *EVENT_KEY,
        *(
            value.alias(f"{prefix}_{name}")
            for column, name in _TRACKED_COLUMNS.items()
            for prefix, value in (("old", previous[column]), ("new", F.col(column)))
        ),
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source correction to an event, for audits and downstream refreshes."""
    return corrections(Feed(spark, data_dir).rows())
