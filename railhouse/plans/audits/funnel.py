"""Load funnel: per-file row counts after each stage from bronze to the star schema."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.events import EVENT_KEY, latest_events, typed_rows
from railhouse.plans.star.facts import strict_match_failures
from railhouse.settings import AS_OF, CALENDAR_START
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin


def row_funnel(bronze: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each file's service date range and its row counts at four successive stages.

    Each stage is a subset of the previous one: rows that were delivered, have a complete event key,
    are the latest version of their event, and match every dimension given the calendar's range.
    """
    has_null_key = reduce(or_, (F.col(name).isNull() for name in EVENT_KEY))
    is_unmatched = reduce(or_, strict_match_failures(start_date, end_date).values())
    delivered_stats = (
        typed_rows(bronze)
        .groupBy("file_path")
        .agg(
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
            F.count("*").alias("delivered_rows"),
            F.count_if(~has_null_key).alias("keyed_rows"),
        )
    )
    current_stats = (
        latest_events(bronze)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("current_rows"),
            F.count_if(~is_unmatched).alias("matched_rows"),
        )
    )
    # Deduplication sorts all rows, so materialise with ``pin`` to keep task sizes bounded.
    return delivered_stats.join(pin(current_stats).frame, "file_path", "left").fillna(0)


def load_funnel(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Show how many rows of each landing file reach reports, and which stage drops the rest."""
    return row_funnel(Feed(spark, data_dir).rows(), CALENDAR_START, as_of)
