"""Key integrity audits: duplicate event keys, dimension lookups and surrogate key drift."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.flags import first_matching_rule_name
from railhouse.functions.keys import event_key_text, hash_natural_key
from railhouse.functions.times import parse_time
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.numbering import with_row_number
from railhouse.operators.repeats import find_duplicate_candidates
from railhouse.plans.events import COLUMN_NAMES, RAW_EVENT_KEY, typed_rows
from railhouse.plans.star.dimensions import DIMENSIONS, NATURAL_KEY_COLUMNS, Dimension
from railhouse.plans.star.facts import strict_match_failures
from railhouse.schemas import LANDING
from railhouse.settings import AS_OF, CALENDAR_START
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import create_retained_scratch, pin

# Rows that share an event key but differ in any of these columns are distinct events.
_KEY_COLUMNS = ["departureDate", *RAW_EVENT_KEY]
_ATTRIBUTE_COLUMNS = [name for name in LANDING.names if name not in _KEY_COLUMNS]


def shared_keys(bronze: DataFrame) -> DataFrame:
    """Find duplicate event keys and classify each as a copy, revision or collision."""
    # Group on the compact key string, which is recomputed rather than shuffled. Only the keys
    # in the output are hashed.
    renames = {
        name: COLUMN_NAMES[name] for name in RAW_EVENT_KEY if name != "scheduledTime"
    }
    rows = bronze.withColumnsRenamed(renames)
    rows = rows.withColumn("scheduled_time", parse_time("scheduledTime"))
    key_columns = [renames.get(name, name) for name in _KEY_COLUMNS]
    candidate_counts = (
        find_duplicate_candidates(rows, event_key_text())
        .groupBy("scheduled_time", "file_path", *key_columns, *_ATTRIBUTE_COLUMNS)
        .count()
        .withColumn("key", event_key_text())
    )
    key_window = Window.partitionBy("key")
    rank_columns = {
        "identity_no": F.dense_rank().over(key_window.orderBy(*key_columns)),
        "variant_no": F.dense_rank().over(
            key_window.orderBy(*key_columns, *_ATTRIBUTE_COLUMNS)
        ),
        "file_no": F.dense_rank().over(
            key_window.orderBy(F.asc_nulls_last("file_path"))
        ),
    }
    duplicate_kind = first_matching_rule_name(
        {"collision": F.col("identities") > 1, "revision": F.col("variants") > 1},
        otherwise="copy",
    )
    duplicate_keys = (
        candidate_counts.withColumns(rank_columns)
        .groupBy("key")
        .agg(
            F.sum("count").alias("row_count"),
            F.max(F.nvl2("file_path", "file_no", F.lit(0))).cast("long").alias("files"),
            F.max("variant_no").cast("long").alias("variants"),
            F.max("identity_no").alias("identities"),
        )
        .filter(F.col("row_count") > 1)
        .withColumns({"event_nk": hash_natural_key("key"), "kind": duplicate_kind})
        .select("event_nk", "row_count", "files", "variants", "kind")
    )
    return pin(duplicate_keys).frame


def event_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's duplicate event keys and which of them are collisions."""
    return shared_keys(Feed(spark, data_dir).rows())


def unmatched_rows(bronze: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return rows that fail at least one dimension lookup, given the calendar's date range."""
    lookup_failures = strict_match_failures(start_date, end_date)
    failure_count = sum(condition.cast("int") for condition in lookup_failures.values())
    return (
        typed_rows(bronze)
        .filter(failure_count > 0)
        .select(
            "row_id",
            "train_number",
            "departure_date",
            first_matching_rule_name(lookup_failures).alias("first_failure"),
            failure_count.alias("failures"),
        )
    )


def fact_unmatched_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report rows dropped by the strict star load, each with its first failed dimension lookup."""
    return unmatched_rows(Feed(spark, data_dir).rows(), CALENDAR_START, as_of)


def id_drift(bronze: DataFrame, stored: Column) -> DataFrame:
    """Compare surrogate keys built from rows matching ``stored`` with those built from all rows."""
    scratch = create_retained_scratch(bronze.sparkSession, "drift")
    key_groups = typed_rows(bronze).groupBy(*NATURAL_KEY_COLUMNS)
    key_counts = scratch.pin(key_groups.agg(F.count_if(stored).alias("stored_rows")))

    def compare_ids(dimension: Dimension) -> DataFrame:
        keys = dimension.keys
        members = key_counts.frame.groupBy(*keys).agg(
            F.sum("stored_rows").alias("stored_rows")
        )
        rebuilt = with_row_number(
            members, keys, "new_id", scratch, at_most=key_counts.rows
        )
        existing = rebuilt.filter(F.col("stored_rows") > 0)
        return with_row_number(
            existing, keys, "old_id", scratch, at_most=key_counts.rows
        ).select(
            F.lit(dimension.name).alias("dimension"),
            "old_id",
            "new_id",
            (F.col("old_id") != F.col("new_id")).alias("moved"),
            "stored_rows",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(*(partial(compare_ids, dim) for dim in DIMENSIONS)),
    )


def dim_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which surrogate keys a full rebuild would change, and how many loaded rows use each.

    Without stable keys, existing facts would reference the wrong dimension members.
    """
    return id_drift(Feed(spark, data_dir).rows_marked_logged(), stored=F.col("logged"))
