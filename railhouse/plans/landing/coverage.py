"""Report which service days the saved responses cover and which need a refetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.flags import first_matching_rule_name, is_true
from railhouse.functions.times import HOUR, add_seconds
from railhouse.plans.landing.responses import parse_documents
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin

# Responses at most this many seconds apart belong to the same fetch.
FETCH_SECONDS = HOUR

_COUNTS = ["responses", "rejected", "documents", "timetable_rows"]


def daily_coverage(responses: DataFrame) -> DataFrame:
    """Return coverage metrics for every day from the first to the last request date.

    The counts track each landing stage: responses, rejected responses, documents with a train
    number, and their timetable rows. An *unfinished* train was only ever fetched while running.
    ``refetch_reason`` is null for a complete day.

    A day can span several responses, so one valid response does not replace a rejected one. A
    rejection is resolved only when later fetches return every train known for that day.
    """
    daily_counts = pin(_aggregate_by_request_date(responses)).frame
    date_range = daily_counts.agg(
        F.sequence(F.min("request_date"), F.max("request_date")).alias("days")
    )
    refetch_reason = first_matching_rule_name(
        {
            "never_fetched": F.col("responses") == 0,
            "rejected": (F.col("rejected") > 0) & ~is_true("refetched"),
            "no_trains": F.col("documents") == 0,
            "unfinished": F.col("unfinished_trains") > 0,
        }
    )
    return (
        date_range.select(F.explode("days").alias("request_date"))
        .join(daily_counts, "request_date", "left")
        .fillna(0)
        .withColumn("refetch_reason", refetch_reason)
        .drop("refetched")
    )


def _aggregate_by_request_date(responses: DataFrame) -> DataFrame:
    # The explode ensures each body is parsed once, even though its documents are referenced twice.
    parsed = parse_documents(responses).withColumn(
        "documents", F.explode(F.array("documents"))
    )
    documents = parsed.select(
        "request_date",
        "fetched_at",
        F.col("documents").isNull().alias("rejected"),
        F.posexplode_outer("documents").alias("place", "document"),
    )
    train_number = F.col("document.trainNumber")
    row_count = F.array_size("document.timeTableRows")
    train_stats = documents.groupBy("request_date", train_number.alias("train")).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("responses"),
        F.count_if("rejected").alias("rejected"),
        F.count(train_number).alias("documents"),
        F.sum(F.when(train_number.isNotNull(), row_count)).alias("timetable_rows"),
        F.bool_and(is_true("document.runningCurrently")).alias("under_way"),
        F.max(F.when(train_number.isNotNull(), F.col("fetched_at"))).alias("last_seen"),
        F.max(F.when(F.col("rejected"), F.col("fetched_at"))).alias("last_rejected"),
    )
    is_refetched = F.min("last_seen") > add_seconds(
        F.max("last_rejected"), FETCH_SECONDS
    )
    return train_stats.groupBy("request_date").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.count_if(F.col("under_way") & F.col("train").isNotNull()).alias(
            "unfinished_trains"
        ),
        is_refetched.alias("refetched"),
    )


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts at each landing stage per service day, and flag the days to refetch."""
    return daily_coverage(Feed(spark, data_dir).responses())
