"""Attribute history for each train number, modeled as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late
from railhouse.operators.latest import latest_per_key
from railhouse.plans.events import RUN_KEY, drop_nulls, latest_events, typed_rows
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin
from railhouse.sources.warehouse import Warehouse

ATTRIBUTES = ["train_category", "train_type", "commuter_line_id", "operator_short_code"]


def train_history(bronze: DataFrame) -> DataFrame:
    """Return one row per train number and period of unchanged attributes.

    Each service date uses the attributes of its latest row. ``valid_to`` is exclusive.
    """
    typed_df = typed_rows(bronze, "departure_date")
    # Collapse each run's many duplicates with a hash aggregate so latest_per_key has few rows left.
    deduplicated_df = typed_df.groupBy(*RUN_KEY, *ATTRIBUTES).agg(
        F.max("row_id").alias("row_id")
    )
    daily_df = latest_per_key(deduplicated_df, RUN_KEY, "row_id")

    train_window = Window.partitionBy("train_number")
    date_window = train_window.orderBy("departure_date")
    attribute_struct = F.struct(*ATTRIBUTES)
    return (
        daily_df.withColumn(
            "changed",
            ~attribute_struct.eqNullSafe(F.lag(attribute_struct).over(date_window)),
        )
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("train_number", "version_no", *ATTRIBUTES)
        .agg(
            F.min("departure_date").alias("valid_from"), F.count("*").alias("run_days")
        )
        .withColumn(
            "valid_to", F.lead("valid_from").over(train_window.orderBy("version_no"))
        )
        .select(
            "train_number",
            "version_no",
            "valid_from",
            "valid_to",
            "run_days",
            *ATTRIBUTES
        )
    )


def dim_trains_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train history table from the feed and return the stored rows."""
    history_df = train_history(Feed(spark, data_dir).rows())
    return Warehouse.temporary(spark).publish("dim_trains_history", history_df)


def with_version(runs_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """As-of join each run (one row per train and date) to its validity period, added as ``version``.

    A union and a forward fill per train avoid comparing each run with every period.
    """
    periods_df = history_df.select(
        "train_number",
        F.col("valid_from").alias("departure_date"),
        F.struct("*").alias("period"),
    )
    as_of_window = Window.partitionBy("train_number").orderBy(
        "departure_date", F.col("period").isNull()
    )
    return (
        runs_df.unionByName(periods_df, allowMissingColumns=True)
        .withColumn("version", F.last("period", ignorenulls=True).over(as_of_window))
        .filter(F.col("period").isNull())
        .drop("period")
    )


def delays_by_version(bronze: DataFrame) -> DataFrame:
    """Return event counts, delay metrics and attributes for each version in a train's history.

    ``delay_change`` is the version's mean delay minus the previous one's, or null if either is null.
    """
    runs_df = (
        drop_nulls(latest_events(bronze), "departure_date")
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_late()).alias("late_events"),
            F.count(DELAY).alias("measured"),
            F.sum(F.col(DELAY).cast("double")).alias("delay_sum"),
        )
    )
    previous_mean_delay = F.lag("mean_delay").over(
        Window.partitionBy("train_number").orderBy("version_no")
    )
    history_df = pin(train_history(bronze)).frame
    metrics_df = (
        with_version(runs_df, history_df)
        .groupBy("train_number", "version.version_no")
        .agg(
            F.sum("events").alias("events"),
            F.sum("late_events").alias("late_events"),
            F.try_divide(F.sum("delay_sum"), F.sum("measured")).alias("mean_delay"),
        )
    )
    return (
        history_df.drop("valid_to", "run_days")
        .join(metrics_df, ["train_number", "version_no"], "left")
        .fillna(0, ["events", "late_events"])
        .withColumn("delay_change", F.col("mean_delay") - previous_mean_delay)
    )


def train_version_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each train's punctuality before and after a change of type, line or operator."""
    return delays_by_version(Feed(spark, data_dir).rows())
