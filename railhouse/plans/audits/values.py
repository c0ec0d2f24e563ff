"""Data quality audits: plausibility rules, column profiles and the impact of delay imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from railhouse.functions.delays import (
    DELAY,
    imputed_delay_minutes,
    is_extreme,
    observed_minutes,
    observed_seconds,
)
from railhouse.functions.flags import is_missing, is_true
from railhouse.functions.times import MINUTE
from railhouse.plans.events import STATION, typed_rows
from railhouse.schemas import LANDING
from railhouse.sources.feed import Feed


def plausibility_rules() -> dict[str, Column]:
    """Return failure conditions by rule for typed rows. ``registered`` must flag known stations."""
    discrepancy = F.col(DELAY).cast("double") * MINUTE - observed_seconds()
    return {
        "no_actual": ~is_true("cancelled") & F.col("actual_time").isNull(),
        "unknown_station": ~is_true("registered"),
        "no_operator": is_missing("operator_short_code"),
        "delay_mismatch": F.abs(discrepancy) > MINUTE,
        "extreme_delay": is_extreme(),
        "stop_conflict": F.col("commercial_stop") & ~is_true("train_stopping"),
    }


def score_files(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the failure rate per file and plausibility rule in a single scan."""
    rules = plausibility_rules()
    registered_codes = register.select(
        F.col("stationShortCode").alias(STATION)
    ).distinct()
    return (
        typed_rows(bronze)
        .join(registered_codes.withColumn("registered", F.lit(True)), STATION, "left")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("checked_rows"),
            *(F.count_if(condition).alias(name) for name, condition in rules.items()),
        )
        .unpivot(["file_path", "checked_rows"], list(rules), "rule", "failed_rows")
        .select("file_path", "rule", "checked_rows", "failed_rows")
        .withColumn("failed_share", F.col("failed_rows") / F.col("checked_rows"))
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landing file against the plausibility rules to identify unreliable files."""
    feed = Feed(spark, data_dir)
    return score_files(feed.rows(), feed.stations())


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan. Integers sort numerically, all other types as strings."""

    def to_struct(field: StructField, value: Column) -> Column:
        number, text = value, F.lit(None)
        if not isinstance(field.dataType, IntegralType):
            number, text = text, number
        return F.struct(
            F.lit(field.name).alias("column_name"),
            number.cast("long").alias("number"),
            text.cast("string").alias("text"),
        )

    unpivoted = df.select(
        F.inline(F.array(*(to_struct(f, F.col(f.name)) for f in df.schema)))
    )
    counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Add a zero-count row per column so that every column appears even if the input is empty.
    placeholders = F.inline(
        F.array(*(to_struct(field, F.lit(None)) for field in df.schema))
    )
    counts = counts.union(
        df.sparkSession.range(1, numPartitions=1).select(placeholders, F.lit(0))
    )

    display_value = F.coalesce("text", F.col("number").cast("string"))
    sort_key = F.when(display_value.isNotNull(), F.struct("number", "text"))
    frequency_key = F.when(
        display_value.isNotNull(), F.struct(-F.col("count"), "number", "text")
    )
    return counts.groupBy("column_name").agg(
        F.sum(F.when(display_value.isNull(), F.col("count"))).alias("null_count"),
        F.count(display_value).alias("distinct_count"),
        F.min_by(display_value, sort_key).alias("min_value"),
        F.max_by(display_value, sort_key).alias("max_value"),
        F.min_by(display_value, frequency_key).alias("top_value"),
        F.max(F.when(display_value.isNotNull(), F.col("count")).otherwise(0)).alias(
            "top_count"
        ),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, exact distinct count, min, max and mode of each landing column."""
    return profile_columns(Feed(spark, data_dir).rows().select(*LANDING.names))


def delay_origins(bronze: DataFrame) -> DataFrame:
    """Count reported, computed and imputed delays per file, with the mean before and after."""
    computed_delay = F.when(F.col(DELAY).isNull(), observed_minutes())
    known_delay = F.coalesce(DELAY, "computed")
    file_stats = (
        typed_rows(bronze)
        .withColumn("computed", computed_delay)
        .groupBy("file_path")
        .agg(
            F.count(DELAY).alias("given_rows"),
            F.count("computed").alias("computed_rows"),
            F.count_if(known_delay.isNull()).alias("filled_rows"),
            F.count_if(known_delay.isNull() & F.col("cancelled")).alias(
                "filled_cancelled"
            ),
            imputed_delay_minutes(F.avg(observed_seconds())).alias("fill_value"),
            F.avg(DELAY).alias("mean_given"),
            F.sum(F.coalesce(known_delay, F.lit(0)).cast("double")).alias("known_sum"),
            F.count("*").alias("all_rows"),
        )
    )
    imputed_sum = F.col("filled_rows").cast("double") * F.col("fill_value")
    mean_after = (F.col("known_sum") + imputed_sum) / F.col("all_rows")
    return file_stats.withColumn("mean_after", mean_after).drop("known_sum", "all_rows")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each batch's average delay is measured and how much is imputed."""
    return delay_origins(Feed(spark, data_dir).rows())
