"""Queries over train documents by run and version.

Each query projects only the fields it needs before exploding or aggregating a document, so full
timetables are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.flags import is_true
from railhouse.functions.times import MINUTE, month_start, parse_date, parse_time
from railhouse.operators.latest import latest_per_key
from railhouse.operators.sequences import with_previous_row
from railhouse.plans.events import RUN_KEY, drop_nulls
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin

# Versions are unique within a run, so each version bucket holds at most 2**12 documents.
_SLICE_BITS = 12


def _select_versions(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return documents.select(
        F.col("trainNumber").alias("train_number"),
        parse_date("departureDate").alias("departure_date"),
        "version",
        *extra_columns,
    )


def _select_dated_versions(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return drop_nulls(_select_versions(documents, *extra_columns), "departure_date")


def _array_size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))


def timetable_rows(documents: DataFrame) -> DataFrame:
    """Explode documents into timetable rows with position, track, ready notice and cause count.

    A document with no timetable rows still yields one row, so its run is not dropped.
    """
    stop = F.col("stop")
    exploded = _select_versions(
        documents,
        F.col("cancelled").alias("train_cancelled"),
        "timeTableRows",
    ).select("*", F.posexplode_outer("timeTableRows").alias("index", "stop"))
    return exploded.select(
        *RUN_KEY,
        "version",
        "train_cancelled",
        (F.col("index") + 1).alias("position"),
        stop["stationShortCode"].alias("station_short_code"),
        stop["type"].alias("event_type"),
        stop["commercialTrack"].alias("commercial_track"),
        parse_time(stop["scheduledTime"]).alias("scheduled_time"),
        stop["cancelled"].alias("row_cancelled"),
        stop["trainReady"]["source"].alias("ready_source"),
        parse_time(stop["trainReady"]["timestamp"]).alias("ready_time"),
        _array_size_or_zero(stop["causes"]).alias("cause_count"),
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested documents, keeping the row positions and fields that landing drops."""
    return timetable_rows(Feed(spark, data_dir).documents())


def run_states(documents: DataFrame) -> DataFrame:
    """Return each run's state from its latest document, and whether it needs a refetch."""
    observed_flags = F.transform(
        "timeTableRows.actualTime", lambda raw_time: parse_time(raw_time).isNotNull()
    )
    documents = documents.withColumn("seen", observed_flags)
    open_flags = F.zip_with(
        "seen",
        "timeTableRows.cancelled",
        lambda observed, cancelled: ~observed & ~is_true(cancelled),
    )
    position_from_end = F.nullif(
        F.array_position(F.reverse("seen"), True), F.lit(0)
    ).cast("int")
    state_columns = {
        "timetable_rows": _array_size_or_zero(F.col("seen")),
        "open_rows": _array_size_or_zero(F.array_remove(open_flags, False)),
        "last_seen_station": F.element_at(
            "timeTableRows.stationShortCode", -position_from_end
        ),
        "needs_refetch": is_true("runningCurrently")
        | (_array_size_or_zero(F.col("seen")) == 0),
    }
    states = _select_dated_versions(
        documents, *(expr.alias(name) for name, expr in state_columns.items())
    )
    return (
        states.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.max("version").alias("version"),
            F.count("*").alias("versions"),
            *(F.max_by(name, "version").alias(name) for name in state_columns),
        )
    )


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest document version and flag runs that were fetched too early."""
    return run_states(Feed(spark, data_dir).documents())


def monthly_causes(documents: DataFrame) -> DataFrame:
    """Rank delay causes by mentions per month, with the delay minutes attributed to each.

    The increase in delay since the previous timetable row is split equally among a row's causes.
    """
    projected = _select_dated_versions(
        documents,
        F.col("timeTableRows.differenceInMinutes").alias("delays"),
        F.transform(
            "timeTableRows.causes", lambda causes: causes["categoryCode"]
        ).alias("causes"),
    )
    index = F.col("index")
    previous_delay = F.when(index > 0, F.get("delays", index - 1)).otherwise(0)
    delay_increase = F.greatest(
        F.get("delays", index).cast("double") - previous_delay, F.lit(0.0)
    )
    totals = (
        latest_per_key(projected, RUN_KEY, "version")
        .select(*RUN_KEY, "delays", F.posexplode("causes").alias("index", "codes"))
        .withColumn("share", F.try_divide(delay_increase, F.array_size("codes")))
        .select(*RUN_KEY, "share", F.explode("codes").alias("category_code"))
        .groupBy(month_start("departure_date").alias("month"), "category_code")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct(*RUN_KEY).alias("runs"),
            F.sum("share").alias("minutes"),
        )
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("mentions"))
    return totals.withColumn("rank", F.rank().over(rank_window))


def delay_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of delay causes reported by the railway."""
    return monthly_causes(Feed(spark, data_dir).documents())


def estimate_errors(documents: DataFrame) -> DataFrame:
    """Compute live estimate errors against the actual times in each run's latest document."""
    actual_versions = _select_dated_versions(documents, _project_stops("actualTime"))
    latest = latest_per_key(actual_versions, RUN_KEY, "version").withColumnRenamed(
        "version", "final"
    )
    actuals = _timed_stops(latest, "actualTime", "actual")

    estimate_versions = _select_dated_versions(
        documents.filter(F.array_max("timeTableRows.liveEstimateTime").isNotNull()),
        F.col("trainCategory").alias("train_category"),
        _project_stops("liveEstimateTime", "estimateSource"),
    )
    estimates = _timed_stops(
        estimate_versions, "liveEstimateTime", "estimate"
    ).distinct()
    error = F.col("estimate") - F.col("actual")
    return (
        estimates.join(actuals, [*RUN_KEY, "index", "stationShortCode", "type"])
        .filter(F.col("version") < F.col("final"))
        .groupBy(F.col("estimateSource").alias("estimate_source"), "train_category")
        .agg(
            F.count("*").alias("estimates"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.count_if(F.abs(error) <= MINUTE).alias("within_minute"),
        )
    )


def live_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live estimate accuracy, to assess estimates as a fallback for missing actual times."""
    return estimate_errors(Feed(spark, data_dir).documents())


def version_changes(documents: DataFrame) -> DataFrame:
    """Count the timetable rows that changed between consecutive versions of each run.

    Rows are keyed by station, type and scheduled time, and are counted in the version in which
    they were added, dropped, cancelled or observed. A run's first version yields no output row.
    """

    def row_keys_where(predicate: Callable[[Column], Column]) -> Column:
        def build_row_key(stop: Column) -> Column:
            return F.to_json(
                F.array(stop["stationShortCode"], stop["type"], stop["scheduledTime"])
            )

        return F.coalesce(
            F.transform(F.filter("stops", predicate), build_row_key), F.array()
        )

    def count_new_keys(name: str) -> Column:
        return F.array_size(F.array_except(name, f"previous.{name}"))

    stops = _select_dated_versions(
        documents, _project_stops("scheduledTime", "actualTime", "cancelled")
    )
    # Most runs are fetched only once, so filter them out before processing any timetables.
    runs = stops.groupBy(*RUN_KEY).agg(
        (F.min("version") < F.max("version")).alias("revised")
    )
    revised = stops.join(pin(runs.filter("revised")).frame, RUN_KEY, "left_semi")
    states = latest_per_key(revised, [*RUN_KEY, "version"], "version").select(
        *RUN_KEY,
        "version",
        row_keys_where(lambda _: F.lit(True)).alias("listed"),
        row_keys_where(lambda stop: stop["cancelled"]).alias("cancelled"),
        row_keys_where(lambda stop: parse_time(stop["actualTime"]).isNotNull()).alias(
            "observed"
        ),
    )
    version_pairs = with_previous_row(
        states, RUN_KEY, ["version"], F.shiftright("version", _SLICE_BITS)
    )
    return version_pairs.select(
        *RUN_KEY,
        "version",
        F.col("previous.version").alias("previous_version"),
        count_new_keys("listed").alias("rows_added"),
        F.array_size(F.array_except("previous.listed", "listed")).alias("rows_dropped"),
        count_new_keys("cancelled").alias("rows_cancelled"),
        count_new_keys("observed").alias("rows_observed"),
    )


def timetable_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what changed in each refetch of a run, to help tune the refetch frequency."""
    return version_changes(Feed(spark, data_dir).documents())


def _project_stops(*fields: str) -> Column:
    """Project timetable rows to station, type and ``fields`` so the scan prunes other fields."""
    field_names = ["stationShortCode", "type", *fields]
    field_arrays = (F.col(f"timeTableRows.{name}").alias(name) for name in field_names)
    return F.arrays_zip(*field_arrays).alias("stops")


def _timed_stops(versions: DataFrame, time_field: str, output_col: str) -> DataFrame:
    """Return one row per stop with a valid ``time_field``, converted to epoch seconds."""
    exploded = versions.select("*", F.posexplode("stops").alias("index", "stop"))
    flattened = exploded.select("*", "stop.*").withColumn(
        output_col, F.unix_seconds(parse_time(time_field))
    )
    return drop_nulls(flattened.drop("stops", "stop", time_field), output_col)
