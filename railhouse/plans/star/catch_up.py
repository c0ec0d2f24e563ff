"""Incremental star load that handles late data, corrections and rows deferred for missing dates.

The fact table holds only the latest version of each event. The result depends solely on the stored
tables. The ``star_offers`` log is only used to skip silver batches that are already processed:
if it were lost, all of silver would be reprocessed with the same result.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.keys import event_key_text, hash_natural_key, with_event_key
from railhouse.operators.latest import latest_per_key
from railhouse.operators.merge import write_merge_result
from railhouse.plans.events import (
    EVENT_KEY,
    EVENT_SORT_KEY,
    OPERATOR,
    STATION,
    drop_nulls,
)
from railhouse.plans.star import parameters
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.plans.star.dimensions import DIMENSIONS, refresh_dimensions
from railhouse.plans.star.facts import fact_rows, join_calendar
from railhouse.plans.star.loads import split_recorded_batches
from railhouse.schemas import BOOLEAN, LONG, STRING, struct
from railhouse.settings import AS_OF
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import PARTITION, Partitioning, Table
from railhouse.sources.warehouse import Warehouse

_BATCH_VERSION = struct(batch=STRING, version=LONG)

# Each merge step reads either incoming or stored versions, so the other partition can be pruned.
_BY_ORIGIN = Partitioning("offered", BOOLEAN)


@dataclass(frozen=True)
class EventBatch:
    """A silver batch just written from ``latest_events``, deduplicated and grouped by scheduled week.

    ``summary`` is used instead of the full batch when only files, dates and weeks are needed.
    """

    name: str
    summary: DataFrame

    def is_all_of(self, batches: Collection[str]) -> bool:
        return set(batches) == {self.name}


def summarize_batch(
    warehouse: Warehouse, batch_name: str, scratch: Scratch
) -> EventBatch:
    """Count a batch's rows by file, service date and scheduled week; valid while ``scratch`` is open.

    Rows without a train number, which the star excludes, are counted separately (``keyed`` false).
    """
    week = warehouse.fact_trains.partitioning.value().alias("week")
    has_train_number = F.col("train_number").isNotNull().alias("keyed")
    summary_df = (
        warehouse.silver.read([batch_name])
        .groupBy("batch", "file_path", "departure_date", week, has_train_number)
        .agg(
            F.min("scheduled_time").alias("scheduled_time"),
            F.count("*").alias("row_count"),
        )
    )
    return EventBatch(batch_name, scratch.pin(summary_df).frame)


def get_pending_batches(warehouse: Warehouse) -> dict[str, int]:
    """Return versions of silver batches that are new or have deferred dates now in the calendar."""
    min_date, max_date = (
        warehouse.dim_date.read().agg(F.min("date"), F.max("date")).first()
    )
    log_entries = latest_per_key(
        warehouse.star_offers.read(), ["batch"], "load_no"
    ).collect()
    processed_versions = {
        (entry.batch, entry.version)
        for entry in log_entries
        if not (min_date and entry.first_waiting)
        or entry.first_waiting > max_date
        or entry.last_waiting < min_date
    }
    return dict(warehouse.silver.versions().items() - processed_versions)


def catch_up_star(
    station_lookup_df: DataFrame,
    warehouse: Warehouse,
    load_no: int | None = None,
    fresh: EventBatch | None = None,
) -> None:
    """Upsert the latest silver row of each event whose service date is in the calendar.

    Null attributes form regular dimension members. Each fact records the load that first inserted
    its event (``first_load``) and the load that wrote its current version (``load_no``).
    If ``fresh`` is the only pending batch and all its weeks are new, it is appended without a merge.
    """
    if not (batch_versions := get_pending_batches(warehouse)):
        return
    spark = warehouse.spark
    fact_table = warehouse.fact_trains
    log_table = warehouse.star_offers
    load_no = (
        load_no
        or (log_table.greatest("load_no") or fact_table.greatest("load_no") or 0) + 1
    )
    silver_df = drop_nulls(_read_pending_rows(warehouse, batch_versions), *EVENT_KEY)
    only_fresh_pending = fresh and fresh.is_all_of(batch_versions)
    batch_dates_df = fresh.summary.filter("keyed") if only_fresh_pending else silver_df
    weeks = (
        fact_table.partitions_of(join_calendar(batch_dates_df, warehouse, strict=False))
        if fact_table.exists()
        else []
    )
    incoming_df = join_calendar(silver_df, warehouse, strict=False)
    if only_fresh_pending and set(weeks).isdisjoint(fact_table.stored_partitions()):
        _insert_facts(incoming_df, station_lookup_df, warehouse, load_no)
    else:
        _upsert_facts(incoming_df, weeks, station_lookup_df, warehouse, load_no)
    # Clear the first-run flag: a later rebuild would discard this load's corrections.
    if warehouse.parameters.exists():
        parameters.clear(warehouse.parameters, parameters.STAR_FIRST_RUN)

    calendar_df = warehouse.dim_date.read().select(
        F.col("date").alias("departure_date")
    )
    deferred_df = (
        batch_dates_df.join(calendar_df, "departure_date", "left_anti")
        .groupBy("batch")
        .agg(
            F.min("departure_date").alias("first_waiting"),
            F.max("departure_date").alias("last_waiting"),
            F.collect_set("departure_date").alias("waiting_days"),
        )
    )
    entries_df = local_frame(spark, batch_versions.items(), _BATCH_VERSION)
    log_table.append(
        entries_df.join(deferred_df, "batch", "left").withColumn(
            "load_no", F.lit(load_no)
        )
    )


def _read_pending_rows(
    warehouse: Warehouse, batch_versions: dict[str, int]
) -> DataFrame:
    """Read the given batches, keeping only the deferred rows of previously processed versions."""
    versions_df = local_frame(warehouse.spark, batch_versions.items(), _BATCH_VERSION)
    log_df = latest_per_key(warehouse.star_offers.read(), ["batch"], "load_no")
    log_df = log_df.join(versions_df, _BATCH_VERSION.names).select(
        "batch", "waiting_days"
    )
    was_deferred = F.array_contains("waiting_days", F.col("departure_date"))
    # Small enough to broadcast: at most one row per pending batch.
    silver_df = warehouse.silver.read(batch_versions).join(
        F.broadcast(log_df), "batch", "left"
    )
    return silver_df.filter(F.coalesce(was_deferred, F.lit(True))).drop("waiting_days")


def _insert_facts(
    events_df: DataFrame,
    station_lookup_df: DataFrame,
    warehouse: Warehouse,
    load_no: int,
) -> None:
    """Extend the dimensions, then append the events, which must be new and grouped by week."""
    refresh_dimensions(events_df, station_lookup_df, warehouse, load_no, anew=False)
    new_facts_df = fact_rows(events_df.withColumn("load_no", F.lit(load_no)), warehouse)
    warehouse.fact_trains.without_regrouping().append(with_event_key(new_facts_df))


def _upsert_facts(
    incoming_df: DataFrame,
    weeks: list[str | None],
    station_lookup_df: DataFrame,
    warehouse: Warehouse,
    load_no: int,
) -> None:
    """Extend the dimensions, then upsert the incoming rows, resolving versions in one shuffle."""
    spark = warehouse.spark
    fact_table = warehouse.fact_trains.without_regrouping()
    observation = Observation()
    is_upsert = F.col("offered") & F.col("newest")
    resolved_df = _resolve_event_versions(incoming_df, weeks, warehouse).observe(
        observation,
        fact_table.partitions_figure(is_upsert).alias("changed"),
        fact_table.partitions_figure(is_upsert & F.col("held").isNotNull()).alias(
            "corrected"
        ),
    )
    with Scratch(spark, "catch-up") as scratch:
        staging_table = Table(
            spark, scratch.folder, "versions", struct(resolved_df.schema), _BY_ORIGIN
        )
        staging_table.append(resolved_df)
        staged_df = staging_table.read()
        refresh_dimensions(
            staged_df.filter("offered"),
            station_lookup_df,
            warehouse,
            load_no,
            anew=False,
        )
        upserts_df = staged_df.filter(is_upsert).drop(
            *(dimension.id_column for dimension in DIMENSIONS)
        )
        upserts_df = fact_rows(
            upserts_df.withColumn("load_no", F.lit(load_no)), warehouse
        )
        upserts_df = upserts_df.withColumn(
            "first_load", F.coalesce("held.first_load", "first_load")
        )
        unchanged_df = with_event_key(
            staged_df.filter(~F.col("offered") & F.col("newest"))
        )
        unchanged_df = unchanged_df.withColumn(
            "event_nk", F.coalesce("odd_nk", "event_nk")
        )
        write_merge_result(
            fact_table, unchanged_df, with_event_key(upserts_df), **observation.get
        )


def _resolve_event_versions(
    incoming_df: DataFrame, weeks: list[str | None], warehouse: Warehouse
) -> DataFrame:
    """Return the latest incoming (``offered``) and overall (``newest``) row per event in ``weeks``.

    ``held`` carries the ``first_load`` of the stored version, if any. The stored version wins ties.
    """
    fact_table = warehouse.fact_trains
    versions_df = incoming_df.drop(
        "event_nk", "batch", "departure_date", "operator_uic_code"
    )
    stored_df = _read_stored_events(warehouse, weeks)
    versions_df = versions_df.withColumn("offered", F.lit(True)).unionByName(
        stored_df.withColumn("offered", F.lit(False)), allowMissingColumns=True
    )
    event_window = Window.partitionBy(PARTITION, *EVENT_SORT_KEY, "odd_nk")
    event_window = event_window.orderBy(F.desc("row_id"), "offered")
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merge_cols = {
        "newest": F.row_number().over(event_window) == 1,
        "newest_offered": F.col("offered")
        & (F.count_if("offered").over(running_window) == 1),
        "held": F.first(F.when(~F.col("offered"), F.struct("first_load")), True).over(
            full_window
        ),
    }
    return (
        fact_table.clustered(versions_df, EVENT_SORT_KEY)
        .withColumns(merge_cols)
        .filter("newest OR newest_offered")
    )


def _read_stored_events(warehouse: Warehouse, weeks: list[str | None]) -> DataFrame:
    """Read the facts for ``weeks``, replacing ``event_nk`` with the train number and station.

    A stored key that differs from the one recomputed from the dimensions is preserved as ``odd_nk``.
    """
    trains_df = warehouse.dim_trains.read().select("train_id", "train_number")
    stations_df = warehouse.dim_stations.read().select("station_id", STATION)
    return (
        warehouse.fact_trains.read(weeks)
        .join(trains_df, "train_id", "left")
        .join(stations_df, "station_id", "left")
        .withColumn("odd_nk", F.nullif("event_nk", hash_natural_key(event_key_text())))
        .drop("event_nk")
    )


def star_catch_up_load(
    spark: SparkSession,
    data_dir: str,
    calendar_ends: tuple[date, ...] = (date(2025, 3, 9), date(2025, 3, 30), AS_OF),
) -> DataFrame:
    """Load logged files, pending files, then no new data, extending the calendar before each load."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with Scratch(spark, "batches") as scratch:
        batches = split_recorded_batches(feed, scratch)
        for load_no, end_date in enumerate(calendar_ends, 1):
            if batches:
                warehouse.silver.replace_partitions(batches.pop(0))
            maintain_calendar(warehouse, end_date)
            catch_up_star(feed.stations(), warehouse, load_no)

    fact_df = warehouse.fact_trains.read().withColumnRenamed("load_no", "last_load")
    for dimension in DIMENSIONS:
        fact_df = fact_df.join(dimension.table(warehouse).read(), dimension.id_column)
    event_cols = [
        "row_id",
        "event_nk",
        "event_type",
        "scheduled_time",
        "actual_time",
        DELAY,
    ]
    id_cols = ["station_id", "operator_id", "train_id", "date_id"]
    dimension_cols = [STATION, OPERATOR, "train_number", "train_type"]
    return fact_df.select(
        *event_cols, "cancelled", *id_cols, *dimension_cols, "first_load", "last_load"
    )
