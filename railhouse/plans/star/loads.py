"""Star schema loads. Dimensions are always written before the facts that reference them."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railhouse.errors import MissingCalendar
from railhouse.functions.keys import with_event_key
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.merge import earliest_load_per_key, find_rows_with_new_keys
from railhouse.plans.events import STATION, latest_events, typed_rows
from railhouse.plans.silver.refine import batch_fill_value, to_silver
from railhouse.plans.star import parameters
from railhouse.plans.star.calendar import build_calendar_days, build_unknown_day
from railhouse.plans.star.dimensions import DIMENSIONS, refresh_dimensions
from railhouse.plans.star.facts import fact_rows, join_calendar
from railhouse.schemas import struct
from railhouse.settings import AS_OF, CALENDAR_START
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import PARTITION, rebuilding
from railhouse.sources.warehouse import BY_BATCH, FACT_ROW, Warehouse


def load_star(
    silver_df: DataFrame,
    station_lookup_df: DataFrame,
    warehouse: Warehouse,
    load_no: int = 1,
) -> None:
    """Load silver rows into the star schema using the stored calendar.

    If the first-run flag is set or the fact table does not exist, rebuild the star from these
    rows. Otherwise extend the dimensions and append the rows with a new ``event_nk``.
    ``silver_df`` may contain several loads, identified by a ``load_no`` column.
    """
    if not warehouse.dim_date.exists():
        raise MissingCalendar(f"there is no calendar in {warehouse.root}")
    fact_table = warehouse.fact_trains
    parameters_table = warehouse.parameters
    load_col = "load_no" if "load_no" in silver_df.columns else None
    incoming_df = (
        silver_df if load_col else silver_df.withColumn("load_no", F.lit(load_no))
    )
    if fact_table.exists() and not parameters.is_flag_set(
        parameters_table, parameters.STAR_FIRST_RUN
    ):
        eligible_df = join_calendar(incoming_df, warehouse, strict=True)
        with Scratch(warehouse.spark, "star") as scratch:
            new_df, _ = run_concurrently(
                lambda: find_rows_with_new_keys(
                    fact_table, eligible_df, ["event_nk"], scratch, load_col
                ),
                lambda: refresh_dimensions(
                    silver_df, station_lookup_df, warehouse, load_no, anew=False
                ),
            )
            fact_table.without_regrouping().append(_facts_by_week(new_df, warehouse))
        return

    new_df = join_calendar(incoming_df, warehouse, strict=True)
    dimension_tables = (dimension.table(warehouse) for dimension in DIMENSIONS)
    with Scratch(warehouse.spark, "star") as scratch, rebuilding(
        fact_table, *dimension_tables
    ):
        refresh_dimensions(silver_df, station_lookup_df, warehouse, load_no, anew=True)
        if load_col:
            new_df = earliest_load_per_key(new_df, ["event_nk"], load_col, scratch)
        fact_table.without_regrouping().overwrite(_facts_by_week(new_df, warehouse))
        if warehouse.star_offers.exists():
            warehouse.star_offers.clear()
    parameters.clear(parameters_table, parameters.STAR_FIRST_RUN)


def _facts_by_week(events_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build fact rows rebalanced by week for writing, computing ``event_nk`` after the shuffle."""
    week = warehouse.fact_trains.partitioning.value()
    fact_df = fact_rows(events_df, warehouse).withColumn(PARTITION, week)
    return with_event_key(fact_df.hint("rebalance", PARTITION))


def build_complete_star(
    bronze_df: DataFrame, station_lookup_df: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the star schema so that it contains every event in ``bronze_df`` exactly once.

    Null attributes form regular dimension members. The calendar is rebuilt to cover the events'
    date range, plus an unknown member for invalid dates.
    """
    spark = warehouse.spark
    fact_table = warehouse.fact_trains.without_regrouping()
    with Scratch(spark, "events") as scratch:
        date_bounds = {
            "first": F.min("departure_date"),
            "last": F.max("departure_date"),
        }
        events = scratch.pin(
            latest_events(bronze_df, fact_table), fill=batch_fill_value(), **date_bounds
        )
        calendar_df = build_unknown_day(spark)
        if min_date := events.figures["first"]:
            calendar_df = calendar_df.union(
                build_calendar_days(spark, min_date, events.figures["last"])
            )
        silver_df = to_silver(events.frame, events.figures["fill"]).withColumn(
            "load_no", F.lit(1)
        )
        with rebuilding(*warehouse.star()):
            run_concurrently(
                lambda: refresh_dimensions(
                    events.frame, station_lookup_df, warehouse, load_no=1, anew=True
                ),
                lambda: warehouse.dim_date.overwrite(calendar_df),
            )
            joined_df = join_calendar(silver_df, warehouse, strict=False)
            fact_table.overwrite(with_event_key(fact_rows(joined_df, warehouse)))
    # Clear the first-run flags: a later rebuild would reassign ids that stored facts reference.
    if warehouse.parameters.exists():
        parameters.clear(warehouse.parameters, *parameters.FIRST_RUN_FLAGS)


def prepare_warehouse(feed: Feed, as_of: date) -> Warehouse:
    """Create a temporary warehouse with only the feed's flags and a calendar through ``as_of``."""
    warehouse = Warehouse.temporary(feed.spark)
    run_concurrently(
        lambda: warehouse.parameters.append(feed.parameters()),
        lambda: warehouse.dim_date.append(
            build_calendar_days(feed.spark, CALENDAR_START, as_of)
        ),
    )
    return warehouse


def build_initial_star(feed: Feed, as_of: date) -> Warehouse:
    """Create a warehouse and load all feed rows into its star schema as a single batch."""
    warehouse, silver_df = run_concurrently(
        lambda: prepare_warehouse(feed, as_of),
        lambda: to_silver(typed_rows(feed.rows())),
    )
    load_star(silver_df, feed.stations(), warehouse)
    return warehouse


def split_recorded_batches(feed: Feed, scratch: Scratch) -> list[DataFrame]:
    """Split the feed into two silver batches: logged files and pending files.

    A single pass parses the rows, stages them partitioned by batch and computes each batch's mean.
    """
    batch_names = ("logged", "pending")
    observation = Observation()
    batch_col = F.when(F.col("logged"), batch_names[0]).otherwise(batch_names[1])
    typed_df = (
        typed_rows(feed.rows_marked_logged())
        .withColumn("batch", batch_col)
        .drop("logged")
    )
    staging_table = Warehouse(feed.spark, scratch.folder).table(
        "typed", struct(typed_df.schema), BY_BATCH
    )
    fill_aggs = (
        batch_fill_value(F.col("batch") == name).alias(name) for name in batch_names
    )
    staging_table.append(typed_df.observe(observation, *fill_aggs))
    return [
        to_silver(staging_table.read([name]), observation.get[name])
        for name in batch_names
    ]


def star_first_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the star schema from all feed rows as a single batch and return the fact table."""
    return (
        build_initial_star(Feed(spark, data_dir), as_of)
        .fact_trains.read()
        .select(*FACT_ROW.names)
    )


def star_weekly_merge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load logged files, then pending files, and return the facts with dimension natural keys."""
    feed = Feed(spark, data_dir)
    with Scratch(spark, "batches") as scratch:
        warehouse, batches = run_concurrently(
            lambda: prepare_warehouse(feed, as_of),
            lambda: split_recorded_batches(feed, scratch),
        )
        for load_no, silver_df in enumerate(batches, 1):
            load_star(silver_df, feed.stations(), warehouse, load_no)
    fact_df = warehouse.fact_trains.read()
    for dimension in DIMENSIONS:
        fact_df = fact_df.join(
            dimension.table(warehouse).read().drop("load_no"), dimension.id_column
        )
    return fact_df.select(
        *FACT_ROW.names, "load_no", STATION, "operator_short_code", "train_number"
    )


def star_null_safe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with no dropped or duplicate events and return the fact table."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_complete_star(feed.rows(), feed.stations(), warehouse)
    return warehouse.fact_trains.read().select("row_id", *FACT_ROW.names)
