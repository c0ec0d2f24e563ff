"""Metrics for the punctuality report page.

The unfiltered page is served from aggregates per scheduled week, which hold a few hundred rows
a week regardless of traffic volume. Only a filtered page queries the star schema.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late
from railhouse.functions.flags import first_matching_rule_name, is_true
from railhouse.plans.events import STATION
from railhouse.plans.star.loads import build_complete_star
from railhouse.schemas import LONG, STRING, struct
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from railhouse.sources.warehouse import Warehouse

# Maps each chart on the page to the column it is grouped by.
PANELS = {
    "month": "year_month",
    "weekday": "weekday_name",
    "hour": "hour",
    "station": STATION,
    "operator": "operator_short_code",
    "category": "train_category",
    "train_type": "train_type",
}


def read_star_view(warehouse: Warehouse, weeks: Collection | None = None) -> DataFrame:
    """Join the fact table, including ``week``, to its four dimensions, for all or given ``weeks``."""
    dim_date = warehouse.dim_date.read().withColumn(
        "year_month", F.date_format("date", "yyyy-MM")
    )
    star = warehouse.fact_trains.read_stored(weeks).join(
        dim_date.drop("updated_at"), "date_id"
    )
    for dimension, join_key in (
        (warehouse.dim_stations, "station_id"),
        (warehouse.dim_operators, "operator_id"),
        (warehouse.dim_trains, "train_id"),
    ):
        star = star.join(dimension.read().drop("load_no", "updated_at"), join_key)
    return star


def aggregate_panels(star: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate by ``panel``, ``label`` and ``group_cols`` in one scan of ``read_star_view``.

    The ``total`` panel has a null label. Delays exclude cancelled events; hours are in UTC.
    """
    hour = F.lpad(F.col("actual_hour").cast("string"), 2, "0")
    events = star.withColumns(
        {"hour": hour, "delay": F.when(~is_true("cancelled"), F.col(DELAY))}
    )
    grouping_sets = [
        list(group_cols),
        *([*group_cols, column] for column in PANELS.values()),
    ]
    panel = first_matching_rule_name(
        {name: F.grouping(column) == 0 for name, column in PANELS.items()}, "total"
    )
    aggregates = events.groupingSets(grouping_sets, *group_cols, *PANELS.values()).agg(
        panel.alias("panel"),
        F.count("*").alias("events"),
        F.count_if("cancelled").alias("cancelled_events"),
        F.count("delay").alias("measured_events"),
        F.count_if(is_late("delay")).alias("late_events"),
        F.sum("delay").alias("delay_sum"),
        F.max("delay").alias("delay_max"),
    )
    return aggregates.withColumn("label", F.coalesce(*PANELS.values())).drop(
        *PANELS.values()
    )


def build_page(aggregates: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up ``aggregate_panels`` output to one row per panel and label, with station names."""
    measured_count = F.sum("measured_events")
    late_count = F.sum("late_events")
    measures = {
        "events": F.sum("events"),
        "cancelled_events": F.sum("cancelled_events"),
        "late_events": late_count,
        "mean_delay": F.try_divide(F.sum("delay_sum"), measured_count),
        "punctuality": F.try_divide(measured_count - late_count, measured_count),
        "max_delay": F.max("delay_max"),
    }
    metrics = aggregates.groupBy("panel", "label").agg(
        *(measures[name].alias(name) for name in measures)
    )
    station_lookup = stations.select(
        STATION, F.col("stationName").alias("station_name")
    )
    join_condition = (F.col("panel") == "station") & (F.col("label") == F.col(STATION))
    return metrics.join(station_lookup, join_condition, "left").select(
        "panel", "label", "station_name", *measures
    )


def refresh_page(warehouse: Warehouse) -> None:
    """Refresh the stored aggregates for the weeks whose fact files have changed.

    Changes are detected from the files, regardless of which load made them or whether it finished.
    """
    page_table = warehouse.gold_page
    fact_versions = warehouse.fact_trains.versions()
    aggregated_versions = dict(
        page_table.read()
        .select(page_table.partition_of_row(), "fact_version")
        .distinct()
        .collect()
    )
    full_refresh = (
        not aggregated_versions
        or not aggregated_versions.keys() <= fact_versions.keys()
    )
    stale_weeks = (
        fact_versions
        if full_refresh
        else dict(fact_versions.items() - aggregated_versions.items())
    )
    if not (full_refresh or stale_weeks):
        return
    star = read_star_view(warehouse, None if full_refresh else stale_weeks)
    version_lookup = local_frame(
        warehouse.spark, stale_weeks.items(), struct(stale=STRING, fact_version=LONG)
    )
    aggregates = aggregate_panels(star, "week").join(
        version_lookup, page_table.partition_of_row().eqNullSafe(F.col("stale"))
    )
    if full_refresh:
        page_table.overwrite(aggregates)
    else:
        page_table.rewrite(aggregates)


def read_stored_page(warehouse: Warehouse) -> DataFrame:
    """Return the unfiltered page as of the last ``refresh_page`` without reading the fact table."""
    return build_page(warehouse.gold_page.read(), warehouse.dim_stations.read())


def compute_page_metrics(
    warehouse: Warehouse, predicate: Column | str = "true"
) -> DataFrame:
    """Compute the page for a ``predicate`` on any star column; ``week`` filters prune partitions."""
    aggregates = aggregate_panels(read_star_view(warehouse).filter(predicate))
    return build_page(aggregates, warehouse.dim_stations.read())


def report_page_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and its aggregates from the feed, and return the page metrics."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_complete_star(feed.rows(), feed.stations(), warehouse)
    refresh_page(warehouse)
    return read_stored_page(warehouse)
