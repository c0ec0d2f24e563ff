"""The station, operator and train dimensions.

Surrogate keys are consecutive and ordered by natural key, nulls first. A rebuild reassigns all of
them. Once facts reference a dimension, it is only extended and its existing ids never change.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.keys import null_safe_join_condition
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.merge import find_new_distinct_rows
from railhouse.operators.numbering import with_row_number
from railhouse.plans.events import OPERATOR, STATION, station_names, typed_rows
from railhouse.plans.landing.stations import export_station_names
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import MaterializedFrame, Scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import OPERATOR_ROW, STATION_ROW, TRAIN_ROW, Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension definition: its singular name and natural key columns."""

    name: str
    keys: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    def table(self, warehouse: Warehouse) -> Table:
        return getattr(warehouse, f"dim_{self.name}s")


STATIONS = Dimension("station", (STATION,))
OPERATORS = Dimension("operator", (OPERATOR,))
TRAINS = Dimension(
    "train", ("train_number", "train_category", "train_type", "commuter_line_id")
)

DIMENSIONS = (TRAINS, OPERATORS, STATIONS)
NATURAL_KEY_COLUMNS = [key for dimension in DIMENSIONS for key in dimension.keys]


def rebuild(
    dimension: Dimension,
    df: DataFrame,
    warehouse: Warehouse,
    station_lookup_df: DataFrame | None = None,
    load_no: int = 1,
) -> None:
    """Overwrite the dimension with the members in ``df``, taking station names from the lookup."""
    with Scratch(warehouse.spark, "members") as scratch:
        distinct_keys = scratch.pin(df.select(*dimension.keys).distinct())
        _overwrite_dimension(
            dimension, distinct_keys, warehouse, station_lookup_df, load_no
        )


def _overwrite_dimension(
    dimension: Dimension,
    source_keys: MaterializedFrame,
    warehouse: Warehouse,
    station_lookup_df: DataFrame | None,
    load_no: int,
) -> None:
    key_cols = dimension.keys
    id_col = dimension.id_column
    members_df = source_keys.frame.select(*key_cols).distinct()
    with Scratch(warehouse.spark, "dimension") as scratch:
        numbered_df = with_row_number(
            members_df, key_cols, id_col, scratch, at_most=source_keys.rows
        )
        dimension.table(warehouse).overwrite(
            _with_member_attributes(dimension, numbered_df, station_lookup_df, load_no)
        )


def extend_dimension(
    dimension: Dimension,
    df: DataFrame,
    warehouse: Warehouse,
    station_lookup_df: DataFrame | None = None,
    load_no: int = 1,
) -> None:
    """Append the new members in ``df``, assigning ids after the dimension's current maximum."""
    table = dimension.table(warehouse)
    key_cols = dimension.keys
    id_col = dimension.id_column
    with Scratch(warehouse.spark, "dimension") as scratch:
        new_members = scratch.pin(
            find_new_distinct_rows(df.select(*key_cols), table.read())
        )
        if new_members.rows:
            first_id = (table.greatest(id_col) or 0) + 1
            numbered_df = with_row_number(
                new_members.frame,
                key_cols,
                id_col,
                scratch,
                first_id,
                at_most=new_members.rows,
            )
            table.append(
                _with_member_attributes(
                    dimension, numbered_df, station_lookup_df, load_no
                )
            )


def _with_member_attributes(
    dimension: Dimension,
    members_df: DataFrame,
    station_lookup_df: DataFrame | None,
    load_no: int,
) -> DataFrame:
    if dimension is STATIONS and station_lookup_df is None:
        members_df = members_df.withColumn("stationName", F.lit(None).cast("string"))
    elif dimension is STATIONS:
        members_df = members_df.join(
            station_names(station_lookup_df, "stationName"), STATION, "left"
        )
    return members_df.withColumns(
        {"load_no": F.lit(load_no), "updated_at": F.current_timestamp()}
    )


def update_station_names(stations_table: Table, station_lookup_df: DataFrame) -> None:
    """Overwrite stored station names with the current values from the lookup (SCD Type 1)."""
    joined_df = stations_table.read().join(
        station_names(station_lookup_df, "current"), STATION, "left"
    )
    name_changed = ~F.col("stationName").eqNullSafe(F.col("current"))
    if not joined_df.filter(name_changed).isEmpty():
        updated_at = F.when(name_changed, F.current_timestamp()).otherwise(
            F.col("updated_at")
        )
        stations_table.rewrite(
            joined_df.withColumns(
                {"updated_at": updated_at, "stationName": F.col("current")}
            )
        )


def refresh_dimensions(
    df: DataFrame,
    station_lookup_df: DataFrame,
    warehouse: Warehouse,
    load_no: int,
    anew: bool,
) -> None:
    """Rebuild (if ``anew``) or extend all three dimensions from a single scan of ``df``."""

    def refresh_dimension(dimension: Dimension, source_keys: MaterializedFrame) -> None:
        if anew:
            _overwrite_dimension(
                dimension, source_keys, warehouse, station_lookup_df, load_no
            )
            return
        extend_dimension(
            dimension, source_keys.frame, warehouse, station_lookup_df, load_no
        )
        if dimension is STATIONS:
            update_station_names(warehouse.dim_stations, station_lookup_df)

    with Scratch(warehouse.spark, "members") as scratch:
        distinct_keys = scratch.pin(df.select(*NATURAL_KEY_COLUMNS).distinct())
        run_concurrently(
            *(
                partial(refresh_dimension, dimension, distinct_keys)
                for dimension in DIMENSIONS
            )
        )


def with_surrogate_key(
    df: DataFrame, dimension: Dimension, warehouse: Warehouse
) -> DataFrame:
    """Add the dimension's surrogate key using a null-safe inner join on the natural key."""
    members_df = dimension.table(warehouse).read().alias("member")
    matched_df = df.alias("row").join(
        members_df, null_safe_join_condition("row", "member", dimension.keys)
    )
    return matched_df.select("row.*", f"member.{dimension.id_column}")


def _rebuild_from_feed(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    station_lookup_df: DataFrame | None = None,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    rebuild(
        dimension,
        typed_rows(Feed(spark, data_dir).rows()),
        warehouse,
        station_lookup_df,
    )
    return dimension.table(warehouse).read()


def dim_stations_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the station dimension from the codes in use, with names from the CSV lookup."""
    # The station register has no null codes, so a null in the CSV lookup was an empty string.
    station_lookup_df = export_station_names(spark, data_dir).fillna(
        "", ["stationShortCode"]
    )
    return _rebuild_from_feed(spark, data_dir, STATIONS, station_lookup_df).select(
        *STATION_ROW.names
    )


def dim_operators_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the operator dimension from the codes in use."""
    return _rebuild_from_feed(spark, data_dir, OPERATORS).select(*OPERATOR_ROW.names)


def dim_trains_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the train dimension: one member per number, category, type and line in use."""
    return _rebuild_from_feed(spark, data_dir, TRAINS).select(*TRAIN_ROW.names)


def dim_trains_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trains from the logged files, then from the pending files, preserving existing ids."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    extend_dimension(TRAINS, typed_rows(feed.logged_rows()), warehouse, load_no=1)
    extend_dimension(TRAINS, typed_rows(feed.pending_rows()), warehouse, load_no=2)
    return warehouse.dim_trains.read().select("train_id", *TRAINS.keys, "load_no")
