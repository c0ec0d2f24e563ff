"""Repair a star schema that was loaded without key constraints.

An id is *valid* if it maps to exactly one natural key in its dimension. Each natural key keeps its
lowest valid id (the survivor), and facts referencing its other ids are remapped to it. Facts are
deduplicated to the latest per event. Those with an invalid id cannot be resolved and are quarantined.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railhouse.functions.flags import first_matching_rule_name
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.merge import append_new_rows
from railhouse.plans.audits.integrity import NATURAL_KEYS
from railhouse.plans.events import STATION, station_names
from railhouse.schemas import STORED_DIMENSIONS, STORED_FACT, STRING, struct
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch, pin
from railhouse.sources.table import Table, rebuilding
from railhouse.sources.warehouse import Warehouse


def repair_star(
    fact_table: Table,
    dimensions: dict[str, Table],
    quarantine_table: Table,
    station_lookup_df: DataFrame,
) -> DataFrame:
    """Repair the tables and return the ``fact_id`` and ``action`` for each original fact.

    The action is ``superseded``, ``quarantined``, ``repointed`` or ``kept``. Quarantined facts are
    stored unchanged, with their failed dimensions. Tables that need no repair are not rewritten.

    The fact table is overwritten before the dimensions. Its new ids resolve to the same members in
    the old dimensions, so a repair interrupted at any point can be rerun with the same result.
    """
    with rebuilding(fact_table, *dimensions.values()), Scratch(
        fact_table.spark, "repair"
    ) as scratch:
        mapping_tasks = (
            partial(_map_surviving_ids, name, table, scratch)
            for name, table in dimensions.items()
        )
        id_mappings = dict(zip(dimensions, run_concurrently(*mapping_tasks)))
        classified_df = _assign_repair_actions(fact_table.read(), id_mappings, scratch)
        actions = pin(
            classified_df.select("fact_id", "action"), kinds=F.collect_set("action")
        )
        if "quarantined" in actions.figures["kinds"]:
            quarantined_df = classified_df.filter("action = 'quarantined'")
            append_new_rows(
                quarantine_table, quarantined_df.select(*quarantine_table.schema.names)
            )
        if set(actions.figures["kinds"]) - {"kept"}:
            remapped_ids = {
                f"{name}_id": F.col(f"{name}_survivor") for name in dimensions
            }
            fact_table.overwrite(
                classified_df.filter("action IN ('repointed', 'kept')").withColumns(
                    remapped_ids
                )
            )
        for name, dimension in dimensions.items():
            _repair_dimension(name, dimension, id_mappings[name], station_lookup_df)
    return actions.frame


def _map_surviving_ids(name: str, dimension: Table, scratch: Scratch) -> DataFrame:
    """Map each valid id to the lowest valid id with the same natural key."""
    natural_key = F.struct(*NATURAL_KEYS[name])
    id_col = f"{name}_id"
    key_bounds_df = (
        dimension.read()
        .groupBy(id_col)
        .agg(F.min(natural_key).alias("key"), F.max(natural_key).alias("other"))
    )
    valid_df = key_bounds_df.filter(
        F.col(id_col).isNotNull() & (F.col("key") == F.col("other"))
    )
    survivors_df = valid_df.groupBy("key").agg(F.min(id_col).alias(f"{name}_survivor"))
    return scratch.pin(
        valid_df.join(survivors_df, "key").select(id_col, f"{name}_survivor")
    ).frame


def _assign_repair_actions(
    fact_df: DataFrame, id_mappings: dict[str, DataFrame], scratch: Scratch
) -> DataFrame:
    id_bounds = F.min("fact_id").alias("oldest"), F.max("fact_id").alias("newest")
    duplicates_df = (
        fact_df.groupBy("event_nk").agg(*id_bounds).filter("oldest < newest")
    )
    fact_df = fact_df.join(scratch.pin(duplicates_df).frame, "event_nk", "left")
    for name, id_mapping_df in id_mappings.items():
        fact_df = fact_df.join(id_mapping_df, f"{name}_id", "left")
    failed_dimensions = (
        F.when(F.col(f"{name}_survivor").isNull(), name) for name in id_mappings
    )
    original_ids = F.array(*(f"{name}_id" for name in id_mappings))
    remapped_ids = F.array(*(f"{name}_survivor" for name in id_mappings))
    action = first_matching_rule_name(
        {
            "superseded": F.col("fact_id") < F.col("newest"),
            "quarantined": F.array_size("failed_dimensions") > 0,
            "repointed": original_ids != remapped_ids,
        },
        otherwise="kept",
    )
    flagged_df = fact_df.withColumn(
        "failed_dimensions", F.array_compact(F.array(*failed_dimensions))
    )
    return flagged_df.withColumn("action", action)


def _repair_dimension(
    name: str, dimension: Table, id_mapping_df: DataFrame, station_lookup_df: DataFrame
) -> None:
    stored_df, id_col = dimension.read(), f"{name}_id"
    survivors_df = id_mapping_df.filter(F.col(id_col) == F.col(f"{name}_survivor"))
    members_df = stored_df.join(survivors_df, id_col, "left_semi").groupBy(
        id_col, *NATURAL_KEYS[name]
    )
    members_df = members_df.agg(F.max("updated_at").alias("updated_at"))
    if name == "station":
        stored_names_df = stored_df.groupBy(F.col(STATION).alias("code"))
        stored_names_df = stored_names_df.agg(
            F.min(F.nullif("stationName", F.lit(""))).alias("former")
        )
        members_df = (
            members_df.join(stored_names_df, F.col(STATION).eqNullSafe(F.col("code")))
            .join(station_names(station_lookup_df, "current"), STATION, "left")
            .withColumn("stationName", F.coalesce("current", "former"))
        )
    if not stored_df.exceptAll(members_df.select(*stored_df.columns)).isEmpty():
        dimension.overwrite(members_df)


def copy_stored_star(
    feed: Feed, warehouse: Warehouse
) -> tuple[Table, dict[str, Table], Table]:
    """Copy the feed's fact and dimension tables and return them with an empty quarantine table."""
    fact_table = warehouse.table("stored_fact", STORED_FACT)
    source_dfs = feed.stored_dimensions()
    dimension_schemas = STORED_DIMENSIONS.items()
    dimensions = {
        name: warehouse.table(f"stored_{name}s", schema)
        for name, schema in dimension_schemas
    }
    copy_tasks = (
        partial(table.append, source_dfs[name]) for name, table in dimensions.items()
    )
    run_concurrently(lambda: fact_table.append(feed.stored_fact()), *copy_tasks)
    quarantine_schema = struct(STORED_FACT, failed_dimensions=ArrayType(STRING))
    return (
        fact_table,
        dimensions,
        warehouse.table("quarantined_facts", quarantine_schema),
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the previously loaded star schema and return the action taken on each fact."""
    feed = Feed(spark, data_dir)
    fact_table, dimensions, quarantine_table = copy_stored_star(
        feed, Warehouse.temporary(spark)
    )
    actions_df = repair_star(fact_table, dimensions, quarantine_table, feed.stations())
    enriched_df = fact_table.read().join(dimensions["station"].read(), "station_id")
    id_cols = (f"{name}_id" for name in dimensions)
    return actions_df.join(enriched_df, "fact_id", "left").select(
        "fact_id", "action", *id_cols, F.col("stationName").alias("station_name")
    )
