"""An incrementally refreshed aggregate by station and day.

Each stored row records the load that last modified it (``load_no``) and the change type (``state``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY
from railhouse.functions.flags import first_matching_rule_name
from railhouse.functions.times import utc_date
from railhouse.operators.merge import merge_into, upsert
from railhouse.plans.chain.progress import log_load, next_load_no, unfinished
from railhouse.plans.events import EVENT_SORT_KEY, STATION, keyed_rows
from railhouse.schemas import LONG, struct
from railhouse.sources.feed import Feed
from railhouse.sources.table import Table
from railhouse.sources.warehouse import (
    BY_SCHEDULED_DAY,
    EVENT_IDENTITY,
    STATION_DAY,
    STATION_DAY_MEASURES,
    Warehouse,
    file_keys,
)


def station_days(events: DataFrame) -> DataFrame:
    """Aggregate event counts and delays by station and scheduled date (UTC)."""
    return events.groupBy(
        STATION, utc_date("scheduled_time").alias("scheduled_date")
    ).agg(
        F.count("*").alias("events"),
        F.count(DELAY).alias("measured_events"),
        F.coalesce(F.sum(DELAY), F.lit(0)).alias("delay_sum"),
        F.max(DELAY).alias("delay_max"),
    )


def event_delays(warehouse: Warehouse) -> Table:
    """Return the table holding the latest delay of each aggregated event, partitioned by day."""
    schema = struct(EVENT_IDENTITY, row_id=LONG, difference_in_minutes=LONG)
    return warehouse.table("event_delays", schema, BY_SCHEDULED_DAY)


def refresh_station_days(batch: DataFrame, warehouse: Warehouse, load_no: int) -> None:
    """Upsert a batch of bronze rows into ``event_delays`` and recompute the affected days.

    A correction can lower a maximum, so days are recomputed instead of updated with deltas.
    This also makes the refresh idempotent. Only events from the affected days are read.
    """
    key_cols = STATION_DAY.names
    measure_cols = STATION_DAY_MEASURES.names

    def merge_aggregates(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
        old = stored.select(
            *key_cols, F.struct(*measure_cols).alias("old"), "load_no", "state"
        )
        new = recomputed.select(*key_cols, F.struct(*measure_cols).alias("new"))
        change_type = first_matching_rule_name(
            {"new": F.col("old").isNull(), "changed": F.col("old") != F.col("new")}
        )
        return old.join(new, key_cols, "full").select(
            *key_cols,
            *(F.coalesce("new", "old")[name].alias(name) for name in measure_cols),
            F.when(change_type.isNull(), F.col("load_no"))
            .otherwise(load_no)
            .alias("load_no"),
            F.coalesce(change_type, "state").alias("state"),
        )

    delays_table = event_delays(warehouse)
    affected_partitions = upsert(
        delays_table, keyed_rows(batch), EVENT_SORT_KEY, "row_id"
    )
    merge_into(
        warehouse.gold_station_days,
        station_days(delays_table.read(affected_partitions)),
        key_cols,
        merge_aggregates,
    )


def refresh_from_bronze(warehouse: Warehouse) -> None:
    """Refresh the stored aggregate with the files loaded into bronze since the last refresh."""
    bronze = warehouse.bronze
    gold_log = warehouse.gold_log
    if pending_paths := unfinished(warehouse.bronze_log.read(), gold_log):
        load_no = next_load_no(gold_log)
        batch = bronze.read(
            file_keys(pending_paths) if event_delays(warehouse).exists() else None
        )
        refresh_station_days(batch, warehouse, load_no)
        log_load(gold_log, pending_paths, load_no)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregate from logged files, refresh it with pending ones, and flag the changes."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh_station_days(feed.logged_rows(), warehouse, load_no=1)
    refresh_station_days(feed.pending_rows(), warehouse, load_no=2)
    state = F.when(F.col("load_no") == 2, F.col("state")).otherwise("same")
    return warehouse.gold_station_days.read().withColumn("state", state).drop("load_no")
