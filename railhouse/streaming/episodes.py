"""Sessionize each station's severe delay reports into episodes with gaps of at most 30 minutes.

Spark's session windows emit only sessions closed by a watermark, but here any late row may still
merge two episodes. The stream therefore keeps a summary per station, 30-minute slot and train.
All reports in a slot belong to one episode, so episodes and their metrics can be computed from
the summaries alone.

Summaries and episodes are partitioned by day; a batch reads only the days that its episodes span.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railhouse.functions.delays import DELAY
from railhouse.functions.flags import is_true
from railhouse.functions.times import MINUTE, add_seconds, time_bucket, utc_date
from railhouse.operators.merge import append_new_rows
from railhouse.plans.events import STATION, typed_rows
from railhouse.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import MaterializedFrame, Scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse, by_day_of_time
from railhouse.streaming.runtime import batch_sink, replay_rows

SEVERE_DELAY_MINUTES = 10
GAP_SECONDS = 30 * MINUTE

_INPUT_COLUMNS = [
    "stationShortCode",
    "trainNumber",
    "actualTime",
    "differenceInMinutes",
]
_SPAN = struct(station_short_code=STRING, first_time=TIMESTAMP, last_time=TIMESTAMP)


def episodes(warehouse: Warehouse) -> DataFrame:
    """Return the current episodes. Any of them may still grow or merge with an adjacent one."""
    return episode_table(warehouse).read().filter("NOT absorbed").drop("absorbed")


def episode_table(warehouse: Warehouse) -> Table:
    """Return the episode table, partitioned by start date.

    An episode merged into an earlier one is soft-deleted with the ``absorbed`` flag.
    """
    schema = struct(_SPAN, trains=LONG, max_delay=LONG, absorbed=BOOLEAN)
    return warehouse.table("episodes", schema, by_day_of_time("first_time"))


def heavy_slots(warehouse: Warehouse) -> Table:
    """Return the table of each batch's summaries per station, 30-minute slot and train."""
    schema = struct(_SPAN, slot=LONG, train_number=LONG, max_delay=LONG)
    return warehouse.table("heavy_slots", schema, by_day_of_time("first_time"))


def store_episodes(reports: DataFrame, _batch_id: int, warehouse: Warehouse) -> None:
    """Append a batch's summaries and recompute only the affected episodes."""
    slot_table = heavy_slots(warehouse)
    target = episode_table(warehouse)
    summaries = reports.groupBy(
        STATION, _slot("actual_time").alias("slot"), "train_number"
    ).agg(
        F.min("actual_time").alias("first_time"),
        F.max("actual_time").alias("last_time"),
        F.max(DELAY).alias("max_delay"),
    )
    with Scratch(warehouse.spark, "episodes") as scratch:
        new_slots = scratch.pin(summaries, reach=_candidate_days())
        if not new_slots.rows:
            return
        append_new_rows(slot_table, new_slots.frame)
        spans, days = _find_complete_spans(new_slots, slot_table, scratch)

        exploded_slots = F.explode(F.sequence(_slot("first_time"), _slot("last_time")))
        span_slots = spans.select(
            STATION, F.struct("*").alias("span"), exploded_slots.alias("slot")
        )
        by_span = span_slots.join(slot_table.read(days), [STATION, "slot"]).groupBy(
            "span"
        )
        recomputed = by_span.agg(
            F.count_distinct("train_number").alias("trains"),
            F.max("max_delay").alias("max_delay"),
        ).select("span.*", "trains", "max_delay", F.lit(False).alias("absorbed"))
        existing = target.read(days).withColumn("slot", _slot("first_time"))
        retained = (
            existing.join(span_slots, [STATION, "slot"], "left")
            .filter(~is_true(F.col("first_time") == F.col("span.first_time")))
            .withColumn("absorbed", F.col("absorbed") | F.col("span").isNotNull())
        )
        target.rewrite(recomputed.union(retained.select(*recomputed.columns)))


def _find_complete_spans(
    new_slots: MaterializedFrame, slot_table: Table, scratch: Scratch
) -> tuple[DataFrame, set[str]]:
    """Return the episode spans containing ``new_slots``, and the days scanned to find them.

    The scanned range grows exponentially until no episode can extend into an unread day.
    """
    spans, days, margin, stations = (
        new_slots,
        set(),
        0,
        new_slots.frame.select(STATION).distinct(),
    )
    while unread_days := [
        day for day in spans.figures["reach"] if not _days_around(day, 0) <= days
    ]:
        days.update(*(_days_around(day, margin) for day in unread_days))
        candidate_slots = slot_table.read(days).join(stations, STATION, "left_semi")
        spans = scratch.pin(
            _find_affected_spans(candidate_slots, new_slots.frame),
            reach=_candidate_days(),
        )
        margin = 2 * margin + 1
    return spans.frame, days


def _candidate_days() -> Column:
    """Return an aggregate that collects the epoch days into which the spans may extend."""
    bounds = add_seconds("first_time", -GAP_SECONDS), add_seconds(
        "last_time", GAP_SECONDS
    )
    return F.flatten(
        F.collect_set(F.array(*(F.unix_date(utc_date(bound)) for bound in bounds)))
    )


def _days_around(epoch_day: int, margin: int) -> set[str]:
    day_ordinal = date(1970, 1, 1).toordinal() + epoch_day
    ordinals = range(
        max(day_ordinal - margin, 1),
        min(day_ordinal + margin, date.max.toordinal()) + 1,
    )
    return {date.fromordinal(ordinal).isoformat() for ordinal in ordinals}


def _find_affected_spans(stored_slots: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Sessionize the slots and return the spans that contain a new summary.

    The window runs over one row per station and slot, regardless of the number of reports.
    """
    aggregates = (
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.bool_or("new").alias("new"),
    )
    station_window = Window.partitionBy(STATION).orderBy("slot")
    gap_cutoff = add_seconds(F.lag("last_time").over(station_window), GAP_SECONDS)
    return (
        stored_slots.unionByName(
            new_slots.withColumn("new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(STATION, "slot")
        .agg(*aggregates)
        .withColumn("opens", ~is_true(F.col("first_time") <= gap_cutoff))
        .withColumn("episode", F.count_if("opens").over(station_window))
        .groupBy(STATION, "episode")
        .agg(*aggregates)
        .filter("new")
        .select(*_SPAN.names)
    )


def _slot(time_column: str) -> Column:
    return time_bucket(time_column, GAP_SECONDS)


def detect_episodes(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the episode table from severe delay reports."""
    severe_delays = rows.select(*_INPUT_COLUMNS).filter(
        F.col("differenceInMinutes") >= SEVERE_DELAY_MINUTES
    )
    reports = typed_rows(severe_delays, STATION, "actual_time")
    return batch_sink(reports, warehouse, "episodes", store_episodes)


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows through the episode detector, and return the stored episodes."""
    return episodes(replay_rows(Feed(spark, data_dir), detect_episodes, _INPUT_COLUMNS))
