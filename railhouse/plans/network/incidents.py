"""Trace delay propagation within runs and between trains at stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.delays import DELAY, is_late
from railhouse.functions.times import HOUR, add_seconds, time_bucket
from railhouse.operators.components import connected_components
from railhouse.operators.sequences import with_previous_row
from railhouse.plans.events import RUN_KEY, STATION, drop_nulls, is_arrival, read_events
from railhouse.sources.scratch import pin

KNOCK_ON_SECONDS = 300


def delay_incidents(events: DataFrame) -> DataFrame:
    """Group late arrivals into incidents and identify the first arrival of each.

    Late arrivals share an incident if they are in the same run or close in time at one station.
    """
    valid_events = drop_nulls(events, "actual_time", "departure_date")
    late_arrivals = pin(
        valid_events.filter(is_arrival() & is_late()).select(
            F.concat_ws("/", *RUN_KEY).alias("node"),
            STATION,
            "actual_time",
            "row_id",
            DELAY,
        )
    ).frame
    first_arrival = F.min(F.struct("actual_time", "row_id", STATION))
    return (
        late_arrivals.join(
            connected_components(_build_run_edges(late_arrivals)), "node", "left"
        )
        .groupBy(F.coalesce("label", "node").alias("incident"))
        .agg(
            first_arrival["row_id"].alias("first_row_id"),
            first_arrival[STATION].alias("first_station"),
            first_arrival["actual_time"].alias("first_time"),
            F.max("actual_time").alias("last_time"),
            F.count("*").alias("arrivals"),
            F.count_distinct("node").alias("runs"),
            F.count_distinct(STATION).alias("stations"),
            F.max(DELAY).alias("max_delay"),
        )
        .drop("incident")
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delay incident's origin and the number of trains and stations affected."""
    return delay_incidents(read_events(spark, data_dir))


def _build_run_edges(arrivals: DataFrame) -> DataFrame:
    """Build edges between runs that arrive at a station within ``KNOCK_ON_SECONDS`` of each other.

    Linking only consecutive arrivals yields the same connected components as linking all such pairs.
    """
    with_previous_df = with_previous_row(
        arrivals.drop(DELAY),
        [STATION],
        ["actual_time", "row_id"],
        time_bucket("actual_time", HOUR),
    )
    within_threshold = F.col("actual_time") <= add_seconds(
        "previous.actual_time", KNOCK_ON_SECONDS
    )
    return (
        with_previous_df.filter(within_threshold)
        .select("previous.node", "node")
        .toDF("a", "b")
    )
