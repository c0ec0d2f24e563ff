"""Track network topology: connected components, shortest paths and station centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import seconds_between
from railhouse.operators.components import connected_components
from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.pagerank import pagerank
from railhouse.operators.shortest_paths import shortest_paths
from railhouse.plans.events import STATION, keyed_rows, latest_events, legs, read_events
from railhouse.schemas import STRING, struct
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import pin


def build_track_sections(events: DataFrame) -> DataFrame:
    """Materialize one edge per directed section, with its leg count and minimum scheduled duration."""
    sections = (
        legs(events)
        .groupBy(
            F.col("from_station").alias("node"), F.col("to_station").alias("successor")
        )
        .agg(
            F.count("*").alias("weight"),
            F.min(seconds_between("previous.scheduled_time", "scheduled_time")).alias(
                "cost"
            ),
        )
    )
    return pin(sections).frame


def find_busiest_station(events: DataFrame) -> str | None:
    """Return the station with the most events (lowest code on ties), or None for empty input."""
    top_row = events.groupBy(STATION).count().orderBy(F.desc("count"), STATION).first()
    return top_row[STATION] if top_row else None


def connected_parts(bronze: DataFrame) -> DataFrame:
    """Return each station's connected component, component size and neighbour count.

    A component is identified by its lowest station code.
    """
    sections = build_track_sections(latest_events(bronze))
    edges = sections.select(
        F.least("node", "successor").alias("a"),
        F.greatest("node", "successor").alias("b"),
    ).distinct()
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    stations = keyed_rows(bronze).select(F.col(STATION).alias("node"))
    labelled_df = pin(
        stations.distinct()
        .join(connected_components(edges), "node", "left")
        .join(endpoints.groupBy("node").count(), "node", "left")
        .select(
            F.col("node").alias(STATION),
            F.coalesce("label", "node").alias("label"),
            F.coalesce("count", F.lit(0)).alias("neighbours"),
        )
    ).frame
    components = labelled_df.groupBy("label").agg(
        F.min(STATION).alias("component"), F.count("*").alias("component_size")
    )
    station_components = labelled_df.join(components, "label")
    return station_components.select(
        STATION, "component", "component_size", "neighbours"
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rail network's connected components, inferred from train movements."""
    return connected_parts(Feed(spark, data_dir).rows())


def running_times_from_hub(events: DataFrame) -> DataFrame:
    """Compute the shortest scheduled running time from the busiest station to each reachable one."""
    sections, source = run_concurrently(
        lambda: build_track_sections(events), lambda: find_busiest_station(events)
    )
    source_rows = [] if source is None else [(source,)]
    source_df = local_frame(events.sparkSession, source_rows, struct(node=STRING))
    return shortest_paths(sections.drop("weight"), source_df).select(
        F.col("node").alias(STATION),
        F.lit(source).cast("string").alias("source"),
        F.col("distance").alias("seconds"),
        F.col("hops").cast("int").alias("sections"),
    )


def network_shortest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest running times from the feed's busiest station."""
    return running_times_from_hub(read_events(spark, data_dir))


def rank_stations(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute station PageRank, weighting each section by its leg count."""
    sections = build_track_sections(events)
    outgoing_counts = sections.groupBy("node").agg(
        F.sum("weight").alias("outgoing_legs")
    )
    return (
        pagerank(sections, iterations)
        .join(outgoing_counts, "node", "left")
        .fillna(0, ["outgoing_legs"])
        .withColumnRenamed("node", STATION)
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's stations by traffic-weighted PageRank."""
    return rank_stations(read_events(spark, data_dir))
