"""Cluster stations by their hourly traffic distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.functions.times import utc_hour
from railhouse.plans.events import STATION, read_events
from railhouse.sources.scratch import Scratch, pin

HOURS = range(24)
SEED = 7

# Distances below this tolerance are floating-point error between identical profiles.
_EPSILON = 1e-12


def build_station_profiles(events: DataFrame, min_events: int) -> DataFrame:
    """Return the event count and share per UTC hour for stations with at least ``min_events``."""
    hourly_counts = events.groupBy(
        STATION, utc_hour("scheduled_time").alias("hour")
    ).count()
    shares = (
        F.expr(f"sum(IF(hour = {hour}, count, 0)) / sum(count)") for hour in HOURS
    )
    return (
        hourly_counts.groupBy(STATION)
        .agg(F.sum("count").alias("events"), F.array(*shares).alias("profile"))
        .filter(F.col("events") >= min_events)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` and the ``distance`` to its centroid.

    No cluster is left empty while another contains two distinct profiles.
    """
    with Scratch(profiles.sparkSession, "profiles") as scratch:
        materialized = scratch.pin(profiles)
        if materialized.rows:
            features_df = materialized.frame.withColumn(
                "features", array_to_vector(F.col("profile"))
            )
            estimator = KMeans(
                predictionCol="cluster", k=num_clusters, maxIter=100, seed=SEED
            )
            assignments = (
                estimator.fit(features_df).transform(features_df).drop("features")
            )
        else:
            assignments = materialized.frame.withColumn("cluster", F.lit(0))
        while True:
            result = pin(
                _with_distance(assignments),
                used=F.collect_set("cluster"),
                farthest=F.max(F.struct("distance", "profile")),
            )
            empty_clusters = set(range(num_clusters)) - set(result.figures["used"])
            farthest = result.figures["farthest"]
            if (
                not empty_clusters
                or farthest is None
                or farthest["distance"] < _EPSILON
            ):
                return result.frame
            should_reassign = F.col("profile") == F.lit(list(farthest["profile"]))
            cluster = F.when(should_reassign, min(empty_clusters)).otherwise(
                F.col("cluster")
            )
            assignments = result.frame.withColumn("cluster", cluster).drop("distance")


def _with_distance(assignments: DataFrame) -> DataFrame:
    centroid = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS))
    centroids = assignments.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        *assignments.columns, distance.alias("distance")
    )


def cluster_stations(
    events: DataFrame, num_clusters: int = 6, min_events: int = 20
) -> DataFrame:
    """Return the cluster and centroid distance for each station with at least ``min_events``."""
    profiles = build_station_profiles(events, min_events)
    return cluster_profiles(profiles, num_clusters).select(
        STATION, "events", "cluster", "distance"
    )


def learned_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's stations by hourly traffic profile, for use as a reporting attribute."""
    return cluster_stations(read_events(spark, data_dir))
