"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

``pin`` writes a DataFrame there as Parquet. This truncates its lineage, survives executor loss
and gives Spark accurate size statistics: a downstream join broadcasts it only if it is actually
small, and otherwise uses a shuffle join in which AQE can split skewed partitions.
"""

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railhouse.session import bounded_tasks
from railhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="railhouse-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    return folder


def _new_folder_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    frame: DataFrame
    rows: int
    figures: dict[str, Any]


class Scratch:
    """Temporary directory for one unit of work, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self._folder = _new_folder_path(parent or get_shared_folder(spark), prefix)

    @property
    def folder(self) -> str:
        return self._folder

    def pin(self, df: DataFrame, **metrics: Column) -> MaterializedFrame:
        """Materialize ``df`` as Parquet, computing the ``metrics`` aggregates in the same pass."""
        path = _new_folder_path(self._folder, "pinned")
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        observed_df = df.observe(observation, F.count("*").alias("rows"), *metric_exprs)
        with bounded_tasks(self._spark, df.sparkSession):
            observed_df.write.options(**files.COMPACT_PARQUET).parquet(path)
        materialized_df = self._spark.read.schema(df.schema).parquet(
            files.escape_glob(path)
        )
        metric_values = observation.get
        return MaterializedFrame(
            materialized_df, metric_values.pop("rows"), metric_values
        )

    def discard(self) -> None:
        """Delete the directory. Its name is unique to this instance, so no other data is lost."""
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


_retained_scratch: list[Scratch] = []


def create_retained_scratch(spark: SparkSession, prefix: str) -> Scratch:
    """Create scratch space that backs a returned result until ``cleanup_retained_scratch`` runs."""
    scratch = Scratch(spark, prefix)
    _retained_scratch.append(scratch)
    return scratch


def pin(df: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize a DataFrame in retained scratch space."""
    return create_retained_scratch(df.sparkSession, "kept").pin(df, **metrics)


def cleanup_retained_scratch() -> None:
    """Delete this process's retained scratch space. Call once the results are no longer needed."""
    while _retained_scratch:
        _retained_scratch.pop().discard()
