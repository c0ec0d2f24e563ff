"""Load tracking: each layer logs its processed files and finds pending ones in the upstream log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.plans.silver.loads import build_file_log_entries
from railhouse.schemas import STRING, struct
from railhouse.sources.local_rows import local_frame
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse, file_keys


def unfinished(offered: DataFrame, log: Table) -> list[str]:
    """Return the sorted file paths in ``offered`` that are not yet in ``log``."""
    paths = offered.select("file_path").dropna().distinct()
    return sorted(
        row[0] for row in paths.join(log.read(), "file_path", "left_anti").collect()
    )


def build_file_log_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build one log row per file, with ``processed_at`` set to the current timestamp."""
    paths_df = local_frame(spark, [(path,) for path in paths], struct(file_path=STRING))
    return paths_df.coalesce(1).withColumn("processed_at", F.current_timestamp())


def next_load_no(table: Table) -> int:
    """Return the next ``load_no`` for a log or data table, starting at 1."""
    return (table.greatest("load_no") or 0) + 1


def log_load(log: Table, paths: Sequence[str], load_no: int) -> None:
    """Log ``paths`` as processed by load ``load_no``."""
    log.append(
        build_file_log_rows(log.spark, paths).withColumn("load_no", F.lit(load_no))
    )


def log_silver_files(
    warehouse: Warehouse, paths: Sequence[str], summary: DataFrame | None = None
) -> None:
    """Log each file's silver statistics, from ``summary`` if given or else from its batch."""
    rows = warehouse.silver.read(file_keys(paths)) if summary is None else summary
    file_stats = build_file_log_entries(rows).drop("processed_at")
    log_entries = build_file_log_rows(warehouse.spark, paths).join(
        file_stats, "file_path", "left"
    )
    warehouse.silver_log.append(log_entries.fillna(0, ["row_count"]))


def count_by_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per ``file_path``, with one count column for each of ``tables``."""
    tagged = (
        df.select("file_path", F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    counts = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy("file_path").agg(*counts)
