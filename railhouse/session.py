"""SparkSession setup and performance tuning for the jobs.

These settings never affect results, so the jobs can run on any session.
"""

import re
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load runs many similar plans, which overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_JVM = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task usually covers only a few files or weeks, so concurrent writers avoid a sort on write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Lets identical stages in different plans reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}

SINGLE_MACHINE_DEFAULTS = {
    # Lets a file of a few megabytes be split across all cores.
    "spark.sql.files.openCostInBytes": "128k",
    # On local disk, listing directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

CLUSTER_DEFAULTS = {
    # At about ten bytes per row on disk, this is already millions of rows per task.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Start with many shuffle partitions and let AQE coalesce them up to the advisory size.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # The streaming monitors never evict state, so keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A row takes about 10 bytes on disk, 30 in a shuffle and several hundred in task memory.
_SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "16k",
}
_SHUFFLE_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
_SHUFFLE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_SHUFFLE_PARTITIONS = 512
_WRITE_SETTINGS = (
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.parquet.outputTimestampType",
)


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session on ``cores`` local threads, or on the cluster specified by spark-submit.

    ``settings`` and any cluster or spark-submit configuration override the defaults above.
    """
    builder = SparkSession.builder.appName("railhouse").config(map=STARTUP_SETTINGS)
    defaults = CLUSTER_DEFAULTS
    if cores:
        builder = builder.master(f"local[{cores}]").config(map=SINGLE_MACHINE_JVM)
        defaults = SINGLE_MACHINE_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(cores)
        }
    spark = builder.config(map=settings or {}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in (SQL_DEFAULTS | defaults).items():
        if name not in (settings or {}) and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


_conf_lock = threading.Lock()
_previous_conf_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(
    list
)


def temporarily_enable(
    spark: SparkSession, setting: str
) -> AbstractContextManager[None]:
    """Enable a setting within the block. The last thread to exit restores the original value."""
    return _override_conf(spark, setting, "true")


@contextmanager
def bounded_tasks(*sessions: SparkSession, large_files: bool = False) -> Iterator[None]:
    """Cap partition sizes within the block, so larger inputs add tasks instead of spilling.

    Lower limits already set on a session are preserved. With ``large_files``, shuffle partitions
    are coalesced up to the session's own advisory size.
    """
    limits = _SCAN_BYTES if large_files else _SCAN_BYTES | _SHUFFLE_BYTES
    with ExitStack() as stack:
        for spark in set(sessions):
            get = spark.conf.get
            num_partitions = get(_SHUFFLE_PARTITIONS_SETTING, None) or get(
                "spark.sql.shuffle.partitions"
            )
            overrides = {
                key: min(get(key), cap, key=_parse_bytes) for key, cap in limits.items()
            }
            overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
                max(int(num_partitions), _MIN_SHUFFLE_PARTITIONS)
            )
            overrides |= {key: get(key, SQL_DEFAULTS[key]) for key in _WRITE_SETTINGS}
            for key, value in overrides.items():
                stack.enter_context(_override_conf(spark, key, value))
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    with _conf_lock:
        _previous_conf_values[spark, setting].append(spark.conf.get(setting, None))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            previous_value = _previous_conf_values[spark, setting].pop()
            if not _previous_conf_values[spark, setting]:
                del _previous_conf_values[spark, setting]
            if previous_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, previous_value)
