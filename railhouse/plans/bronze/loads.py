"""Load landing files into bronze.

Each file is written to its own partition before it is logged. A load interrupted between the two
steps is safe to retry: the file is still pending and overwrites its own partition.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.errors import EmptyLandingFile
from railhouse.functions.times import parse_date
from railhouse.operators.conform import conform, require_exact_columns
from railhouse.schemas import INT, LANDING, LINEAGE, STRING, struct
from railhouse.sources.feed import Feed
from railhouse.sources.landing_folder import Delivery, LandingFolder, RecordedLanding
from railhouse.sources.local_rows import local_frame
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse, file_keys

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = struct(file_path=STRING, load_order=INT, status=STRING)


def payload_columns(columns: Sequence[str]) -> list[str]:
    """Return the column names, excluding lineage columns."""
    return [name for name in columns if name not in LINEAGE.names]


def store_files(
    rows: DataFrame, paths: Sequence[str], bronze: Table, log: Table
) -> None:
    """Write ``rows`` to bronze and log the load. ``rows`` must be the full content of ``paths``."""
    bronze.replace_partitions(rows)
    # Keep log timestamps strictly increasing across loads, even after clock skew.
    next_ts = (
        log.read()
        .agg(F.max("processed_at") + F.expr("INTERVAL 1 MICROSECOND"))
        .scalar()
    )
    log_entries = (
        bronze.read(file_keys(paths))
        .groupBy("file_path")
        .agg(F.count("*").alias("new_rows"), F.max("row_id").alias("last_row_id"))
    )
    log.append(
        log_entries.withColumn(
            "processed_at", F.greatest(F.current_timestamp(), next_ts)
        )
    )


def _load_deliveries(
    landing: LandingFolder, deliveries: Sequence[Delivery], bronze: Table, log: Table
) -> None:
    rows = landing.read(deliveries, first_row_id=(log.greatest("last_row_id") or 0) + 1)
    store_files(rows, [delivery.file_path for delivery in deliveries], bronze, log)


def load_newest_file(landing: LandingFolder, bronze: Table, log: Table) -> DataFrame:
    """Load the newest file unless it was the last one loaded, and return the rows written.

    Raises ``EmptyLandingFile`` or ``SchemaMismatch`` before anything is written.
    """
    newest_file = landing.listing().orderBy(F.desc("modified_at"), "file_path").limit(1)
    last_loaded = log.read().orderBy(F.desc("processed_at"), "file_path").limit(1)
    deliveries = landing.inspect(
        newest_file.join(last_loaded, "file_path", "left_anti")
    )
    for delivery in deliveries:
        if not delivery.row_count:
            raise EmptyLandingFile(
                f"{delivery.file_path} holds no rows that can be read"
            )
        require_exact_columns(payload_columns(delivery.schema.names), LANDING.names)
        _load_deliveries(landing, deliveries, bronze, log)
    return bronze.read(file_keys(delivery.file_path for delivery in deliveries))


def load_pending_files(
    landing: LandingFolder, bronze: Table, log: Table, accept_drift: bool = False
) -> DataFrame:
    """Load all files not yet in the log and return each file's status, in arrival order.

    Files with status ``unreadable``, ``empty`` or ``mismatch`` (schema drift) stay pending without
    blocking the others. With ``accept_drift``, mismatched files are conformed and loaded instead.
    """

    def get_status(delivery: Delivery) -> str:
        if not delivery.row_count:
            return "empty" if delivery.readable else "unreadable"
        has_schema_drift = set(payload_columns(delivery.schema.names)) != set(
            LANDING.names
        )
        return "mismatch" if has_schema_drift and not accept_drift else "loaded"

    pending = landing.inspect(
        landing.listing().join(log.read(), "file_path", "left_anti")
    )
    if valid_deliveries := [
        delivery for delivery in pending if get_status(delivery) == "loaded"
    ]:
        _load_deliveries(landing, valid_deliveries, bronze, log)

    outcomes = [
        (item.file_path, order, get_status(item))
        for order, item in enumerate(pending, 1)
    ]
    departure_date = parse_date("departureDate")
    stats = (
        bronze.read(file_keys(delivery.file_path for delivery in valid_deliveries))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("new_rows"),
            F.min(departure_date).alias("first_date"),
            F.max(departure_date).alias("last_date"),
        )
    )
    report = local_frame(bronze.spark, outcomes, _OUTCOME_SCHEMA).join(
        stats, "file_path", "left"
    )
    return report.fillna(0, ["new_rows"])


def _warehouse_with_recorded_log(feed: Feed) -> Warehouse:
    warehouse = Warehouse.temporary(feed.spark)
    warehouse.bronze_log.append(conform(feed.bronze_log(), warehouse.bronze_log.schema))
    return warehouse


def bronze_load_newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's newest file. Return no rows if it is empty or was the last one loaded."""
    feed = Feed(spark, data_dir)
    warehouse = _warehouse_with_recorded_log(feed)
    with Scratch(spark, "landing") as scratch:
        landing = RecordedLanding(feed, scratch.folder)
        try:
            return load_newest_file(landing, warehouse.bronze, warehouse.bronze_log)
        except EmptyLandingFile as exc:
            logger.warning("nothing loaded: %s", exc)
            return warehouse.bronze.read()


def bronze_load_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files not yet in the bronze log and report each file's status."""
    feed = Feed(spark, data_dir)
    warehouse = _warehouse_with_recorded_log(feed)
    with Scratch(spark, "landing") as scratch:
        landing = RecordedLanding(feed, scratch.folder)
        return load_pending_files(landing, warehouse.bronze, warehouse.bronze_log)
