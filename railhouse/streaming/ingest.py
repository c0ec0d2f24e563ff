"""Streaming ingestion: responses to landing rows, and landing rows to bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railhouse.functions.times import parse_time
from railhouse.operators.merge import append_new_rows
from railhouse.plans.landing.responses import (
    flatten_documents,
    parsed_once,
    get_rejected_responses,
)
from railhouse.schemas import (
    BRONZE,
    BRONZE_LOG,
    DATE,
    LANDING,
    LONG,
    RESPONSE,
    STRING,
    struct,
)
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import local_frame
from railhouse.sources.table import Partitioning, Table
from railhouse.sources.warehouse import Warehouse
from railhouse.streaming.runtime import (
    batch_sink,
    batch_table,
    write_batch,
    replay_responses,
    replay_rows,
)

_IDS_PER_BATCH = 2**40
_ROW_ID_OFFSETS = struct(part=STRING, start=LONG)


def streamed_bronze(warehouse: Warehouse) -> Table:
    """Return the bronze table of all ingested rows, stored as received."""
    return batch_table(warehouse, "streamed_bronze", BRONZE)


def streamed_bronze_log(warehouse: Warehouse) -> Table:
    """Return the log table of row counts per batch and landing file."""
    return batch_table(warehouse, "streamed_bronze_log", BRONZE_LOG)


def store_bronze(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Write the batch to bronze, then log per-file row counts from the written data."""
    bronze = streamed_bronze(warehouse)
    write_batch(bronze, _with_lineage(batch, batch_id), batch_id)
    log_entries = (
        bronze.read([batch_id])
        .groupBy("file_path")
        .agg(
            F.current_timestamp().alias("processed_at"), F.count("*").alias("new_rows")
        )
    )
    write_batch(streamed_bronze_log(warehouse), log_entries, batch_id)


def _with_lineage(batch: DataFrame, batch_id: int) -> DataFrame:
    """Fill in missing ``file_path`` and ``row_id`` values.

    Generated IDs are ordered by batch, upload time, file and row index.
    """
    max_indexes = (
        batch.filter(F.col("row_id").isNull())
        .groupBy("uploaded", "part")
        .agg(F.max("place"))
    )
    offsets = []
    next_id = batch_id * _IDS_PER_BATCH + 1
    for _, file_path, max_index in sorted(max_indexes.collect()):
        offsets.append((file_path, next_id))
        next_id += max_index + 1
    if offsets:
        with_offsets = batch.join(
            local_frame(batch.sparkSession, offsets, _ROW_ID_OFFSETS), "part", "left"
        )
        batch = with_offsets.withColumn(
            "row_id", F.coalesce("row_id", F.col("start") + F.col("place"))
        )
    return batch.withColumn("file_path", F.coalesce("file_path", "part"))


def ingest_bronze(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append rows from ``read_file_stream`` to bronze exactly once, and log per-file row counts."""
    with_metadata = files.select(
        *BRONZE.names,
        F.unix_micros("_metadata.file_modification_time").alias("uploaded"),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.row_index").alias("place"),
    )
    return batch_sink(with_metadata, warehouse, "bronze", store_bronze)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows into bronze, across a stop and a restart, and return the table."""
    warehouse = replay_rows(Feed(spark, data_dir), ingest_bronze)
    return streamed_bronze(warehouse).read().drop("batch_id")


def landed_rows(warehouse: Warehouse) -> Table:
    """Return the table of flattened rows from accepted responses, with their request date."""
    return batch_table(warehouse, "landed_rows", struct(LANDING, request_date=DATE))


def quarantined_responses(warehouse: Warehouse) -> Table:
    """Return the table of rejected responses, including their bodies."""
    return batch_table(warehouse, "quarantined_responses", RESPONSE)


def response_log(warehouse: Warehouse) -> Table:
    """Return the log table of total and rejected response counts per batch and request date."""
    schema = struct(request_date=DATE, responses=LONG, rejected=LONG)
    return batch_table(warehouse, "response_log", schema)


def store_responses(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Parse the batch once and write to the landing, quarantine and log tables."""
    with parsed_once(batch) as parsed:
        counts = parsed.groupBy("request_date").agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("documents").isNull()).alias("rejected"),
        )
        write_batch(
            landed_rows(warehouse), flatten_documents(parsed, "request_date"), batch_id
        )
        write_batch(
            quarantined_responses(warehouse), get_rejected_responses(parsed), batch_id
        )
        write_batch(response_log(warehouse), counts, batch_id)


def land_responses(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Flatten incoming responses into landing rows, and quarantine malformed ones."""
    return batch_sink(responses, warehouse, "responses", store_responses)


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's responses to landing, and return ingestion counts per request date."""
    warehouse = replay_responses(Feed(spark, data_dir), land_responses)
    response_counts = (
        response_log(warehouse)
        .read()
        .groupBy("request_date")
        .agg(F.sum("responses").alias("responses"), F.sum("rejected").alias("rejected"))
    )
    landed_counts = (
        landed_rows(warehouse)
        .read()
        .groupBy("request_date")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct("trainNumber").alias("trains"),
        )
    )
    return response_counts.join(landed_counts, "request_date", "left").fillna(0)


def distinct_rows(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated landing rows.

    Duplicates have the same scheduled time, so they always map to the same partition.
    """

    def derive_day() -> Column:
        return F.left("scheduledTime", F.lit(10)).cast("date")

    return warehouse.table(
        "distinct_rows", LANDING, Partitioning("day", DATE, derive_day, regroup=True)
    )


def store_distinct(batch: DataFrame, _batch_id: int, warehouse: Warehouse) -> None:
    """Append new rows, deduplicating against the table itself so that replays are idempotent."""
    append_new_rows(distinct_rows(warehouse), batch)


def drop_copies(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate landing rows, however late the duplicates arrive. Corrections are kept."""
    valid_rows = rows.filter(parse_time("scheduledTime").isNotNull()).select(
        *LANDING.names
    )
    return batch_sink(valid_rows, warehouse, "distinct_rows", store_distinct)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's rows, dropping exact duplicates, and return the stored rows."""
    return distinct_rows(
        replay_rows(Feed(spark, data_dir), drop_copies, LANDING.names)
    ).read()
