"""Helpers for running streaming queries and replaying recorded tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from railhouse.schemas import BRONZE, LONG, RESPONSE, struct
from railhouse.session import bounded_tasks
from railhouse.sources import files
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import Partitioning, Table
from railhouse.sources.warehouse import Warehouse

Job = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.escape_glob(source_dir))


def batch_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int, Warehouse], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per batch and checkpoints in the warehouse."""
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, warehouse))
    )


def batch_table(warehouse: Warehouse, name: str, schema: StructType) -> Table:
    """Define a table partitioned by ``batch_id``."""
    return warehouse.table(
        name, struct(schema, batch_id=LONG), Partitioning("batch_id", LONG)
    )


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write a batch to a ``batch_table``. A replayed batch overwrites its own partition."""
    table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_rows(
    feed: Feed, job: Job, columns: Sequence[str] = tuple(BRONZE.names)
) -> Warehouse:
    """Stream a recorded feed's rows through ``job``, selecting only ``columns``."""
    return _replay(feed.rows(), "row_id", columns, job)


def replay_responses(feed: Feed, job: Job) -> Warehouse:
    """Stream a recorded feed's responses through ``job``."""
    return _replay(feed.responses(), "response_id", RESPONSE.names, job)


def _replay(
    df: DataFrame, order_column: str, columns: Sequence[str], job: Job
) -> Warehouse:
    """Replay ``df`` through ``job`` as a file stream, and return the new warehouse it populated.

    The rows are split roughly in half by ``order_column``. The query processes the first half and
    stops, then restarts from its checkpoint once the second half has arrived.
    """
    spark = df.sparkSession
    schema = df.select(*columns).schema
    warehouse = Warehouse.temporary(spark)
    split_id = F.when(
        F.col(order_column) <= df.agg(F.avg(order_column)).scalar(), 1
    ).otherwise(2)
    # A streaming query captures the session config at start and uses it to split batches into tasks.
    with bounded_tasks(spark), Scratch(spark, "replay") as scratch:
        staging_dir = f"{scratch.folder}/waiting"
        source_dir = f"{scratch.folder}/inbox"
        df.select(*columns, split_id.alias("half")).write.partitionBy("half").parquet(
            staging_dir
        )
        for folder in ("half=1", "half=2"):
            if files.exists(spark, f"{staging_dir}/{folder}"):
                files.move(spark, f"{staging_dir}/{folder}", f"{source_dir}/{folder}")
                catch_up(job(read_file_stream(spark, source_dir, schema), warehouse))
    return warehouse
