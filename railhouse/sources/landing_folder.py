"""Landing zone for flattened timetable rows delivered as Parquet.

A delivery is a single Parquet file or a Spark-written dataset (a directory of ``part-`` files).
Only the name, schema and row count of each selected delivery are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.operators.concurrency import run_concurrently
from railhouse.operators.conform import conformed_columns
from railhouse.schemas import BRONZE, LANDING, LONG, STRING, struct
from railhouse.sources import files
from railhouse.sources.feed import Feed
from railhouse.sources.local_rows import empty_frame, local_frame
from railhouse.sources.scratch import pin

_PART_SUFFIX = r"/part-[^/]*$"
_PARTITION_SUFFIX = r"(/\w+=[^/]*)+$"
_ROW_ID_OFFSETS = struct(entry=STRING, file_path=STRING, first_row_id=LONG)


@dataclass
class Delivery:
    """Metadata for one delivery: name, relative path, schema and row count.

    ``parts`` is shared by deliveries that were inspected together. It holds the row offset of each
    part file within its delivery.
    """

    file_path: str
    entry: str
    schema: StructType = field(default_factory=StructType)
    row_count: int = 0
    parts: DataFrame | None = None
    readable: bool = True


class LandingFolder:
    """Lists, inspects and reads the deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def listing(self) -> DataFrame:
        """List each delivery's ``file_path``, ``modified_at`` and ``entry`` (its relative path).

        All partitions of a dataset, such as the years of an archive, share its latest modification
        time, so they load in name order regardless of write order.
        """
        reader = self.spark.read.format("binaryFile")
        files_df = reader.load(
            files.escape_glob(self.root),
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        dataset_window = Window.partitionBy(
            F.regexp_replace("entry", _PARTITION_SUFFIX, "")
        )
        return (
            files_df.groupBy(self._entry_of(F.col("path")))
            .agg(F.max("modificationTime").alias("written_at"))
            .withColumn("modified_at", F.max("written_at").over(dataset_window))
            .select(F.col("entry").alias("file_path"), "modified_at", "entry")
        )

    def inspect(self, listing_df: DataFrame) -> list[Delivery]:
        """Return metadata for the listed deliveries in arrival order, reading only footers."""
        rows = listing_df.select(
            F.unix_micros("modified_at"), "file_path", "entry"
        ).collect()
        deliveries = [
            Delivery(file_path, entry) for _, file_path, entry in sorted(rows)
        ]
        self._read_footers(deliveries)
        return deliveries

    def read(
        self,
        deliveries: Sequence[Delivery],
        first_row_id: int = 1,
        strict: bool = False,
    ) -> DataFrame:
        """Read the given deliveries into the bronze schema, including lineage columns.

        Columns match by exact name and extras are dropped. Missing columns are null or, if
        ``strict``, raise ``SchemaMismatch``. Rows without a ``row_id`` are numbered in delivery
        order starting at ``first_row_id``.
        """
        non_empty = [item for item in deliveries if item.row_count]
        row_id_offsets = []
        for delivery in non_empty:
            row_id_offsets.append((delivery.entry, delivery.file_path, first_row_id))
            first_row_id += delivery.row_count
        if not non_empty:
            return empty_frame(self.spark, BRONZE)
        conformed_dfs = (
            scan.select(
                F.col("_metadata.file_path").alias("part"),
                F.col("_metadata.row_index").alias("place"),
                *conformed_columns(scan.columns, struct(row_id=LONG)),
                *conformed_columns(scan.columns, LANDING, strict),
            )
            for scan in self._scans(non_empty)
        )
        return (
            reduce(DataFrame.union, conformed_dfs)
            .join(reduce(DataFrame.union, {item.parts for item in non_empty}), "part")
            .join(local_frame(self.spark, row_id_offsets, _ROW_ID_OFFSETS), "entry")
            .withColumn(
                "row_id", F.coalesce("row_id", F.expr("first_row_id + earlier + place"))
            )
            .select(*BRONZE.names)
        )

    def read_all(self, strict: bool = False) -> DataFrame:
        """Read all deliveries into one DataFrame, handling schema drift as in ``read``."""
        return self.read(self.inspect(self.listing()), strict=strict)

    def _read_footers(self, deliveries: Sequence[Delivery]) -> None:
        run_concurrently(
            *(partial(self._read_schema, delivery) for delivery in deliveries)
        )
        by_entry = {
            delivery.entry: delivery
            for delivery in deliveries
            if delivery.schema.fields
        }
        if not by_entry:
            return
        path_dfs = (
            scan.select("_metadata.file_path")
            for scan in self._scans(by_entry.values())
        )
        counts = reduce(DataFrame.union, path_dfs).toDF("part").groupBy("part").count()
        # Paths are URI-encoded, so escape literal plus signs or url_decode turns them into spaces.
        entry = self._entry_of(
            F.url_decode(F.replace("part", F.lit("+"), F.lit("%2B")))
        )
        cumsum = F.sum("count").over(Window.partitionBy("entry").orderBy("part"))
        parts = pin(
            counts.select("*", entry).withColumn("earlier", cumsum - F.col("count"))
        ).frame
        for name, row_count in parts.groupBy("entry").sum("count").collect():
            by_entry[name].row_count, by_entry[name].parts = row_count, parts

    def _entry_of(self, path: Column) -> Column:
        prefix = files.absolute_path(self.spark, self.root).rstrip("/") + "/"
        without_host = F.regexp_replace(path, r"\A[^/]*(//[^/]*)?", "")
        relative_path = F.substr(without_host, F.lit(len(prefix) + 1))
        return F.regexp_replace(relative_path, _PART_SUFFIX, "").alias("entry")

    def _read_schema(self, delivery: Delivery) -> None:
        if not files.exists(self.spark, f"{self.root}/{delivery.entry}"):
            return
        try:
            delivery.schema = self.spark.read.parquet(self._location(delivery)).schema
        except Py4JJavaError as error:
            # A truncated or in-progress upload has no Parquet footer.
            if "CANNOT_READ_FILE_FOOTER" not in str(error):
                raise
            delivery.readable = False

    def _location(self, delivery: Delivery) -> str:
        return files.escape_glob(f"{self.root}/{delivery.entry}")

    def _scans(self, deliveries: Iterable[Delivery]) -> list[DataFrame]:
        """Group deliveries by schema and return one scan per group."""
        by_schema = defaultdict(list)
        for delivery in deliveries:
            by_schema[delivery.schema].append(self._location(delivery))
        return [
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in by_schema.items()
        ]


class RecordedLanding(LandingFolder):
    """Landing folder restored from a recorded feed into the new directory ``root``.

    Names and upload times come from the recorded listing. Deliveries are written lazily on first
    inspection, so loading one file does not copy the others.
    """

    def __init__(self, feed: Feed, root: str):
        super().__init__(feed.spark, root)
        self.feed = feed
        self._restored: set[str] = set()

    def listing(self) -> DataFrame:
        entry = F.concat(F.lit("delivery="), F.md5("file_path"))
        return self.feed.listing().select(
            "file_path", "modified_at", entry.alias("entry")
        )

    def _read_footers(self, deliveries: Sequence[Delivery]) -> None:
        if paths := {delivery.file_path for delivery in deliveries} - self._restored:
            source_df = self.feed.rows().filter(F.col("file_path").isin(paths))
            output_df = source_df.withColumn("delivery", F.md5("file_path")).drop(
                "file_path"
            )
            output_df.write.mode("append").partitionBy("delivery").parquet(self.root)
            self._restored |= paths
        super()._read_footers(deliveries)
