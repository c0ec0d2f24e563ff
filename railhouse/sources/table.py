"""Read and write operations for a Parquet table with a declared schema.

Concurrent writes to the same table are not supported.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from railhouse.errors import IncompleteRebuild
from railhouse.schemas import struct
from railhouse.session import bounded_tasks
from railhouse.sources import files
from railhouse.sources.local_rows import empty_frame
from railhouse.sources.scratch import Scratch

# A staging directory holds a partition rewrite, a full overwrite, or just a marker for a rebuild in
# progress. It is pending from when the ready marker is written until the done marker is written.
_SOME = "rewrite"
_ALL = "overwrite"
_REBUILD = "rebuild"
_READY, _DONE = "_READY", "_PUBLISHED"

# Marker directories of the rebuilds currently running in this process.
_own_rebuilds: set[str] = set()

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition value column added by ``Table.clustered``.
PARTITION = "_partition"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column: a date, a number or a path-safe string.

    With ``derive``, the column is computed on write and hidden from readers. Set ``regroup`` for
    unclustered input: rows are rebalanced into evenly sized tasks, with large partitions split
    across several, instead of every task writing a file to every partition.
    """

    name: str
    kind: DataType
    derive: Callable[[], Column] | None = None
    regroup: bool = False

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.name)

    def folder(self, value: Any) -> str:
        return f"{self.name}={_NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``root/name``.

    ``portable`` tables are compatible with any Parquet reader; others are optimized for size.
    ``row_group_bytes`` limits the size of a row group, which a scan cannot split across tasks.
    """

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    portable: bool = False
    row_group_bytes: int | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus the derived partition column, if any."""
        if not self.partitioning:
            return self.schema
        return struct(self.schema, **{self.partitioning.name: self.partitioning.kind})

    def exists(self) -> bool:
        return files.exists(self.spark, self.path) or bool(
            self._open_stages(_SOME, _ALL)
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty.

        Other partitions are never listed, so the cost of a pruned read is independent of table size.
        """
        return self._declared(self.read_stored(partitions))

    def read_stored(self, partitions: Collection | None = None) -> DataFrame:
        """Like ``read``, but include any derived partition column to allow partition pruning."""
        if (markers := self._open_stages(_REBUILD)) and _own_rebuilds.isdisjoint(
            markers
        ):
            raise IncompleteRebuild(
                f"{self.path} is being rebuilt; if that stopped, run it again"
            )
        df = self._scan(next(iter(self._open_stages(_ALL)), self.path), partitions)
        for stage in self._open_stages(_SOME):
            df = self._overlaid(df, self._scan(stage, partitions))
        return df

    def greatest(self, column: str) -> Any:
        """Return the maximum value of a column, or ``None`` if there is none."""
        if not self.exists():
            return None
        max_row = self.read().select(column).orderBy(F.desc(column)).first()
        return max_row[column] if max_row else None

    def partition_of_row(self) -> Column:
        """Return each row's partition value as a string, or null for an unpartitioned table."""
        return (self.partitioning.value() if self.partitioning else F.lit(None)).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        return [
            value
            for (value,) in df.select(self.partition_of_row()).distinct().collect()
        ]

    def stored_partitions(self) -> list[str | None]:
        """List the partitions in storage. Writer only, as it publishes pending staged writes."""
        self._finish_rewrite()
        if not self.partitioning:
            return [None]
        folders = (
            name.partition("=") for name in files.list_dir(self.spark, self.path)
        )
        return [
            None if value == _NULL_PARTITION else value
            for _, sep, value in folders
            if sep
        ]

    def partitions_figure(self, condition: Column | None = None) -> Column:
        """Return ``partitions_of`` as an aggregate, optionally filtered by ``condition``."""
        # collect_set drops nulls, so wrap each value in an array to keep the null partition.
        wrapped = F.array(self.partition_of_row())
        return F.flatten(
            F.collect_set(wrapped if condition is None else F.when(condition, wrapped))
        )

    def clustered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the ``PARTITION`` column and range-partition ``df`` evenly by it and ``keys``.

        One shuffle serves both a grouping by those columns and a write ``without_regrouping``.
        Rows with nearby keys are colocated, which improves compression. ``df`` is scanned twice.
        """
        value = (
            self.partitioning.value() if self.partitioning else self.partition_of_row()
        )
        return df.withColumn(PARTITION, value).repartitionByRange(PARTITION, *keys)

    def without_regrouping(self) -> "Table":
        """Return a copy that skips the rebalance on write, for rows already clustered by partition."""
        partitioning = self.partitioning and replace(self.partitioning, regroup=False)
        return replace(self, partitioning=partitioning)

    def lies_in(self, partitions: Collection[str | None]) -> Column:
        """Return a predicate matching rows in any of ``partitions``."""
        return _partition_isin(self.partition_of_row(), partitions)

    def versions(self) -> dict[str | None, int]:
        """Return a fingerprint of each partition's file names, without opening the files.

        Writer only, as it publishes pending staged writes.
        """
        self._finish_rewrite()
        if not self.exists():
            return {}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition = F.regexp_extract("path", "=([^/]*)/[^/]*$", 1)
        version = F.bit_xor(F.xxhash64(F.substring_index("path", "/", -1)))
        hashes = (
            reader.load(files.escape_glob(self.path))
            .groupBy(partition)
            .agg(version)
            .collect()
        )
        return {
            None if name == _NULL_PARTITION else name: digest for name, digest in hashes
        }

    def append(self, df: DataFrame) -> None:
        """Append rows. As with all writes, columns outside the declared schema are ignored."""
        self._finish_rewrite()
        self._save(self._laid_out(df), self.path, "append")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table regardless of its previous schema, staging like ``rewrite``."""
        self._stage_and_publish(df, _ALL)

    def clear(self) -> None:
        self.overwrite(empty_frame(self.spark, self.schema))

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, for idempotent loads."""
        self._finish_rewrite()
        self._save(self._laid_out(df), self.path, "overwrite", "dynamic")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, where ``df`` is derived from this table.

        Spark replaces partitions one at a time, so a failure midway could lose the only copy of
        one. The rows are therefore written in full to a staging directory first. If publishing is
        interrupted, readers see the staged rows and the next write publishes them again.
        """
        self._stage_and_publish(df, _SOME)

    def _stage_and_publish(self, df: DataFrame, kind: str) -> None:
        self._finish_rewrite()
        stage = Scratch(self.spark, kind, self._staging)
        self._save(self._laid_out(df), stage.folder, "errorifexists")
        if not files.exists(self.spark, self.path):
            files.move(self.spark, stage.folder, self.path)
            return
        files.touch(self.spark, f"{stage.folder}/{_READY}")
        self._finish_rewrite()
        stage.discard()

    @property
    def _staging(self) -> str:
        # The underscore hides staged files from listings of the root, e.g. bronze's landing scan.
        return f"{self.root}/_staging/{self.name}"

    def _open_stages(self, *kinds: str) -> list[str]:
        names = files.list_dir(self.spark, self._staging)
        stages = [f"{self._staging}/{name}" for name in names if name.startswith(kinds)]
        entries = {stage: files.list_dir(self.spark, stage) for stage in stages}
        return [
            stage
            for stage in stages
            if _READY in entries[stage] and _DONE not in entries[stage]
        ]

    def _finish_rewrite(self) -> None:
        for stage in self._open_stages(_SOME, _ALL):
            self._publish(stage)

    def _publish(self, stage: str) -> None:
        replace_all = stage.startswith(f"{self._staging}/{_ALL}")
        self._save(
            self._scan(stage),
            self.path,
            "overwrite",
            "static" if replace_all else "dynamic",
        )
        files.touch(self.spark, f"{stage}/{_DONE}")

    def _overlaid(self, stored: DataFrame, staged: DataFrame) -> DataFrame:
        if not self.partitioning:
            return staged
        # Filter on the partition column only, so that partition pruning skips the replaced files.
        partition = F.col(self.partitioning.name).cast("string")
        return stored.filter(
            ~_partition_isin(partition, self.partitions_of(staged))
        ).unionByName(staged)

    def _scan(self, root: str, partitions: Collection | None = None) -> DataFrame:
        paths = [root]
        if partitions is not None and self.partitioning:
            paths = sorted(
                {f"{root}/{self.partitioning.folder(value)}" for value in partitions}
            )
        existing = [
            files.escape_glob(path) for path in paths if files.exists(self.spark, path)
        ]
        if not existing:
            return empty_frame(self.spark, self.stored_schema)
        return (
            self.spark.read.schema(self.stored_schema)
            .option("basePath", root)
            .parquet(*existing)
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        df = self._declared(df).to(self.schema)
        if not self.partitioning:
            return df
        df = df.withColumn(self.partitioning.name, self.partitioning.value())
        return (
            df.hint("rebalance", self.partitioning.name)
            if self.partitioning.regroup
            else df
        )

    def _save(
        self, df: DataFrame, path: str, mode: str, overwrite_mode: str = "static"
    ) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        if self.partitioning:
            writer = writer.partitionBy(self.partitioning.name)
        if self.row_group_bytes:
            writer = writer.option("parquet.block.size", self.row_group_bytes)
        options = files.PORTABLE_PARQUET if self.portable else files.COMPACT_PARQUET
        is_rebalanced = bool(self.partitioning and self.partitioning.regroup)
        with bounded_tasks(self.spark, df.sparkSession, large_files=is_rebalanced):
            writer.options(**options).parquet(path)


@contextmanager
def rebuilding(*tables: Table) -> Iterator[None]:
    """Prevent other processes from reading interdependent tables while they are rebuilt.

    If the block fails, reading any of them raises ``IncompleteRebuild`` until a rebuild succeeds.
    """
    markers = [Scratch(table.spark, _REBUILD, table._staging) for table in tables]
    for table, marker in zip(tables, markers):
        files.touch(table.spark, f"{marker.folder}/{_READY}")
    _own_rebuilds.update(marker.folder for marker in markers)
    try:
        yield
        for table, marker in zip(tables, markers):
            for stale_marker in set(table._open_stages(_REBUILD)) - {marker.folder}:
                files.touch(table.spark, f"{stale_marker}/{_DONE}")
            marker.discard()
    finally:
        _own_rebuilds.difference_update(marker.folder for marker in markers)


def _partition_isin(partition: Column, values: Collection[str | None]) -> Column:
    partition_names = [value or _NULL_PARTITION for value in values]
    return F.coalesce(partition, F.lit(_NULL_PARTITION)).isin(partition_names)
