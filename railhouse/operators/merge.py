"""Insert, upsert and update on partitioned Parquet tables.

Each operation reads and writes only the affected partitions, so a row's partition must be
determined by its key. All operations are idempotent and safe to retry after a partial failure.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from railhouse.functions.keys import null_safe_join_condition
from railhouse.operators.latest import latest_per_key
from railhouse.session import bounded_tasks
from railhouse.sources.local_rows import empty_frame
from railhouse.sources.scratch import Scratch
from railhouse.sources.table import PARTITION, Table

# Number of batch keys probed per partition before falling back to a full key comparison.
_PROBE_KEY_COUNT = 128


def merge_into(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str | None]:
    """Write ``merge_fn(existing rows, batch)`` to the table and return the affected partitions.

    ``merge_fn`` must preserve existing rows whose ``keys`` are not in the batch. A partition with
    no matching keys then only gains rows, so it is appended to instead of rewritten.
    ``batch`` is computed once.
    """
    empty_df = empty_frame(table.spark, table.schema)
    if not table.exists():
        table.append(merge_fn(empty_df, batch))
        return table.stored_partitions()
    with Scratch(table.spark, "merge") as scratch:
        pinned = scratch.pin(batch, touched=table.partitions_figure())
        batch, affected = pinned.frame, pinned.figures["touched"]
        overlapping = _find_overlapping_partitions(table, batch, keys, affected)
        if overlapping:
            table.rewrite(
                merge_fn(
                    table.read(overlapping), batch.filter(table.lies_in(overlapping))
                )
            )
        if len(overlapping) < len(affected):
            table.append(merge_fn(empty_df, batch.filter(~table.lies_in(overlapping))))
    return affected


def deduplicate_for_table(
    table: Table, df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Apply ``latest_per_key`` with a shuffle that also clusters the rows by table partition."""
    return latest_per_key(
        table.clustered(df, keys), [PARTITION, *keys], version_col
    ).drop(PARTITION)


def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], version_col: str
) -> list[str | None]:
    """Upsert ``batch``, keeping the highest version per key; return the affected partitions."""

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return deduplicate_for_table(
            table, existing.unionByName(incoming), keys, version_col
        )

    return merge_into(
        table.without_regrouping(), batch.select(*table.schema.names), keys, keep_latest
    )


def write_merge_result(
    table: Table,
    retained: DataFrame,
    new: DataFrame,
    changed: Collection,
    to_rewrite: Collection,
) -> None:
    """Write a precomputed upsert, given the ``retained`` existing rows and the ``new`` rows.

    Of the ``changed`` partitions, only those in ``to_rewrite`` lose rows and are rewritten.
    """
    if to_rewrite:
        merged = retained.select(*table.schema.names).union(
            new.select(*table.schema.names)
        )
        table.rewrite(merged.filter(table.lies_in(to_rewrite)))
    if len(to_rewrite) < len(changed) or not table.exists():
        table.append(new.filter(~table.lies_in(to_rewrite)))


def find_rows_with_new_keys(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
    load_col: str | None = None,
) -> DataFrame:
    """Return the rows whose key is not in the table, including duplicates.

    ``df`` may contain several loads, numbered by ``load_col``. Each key is then assigned to the
    earliest load that contains it, as if the loads had run sequentially. ``df`` is read more than
    once, and the result is valid only while ``scratch`` is open.
    """
    earliest = earliest_load_per_key(df, keys, load_col, scratch) if load_col else df
    if not table.exists():
        return earliest
    # Anti-join only the overlapping keys, which are usually few enough to avoid shuffling the input.
    existing_keys = scratch.pin(
        _find_stored_candidates(table, df, keys, scratch).select(*keys).distinct()
    ).frame
    return earliest.alias("new").join(
        existing_keys.alias("old"),
        null_safe_join_condition("new", "old", keys),
        "left_anti",
    )


def earliest_load_per_key(
    df: DataFrame, keys: Sequence[str], load_col: str, scratch: Scratch
) -> DataFrame:
    """Return the rows with the lowest ``load_col`` per key; valid while ``scratch`` is open."""
    load_ranges = df.groupBy(*keys).agg(
        F.min(load_col).alias("_first"), F.max(load_col).alias("_last")
    )
    multi_load_keys = scratch.pin(load_ranges.filter("_first < _last")).frame.alias(
        "contested"
    )
    is_later_load = null_safe_join_condition("new", "contested", keys) & (
        F.col(load_col) > F.col("_first")
    )
    return df.alias("new").join(multi_load_keys, is_later_load, "left_anti")


def find_new_distinct_rows(
    df: DataFrame, existing: DataFrame, target: Table | None = None
) -> DataFrame:
    """Return the distinct rows not in ``existing``, clustered for the ``target`` table if given.

    This takes a single shuffle with or without ``target``.
    """
    flagged_existing = existing.select(*df.columns, F.lit(True).alias("_seen"))
    combined = flagged_existing.union(df.withColumn("_seen", F.lit(False)))
    if target:
        combined = target.clustered(combined, df.columns)
    deduplicated = combined.groupBy(*combined.drop("_seen").columns).agg(
        F.max("_seen").alias("_seen")
    )
    return deduplicated.filter(~F.col("_seen")).select(*df.columns)


def append_new_rows(table: Table, df: DataFrame, **extra_cols: Column) -> None:
    """Append the distinct rows that are not yet in the table. ``df`` is read several times.

    ``extra_cols`` populate additional table columns, which are excluded from the comparison.
    """
    with Scratch(table.spark, "unseen") as scratch:
        existing = _find_stored_candidates(table, df, df.columns, scratch)
        table.without_regrouping().append(
            find_new_distinct_rows(df, existing, table).withColumns(extra_cols)
        )


def update_where(
    table: Table,
    condition: Column,
    values: dict[str, Column],
    partitions: Collection | None = None,
) -> None:
    """Update the rows matching ``condition``, evaluating all ``values`` against the original row.

    If given, ``partitions`` prunes the scan and must cover all matching rows.
    """
    if affected := table.partitions_of(table.read(partitions).filter(condition)):
        updates = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        table.rewrite(table.read(affected).withColumns(updates))


def _find_overlapping_partitions(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    affected: Collection[str | None],
) -> set[str | None]:
    """Return the ``affected`` partitions that may contain a key of ``batch``, matched by hash.

    One matching key is enough, so a small sample is probed first without shuffling the table.
    All keys are then compared in the remaining partitions, shuffling only their hashes.
    """

    def find_matches(partitions: set[str | None], hashes: DataFrame) -> set[str | None]:
        if not partitions:
            return set()
        columns = table.partition_of_row().alias(PARTITION), F.xxhash64(*keys).alias(
            "_hash"
        )
        matches = (
            table.read(partitions).select(*columns).join(hashes, "_hash", "left_semi")
        )
        with bounded_tasks(table.spark):
            return {
                value for (value,) in matches.select(PARTITION).distinct().collect()
            }

    existing = set(affected).intersection(table.stored_partitions())
    hashes = _key_hashes(table, batch, keys, table.partition_of_row().alias(PARTITION))
    probes = hashes.groupBy(PARTITION, F.pmod("_hash", _PROBE_KEY_COUNT)).agg(
        F.min("_hash").alias("_hash")
    )
    matched = find_matches(existing, F.broadcast(probes.select("_hash")))
    remaining_hashes = _key_hashes(
        table, batch.filter(table.lies_in(existing - matched)), keys
    )
    # Force a sort-merge join. Spark would estimate the size of the hashes from the batch's much
    # smaller files and broadcast them.
    return matched | find_matches(
        existing - matched, remaining_hashes.distinct().hint("merge")
    )


def _find_stored_candidates(
    table: Table, df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the existing rows that may share a key with a row of ``df``, matched by hash."""
    if not table.exists():
        return table.read()
    observation = Observation()
    observed = df.observe(observation, table.partitions_figure().alias("touched"))
    hashes = scratch.pin(_key_hashes(table, observed, keys))
    affected = observation.get["touched"] if hashes.rows else []
    return _filter_by_key_hash(table.read(affected), hashes.frame.distinct(), keys)


def _key_hashes(
    table: Table, df: DataFrame, keys: Sequence[str], *extra_cols: Column
) -> DataFrame:
    # Hashes depend on the data type, so cast the keys to the types in the table schema.
    cast_keys = (F.col(key).cast(table.schema[key].dataType) for key in keys)
    return df.select(F.xxhash64(*cast_keys).alias("_hash"), *extra_cols)


def _filter_by_key_hash(
    df: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.join(hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")
