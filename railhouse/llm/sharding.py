"""Size-bounded sharding using extendible hashing. Built-in Spark functions only.

Every row has a hash address, and a bucket holds the rows whose addresses share a prefix. Starting
from the empty prefix, only buckets that exceed the limit are split on their next bit (Fagin et al.,
1979). Adding data therefore only splits shards and never moves a row between existing ones.

The directory maps each fixed-length prefix, or *slot*, to its shard. A single histogram over the
slots determines all splits down to that length. Slots that are still too large get another
directory level, so that one deep bucket does not double the size of the whole directory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.rows import temp_column_name, expand_struct, workspace
from railhouse.sources.scratch import pin

SHARD_BYTES = 256 << 20

# An address is the key hash followed by the content hash, so a hot key can be split across shards.
_KEY_BITS, _CONTENT_BITS = 36, 26
_ADDRESS_BITS = _KEY_BITS + _CONTENT_BITS

# Number of prefix bits added by each directory level after the first.
_LEVEL_BITS = 12


def assign_shards(
    rows: DataFrame,
    key: str = "doc_id",
    content_column: str = "text",
    limit: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``shard_id``, ``depth``, ``prefix``, ``shard_bytes`` and ``oversized`` to ``rows``.

    A row's size is the byte length of ``content_column``, or 0 if that is null. A shard holds the
    addresses whose first ``depth`` bits equal ``prefix``, and its id is a leading 1 followed by
    those bits. A null key is treated as a regular key. A shard exceeds ``limit`` only if it cannot
    be split, and is then marked as ``oversized``: it holds one very large row or only duplicates.
    """
    if limit < 1:
        raise ValueError("a shard must be allowed at least one byte")
    address = F.shiftleft(
        _leading_hash_bits(key, _KEY_BITS), _CONTENT_BITS
    ) + _leading_hash_bits(content_column, _CONTENT_BITS)
    row_bytes = F.coalesce(F.octet_length(content_column), F.lit(0))
    levels = _build_shard_directory(
        rows.select(address.alias("address"), row_bytes.alias("bytes")), limit
    )

    entry_columns = []
    for depth, level in levels.items():
        slot_column = temp_column_name("slot")
        entry_column = temp_column_name("entry")
        join_condition = _prefix(address, depth) == F.col(slot_column)
        rows = rows.join(
            level.toDF(slot_column, entry_column), join_condition, "left"
        ).drop(slot_column)
        entry_columns.append(entry_column)
    return expand_struct(rows, F.coalesce(*entry_columns)).drop(*entry_columns)


def write_shards(rows: DataFrame, output_dir: str, **options) -> None:
    """Write one Parquet file per shard from ``assign_shards`` to the new directory ``output_dir``.

    Oversized shards are rebalanced across multiple tasks and files.
    """
    sharded = assign_shards(rows, **options)
    regular_shards = sharded.filter(~F.col("oversized")).repartition("shard_id")
    oversized_shards = sharded.filter("oversized").hint("rebalance", "shard_id")
    output = regular_shards.union(oversized_shards).drop(
        "depth", "prefix", "shard_bytes", "oversized"
    )
    output.write.partitionBy("shard_id").parquet(output_dir)


def _build_shard_directory(addresses: DataFrame, limit: int) -> dict[int, DataFrame]:
    """Return directory levels keyed by prefix length, each with ``slot`` and a nullable ``shard``."""
    with workspace(addresses.sparkSession, "shards") as scratch:
        pending = scratch.pin(addresses, bytes=F.sum("bytes"))
        # Size the first level so that evenly filled slots hold at most a quarter of the limit.
        estimated_shards = min((pending.figures["bytes"] or 0) / limit, pending.rows)
        min_depth, max_depth = 0, min(
            math.ceil(math.log2(max(estimated_shards, 1))) + 2, _ADDRESS_BITS
        )
        levels = {}
        while True:
            level = pin(
                _build_directory_level(pending.frame, min_depth, max_depth, limit),
                placed=F.count("shard"),
            )
            levels[max_depth] = level.frame
            if level.figures["placed"] == level.rows:
                return levels
            overflow_slots = level.frame.filter(F.col("shard").isNull())
            join_condition = _prefix(F.col("address"), max_depth) == F.col("slot")
            pending = scratch.pin(
                pending.frame.join(overflow_slots, join_condition, "left_semi")
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _LEVEL_BITS, _ADDRESS_BITS
            )


def _build_directory_level(
    addresses: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """Map each ``max_depth``-bit slot to its shard, or to null if it needs another level.

    The shard is the slot's shortest prefix of at least ``min_depth`` bits that needs no split.
    """
    slots = addresses.groupBy(_prefix(F.col("address"), max_depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    slot_prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    slot_prefixes = slot_prefixes.withColumn(
        "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")
    )
    buckets = slot_prefixes.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"),
        (F.min("low") < F.max("high")).alias("divisible"),
    )
    eligible_buckets = buckets.withColumn(
        "oversized", F.col("shard_bytes") > limit
    ).filter(~(F.col("oversized") & F.col("divisible")))
    shard_id = F.expr("shiftleft(1L, depth) + prefix").alias("shard_id")
    shard = F.struct(shard_id, "depth", "prefix", "shard_bytes", "oversized")
    candidate_shards = slot_prefixes.join(
        eligible_buckets.withColumn("shard", shard), ["depth", "prefix"], "left"
    )
    return candidate_shards.groupBy("slot").agg(F.min("shard").alias("shard"))


def _leading_hash_bits(column: str, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - num_bits)


def _prefix(address: Column, depth: int) -> Column:
    return F.shiftright(address, _ADDRESS_BITS - depth)
