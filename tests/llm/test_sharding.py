import random
from collections import Counter

from pyspark.sql import functions as F

from railhouse.llm.sharding import assign_shards, write_shards
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame


def make_variable_length_texts(count):
    rng = random.Random(0)
    return [(doc_id, "é" * rng.choice([1, 10, 200])) for doc_id in range(count)]


def shard_by_hash_bits(rows, max_bytes, shard_id=1):
    """Map document IDs to shard IDs, recursively splitting oversized shards on the next hash bit.

    Each row is a tuple of (document ID, size in bytes, hash of the ID).
    """
    if sum(size for _, size, _ in rows) <= max_bytes:
        return {doc_id: shard_id for doc_id, _, _ in rows}
    assignments = {}
    for bit in (0, 1):
        child_rows = [
            row for row in rows if row[2] >> (64 - shard_id.bit_length()) & 1 == bit
        ]
        assignments |= shard_by_hash_bits(child_rows, max_bytes, 2 * shard_id + bit)
    return assignments


def test_only_oversized_buckets_are_split(spark):
    documents_df = frame(spark, make_variable_length_texts(1500))
    hashed_df = documents_df.select(
        "doc_id", F.octet_length("text"), F.xxhash64("doc_id")
    )
    sharded_df = assign_shards(documents_df, limit=900)
    expected = shard_by_hash_bits(collect_tuples(hashed_df), 900)
    assert dict(collect_tuples(sharded_df, "doc_id", "shard_id")) == expected

    rows, shard_sizes = records(sharded_df), Counter()
    for row in rows:
        shard_sizes[row["shard_id"]] += len(row["text"].encode())
    assert all(
        row["shard_bytes"] == shard_sizes[row["shard_id"]] <= 900 for row in rows
    )
    assert all(row["shard_id"] == 2 ** row["depth"] + row["prefix"] for row in rows)


def test_hot_key_is_split_by_content_and_only_unsplittable_shards_exceed_limit(spark):
    rows = [(None, f"{i:020}", "hot") for i in range(100)]
    rows += [(1, "x" * 1_000_000, "long"), *[(2, "y" * 40, "repeated")] * 5]
    rows += [(3, None, "null"), (4, "", "empty")]
    documents_df = frame(spark, rows, "doc_id long, text string, slot string")
    sharded_rows = records(
        assign_shards(documents_df.withColumn("depth", F.lit("own")), limit=100)
    )
    assert Counter(row["slot"] for row in sharded_rows) == Counter(
        row[2] for row in rows
    )
    assert {row["slot"] for row in sharded_rows if row["oversized"]} == {
        "long",
        "repeated",
    }
    assert all(row["oversized"] == (row["shard_bytes"] > 100) for row in sharded_rows)


def test_input_exactly_at_size_limit_produces_one_shard(spark):
    sharded_df = assign_shards(frame(spark, [(1, "abc"), (2, "de")]), limit=5)
    assert (
        collect_tuples(sharded_df, "shard_id", "depth", "shard_bytes")
        == [(1, 0, 5)] * 2
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    rows = make_variable_length_texts(200)
    write_shards(frame(spark, rows), str(tmp_path / "shards"), limit=5000)
    shard_dirs = list(tmp_path.glob("shards/shard_id=*"))
    assert len(shard_dirs) > 4 and all(
        len(list(shard_dir.glob("*.parquet"))) == 1 for shard_dir in shard_dirs
    )
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text")
        == rows
    )
