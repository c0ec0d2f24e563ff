"""A Bloom filter stored as a table, so that it can scale beyond a single machine's memory.

Uses the split-block layout: each key hashes to one block (a table row) and sets one bit in each of
the block's eight words. Building is an aggregation and probing is an equi-join. At twelve bits per
key, the false positive rate is about 1 in 250.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.flags import is_true

BITS_PER_KEY = 12
_WORDS_PER_BLOCK = 8


def build_filter(df: DataFrame, keys: Sequence[str], expected_keys: int) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block. Keys must not be null."""
    num_blocks = max(
        1, math.ceil(expected_keys * BITS_PER_KEY / (_WORDS_PER_BLOCK * 64))
    )
    words = (
        F.bit_or(_bit_mask(word)).alias(f"word_{word}")
        for word in range(_WORDS_PER_BLOCK)
    )
    blocks = _with_hash_and_block(df, keys, num_blocks).groupBy("block").agg(*words)
    return blocks.withColumn("blocks", F.lit(num_blocks).cast("long"))


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only for keys that are definitely not in the filter."""
    size_row = bloom.select("blocks").first()
    hits = (
        F.col(f"word_{word}").bitwiseAND(_bit_mask(word)) != 0
        for word in range(_WORDS_PER_BLOCK)
    )
    return (
        _with_hash_and_block(df, keys, size_row.blocks if size_row else 1)
        .join(bloom, "block", "left")
        .select(*df.columns, is_true(reduce(and_, hits)).alias(flag_col))
    )


def _with_hash_and_block(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    return hashed.withColumn("block", F.pmod(F.xxhash64("_hash"), F.lit(num_blocks)))


def _bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(_hash, {6 * word_index}) & 63 AS INT))"
    )
