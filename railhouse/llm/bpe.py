"""Byte-level BPE encoding and decoding with a given vocabulary, matching tiktoken's token ids.

Merges run as native Spark higher-order functions over a literal rank map, once per distinct word
in a task. A preceding step splits the texts and dictionary-encodes their words, and a following
step concatenates the words' token ids. By default, all three steps run in a single stage.
"""

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from railhouse.llm.batches import to_binary_array, sizes_to_offsets, chunk_text_batches
from railhouse.llm.rows import temp_column_name, limit_arrow_batch_size
from railhouse.llm.words import MAX_CACHED_WORDS, WordIndexer
from railhouse.schemas import INT, struct
from railhouse.sources.local_rows import local_frame

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The native merge expression is quadratic in word length. Words longer than this many bytes, such
# as a long run of dashes, use an equivalent heap-based implementation.
MAX_NATIVE_WORD_BYTES = 1000

# Larger tasks have a higher word cache hit rate, so input partitions are coalesced up to this
# size, while keeping at least one partition per core.
TASK_BYTES = 128 << 20

# While merging, each token is packed into one int: the rank of its merge with the next token in
# the high bits, and its start position in the low bits. The minimum is therefore the next merge.
_START_BITS = 11
_START_MASK = (1 << _START_BITS) - 1
_NO_RANK = (1 << 20) - 1
_UNMERGEABLE = _NO_RANK << _START_BITS

_CHUNK_SCHEMA = "known int, words array<binary>, long_words array<array<int>>, numbers binary, ends binary"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pattern that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        if max(self.ranks.values()) >= _NO_RANK:
            raise ValueError(f"ranks must be below {_NO_RANK}")

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = map(bytes.split, filter(None, lines))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @property
    def pieces(self) -> list[bytes]:
        """Token bytes indexed by token id. Unused ids map to empty bytes."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    two_stages: bool = False,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize ``documents``, replacing the ``text`` column with ``token_ids``.

    ``packed`` adds ``token_bytes``: the ids as little-endian int32, for trainers to memory-map.
    Null or empty text produces no tokens. There are no special tokens. Other columns pass through
    unchanged, so duplicate rows and null ids are preserved.

    A single stage runs two Python workers per core, which live as long as the executor. For small
    executors, ``two_stages`` needs only one, at the cost of shuffling the word indices.
    """
    limit_arrow_batch_size(documents.sparkSession)
    token_schema = struct(
        token_ids=ArrayType(INT), **({"token_bytes": BinaryType()} if packed else {})
    )
    documents = _coalesce_by_size(documents.drop(*token_schema.names))
    # Keep a placeholder for the text field, since a struct needs at least one field.
    texts_df = documents.select(
        "text", F.struct("*").withField("text", F.lit(True)).alias("row")
    )
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    chunks_df = texts_df.mapInArrow(
        lambda batches: _dictionary_encode_chunks(
            batches, ranks, pattern, remembered_words
        ),
        StructType.fromDDL(_CHUNK_SCHEMA).add(
            "rows", ArrayType(texts_df.schema["row"].dataType)
        ),
    )
    encoded_df = encode_words(chunks_df, "words", vocabulary).withColumn(
        "words",
        F.zip_with("words", "long_words", lambda short, long: F.coalesce(long, short)),
    )
    if two_stages:
        order_cols = {
            "task": F.spark_partition_id(),
            "turn": F.monotonically_increasing_id(),
        }
        encoded_df = (
            encoded_df.withColumns(order_cols)
            .repartition("task")
            .sortWithinPartitions("turn")
        )
    return encoded_df.drop("long_words").mapInArrow(
        lambda batches: _reassemble_rows(batches, packed),
        struct(documents.drop("text").schema, token_schema),
    )


def decode(df: DataFrame, vocabulary: Vocabulary, name: str = "decoded") -> DataFrame:
    """Decode ``token_ids`` into a binary column called ``name``.

    Null and unknown ids are skipped. A null array decodes to null.
    """
    lookup_col = temp_column_name("pieces")
    # Only strings can be concatenated in linear time. The casts preserve the underlying bytes.
    tokens = _constant_subquery(
        df, vocabulary.pieces, ArrayType(BinaryType()), "array<string>"
    )
    decoded = F.array_join(
        F.transform("token_ids", lambda token_id: F.get(lookup_col, token_id)), ""
    )
    return (
        df.withColumn(lookup_col, tokens)
        .withColumn(name, decoded.cast("binary"))
        .drop(lookup_col)
    )


def encode_words(df: DataFrame, words_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Replace each binary word, at most ``MAX_NATIVE_WORD_BYTES`` long, with its token ids."""
    # Spark map lookups are linear scans, so bucket the ranks into many small maps by CRC32.
    bucket_mask = (1 << len(vocabulary.ranks).bit_length() - 1) - 1
    buckets = [{} for _ in range(bucket_mask + 1)]
    for token, rank in vocabulary.ranks.items():
        buckets[zlib.crc32(token) & bucket_mask][token] = rank << _START_BITS
    ranks_col = temp_column_name("ranks")
    ranks_type = ArrayType(MapType(BinaryType(), INT))

    def lookup_rank(token: Column) -> Column:
        return F.col(ranks_col)[
            F.crc32(token).bitwiseAND(F.lit(bucket_mask).cast("long"))
        ][token]

    with_ranks_df = df.withColumn(
        ranks_col, _constant_subquery(df, buckets, ranks_type, ranks_type)
    )
    token_ids = F.transform(words_col, lambda word: _bpe_merge_expr(word, lookup_rank))
    return with_ranks_df.withColumn(words_col, token_ids).drop(ranks_col)


def _bpe_merge_expr(word: Column, lookup_rank: Callable[[Column], Column]) -> Column:
    """Split ``word`` into bytes and repeatedly merge the lowest-ranked pair, leftmost first.

    ``lookup_rank`` returns ranks shifted left by ``_START_BITS``. Two unmergeable sentinels enclose
    the tokens. Spark interprets lambdas without codegen, so keep the expression tree small.
    """

    def lookup_span_rank(start: Column, end: Column) -> Column:
        return lookup_rank(F.substring(word, start, end - start))

    def pack_token(start: Column, rank: Column) -> Column:
        return F.coalesce(rank, F.lit(_UNMERGEABLE)).bitwiseOR(start)

    def get_start(tokens: Column, index: Column) -> Column:
        return F.get(tokens, index).bitwiseAND(_START_MASK)

    def merge_at(tokens: Column, pos: Column) -> Column:
        updated = F.zip_with(
            F.array(get_start(tokens, pos - 2), get_start(tokens, pos - 1)),
            F.array(get_start(tokens, pos + 1), get_start(tokens, pos + 2)),
            lambda start, end: pack_token(start, lookup_span_rank(start, end)),
        )
        tail = F.slice(tokens, pos + 2, _START_MASK)
        return F.flatten(F.array(F.slice(tokens, 1, pos - 2), updated, tail))

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        best = F.array_min(tokens)
        merged = _let(
            F.array_position(tokens, best).cast("int"),
            lambda pos: merge_at(tokens, pos),
        )
        return F.call_function("if", best < _UNMERGEABLE, merged, tokens)

    def to_token_ids(tokens: Column) -> Column:
        def get_token_id(token: Column, index: Column) -> Column:
            rank = lookup_span_rank(
                token.bitwiseAND(_START_MASK), get_start(tokens, index + 2)
            )
            return F.shiftright(rank, _START_BITS)

        return F.transform(F.slice(tokens, 2, F.size(tokens) - 2), get_token_id)

    size = F.length(word)
    pairs = F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda start: pack_token(start, lookup_rank(F.substring(word, start, 2))),
    )
    last_and_sentinel = F.array(size + _UNMERGEABLE, size + (_UNMERGEABLE + 1))
    sentinel = F.array(F.lit(_UNMERGEABLE + _START_MASK))
    byte_tokens = F.flatten(F.array(sentinel, pairs, last_and_sentinel))
    # Words already in the vocabulary skip merging, so at least two tokens always remain.
    steps = F.array_repeat(F.lit(0), size - 2)
    word_rank = F.shiftright(lookup_rank(word), _START_BITS)
    return F.when(
        word_rank.isNull(),
        F.aggregate(steps, byte_tokens, merge_best_pair, to_token_ids),
    ).otherwise(F.array(word_rank))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _constant_subquery(
    df: DataFrame, value: list, source_type: DataType, target_type: DataType | str
) -> Column:
    """Wrap a large constant in a scalar subquery to avoid inlining it in every copy of the plan."""
    constant_df = local_frame(df.sparkSession, [(value,)], struct(value=source_type))
    return constant_df.select(F.col("value").cast(target_type)).scalar()


def _coalesce_by_size(documents: DataFrame) -> DataFrame:
    size_bytes = int(
        documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return documents.coalesce(
        min(max(parallelism, size_bytes // TASK_BYTES + 1), 2**31 - 1)
    )


def _dictionary_encode_chunks(
    batches: Iterator[pa.RecordBatch],
    ranks: dict[bytes, int],
    pattern: str,
    cache_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text chunk, with its word indices and the words the task has not cached."""
    split_words = regex.compile(pattern).findall
    indexer = WordIndexer(cache_size)
    for chunk in chunk_text_batches(batches):
        indexed = indexer.number(
            split_words(text or "") for text in chunk["text"].to_pylist()
        )
        words = [word.encode() for word in indexed.new_words]
        long_word_tokens = [None] * len(words)
        for i, word in enumerate(words):
            if len(word) > MAX_NATIVE_WORD_BYTES:
                words[i], long_word_tokens[i] = word[:1], _merge_by_heap(word, ranks)
        yield pa.record_batch(
            {
                "known": pa.array([indexed.known], pa.int32()),
                "words": pa.array([words], pa.list_(pa.binary())),
                "long_words": pa.array(
                    [long_word_tokens], pa.list_(pa.list_(pa.int32()))
                ),
                "numbers": [pa.compress(indexed.numbers, "zstd", asbytes=True)],
                "ends": [sizes_to_offsets(indexed.counts).tobytes()],
                "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
            }
        )


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    """Expand chunks into tokenized rows. Chunks must arrive in the order their task emitted them."""
    lengths = np.empty(0, np.int32)
    cached_ids = np.empty(0, np.int32)
    for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
        cached_lengths = lengths[: chunk["known"].as_py()]
        new_words = chunk["words"].values
        cached_ids = np.concatenate(
            [cached_ids[: cached_lengths.sum()], new_words.flatten()]
        )
        lengths = np.concatenate([cached_lengths, new_words.value_lengths()])

        text_offsets = np.frombuffer(chunk["ends"].as_buffer(), np.int64)
        word_idx = pa.decompress(
            chunk["numbers"].as_buffer(), 4 * text_offsets[-1], "zstd"
        )
        word_idx = np.frombuffer(word_idx, np.int32)
        word_offsets = sizes_to_offsets(lengths[word_idx])
        shifts = np.repeat(
            sizes_to_offsets(lengths)[word_idx] - word_offsets[:-1], lengths[word_idx]
        )
        token_offsets = word_offsets[text_offsets]
        token_ids = cached_ids[np.arange(len(shifts)) + shifts].astype(
            "<i4", copy=False
        )
        rows = pa.RecordBatch.from_struct_array(chunk["rows"].values)
        rows = rows.append_column(
            "token_ids", pa.ListArray.from_arrays(token_offsets, token_ids)
        )
        if packed:
            rows = rows.append_column(
                "token_bytes", to_binary_array(token_ids, token_offsets)
            )
        yield rows.drop_columns("text")


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def push_candidate(start: int) -> None:
        end = next_start[next_start[start]]
        if end <= size and word[start:end] in ranks:
            heapq.heappush(
                heap, (ranks[word[start:end]], start, next_start[start], end)
            )

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] == middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            push_candidate(start)
            if start:
                push_candidate(prev_start[start])
    return [
        ranks[word[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]
