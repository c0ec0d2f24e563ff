"""Word-level text utilities: counting in Spark, and hashing or ID encoding within a task."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of distinct words a task caches before the cache is reset.
MAX_CACHED_WORDS = 2_000_000

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit word hashes of binary ``texts`` and the word count per text."""
    digest = xxhash.xxh3_64_digest
    hashed = [
        b"".join(map(digest, (text or b"").split())) for text in texts.to_pylist()
    ]
    counts = np.fromiter(map(len, hashed), np.int64, len(hashed)) // 8
    return np.frombuffer(b"".join(hashed), "<u8"), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to 64-bit values."""
    values = (values ^ (values >> 31)) * _MIX_MULTIPLIER
    values ^= values >> 29
    return values


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the covered span."""
    hashes, span = mix64(hashes + np.uint64(seed)), 1
    while span < width:
        step = min(span, width - span)
        span += step
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:] + np.uint64(span))
    return hashes


class EncodedTexts(NamedTuple):
    """Texts encoded as word IDs. IDs starting at ``known`` map to ``new_words``, in order."""

    known: int
    new_words: list[str]
    numbers: np.ndarray
    counts: np.ndarray


class WordIndexer:
    """Assigns an ID to each distinct word in a task, so that each is processed only once.

    Words are cached by their 128-bit hash in sorted arrays, using 20 bytes per word.
    """

    def __init__(self, limit: int = MAX_CACHED_WORDS):
        self._limit = limit
        self._forget()

    def number(self, texts: Iterable[list[str]]) -> EncodedTexts:
        """Encode one or more texts as word IDs. IDs restart at 0 once the limit is exceeded."""
        batch_vocab = defaultdict(count().__next__)
        index_of = batch_vocab.__getitem__
        encoded = [
            np.fromiter(map(index_of, text), np.int32, len(text)) for text in texts
        ]
        digests = b"".join(map(xxhash.xxh3_128_digest, map(str.encode, batch_vocab)))
        keys, checks = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        order = np.argsort(keys)
        keys, checks = keys[order], checks[order]

        if len(self._keys) > self._limit:
            self._forget()
        num_cached = len(self._keys) - 1
        positions = np.searchsorted(self._keys, keys)
        misses = np.flatnonzero(
            (self._keys[positions] != keys) | (self._checks[positions] != checks)
        )
        word_ids = np.empty(len(order), np.int32)
        word_ids[order] = self._numbers[positions]
        word_ids[order[misses]] = num_cached + np.arange(len(misses))
        self._keys = np.insert(self._keys, positions[misses], keys[misses])
        self._checks = np.insert(self._checks, positions[misses], checks[misses])
        self._numbers = np.insert(
            self._numbers, positions[misses], word_ids[order[misses]]
        )

        new_words = list(map(list(batch_vocab).__getitem__, order[misses].tolist()))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return EncodedTexts(
            num_cached, new_words, word_ids[np.concatenate(encoded)], counts
        )

    def _forget(self) -> None:
        # A max-value sentinel keeps every ``searchsorted`` result in bounds.
        self._keys = self._checks = np.array([2**64 - 1], np.uint64)
        self._numbers = np.zeros(1, np.int32)


class WordFeatureCache:
    """Caches the feature vector that ``featurize`` computes for each word in a list."""

    def __init__(
        self,
        featurize: Callable[[list[str]], np.ndarray],
        limit: int = MAX_CACHED_WORDS,
    ):
        self._describe = featurize
        self._numbers = WordIndexer(limit)
        self._rows = featurize([])

    def look_up(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked word feature vectors of ``texts`` and the word count per text."""
        num_cached, new_words, word_ids, counts = self._numbers.number(texts)
        self._rows = np.concatenate(
            [self._rows[:num_cached], self._describe(new_words)]
        )
        return self._rows.take(word_ids, axis=0), counts
