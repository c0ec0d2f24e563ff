"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012), using the variant that ends with exact verification.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from railhouse.llm.batches import sizes_to_offsets
from railhouse.llm.words import hash_words, mix64, window_hashes

# Signature bytes per LSH band. Signatures store one byte per MinHash value.
BAND_BYTES = 6

# Number of signature bytes compared between checks of the posterior.
BATCH_BYTES = 32

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Texts are near-duplicates if their shingle sets have Jaccard similarity of at least
    ``threshold``. ``miss_probability`` bounds both the probability that a pair exactly at the
    threshold shares no band, and the posterior probability that a pruned pair is a near-duplicate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1 <= self.shingle_words
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        if self.threshold == 1:
            return 1
        log_band_miss_prob = math.log1p(-(self.threshold**BAND_BYTES))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_prob)

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_matches(self) -> dict[int, int]:
        """Map the number of bytes compared to the minimum matches a pair needs to avoid pruning.

        Under a uniform prior, the probability of a near-duplicate after m matches out of n equals
        P(X <= m) for X ~ Binomial(n + 1, threshold). Random byte collisions only favour keeping a
        pair.
        """
        signature_length = self.bands * BAND_BYTES
        prefix_lengths = [
            *range(BATCH_BYTES, signature_length, BATCH_BYTES),
            signature_length,
        ]
        if self.threshold == 1:
            return {n: n for n in prefix_lengths}
        min_matches = {}
        for n in prefix_lengths:
            m = np.arange(n + 1)
            log_comb = np.array([math.log(math.comb(n + 1, k)) for k in range(n + 1)])
            log_pmf = (
                log_comb
                + m * math.log(self.threshold)
                + (n + 1 - m) * math.log1p(-self.threshold)
            )
            min_matches[n] = min(
                n, int(np.sum(np.cumsum(np.exp(log_pmf)) < self.miss_probability))
            )
        return min_matches


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each binary text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. Shorter texts yield one shingle, or none if they have no words.
    """
    lowercased = pa.array(
        [text and text.lower() for text in texts.to_pylist()], pa.large_binary()
    )
    word_hashes, counts = hash_words(lowercased)
    shingles = window_hashes(word_hashes, shingle_size)
    sets = []
    for start, count in zip(sizes_to_offsets(counts).tolist(), counts.tolist()):
        if count < shingle_size:
            sets.append(window_hashes(word_hashes[start : start + count], count))
        else:
            sorted_hashes = np.sort(shingles[start : start + count - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def compute_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return one MinHash signature per set, keeping one byte per permutation."""
    multipliers = mix64(mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)))
    multipliers = multipliers.astype(np.uint32) | 1
    min_hashes = np.full(
        (len(sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        values = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    return (mix64(min_hashes.astype(np.uint64)) >> 56).astype(np.uint8)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Pack each band of each signature into a uint64 key."""
    bands = signatures.reshape(len(signatures), -1, BAND_BYTES)
    return np.pad(bands, [(0, 0), (0, 0), (0, 8 - BAND_BYTES)]).view(np.uint64)[:, :, 0]


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs whose signatures meet ``min_matches`` after every batch."""
    matches, start = np.zeros(len(left), np.int64), 0
    for end, required_matches in min_matches.items():
        batch = signatures[:, start:end]
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = matches >= required_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = end
    return left, right
