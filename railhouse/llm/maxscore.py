"""Exact top-k search over integer vectors using MaxScore (Turtle and Flood, 1995).

Rows are partitioned into shards, each stored as an inverted index: a term is a vector component,
and its postings are the rows' weights for it. Each query term has an upper bound on its score
contribution. Terms whose bounds sum to less than the k-th best score are *non-essential*: they
cannot put a row in the top k on their own. Only the essential terms' postings are fully scanned.
The rest are probed one at a time for the remaining candidates. Per-shard results are then merged.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.rows import workspace
from railhouse.llm.vectors import (
    TILE_VALUES,
    tile_top_k,
    prune_duplicate_vectors,
    finite_vectors,
    single_cell,
    merge_top_k,
    search_tiles,
)
from railhouse.sources.scratch import pin

# After scanning the top quarter of a query's terms by upper bound, fully score this many leading
# candidates per result to set the pruning threshold.
_CANDIDATES_PER_RESULT = 8


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to floor(``scale`` * x).

    Drops null vectors, vectors with null or non-finite components, and vectors with a component
    large enough that an inner product could overflow 64 bits.
    """
    max_abs = F.sqrt(F.lit(2.0**62) / F.greatest(F.size("embedding"), F.lit(1)))
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    valid_df = finite_vectors(embeddings).filter(
        F.forall(scaled, lambda x: F.abs(x) < max_abs)
    )
    return valid_df.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("embedding")
    )


def top_matches(
    queries: DataFrame, rows: DataFrame, k: int, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return the exact top ``k`` matches for each query by inner product.

    Both inputs must be in the format returned by ``quantize``. The output has ``query_id``,
    ``rank``, ``vec_id`` and ``score``. A query never matches its own id, and matches all other rows
    if there are fewer than ``k``. Ties go to the smaller id. Zero and negative scores are included,
    and shorter vectors are zero-padded. Ids are handled as in ``deduplicate_by_id``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    max_width = F.max(F.size("embedding"))
    cell = single_cell()
    with workspace(rows.sparkSession, "maxscore") as scratch:
        query_set = scratch.pin(finite_vectors(queries), width=max_width)
        corpus = scratch.pin(
            prune_duplicate_vectors(finite_vectors(rows), k), width=max_width
        )
        width = max(query_set.figures["width"] or 1, corpus.figures["width"] or 1)
        input_dfs = (
            pinned.frame.withColumn("cell", cell) for pinned in (query_set, corpus)
        )
        search = partial(_search_shard, k=k)
        candidates_df = search_tiles(
            *input_dfs, search, width, "long", tile_values, scratch
        )
        return pin(merge_top_k(candidates_df, k)).frame


class Shard:
    """Inverted index over a subset of rows, with each term's minimum and maximum weight."""

    def __init__(self, rows: np.ndarray):
        self._postings = np.ascontiguousarray(rows.T)
        self._least = rows.min(axis=0)
        self._greatest = rows.max(axis=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return candidate row indices, their scores and the number of weights read.

        The candidates are a superset of the top ``k`` rows, including ties.
        """
        postings = self._postings
        num_rows = self._postings.shape[1]
        upper_bounds = np.maximum(
            np.maximum(query * self._least, query * self._greatest), 0
        )
        terms = np.argsort(-upper_bounds, kind="stable")
        terms = terms[query[terms] != 0]
        remaining_bounds = np.cumsum(upper_bounds[terms][::-1])[::-1]
        scores = np.zeros(num_rows, np.int64)
        threshold = -math.inf
        weights_read = 0

        num_essential = 0
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            scores += postings[terms[num_essential]] * query[terms[num_essential]]
            num_essential = num_essential + 1
            weights_read = weights_read + num_rows
            if (
                num_essential == len(terms) // 4 + 1
                and num_rows > k * _CANDIDATES_PER_RESULT
            ):
                partitioned_idx = np.argpartition(scores, -k * _CANDIDATES_PER_RESULT)
                weights = postings[:, partitioned_idx[-k * _CANDIDATES_PER_RESULT :]]
                threshold = np.sort(query @ weights)[-k]
                weights_read = weights_read + weights.size

        candidates = np.arange(num_rows)
        for term, remaining_bound in zip(
            terms[num_essential:], remaining_bounds[num_essential:]
        ):
            keep_idx = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates[keep_idx]
            scores = scores[keep_idx] + postings[term][candidates] * query[term]
            weights_read += len(candidates)
        return candidates, scores, weights_read


def _search_shard(query_ids, queries, vec_ids, rows, k: int) -> tuple[np.ndarray, ...]:
    shard, results = Shard(rows), []
    for query_id, query in zip(query_ids, queries):
        # Request one extra result, since the query may match its own row.
        row_idx, scores, _ = shard.search(query, k + 1)
        not_self = vec_ids[row_idx] != query_id
        repeated_query_id = np.full(not_self.sum(), query_id)
        results.append(
            tile_top_k(
                repeated_query_id, vec_ids[row_idx[not_self]], scores[not_self], k
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
