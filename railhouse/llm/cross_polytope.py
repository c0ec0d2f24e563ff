"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Each hash table rotates a vector with three rounds of random sign flips and a fast Hadamard
transform, then hashes it to the closest signed axis (Andoni et al., "Practical and optimal LSH for
angular distance", 2015). A query probes its closest cells (hash buckets), and all candidates in
those cells are reranked by exact score.

The number of cells scales with the row count. The probe count is calibrated by searching a bounded
sample of queries by brute force, then adding probes until the sample reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.rows import workspace
from railhouse.llm.vectors import (
    TILE_VALUES,
    tile_top_k,
    prune_duplicate_vectors,
    finite_vectors,
    to_padded_matrix,
    single_cell,
    merge_top_k,
    search_tiles,
)
from railhouse.sources.scratch import Scratch, pin

TABLES = 12
ROWS_PER_CELL = 256
TARGET_RECALL = 0.97

# Maximum number of queries searched by brute force to calibrate the probe count.
SAMPLE_QUERIES = 200

# Beyond this many probes per table, it is better to use fewer, larger cells.
_MAX_PROBES = 16

_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class CrossPolytopeHash:
    """``tables`` independent hash functions from ``width``-dimensional vectors to 2^``bits`` cells."""

    width: int
    bits: int
    tables: int = TABLES
    seed: int = 0

    def cells(self, points: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return one row per point with its ``probes`` nearest cells per table, its own cell first."""
        padded_dim = 1 << (self.width - 1).bit_length()
        batch_size = max(1, _MAX_BATCH_VALUES // (2 * padded_dim * probes))
        if len(points) > batch_size:
            batches = np.split(points, range(batch_size, len(points), batch_size))
            return np.concatenate([self.cells(batch, probes) for batch in batches])
        unit_vectors = np.zeros((padded_dim, len(points)), np.float32)
        scaled = points / np.abs(points).max(axis=1, keepdims=True)
        unit_vectors[: self.width] = scaled.T / np.linalg.norm(scaled, axis=1)
        return np.hstack(
            [self._nearest(unit_vectors, table, probes) for table in range(self.tables)]
        )

    def _nearest(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Concatenate polytope hashes up to ``bits`` bits. The last may use a subset of its axes."""
        rng = np.random.default_rng([self.seed, table])
        cells = np.full((unit_vectors.shape[1], 1), table)
        costs = np.zeros((unit_vectors.shape[1], 1))
        for bit_offset in range(0, self.bits, len(unit_vectors).bit_length()):
            bits = min(len(unit_vectors).bit_length(), self.bits - bit_offset)
            rotated = rotate(
                unit_vectors, rng.choice(np.float32([-1, 1]), (3, len(unit_vectors), 1))
            )
            axes = rotated[: 1 << (bits - 1)].T
            vertex_scores = np.hstack([axes, -axes])
            vertex_costs = (
                vertex_scores.max(axis=1, keepdims=True) - vertex_scores
            ) ** 2
            totals = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(costs), -1
            )
            best = (
                totals.argmin(1)[:, None]
                if probes == 1
                else totals.argsort(1)[:, :probes]
            )
            cells = np.take_along_axis(cells, best >> bits, 1) << bits | best % (
                1 << bits
            )
            costs = np.take_along_axis(totals, best, 1)
        return cells


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with one sign flip and Hadamard transform per set of ``signs``."""
    dim = len(vectors)
    for round_signs in signs:
        vectors = np.ascontiguousarray(vectors * (round_signs / math.sqrt(dim)))
        for level in range(dim.bit_length() - 1):
            halves = vectors.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return vectors


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    tables: int = TABLES,
    rows_per_cell: int = ROWS_PER_CELL,
    sample_queries: int = SAMPLE_QUERIES,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs need ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank``, ``vec_id``,
    ``score`` and ``sample_recall``, the recall measured during calibration. A query never matches
    its own id. Scores are exact doubles, and ties go to the smaller id. Queries with fewer than
    ``k`` candidates fall back to brute-force search.

    Null vectors, zero vectors and vectors with null or non-finite components are excluded. Shorter
    vectors are zero-padded. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """
    if min(k, tables, rows_per_cell, sample_queries) < 1 or not 0 <= target_recall <= 1:
        raise ValueError("counts must be positive, and the recall between 0 and 1")
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    max_width = F.max(F.size("embedding"))
    with workspace(rows.sparkSession, "neighbours") as scratch:
        query_set = scratch.pin(
            finite_vectors(queries).filter(is_nonzero), width=max_width
        )
        corpus = prune_duplicate_vectors(finite_vectors(rows).filter(is_nonzero), k)
        corpus = scratch.pin(corpus, width=max_width)
        width = max(query_set.figures["width"] or 1, corpus.figures["width"] or 1)
        bits = math.ceil(math.log2(max(corpus.rows / rows_per_cell, 16)))

        def search(query_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
            rerank = partial(_rerank, k=k)
            candidates_df = search_tiles(
                query_df, corpus_df, rerank, width, "double", tile_values, scratch
            )
            return merge_top_k(candidates_df, k)

        def search_exact(query_df: DataFrame) -> DataFrame:
            cell = single_cell()
            return search(
                query_df.withColumn("cell", cell), corpus.frame.withColumn("cell", cell)
            )

        sample_df = scratch.pin(
            query_set.frame.orderBy(F.xxhash64("vec_id")).limit(sample_queries)
        ).frame
        ground_truth = search_exact(sample_df).join(corpus.frame, "vec_id")
        ground_truth = ground_truth.join(
            sample_df.toDF("query_id", "query"), "query_id"
        ).toArrow()
        initial_hasher = CrossPolytopeHash(width, bits, tables)
        hasher, probes, recall = _calibrate(initial_hasher, ground_truth, target_recall)

        index_df = _assign_cells(corpus.frame, hasher, 1, scratch)
        matches = scratch.pin(
            search(_assign_cells(query_set.frame, hasher, probes, scratch), index_df),
            full=F.count_if(F.col("rank") == k),
        )
        result_df = matches.frame
        if matches.figures["full"] < query_set.rows:
            complete_df = result_df.filter(F.col("rank") == k).select("query_id")
            incomplete_df = query_set.frame.join(
                complete_df.toDF("vec_id"), "vec_id", "left_anti"
            )
            result_df = result_df.join(complete_df, "query_id", "left_semi").union(
                search_exact(incomplete_df)
            )
        return pin(result_df.withColumn("sample_recall", F.lit(recall))).frame


def _assign_cells(
    points: DataFrame, hasher: CrossPolytopeHash, probes: int, scratch: Scratch
) -> DataFrame:
    """Explode each point into one row per ``cell`` that it hashes to or probes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = hasher.cells(
                to_padded_matrix(batch["embedding"], hasher.width), probes
            )
            offsets = np.arange(len(cells) + 1) * cells.shape[1]
            yield batch.append_column(
                "cell", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    schema = points.withColumn("cell", F.lit(None).cast("array<long>")).schema
    hashed_df = scratch.pin(points.mapInArrow(hash_batches, schema)).frame
    return hashed_df.withColumn("cell", F.explode("cell"))


def _calibrate(
    hasher: CrossPolytopeHash, ground_truth: pa.Table, target_recall: float
) -> tuple[CrossPolytopeHash, int, float]:
    """Return a hasher and probe count that reach ``target_recall``, plus the measured recall."""
    if not len(ground_truth):
        return hasher, 1, 1.0
    _, first_idx, query_idx = np.unique(
        ground_truth["query_id"], return_index=True, return_inverse=True
    )
    queries = to_padded_matrix(
        ground_truth["query"].take(first_idx).combine_chunks(), hasher.width
    )
    neighbours = to_padded_matrix(
        ground_truth["embedding"].combine_chunks(), hasher.width
    )
    neighbour_cells, probes = hasher.cells(neighbours), 1
    while True:
        probed = enumerate(hasher.cells(queries, probes))
        hits = sum(
            np.isin(neighbour_cells[query_idx == i], cells).any(1).sum()
            for i, cells in probed
        )
        if hits >= target_recall * len(ground_truth):
            return hasher, probes, float(hits / len(ground_truth))
        if probes < _MAX_PROBES:
            probes = min(probes + 1 + probes // 4, _MAX_PROBES)
        else:
            hasher = replace(hasher, bits=hasher.bits - 1)
            neighbour_cells = hasher.cells(neighbours)


def _rerank(query_ids, queries, vec_ids, points, k: int) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` matches per query within a tile.

    Matrix multiplication rounding varies by position, so it is only used to select candidates.
    Final scores are summed in component order, so identical vectors tie regardless of position.
    """
    batch_size = max(1, _MAX_BATCH_VALUES // len(points))
    kth = min(k + 1, len(points))
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        approx = batch @ points.T
        tolerance = 1e-9 * np.abs(batch) @ np.abs(points).max(axis=0)
        query_idx, point_idx = np.nonzero(
            approx >= (np.partition(approx, -kth)[:, -kth] - tolerance)[:, None]
        )
        not_self = query_ids[start + query_idx] != vec_ids[point_idx]
        query_idx, point_idx = query_idx[not_self], point_idx[not_self]
        scores = sum(
            left[query_idx] * right[point_idx] for left, right in zip(batch.T, points.T)
        )
        results.append(
            tile_top_k(query_ids[start + query_idx], vec_ids[point_idx], scores, k)
        )
    return tuple(map(np.concatenate, zip(*results)))
