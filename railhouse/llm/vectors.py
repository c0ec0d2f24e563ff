"""Helpers shared by both vector searches: input cleaning, bounded-size tiling and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.llm.batches import run_bounds, expand_ranges
from railhouse.llm.rows import deduplicate_by_id
from railhouse.sources.scratch import Scratch

# Approximate number of values on each side of a tile, e.g. 8,192 vectors of 64 dimensions.
TILE_VALUES = 1 << 19

# Maps (query ids, query vectors, corpus ids, corpus vectors) to (query ids, corpus ids, scores).
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``vec_id`` and ``embedding`` where all components are finite."""
    vectors = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(is_finite).withColumn("vec_id", F.col("vec_id").cast("long"))


def prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie, and ties are broken by the smaller id, so only the first k + 1 ids are
    needed (one may be the query itself). This bounds the cost of heavily duplicated vectors.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def to_padded_matrix(
    vectors: pa.Array, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, right-padding with zeros to length ``dim``."""
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: TileSearch,
    dim: int,
    score_type: str,
    tile_values: int,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``search_fn`` to the query and corpus vectors that share a ``cell``.

    Both sides of a large cell are partitioned, and each pair of partitions is searched as one tile.
    """
    vectors_per_part = max(1, tile_values // dim)
    dtype = {"double": np.float64, "long": np.int64}[score_type]

    def count_parts(df: DataFrame, part_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / vectors_per_part).alias(f"{part_col}s")
        )

    part_counts = scratch.pin(
        count_parts(queries, "query_part").join(count_parts(corpus, "row_part"), "cell")
    ).frame

    def group_by_tile(df: DataFrame, part_col: str, other_part_col: str):
        replicated = df.join(part_counts, "cell").select(
            "cell",
            F.pmod(F.xxhash64("vec_id"), f"{part_col}s").alias(part_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_part_col}s") - 1)).alias(
                other_part_col
            ),
            "vec_id",
            "embedding",
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return replicated.toDF(*replicated.columns).groupBy(
            "cell", "query_part", "row_part"
        )

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["vec_id"].to_numpy(), to_padded_matrix(
            table["embedding"].combine_chunks(), dim, dtype
        )

    def search_tile(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
        if len(query_table) and len(corpus_table):
            matches = search_fn(*to_arrays(query_table), *to_arrays(corpus_table))
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    tiles = group_by_tile(queries, "query_part", "row_part").cogroup(
        group_by_tile(corpus, "row_part", "query_part")
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def single_cell() -> Column:
    """Return a constant cell id for brute-force search of every query against every vector."""
    return F.lit(0).cast("long")


def tile_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``k`` highest-scoring matches, breaking ties by the smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    _, rank = expand_ranges(np.diff(run_bounds(query_ids[order])))
    top_idx = order[rank < k]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge tile results into each query's top ``k`` (``query_id``, ``rank``, ``vec_id``, ``score``).

    Pairs found in multiple tiles are deduplicated. Each task keeps its top ``k`` before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()
