import numpy as np
import pytest

from railhouse.llm.cross_polytope import CrossPolytopeHash, nearest_neighbours, rotate
from railhouse.llm.maxscore import Shard, quantize, top_matches
from railhouse.llm.queries import embedding_neighbours
from tests.compare import collect_tuples
from tests.llm.corpora import VECTOR_SCHEMA, frame, read_rows

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [1.0], 0),
    (3, [-0.5, 2.0], 0),
    (3, [9.0, 9.0], 0),
    (4, [0.0, 0.0], 0),
    (5, None, 0),
    (6, [None, 1.0], 0),
    (7, [float("nan"), 1.0], 0),
    (8, [float("-inf"), 1.0], 0),
    (None, [1.0, 1.0], 0),
]


def top_k_by_brute_force(vectors, query_ids, k):
    matches = []
    for query_id in query_ids:
        scores = sum(
            column * weight for column, weight in zip(vectors.T, vectors[query_id])
        ).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return matches


def assert_recall(actual, vectors, query_ids, k):
    expected = top_k_by_brute_force(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    exact_scores = [
        vectors[query_id] @ vectors[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_rotation_is_orthogonal_and_single_round_equals_hadamard_matrix():
    hadamard = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]) / 2
    assert rotate(np.eye(4), np.ones((1, 4, 1))) == pytest.approx(hadamard)
    rotated = rotate(
        np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    )
    assert rotated @ rotated.T == pytest.approx(np.eye(16))


def test_multiprobe_starts_at_query_cell_and_covers_all_cells():
    vectors = np.random.default_rng(0).normal(size=(50, 7))
    hasher = CrossPolytopeHash(width=7, bits=6, tables=1)
    probed_cells = hasher.cells(vectors, probes=64)
    assert (probed_cells[:, :1] == hasher.cells(vectors * 1e30)).all()
    assert (np.sort(probed_cells) == np.arange(64)).all()


def test_recall_on_stored_embeddings(spark, recorded_feed):
    vectors = np.array(
        [row["embedding"] for row in read_rows(recorded_feed, "embeddings")]
    )
    actual = collect_tuples(embedding_neighbours(spark, recorded_feed), *RESULT_COLUMNS)
    assert_recall(actual, vectors, range(0, len(vectors), 20), 20)


@pytest.mark.parametrize(("tables", "rows_per_cell"), [(1, 32), (12, 32), (12, 1)])
def test_recall_generalises_beyond_sample_with_varied_norms_and_skew(
    spark, tables, rows_per_cell
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0] * 5
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    options = {"tables": tables, "rows_per_cell": rows_per_cell}
    options |= {"sample_queries": 60, "tile_values": 24 * 40}
    actual = collect_tuples(
        nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, **options
        ),
        *RESULT_COLUMNS,
    )
    assert_recall(actual, vectors, range(0, 3000, 10), 5)
    assert [row[2] for row in actual[:5]] == [3, 6, 9, 12, 15]


def test_nearest_neighbours_handles_edge_case_rows(spark):
    vectors_df = frame(spark, EDGE_CASE_ROWS, f"{VECTOR_SCHEMA}, cell int")
    assert collect_tuples(
        nearest_neighbours(vectors_df, vectors_df, 20), *RESULT_COLUMNS
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, -0.5),
        (2, 1, 1, 1.0),
        (2, 2, 3, -0.5),
        (3, 1, 1, -0.5),
        (3, 2, 2, -0.5),
    ]


@pytest.mark.parametrize(("low", "high"), [(-1, 2), (-200, 200), (0, 3)])
def test_maxscore_is_exact_across_shards(spark, low, high):
    vectors = np.random.default_rng(high).integers(low, high, (900, 12))
    vectors[1::3], vectors[0] = vectors[1], 0
    vectors_df = frame(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    matches_df = top_matches(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, tile_values=12 * 200
    )
    assert collect_tuples(matches_df) == top_k_by_brute_force(
        vectors, range(0, 900, 4), 5
    )


def test_maxscore_skips_most_postings_for_low_weight_terms():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5000, 32))
    query = 2 ** (np.arange(32) // 2)
    indices, scores, postings_read = Shard(vectors).search(query, 5)
    assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:]
    assert (scores == vectors[indices] @ query).all()
    assert postings_read < vectors.size / 2


def test_quantize_and_top_matches_handle_edge_case_rows(spark):
    quantized_df = quantize(
        frame(
            spark, [*EDGE_CASE_ROWS, (9, [1e30, 0.0], 0)], f"{VECTOR_SCHEMA}, score int"
        ),
        3,
    )
    assert collect_tuples(quantized_df) == [
        (1, [3, 0]),
        (2, [3]),
        (3, [-2, 6]),
        (4, [0, 0]),
    ]
    assert collect_tuples(
        top_matches(quantized_df.filter("vec_id = 3"), quantized_df, 5)
    ) == [
        (3, 1, 4, 0),
        (3, 2, 1, -6),
        (3, 3, 2, -6),
    ]
