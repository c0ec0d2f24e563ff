import random
from collections import Counter

import pytest

from railhouse.llm.mixing import round_robin_weights, mix, plan_mix
from railhouse.llm.queries import source_mix
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def make_corpus(sizes_by_source: dict) -> list[tuple]:
    documents = [
        ("w " * size, source)
        for source in sizes_by_source
        for size in sizes_by_source[source]
    ]
    return [(doc_id, *document) for doc_id, document in enumerate(documents)]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    documents_df = frame(
        spark,
        make_corpus(dict.fromkeys([None, "b", "B", "", "é"], [1, 1])),
        SOURCE_TEXT_SCHEMA,
    )
    weights_df = round_robin_weights(documents_df, (1, 2, 3))
    assert dict(collect_tuples(weights_df)) == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes_by_source = {
        "tiny": [10],
        "small": [50, 60],
        "large": [8] * 110,
        "blank": [0],
        "unwanted": [],
    }
    weights_df = frame(
        spark, [(source, 1.0) for source in sizes_by_source], WEIGHT_SCHEMA
    )
    plan_df = plan_mix(
        frame(spark, make_corpus(sizes_by_source), SOURCE_TEXT_SCHEMA), weights_df
    )
    targets = dict(collect_tuples(plan_df, "source", "target"))
    assert targets == {"tiny": 30, "small": 330, "large": 640, "blank": 0}
    assert Counter(collect_tuples(plan_df, "source", "copies")) == {
        ("tiny", 3): 1,
        ("small", 3): 2,
        ("large", 1): 80,
        ("large", 0): 30,
        ("blank", 0): 1,
    }


def test_deep_tree_meets_targets_without_size_bias_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes_by_source = {
        "hot": rng.choices([1, 10, 40], k=6000),
        None: rng.choices([3, 40], k=2500),
    }
    rows = make_corpus(sizes_by_source)
    weights_df = frame(spark, [("hot", 1.0), (None, 4.0)], WEIGHT_SCHEMA)
    plan_df = plan_mix(frame(spark, rows, SOURCE_TEXT_SCHEMA), weights_df, fan_in=8)
    plan_rows = records(plan_df)
    for source in sizes_by_source:
        source_rows = [row for row in plan_rows if row["source"] == source]
        sampling_rate = source_rows[0]["target"] / sum(sizes_by_source[source])
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 20
        )
        assert {row["copies"] for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        for size in set(sizes_by_source[source]):
            copies = [row["copies"] for row in source_rows if row["size"] == size]
            assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.05)

    repartitioned_df = frame(spark, rows[::-1], SOURCE_TEXT_SCHEMA, partitions=7)
    assert collect_tuples(
        plan_mix(repartitioned_df, weights_df, fan_in=8)
    ) == collect_tuples(plan_df)
    assert collect_tuples(
        plan_mix(repartitioned_df, weights_df, fan_in=8, seed=1)
    ) != collect_tuples(plan_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, 7),
        (1, "a b", None, 7),
        (2, None, None, 8),
        (None, "a b", None, 9),
        (3, "c d", "unlisted", 1),
    ]
    documents_df = frame(spark, rows, f"{SOURCE_TEXT_SCHEMA}, copies int")
    mixed_df = mix(
        documents_df, frame(spark, [(None, 1.0), ("unlisted", None)], WEIGHT_SCHEMA)
    )
    assert collect_tuples(mixed_df) == [
        (*rows[i], copy_index) for i in (0, 2) for copy_index in (0, 1)
    ]


def test_recorded_sources_meet_targets_within_tolerance(spark, recorded_feed):
    rows = records(source_mix(spark, recorded_feed))
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
