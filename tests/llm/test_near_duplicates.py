import random
from itertools import combinations

import numpy as np
import pytest

from railhouse.llm.minhash import (
    BAND_BYTES,
    SimilarityConfig,
    compute_signatures,
    filter_candidate_pairs,
)
from railhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import collect_tuples
from tests.llm.corpora import frame, random_words, split_words


def groups_by_brute_force(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = [word.lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return words


@pytest.mark.parametrize("block_texts", [8, 512])
def test_large_near_threshold_group_and_transitive_chain_match_brute_force(
    spark, block_texts
):
    rng = random.Random(1)
    base_words = random_words("base", 110)
    texts = [apply_random_edits(base_words, rng.randint(1, 3), rng) for _ in range(150)]
    texts.append(random_words("chain", 100))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [random_words(seed, 20) + base_words[:60] for seed in range(60)] + [
        random_words("copied", 9)
    ] * 100
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    groups_df = near_duplicate_groups(
        frame(spark, rows), SimilarityConfig(0.85), block_texts
    )
    assert collect_tuples(groups_df) == groups_by_brute_force(rows, 85)


def test_groups_pairs_at_threshold_but_not_one_shingle_below(spark):
    first_words = random_words(1, 104)
    second_words = random_words(2, 104)
    rows = enumerate(
        map(" ".join, [first_words, first_words[:89], second_words, second_words[:88]])
    )
    assert collect_tuples(
        near_duplicate_groups(frame(spark, rows), SimilarityConfig(0.85))
    ) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_handles_texts_exceeding_block_size(spark):
    words = random_words("long", 60_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[3000:])),
        (3, " ".join(words[:30_000])),
    ]
    groups_df = near_duplicate_groups(frame(spark, rows), block_texts=20)
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        None,
        "",
        " \n",
        "Ab c",
        "aB\tc",
        "É",
        "é",
        "a b c",
        "a b b c",
        "x " * 9,
    ]
    rows = [(doc_id, text, f"own {doc_id}") for doc_id, text in enumerate(texts)]
    rows += [(None, "Ab c", "no id"), rows[4], (4, "zz", "same id")]
    documents_df = frame(spark, rows, "doc_id long, text string, kept string")
    assert collect_tuples(near_duplicate_groups(documents_df)) == groups_by_brute_force(
        enumerate(texts), 80
    )
    assert (
        collect_tuples(drop_near_duplicates(documents_df))
        == rows[:5] + rows[6 : len(texts)]
    )


def test_posterior_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    config = SimilarityConfig(0.8)
    rng = np.random.default_rng(0)
    shingle_sets = []
    for overlap in [80] * 300 + [40] * 300:
        shingles = rng.integers(2**63, size=100, dtype=np.uint64)
        shingle_sets += [shingles[: 50 + overlap // 2], shingles[50 - overlap // 2 :]]
    signatures = compute_signatures(shingle_sets, config.bands * BAND_BYTES)
    left_indices = np.arange(0, len(shingle_sets), 2)
    match_rates = (signatures[left_indices] == signatures[left_indices + 1]).mean(
        axis=1
    )[:300]
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.2
    )
    retained_indices, _ = filter_candidate_pairs(
        signatures, left_indices, left_indices + 1, config.least_matches()
    )
    assert retained_indices.tolist() == left_indices[:300].tolist()


def test_higher_miss_probability_prunes_earlier_and_needs_fewer_bands():
    low_miss_config = SimilarityConfig(miss_probability=1e-6)
    high_miss_config = SimilarityConfig(miss_probability=0.01)
    assert (
        high_miss_config.bands < low_miss_config.bands
        and high_miss_config.least_matches()[32] > low_miss_config.least_matches()[32]
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
