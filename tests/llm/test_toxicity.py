import random

import numpy as np
import pytest

from railhouse.llm.queries import toxicity_scores
from railhouse.llm.toxicity import THRESHOLD, train_toxicity
from railhouse.llm.toxicity_features import (
    FEATURES,
    FeatureExtractor,
    Lexicon,
    plain_form,
)
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame, random_words, read_rows

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used only for testing.
INSULTS = ["zorkwit", "vexlout", "quazbag"]
NEUTRAL_WORDS = random_words("plain", 300)


def generate_text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=rng.randint(20, 120))
    words += rng.choices(INSULTS, k=3 * toxic)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, n % 5 == 0)) for n in range(400)]
    rows += [(n, "zorkwit zorkwit vexlout and a bystander") for n in range(400, 900, 5)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    documents_df = frame(spark, [*rows, rows[0], (None, "x"), (901, None)])
    return train_toxicity(documents_df, frame(spark, [*labels, (901, 0)], LABEL_SCHEMA))


def test_learns_lexicon_without_bias_from_duplicates(model):
    assert set(model.lexicon.terms[:6]) == {*INSULTS, "zorkw*", "vexlo*", "quazb*"}
    assert "bystander" not in model.lexicon.terms


def test_classifies_unseen_and_obfuscated_texts(spark, model):
    texts = [generate_text(1000 + n, n % 2 == 1) for n in range(100)]
    texts += [
        text.replace("zorkwit", "z0rkw1t").replace("vexlout", "vexloooout")
        for text in texts
    ]
    scores = collect_tuples(
        model.score(frame(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [score >= THRESHOLD for _, score in scores] == [False, True] * 100


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    long_text = " ".join(NEUTRAL_WORDS * 1000)
    rows = [(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, long_text, "c")]
    rows.append((3, long_text + " zorkwit" * 15_000, "d"))
    documents_df = frame(spark, rows, "doc_id long, text string, features string")
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(model.score(documents_df), "score")
    )
    assert (
        collect_tuples(
            model.drop_toxic(documents_df.withColumnRenamed("features", "score"))
        )
        == rows[:4]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, labels, score):
    documents_df = frame(spark, [(1, "a"), (2, "b")])
    scored_df = train_toxicity(documents_df, frame(spark, labels, LABEL_SCHEMA)).score(
        documents_df
    )
    assert collect_tuples(scored_df, "score") == [(score,)] * 2


def test_trains_with_one_example_per_class(spark):
    documents_df = frame(spark, [(1, "a"), (2, "B!")])
    scored_df = train_toxicity(
        documents_df, frame(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
    ).score(documents_df)
    assert all(0 <= score <= 1 for (score,) in collect_tuples(scored_df, "score"))


def test_features_match_hand_computed_values():
    extractor = FeatureExtractor(Lexicon(["zorkwit"], np.array([12]), np.array([0])))
    texts = ["YOU z0rkwit!", "zorkwit a b c d you", None]
    targeted, untargeted, empty = (
        dict(zip(FEATURES, row)) for row in extractor.read(texts, np.full(3, -1))
    )
    assert {name: value for name, value in targeted.items() if value} == pytest.approx(
        {f"word_{grade}": 1 / 2 for grade in (0.3, 0.4, 0.55, 0.7)}
        | {
            "word_strongest": 0.75,
            "word_weight": 0.75**4 / 2,
            "aimed_terms": 0.75**4 / 2,
        }
        | {"capitals": 3 / 11, "punctuation": 1 / 11, "exclamation": 1 / 11}
        | {"second_person": 1 / 2, "obfuscation": 1 / 2}
    )
    assert untargeted["aimed_terms"] == 0 and not any(empty.values())
    assert [plain_form(word) for word in ("(B.a.D)", "b@aaad", "2025")] == [
        "bad",
        "bad",
        "",
    ]


def test_precision_and_recall_on_held_out_documents(spark, recorded_feed):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(recorded_feed, "labels")}
    rows = records(toxicity_scores(spark, recorded_feed).filter("held_out"))
    outcomes = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= outcomes.count(
        (0, 1)
    ) and true_positives >= 4 * outcomes.count((1, 0))
