from itertools import pairwise, product

import numpy as np
import pytest

from railhouse.llm.language import viterbi_spans, train_language_model
from railhouse.llm.queries import document_languages
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame, random_words, read_rows

LABELLED_SCHEMA = "lang string, text string"

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abdeik", "bb": "eimnopst", "cy": "абвгдеж"}


def generate_text(language: str, num_words: int, seed=0) -> str:
    return " ".join(random_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 20, "bb": 200, "cy": 5}
    rows = [
        (lang, generate_text(lang, 80, i + 1))
        for lang in doc_counts
        for i in range(doc_counts[lang])
    ]
    rows += [(None, generate_text("aa", 9)), ("xx", None), ("yy", "123")]
    return train_language_model(frame(spark, rows, LABELLED_SCHEMA), training_texts=30)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    word_counts = np.array([6, 0, 1, 7, 3, 7] * 4)
    scores = rng.normal(size=(word_counts.sum(), 3))
    for doc_scores, spans in zip(
        np.split(scores, word_counts.cumsum()), viterbi_spans(scores, word_counts, 0.8)
    ):
        path_scores = {
            path: doc_scores[np.arange(len(doc_scores)), list(path)].sum()
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        decoded_path = tuple(
            label for label, start, end in spans for _ in range(start, end)
        )
        assert path_scores[decoded_path] == pytest.approx(max(path_scores.values()))


def test_splits_mixed_text_into_spans_and_smooths_over_isolated_word(spark, model):
    mixed_text = (
        f"{generate_text('aa', 30)}. {generate_text('bb', 9)}, {generate_text('cy', 1)}"
    )
    isolated_word_text = (
        f"{generate_text('aa', 10)} {generate_text('bb', 1)} {generate_text('aa', 10)}"
    )
    predictions = (
        model.identify(frame(spark, [(1, mixed_text), (2, isolated_word_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.lang_pred, row.score, list(map(tuple, row.spans))) for row in predictions
    ] == [
        ("aa", 0.75, [("aa", 0, 30), ("bb", 30, 39), ("cy", 39, 40)]),
        ("aa", 1.0, [("aa", 0, 21)]),
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text('bb', 40_000)} {generate_text('aa', 60_000)}"
    texts = [None, "", "12 ?!", "ไทย", long_text]
    rows = [(doc_id, text, "own") for doc_id, text in enumerate(texts)] + [
        (None, "где", "own")
    ] * 2
    predictions_df = model.identify(
        frame(spark, rows, "doc_id long, text string, score string")
    )
    assert model.languages == ["bb", "aa", "cy"]
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        *[(None, "cy", 1.0)] * 2,
        *[(doc_id, "und", 0.0) for doc_id in range(3)],
        (3, "bb", 0.0),
        (4, "aa", 0.6),
    ]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        empty_model.identify(frame(spark, [(1, "abc")])), "lang_pred"
    ) == [("und",)]


def test_accuracy_on_held_out_recorded_documents(spark, recorded_feed):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(recorded_feed, "documents")
    }
    rows = records(document_languages(spark, recorded_feed).filter("held_out"))
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in rows])
        >= 0.97
    )
