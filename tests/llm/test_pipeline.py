import pytest

import corpus_pipeline
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame, random_words, read_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copy int"

PASSAGE = " ".join(random_words("passage", 60))
STORY = " ".join(random_words("story", 200))
TEXTS = [
    STORY,
    f"{STORY} again",
    PASSAGE,
    f"{' '.join(random_words(3, 70))}\n{PASSAGE}",
    None,
    "",
]
ROWS = [
    (doc_id, text, None, None, text and len(text), "own", 7)
    for doc_id, text in enumerate(TEXTS[:-1])
]
ROWS.append((5, "", "en", "web", 0, "own", 7))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize(
    "rows", [[], [*ROWS, ROWS[0], (None,) * 7]], ids=["empty", "odd"]
)
def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, recorded_feed, name, stage, rows
):
    documents_df = frame(spark, rows, DOCUMENT_SCHEMA)
    result_df = stage(spark, documents_df, recorded_feed)
    assert set(collect_tuples(result_df, "row", "copy")) - {(None, None)} == {
        row[5:] for row in rows[:1]
    }
    assert name == "bpe" or result_df.dtypes == documents_df.dtypes


def test_removes_near_duplicates_and_repeated_passages(spark):
    deduplicated_df = corpus_pipeline.drop_near_copies(
        spark, frame(spark, ROWS, DOCUMENT_SCHEMA), ""
    )
    assert collect_tuples(deduplicated_df) == [ROWS[0], *ROWS[2:]]
    unique_text = TEXTS[3].removesuffix(PASSAGE)
    duplicate_df = frame(spark, [(9, *ROWS[2][1:])], DOCUMENT_SCHEMA)
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, deduplicated_df.union(duplicate_df), ""
    )
    assert collect_tuples(result_df) == [
        ROWS[0],
        ROWS[2],
        (3, unique_text, None, None, len(unique_text), "own", 7),
        *ROWS[4:],
    ]


def test_full_pipeline_outputs_tokens_for_filtered_deduplicated_documents(
    spark, recorded_feed
):
    rows = records(corpus_pipeline.run(spark, recorded_feed))
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(recorded_feed, "documents")
    }
    toxic_ids = {
        row["doc_id"] for row in read_rows(recorded_feed, "labels") if row["toxic"]
    }
    output_ids = {row["doc_id"] for row in rows}
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    assert (
        len(rows)
        > len(output_ids)
        == len({texts_by_id[doc_id] for doc_id in output_ids})
        > len(texts_by_id) / 2
    )
    assert len(output_ids & toxic_ids) < len(toxic_ids) / 4
