import random

import pytest

from railhouse.llm.substrings import remove_repeated_spans, repeated_spans
from tests.compare import records, collect_tuples
from tests.llm.corpora import frame, random_words, split_words


def spans_by_brute_force(rows, window):
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                spans = spans_by_doc.setdefault(doc_id, [])
                if not spans or spans[-1]["end"] < start:
                    spans.append({"start": start})
                spans[-1]["end"] = start + window
            seen.add(ngram)
    return spans_by_doc


def find_spans_by_doc(documents_df, window, **options):
    rows = records(repeated_spans(documents_df, window, **options))
    return {row["doc_id"]: row["spans"] for row in rows}


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_spans_match_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (n - 20, " ".join(rng.choices("ab", k=rng.randint(0, 50)))) for n in range(60)
    ]
    actual = find_spans_by_doc(
        frame(spark, rows, partitions=7), window, bucket_bytes=300
    )
    assert actual and actual == spans_by_brute_force(rows, window)


def test_detects_only_full_window_repeats_at_every_block_offset(spark):
    rows = []
    for offset in range(11):
        for length in (19, 20):
            passage = random_words(f"{offset} {length}", length)
            for prefix_len in (offset, 3):
                words = [
                    *random_words(len(rows), prefix_len),
                    *passage,
                    *random_words(-len(rows) - 0.5, offset % 2),
                ]
                rows.append((len(rows), " ".join(words)))
    actual = find_spans_by_doc(frame(spark, rows, partitions=20), 20, bucket_bytes=1000)
    assert actual == {n: [{"start": 3, "end": 23}] for n in range(3, len(rows), 4)}


def test_handles_frequent_passage_and_very_long_document(spark):
    passage = random_words("shared", 30)
    rows = [
        (n, " ".join(random_words(n, n % 13) + passage * (n % 3 == 1)))
        for n in range(600)
    ]
    rows.append((600, " ".join(random_words("long", 200_000) * 2)))
    actual = find_spans_by_doc(frame(spark, rows), 20, bucket_bytes=400_000)
    assert actual == spans_by_brute_force(rows, 20)
    assert 1 not in actual and actual[600] == [{"start": 200_000, "end": 400_000}]


def test_span_removal_preserves_other_text_and_columns(spark):
    rows = [
        (1, "a b\tc", "first", 0),
        (2, "  x\n a  b c\n\ny z A b c ", "spaced", 0),
        (2, "z", "same id, greater text", 0),
        (3, None, None, 0),
        (4, "", "empty", 0),
        (5, "a b c", "copy", 0),
        (5, "a b c", "copy", 0),
        (None, "a b c", "no id", 0),
    ]
    documents_df = frame(
        spark, rows, "doc_id long, text string, bucket string, spans int"
    )
    deduplicated_df = remove_repeated_spans(documents_df, 3)
    assert collect_tuples(
        deduplicated_df, "doc_id", "text", "bucket", "n_words", "n_removed"
    ) == [
        (1, "a b\tc", "first", 3, 0),
        (2, "  x\n y z A b c ", "spaced", 8, 3),
        (3, None, None, 0, 0),
        (4, "", "empty", 0, 0),
        (5, "", "copy", 3, 3),
    ]


def test_texts_shorter_than_window_have_no_spans(spark):
    assert find_spans_by_doc(frame(spark, [(1, "a"), (2, "a"), (3, None)]), 20) == {}
