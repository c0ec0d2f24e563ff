import hashlib
import random
import struct

import pytest
import tiktoken

from railhouse.llm import bpe
from railhouse.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.compare import collect_tuples
from tests.llm.corpora import frame, random_words, read_rows

# Synthetic edge cases for pre-tokenization and BPE merging.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "It's they'RE we'll 12,345.6  \n\n\t x\r\n",
    "<|endoftext|> \x00\x1c\x1f\x85  ﻿ é ²½",
    "Grüße, мир, 你好世界, مرحبا, 👩‍👩‍👧",
    *("a" * length for length in (2, 3, 4, 7, 999, 1000, 1001)),
    "=" * 20_000 + " " * 5000 + "".join(random_words(0, 2000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY_FILE)


def build_reference_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    encoding = tiktoken.Encoding("test", special_tokens={}, **options)
    return lambda text: encoding.encode_ordinary(text or "")


def assert_encoding_matches_reference(spark, texts, vocabulary, **options):
    encoded_df = bpe.encode(
        frame(spark, enumerate(texts), partitions=1), vocabulary, **options
    )
    actual = collect_tuples(bpe.decode(encoded_df, vocabulary))
    reference_encoder = build_reference_encoder(vocabulary)
    assert actual == [
        (doc_id, reference_encoder(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_matches_reference_on_edge_case_and_random_texts(spark, vocabulary):
    rng = random.Random(0)
    random_texts = [
        "".join(chr(rng.randrange(limit)) for _ in range(300))
        for limit in (128, 0x500) * 20
    ]
    assert_encoding_matches_reference(spark, EDGE_CASE_TEXTS + random_texts, vocabulary)


@pytest.mark.parametrize("two_stages", [False, True])
def test_encodes_long_texts_with_word_cache_eviction(spark, vocabulary, two_stages):
    texts = [" ".join(random_words(seed, 400) * 900) for seed in range(4)]
    options = {"two_stages": two_stages, "remembered_words": 500}
    assert_encoding_matches_reference(spark, texts, vocabulary, **options)


def test_handles_shuffled_ranks_and_tokens_unreachable_by_merges(spark):
    rng = random.Random(1)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)}
    )
    rng.shuffle(tokens)
    byte_tokens = [bytes([byte]) for byte in range(256)]
    shuffled_vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(byte_tokens + tokens)}
    )
    words = [
        "".join(rng.choices("abc", k=length)) for length in [*range(1, 40)] * 8 + [3000]
    ]
    assert_encoding_matches_reference(
        spark, words + [token.decode() for token in tokens], shuffled_vocabulary
    )


def test_preserves_extra_columns_and_duplicate_rows(spark, vocabulary):
    schema = "`words.all` int, text string, row string, token_ids int"
    documents_df = frame(
        spark, [(None, "hi", "x", 1)] * 2 + [(2, None, None, 1)], schema
    )
    expected_ids = build_reference_encoder(vocabulary)("hi")
    encoded_df = bpe.encode(documents_df, vocabulary)
    assert encoded_df.columns == ["words.all", "row", "token_ids"]
    assert collect_tuples(encoded_df, "*") == [(None, "x", expected_ids)] * 2 + [
        (2, None, [])
    ]
    assert collect_tuples(bpe.encode(documents_df.select("text"), vocabulary)) == [
        ([],),
        (expected_ids,),
        (expected_ids,),
    ]


def test_decoding_skips_unknown_ids(spark, vocabulary):
    known_id = vocabulary.ranks[b"a"]
    token_ids_df = frame(
        spark,
        [([known_id, None, -1, 10**6, known_id],), (None,)],
        "token_ids array<int>",
    )
    assert collect_tuples(bpe.decode(token_ids_df, vocabulary), "decoded") == [
        (None,),
        (b"aa",),
    ]


def test_vocabulary_is_not_inlined_in_plan_or_copied_into_rows(
    spark, vocabulary, capsys
):
    bpe.decode(bpe.encode(frame(spark, [(1, "a")]), vocabulary), vocabulary).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 20_000 and "AS pieces_" not in plan


def test_round_trip_digests_match_reference_on_recorded_documents(
    spark, recorded_feed, vocabulary
):
    reference_encoder = build_reference_encoder(vocabulary)
    expected = []
    for row in read_rows(recorded_feed, "documents"):
        token_ids = reference_encoder(row["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_tuples(token_round_trip(spark, recorded_feed)) == sorted(expected)
