"""Exact substring deduplication across a corpus, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window. Every window contains a complete
block, so any later copy of the window also contains that block. The search has two stages:

1. *Probe.* Index the blocks by hash, then probe the index with every block-length word n-gram.
2. *Extend.* Expand each hit to its surrounding windows and group identical windows. Occurrences
   after the first in each group are merged into maximal repeated spans.

Hits are extended in groups rather than pairwise, so cost is linear in the number of words however
many texts share a passage. Each task resolves local duplicates and shuffles one record per distinct
key, which prevents frequent passages from skewing a bucket. Windows are identified by their bucket
plus a 64-bit hash; the per-window collision probability is below 1e-13 at any corpus size.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.batches import (
    sizes_to_offsets,
    pack_by_bucket,
    run_bounds,
    expand_ranges,
    chunk_text_batches,
    text_slices,
    unpack_values,
)
from railhouse.llm.rows import (
    deduplicate_by_id,
    hint_no_broadcast,
    expand_struct,
    workspace,
)
from railhouse.llm.words import hash_words, mix64, window_hashes
from railhouse.sources.scratch import pin

WINDOW_WORDS = 20

# Bytes of input text per index bucket. A task loads one bucket at a time.
BUCKET_BYTES = 3 << 20

# Occurrence roles: a probe, a probe that is also an indexed block, or a known duplicate.
_PROBE, _ANCHOR, _SETTLED = range(3)

_POSITIONS_SCHEMA = "bucket long, doc_id binary, start binary"
_OCCURRENCES_SCHEMA = f"{_POSITIONS_SCHEMA}, key binary, role binary"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"

_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``documents`` with their ``repeated_spans`` removed from ``text``.

    Adds ``spans``, ``n_words`` and ``n_removed``, all relative to the input text. Words are removed
    with their trailing whitespace and everything else is preserved, so null, empty and repeat-free
    texts are unchanged. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        )
        for texts, spans in batches:
            for rows in text_slices(texts):
                yield pa.array(
                    map(
                        _remove_spans, texts[rows].to_pylist(), spans[rows].to_pylist()
                    ),
                    result_type,
                )

    documents = deduplicate_by_id(documents, "doc_id", "text")
    spans = hint_no_broadcast(_find_repeated_spans(documents, window, BUCKET_BYTES))
    with_spans = documents.drop("spans").join(spans, "doc_id", "left")
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    return expand_struct(
        with_spans,
        remove_spans_udf.asNondeterministic()(F.col("text").cast("binary"), "spans"),
    )


def repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains repeated text.

    A span is a maximal word range (zero-based, end-exclusive) covered by sequences of ``window``
    words that also occur earlier, either in a document with a smaller id or in the same text.
    Texts that are null or shorter than the window have no spans.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _find_repeated_spans(texts, window, bucket_bytes)


def _find_repeated_spans(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    buckets = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_bytes + 1
    block_size = (window + 1) // 2

    def match_and_merge(sightings: DataFrame, match_fn, width: int) -> DataFrame:
        positions = sightings.groupBy("bucket").applyInArrow(
            lambda t: match_fn(t, buckets), _POSITIONS_SCHEMA
        )
        return positions.groupBy("bucket").applyInArrow(
            lambda t: _merge_into_spans(t, width), _SPANS_SCHEMA
        )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_probes(chunk, block_size, buckets)
            for chunk in chunk_text_batches(batches)
        )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extend_hits(chunk, block_size, window, buckets)
            for chunk in chunk_text_batches(batches)
        )

    with workspace(texts.sparkSession, "substrings") as scratch:
        hits = scratch.pin(
            match_and_merge(
                texts.mapInArrow(probe, _OCCURRENCES_SCHEMA),
                _find_probe_hits,
                block_size,
            )
        ).frame
        extended = texts.join(hint_no_broadcast(hits), "doc_id").mapInArrow(
            extend, _OCCURRENCES_SCHEMA
        )
        return pin(match_and_merge(extended, _find_duplicate_windows, window)).frame


def _build_probes(
    chunk: pa.RecordBatch, block_size: int, buckets: int
) -> pa.RecordBatch:
    """Build probes for all ``block_size``-grams. Short keys suffice, as extension verifies hits."""
    word_hashes, word_counts = hash_words(chunk["text"])
    row_idx, start = expand_ranges(word_counts)
    valid_idx = np.flatnonzero(start + block_size <= word_counts[row_idx])
    doc_id = chunk["doc_id"].to_numpy()[row_idx[valid_idx]]
    start = start[valid_idx]
    hashes = window_hashes(word_hashes, block_size)[valid_idx]

    group_ids, is_first = _factorize_keys(hashes)
    role = np.where(
        np.bincount(group_ids, start % block_size == 0) > 0, _ANCHOR, _PROBE
    )
    bucket_hash = hashes[is_first] >> 32
    key = hashes[is_first].astype(np.uint32)
    is_duplicate = np.bincount(group_ids)[group_ids] > 1
    return _pack_occurrences(
        doc_id, start, is_first, is_duplicate, bucket_hash, key, role, buckets
    )


def _find_probe_hits(sightings: pa.Table, buckets: int) -> pa.Table:
    """Return a bucket's known duplicates and positions whose key repeats and has an anchor."""
    group_ids, _ = _factorize_keys(unpack_values(sightings["key"], np.uint32))
    role = unpack_values(sightings["role"], np.int8)
    has_match = (np.bincount(group_ids, role != _SETTLED) > 1) & (
        np.bincount(group_ids, role == _ANCHOR) > 0
    )
    is_hit = has_match[group_ids] | (role == _SETTLED)
    doc_id = unpack_values(sightings["doc_id"], np.int64)
    start = unpack_values(sightings["start"], np.int32)
    return _pack_positions(doc_id[is_hit], start[is_hit], buckets)


def _extend_hits(
    chunk: pa.RecordBatch, block_size: int, window: int, buckets: int
) -> pa.RecordBatch:
    """Build the candidate windows that start at a hit or less than one block before it."""
    chunk = chunk.sort_by("doc_id")
    word_hashes, word_counts = hash_words(chunk["text"])
    row_idx, start = expand_ranges(word_counts)
    hits = chunk["spans"].flatten()
    doc_offsets = np.repeat(
        sizes_to_offsets(word_counts)[:-1], chunk["spans"].value_lengths()
    )
    coverage_deltas = np.zeros(len(word_hashes) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        doc_offsets + np.maximum(hits.field("start").to_numpy() - block_size + 1, 0),
        1,
    )
    np.add.at(
        coverage_deltas, doc_offsets + hits.field("end").to_numpy() - block_size + 1, -1
    )
    candidate_idx = np.flatnonzero(
        (np.cumsum(coverage_deltas[:-1]) > 0) & (start + window <= word_counts[row_idx])
    )
    doc_id = chunk["doc_id"].to_numpy()[row_idx[candidate_idx]]
    start = start[candidate_idx]

    bucket_hash, key = (
        window_hashes(word_hashes, window, seed)[candidate_idx] for seed in (1, 2)
    )
    _, is_first = _factorize_keys(key)
    role = np.full(is_first.sum(), _PROBE)
    return _pack_occurrences(
        doc_id,
        start,
        is_first,
        ~is_first,
        bucket_hash[is_first],
        key[is_first],
        role,
        buckets,
    )


def _find_duplicate_windows(sightings: pa.Table, buckets: int) -> pa.Table:
    """Return a bucket's window positions, excluding the first occurrence of each key."""
    doc_id = unpack_values(sightings["doc_id"], np.int64)
    start = unpack_values(sightings["start"], np.int32)
    is_duplicate = unpack_values(sightings["role"], np.int8) == _SETTLED
    probe_idx = np.flatnonzero(~is_duplicate)
    probe_idx = probe_idx[np.lexsort((start[probe_idx], doc_id[probe_idx]))]
    _, is_first = _factorize_keys(unpack_values(sightings["key"], np.uint64)[probe_idx])
    is_duplicate[probe_idx[~is_first]] = True
    return _pack_positions(doc_id[is_duplicate], start[is_duplicate], buckets)


def _merge_into_spans(positions: pa.Table, width: int) -> pa.Table:
    """Merge the ``width``-word ranges starting at ``positions`` into maximal spans per document."""
    doc_id = unpack_values(positions["doc_id"], np.int64)
    start = unpack_values(positions["start"], np.int32)
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    is_boundary = (doc_id[1:] != doc_id[:-1]) | (np.diff(start) > width)
    is_span_start = np.append(True, is_boundary)
    is_span_end = np.append(is_boundary, True)
    spans = pa.StructArray.from_arrays(
        [start[is_span_start], start[is_span_end] + width], ["start", "end"]
    )
    offsets = run_bounds(doc_id[is_span_start])
    return pa.table(
        {
            "doc_id": doc_id[is_span_start][offsets[:-1]],
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return group ids, numbered in order of first appearance, and a first-occurrence mask."""
    group_ids = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return group_ids, np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0


def _pack_occurrences(
    doc_id, start, is_first, is_duplicate, bucket_hash, key, role, buckets: int
) -> pa.RecordBatch:
    """Pack first occurrences, bucketed by ``bucket_hash``, together with known duplicates.

    Known duplicates need no further matching, so they are bucketed by document instead.
    """
    num_duplicates = is_duplicate.sum()
    return pack_by_bucket(
        np.concatenate(
            [bucket_hash % buckets, _document_bucket(doc_id[is_duplicate], buckets)]
        ),
        doc_id=np.concatenate([doc_id[is_first], doc_id[is_duplicate]]),
        start=np.concatenate([start[is_first], start[is_duplicate]]).astype(np.int32),
        key=np.concatenate([key, np.zeros(num_duplicates, key.dtype)]),
        role=np.concatenate([role, np.full(num_duplicates, _SETTLED)]).astype(np.int8),
    )


def _pack_positions(doc_id: np.ndarray, start: np.ndarray, buckets: int) -> pa.Table:
    return pa.table(
        pack_by_bucket(_document_bucket(doc_id, buckets), doc_id=doc_id, start=start)
    )


def _document_bucket(doc_id: np.ndarray, buckets: int) -> np.ndarray:
    return mix64(doc_id.view(np.uint64)) % buckets


def _remove_spans(text: bytes | None, spans: list[dict]) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    if not spans:
        return text.decode(errors="replace"), len(text.split()), 0
    words = _WORD_WITH_SPACE.findall(text)
    output_parts = [text[: len(text) - len(text.lstrip())]]
    cursor = 0
    for span in spans:
        output_parts += words[cursor : span["start"]]
        cursor = span["end"]
    num_removed = sum(span["end"] - span["start"] for span in spans)
    return (
        b"".join(output_parts + words[cursor:]).decode(errors="replace"),
        len(words),
        num_removed,
    )
