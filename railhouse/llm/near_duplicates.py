"""Near-duplicate detection using banded MinHash LSH with sequential Bayesian verification.

Texts with identical shingle sets are deduplicated first. The rest become candidate pairs if their
signatures match in a band. Candidates are grouped into *tiles* of bounded size, where signatures
are compared batch by batch and a pair is pruned once the posterior rules out a match. Full shingle
sets are fetched and intersected only for the remaining pairs, and each tile emits only the edges
needed to connect its texts.

A bucket that is too large for one tile is split into blocks. Blocks differ from band to band, so
comparing within them connects a large group of near duplicates in linear time. A second pass
compares across blocks so that no match is missed, skipping pairs that are already connected.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.batches import (
    sizes_to_offsets,
    run_bounds,
    slice_by_size,
    expand_ranges,
    chunk_text_batches,
    unpack_values,
    rebatch_by_key,
)
from railhouse.llm.minhash import (
    BAND_BYTES,
    SimilarityConfig,
    band_keys,
    shingle_sets,
    compute_signatures,
    filter_candidate_pairs,
)
from railhouse.llm.rows import deduplicate_by_id, workspace
from railhouse.operators.components import connected_components
from railhouse.sources.scratch import MaterializedFrame, Scratch, pin

# Approximate texts per block. Blocks hold fewer when texts exceed the typical shingle count.
TEXTS_PER_BLOCK = 512
_TYPICAL_SHINGLE_COUNT = 1000

# Broadcast up to this many ids when filtering texts. Above the limit, the join shuffles the texts.
_MAX_BROADCAST_IDS = 4_000_000

_PAIR_BATCH_SIZE = 1 << 15


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each group from ``near_duplicate_groups``."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = _find_duplicate_groups(documents, similarity, TEXTS_PER_BLOCK).filter(
        ~F.col("kept")
    )
    return documents.join(
        _broadcast_if_small(pin(duplicates.select("doc_id"))), "doc_id", "left_anti"
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and that document is marked as
    ``kept``. A text that is null or has no words never matches another. Null and duplicate ids are
    handled by ``deduplicate_by_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _find_duplicate_groups(texts, similarity, block_texts)


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    with workspace(texts.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.pin(_compute_sketches(texts, similarity)).frame
        by_shingle_set = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "signature"
        )
        unique_sketches = scratch.pin(
            by_shingle_set.agg(F.min("doc_id").alias("doc_id"))
        ).frame
        labels = _labels(unique_sketches, texts, similarity, block_texts, scratch)
        digest_labels = unique_sketches.join(labels, "doc_id", "left").select(
            "digest", F.coalesce("label", "doc_id").alias("label")
        )
        groups = sketches.join(digest_labels, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
        )
        return pin(
            groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        ).frame


def _labels(
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each matched text's ``doc_id`` and ``label``, the smallest id in its component."""
    block_capacity = block_texts * _TYPICAL_SHINGLE_COUNT
    members = _bucket_members(
        unique_sketches, similarity.bands, block_capacity, scratch
    )
    members = scratch.pin(members, split=F.count_if(F.col("blocks") > 1))
    candidate_ids = _broadcast_if_small(
        scratch.pin(members.frame.select("doc_id").distinct())
    )
    shingles = scratch.pin(
        _compute_shingles(texts.join(candidate_ids, "doc_id", "left_semi"), similarity)
    ).frame

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_signatures = tiles.join(unique_sketches.drop("digest"), "doc_id")
        return _verify_candidates(
            _filter_by_signature(with_signatures, similarity).join(shingles, "doc_id"),
            similarity,
        )

    labels = connected_components(find_edges(_tiles_within_blocks(members.frame)))
    if members.figures["split"]:
        tiles = _tiles_across_blocks(members.frame, labels, block_capacity, scratch)
        cross_block_edges = scratch.pin(find_edges(tiles))
        if cross_block_edges.rows:
            labels = connected_components(cross_block_edges.frame.union(labels))
    return labels.withColumnRenamed("node", "doc_id")


def _broadcast_if_small(ids: MaterializedFrame) -> DataFrame:
    return F.broadcast(ids.frame) if ids.rows <= _MAX_BROADCAST_IDS else ids.frame


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            doc_shingles = shingle_sets(chunk["text"], similarity.shingle_words)
            signatures = compute_signatures(doc_shingles, similarity.bands * BAND_BYTES)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                    ],
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _compute_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            doc_shingles = shingle_sets(chunk["text"], similarity.shingle_words)
            packed = [shingles.tobytes() for shingles in doc_shingles]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": packed})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles binary")


def _bucket_members(
    unique_sketches: DataFrame, num_bands: int, block_capacity: int, scratch: Scratch
) -> DataFrame:
    """Return the members and block count of each LSH bucket that holds more than one text."""
    band_bytes = F.substring("signature", F.col("band") * BAND_BYTES + 1, BAND_BYTES)
    band_index = F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    entries = unique_sketches.withColumn("band", band_index).select(
        "doc_id",
        "band",
        F.xxhash64("band", band_bytes).alias("bucket"),
        F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT)).alias("load"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.ceil(F.sum("load") / block_capacity).alias("blocks"),
    )
    return entries.join(
        scratch.pin(buckets.filter("texts > 1").drop("texts")).frame, "bucket"
    )


def _block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), num_blocks)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block.

    ``tries`` is the number of matching bands in which a pair is compared. One is normally enough,
    but the blocks of a split bucket are only connected through the blocks of a second band.
    """
    return members.select(
        F.xxhash64("bucket", _block_id("blocks")).alias("tile"),
        "band",
        "doc_id",
        F.col("doc_id").alias("label"),
        F.lit(0).alias("side"),
        F.least("blocks", F.lit(2)).alias("tries"),
    )


def _tiles_across_blocks(
    members: DataFrame, labels: DataFrame, block_capacity: int, scratch: Scratch
) -> DataFrame:
    """Build tiles for the pairs in each split bucket that are not yet connected.

    Texts outside the bucket's main (largest) component fill the first blocks and are compared with
    each other and with the main component. Blocks of the main component are never paired, so a
    bucket that is already connected produces no tiles.
    """
    split_members = members.filter("blocks > 1").join(
        labels.toDF("doc_id", "label"), "doc_id", "left"
    )
    split_members = split_members.drop("blocks").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    components = split_members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    layouts = components.groupBy("bucket").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        F.ceil(F.max("load") / block_capacity).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_capacity).alias("stray_blocks"),
    )
    is_main = F.col("label") == F.col("main")
    non_main_blocks = F.col("stray_blocks")
    last_block = (
        F.when(is_main, non_main_blocks).otherwise(
            non_main_blocks + F.col("main_blocks")
        )
        - 1
    )
    block_pairs = split_members.join(
        scratch.pin(layouts.filter(non_main_blocks > 0)).frame, "bucket"
    ).select(
        "*",
        F.when(is_main, non_main_blocks + _block_id("main_blocks"))
        .otherwise(_block_id(non_main_blocks))
        .alias("own"),
        F.explode(F.sequence(F.lit(0), last_block)).alias("other"),
    )
    return block_pairs.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        "band",
        "doc_id",
        "label",
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        F.lit(1).alias("tries"),
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _filter_by_signature(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep each tile's texts in pairs that pass the signature test, with higher-id ``partners``."""
    min_matches = similarity.least_matches()
    threshold_ratio = similarity.ratio

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            signatures = unpack_values(batch["signature"], np.uint8).reshape(
                len(batch), -1
            )
            passing_pairs = [
                filter_candidate_pairs(signatures, a, b, min_matches)
                for a, b in _iter_candidate_pairs(
                    batch, band_keys(signatures), threshold_ratio
                )
            ]
            a, b = map(np.concatenate, zip(*passing_pairs))
            offsets = sizes_to_offsets(np.bincount(a, minlength=len(batch)))
            partners = pa.ListArray.from_arrays(offsets, batch["doc_id"].take(b))
            is_paired = (np.diff(offsets) > 0) | (
                np.bincount(b, minlength=len(batch)) > 0
            )
            yield batch.select(["tile", "doc_id"]).append_column(
                "partners", partners
            ).filter(is_paired)

    return _partition_by_tile(tiles).mapInArrow(
        filter_batches, "tile long, doc_id long, partners array<long>"
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, lsh_keys: np.ndarray, threshold_ratio: tuple[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices to compare within each tile, in chunks of bounded size."""
    tile, band, label, side, max_comparisons, size = (
        batch[name].to_numpy()
        for name in ("tile", "band", "label", "side", "tries", "n_shingles")
    )
    pair_counts = np.searchsorted(tile, tile, side="right") - np.arange(len(batch)) - 1
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        a, offset = expand_ranges(pair_counts[chunk])
        a, b = a + chunk.start, a + chunk.start + offset + 1
        similar_size = (
            np.minimum(size[a], size[b]) * threshold_ratio[1]
            >= np.maximum(size[a], size[b]) * threshold_ratio[0]
        )
        is_candidate = similar_size & (label[a] != label[b]) & (side[a] == -side[b])
        a, b = a[is_candidate], b[is_candidate]
        earlier_band_matches = (lsh_keys[a] == lsh_keys[b]) & (
            np.arange(lsh_keys.shape[1]) < band[a, None]
        )
        should_compare = (
            np.count_nonzero(earlier_band_matches, axis=1) < max_comparisons[a]
        )
        yield a[should_compare], b[should_compare]


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs and return edges (a, b) from each text to its component's smallest id per tile."""
    threshold_ratio = similarity.ratio

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_bounds = pairwise(run_bounds(batch["tile"].to_numpy()))
            roots = np.concatenate(
                [
                    _find_component_roots(batch[start:end], threshold_ratio)
                    for start, end in tile_bounds
                ]
            )
            edges = pa.record_batch({"a": batch["doc_id"], "b": roots})
            yield edges.filter(batch["doc_id"].to_numpy() != roots)

    return _partition_by_tile(candidates).mapInArrow(verify_batches, "a long, b long")


def _find_component_roots(
    tile: pa.RecordBatch, threshold_ratio: tuple[int, int]
) -> np.ndarray:
    """Find each text's component root by exact Jaccard similarity, skipping connected pairs."""
    ids = tile["doc_id"].to_numpy()
    doc_shingles = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in tile["shingles"]
    ]
    encoded = pa.array(np.concatenate(doc_shingles)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    doc_shingles = np.split(
        codes, np.cumsum([len(shingles) for shingles in doc_shingles[:-1]])
    )
    roots = ids.copy()
    for a, partners in enumerate(tile["partners"]):
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        shingle_mask[doc_shingles[a]] = True
        for b in np.searchsorted(ids, partners.values.to_numpy()).tolist():
            if roots[a] != roots[b]:
                overlap = np.count_nonzero(shingle_mask[doc_shingles[b]])
                if (
                    overlap * threshold_ratio[1]
                    >= (len(doc_shingles[a]) + len(doc_shingles[b]) - overlap)
                    * threshold_ratio[0]
                ):
                    roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return roots
