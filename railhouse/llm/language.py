"""Language identification with span detection for mixed-language text.

Each word's script determines its candidate languages, which are scored by naive Bayes over the
word's character n-grams. Viterbi decoding then labels the words to maximize the total score, minus
a penalty for each language switch. Inference reads the full text of each row in a single pass,
without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from railhouse.llm import scripts
from railhouse.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    chunk_text_batches,
    text_slices,
)
from railhouse.llm.rows import expand_struct, workspace
from railhouse.llm.words import WordFeatureCache, window_hashes

UNDETERMINED = "und"

# Limits on training texts per language and on languages per model.
MAX_TEXTS_PER_LANGUAGE = 3000
MAX_LANGUAGES = 256

# The language switch penalty, and the per-word score floor for languages that use the word's
# script, both in natural log units. A span therefore needs at least five discriminative words.
SWITCH_PENALTY = 12.0
_MIN_WORD_SCORE = -6.0
_EXCLUDED_SCORE = -1000.0

# A language is considered to use a script if more than this fraction of its words do.
_MIN_SCRIPT_SHARE = 0.02

_MAX_NGRAM_LENGTH = 4
_NGRAM_BUCKETS = 1 << 17
_MAX_BATCH_SCORES = 2_000_000

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of frequency, with their n-gram log probabilities and scripts."""

    languages: list[str]
    gram_scores: np.ndarray
    written_in: np.ndarray

    def identify(
        self, documents: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from ``text`` alone.

        A span is a language and a zero-based, end-exclusive range of words (runs of letters). The
        prediction is the language with the most words, with ties going to the more common language,
        and the score is its fraction of the words. Words in unknown scripts count towards no
        language, so text containing only such words gets the most common language and score 0.
        Text that is null or has no letters gets ``und`` and score 0, as does all text if the model
        has no languages.
        """
        schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        arrow_type = to_arrow_type(schema)
        words_per_batch = _MAX_BATCH_SCORES // max(len(self.languages), 4)

        @F.arrow_udf(schema)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = WordFeatureCache(self.word_scores, words_per_batch)
            for texts in batches:
                for row_slice in text_slices(texts, 8 * words_per_batch):
                    words = map(_words, texts[row_slice].to_pylist())
                    yield pa.array(
                        self._labels(*cache.look_up(words), switch_penalty), arrow_type
                    )

        # Mark the UDF nondeterministic so a filter on its output does not evaluate it twice.
        return expand_struct(documents, predict.asNondeterministic()("text"))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Return one row per word: its score for each language, followed by a known-script flag."""
        word_idx, buckets = _hash_ngrams(words)
        scores = np.zeros((len(words), len(self.languages)))
        for lang_idx, log_probs in enumerate(self.gram_scores):
            scores[:, lang_idx] = (
                np.bincount(word_idx, log_probs[buckets], len(words))
                / _MAX_NGRAM_LENGTH
            )
        candidates = self.written_in.T[_detect_scripts(words)]
        best = scores.max(axis=1, where=candidates, initial=-np.inf, keepdims=True)
        is_known = candidates.any(axis=1, keepdims=True)
        scores = np.where(
            candidates,
            np.maximum(scores - best, _MIN_WORD_SCORE),
            _EXCLUDED_SCORE * is_known,
        )
        return np.hstack([scores, is_known], dtype=np.float32)

    def _labels(
        self, features: np.ndarray, counts: np.ndarray, penalty: float
    ) -> Iterator[tuple]:
        known_cumsum = sizes_to_offsets(features[:, -1] > 0)
        paths = (
            viterbi_spans(features[:, :-1], counts, penalty)
            if self.languages
            else [[]] * len(counts)
        )
        for offset, count, spans in zip(
            sizes_to_offsets(counts).tolist(), counts.tolist(), paths
        ):
            if not spans:
                yield UNDETERMINED, 0.0, []
                continue
            votes = Counter()
            for lang_idx, start, end in sorted(spans):
                votes[lang_idx] += (
                    known_cumsum[offset + end] - known_cumsum[offset + start]
                )
            best_idx = max(votes, key=votes.get)
            named_spans = [
                (self.languages[lang_idx], start, end) for lang_idx, start, end in spans
            ]
            yield self.languages[best_idx], votes[best_idx] / count, named_spans


def train_language_model(
    documents: DataFrame, training_texts: int = MAX_TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling up to ``training_texts`` texts per language.

    Rows with a null language or no letters are ignored, and sampled texts are deduplicated.
    """
    labelled_df = documents.select("lang", "text").where(F.col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.where(F.col("lang").isNotNull())
    with workspace(documents.sparkSession, "languages") as scratch:
        lang_counts = scratch.pin(labelled_df.groupBy("lang").count())
        if lang_counts.rows > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {lang_counts.rows} values, and a model holds {MAX_LANGUAGES}"
            )
        languages = [
            row.lang
            for row in lang_counts.frame.orderBy(F.desc("count"), "lang").collect()
        ]
        sample_key = F.pmod(F.xxhash64("text"), "count")
        candidates_df = labelled_df.join(F.broadcast(lang_counts.frame), "lang").where(
            sample_key < training_texts
        )
        row_num = F.row_number().over(
            Window.partitionBy("lang").orderBy(sample_key, "text")
        )
        sample_df = (
            candidates_df.distinct()
            .withColumn("place", row_num)
            .where(F.col("place") <= training_texts)
        )
        feature_counts = sample_df.mapInArrow(
            _count_features, "lang string, slot long, uses double"
        )
        feature_counts = (
            feature_counts.groupBy("lang", "slot")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )

    count_matrix = np.zeros(
        (len(languages), _NGRAM_BUCKETS + len(scripts.SCRIPT_NAMES))
    )
    lang_idx = pc.index_in(feature_counts["lang"], pa.array(languages, pa.string()))
    count_matrix[lang_idx.to_numpy(), feature_counts["slot"].to_numpy()] = (
        feature_counts["uses"]
    )
    ngram_counts, script_counts = np.hsplit(count_matrix, [_NGRAM_BUCKETS])
    # Smooth with a fixed probability mass so unseen n-grams do not favour low-resource languages.
    probs = (
        0.99 * ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / _NGRAM_BUCKETS
    )
    script_mask = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(languages, np.log(probs).astype(np.float32), script_mask)


def viterbi_spans(
    scores: np.ndarray, counts: np.ndarray, penalty: float
) -> list[list[tuple[int, int, int]]]:
    """Return the Viterbi path of each text as (label, start, end) spans.

    ``scores`` has one row per word, and ``counts`` holds each text's word count. Decoding is
    vectorized across texts, longest first, so each array operation advances all of them by a word.
    """
    length_rank = np.argsort(np.argsort(-counts, kind="stable"))
    text_idx, word_pos = expand_ranges(counts)
    step_offsets = sizes_to_offsets(np.bincount(word_pos))
    packed_idx = step_offsets[word_pos] + length_rank[text_idx]

    # For each word and label, the score of the best path ending there relative to the best overall.
    trellis = np.empty((scores.shape[1], len(scores)), scores.dtype)
    trellis[:, packed_idx] = scores.T
    previous = np.zeros((scores.shape[1], len(counts)), scores.dtype)
    for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    trellis = trellis[:, packed_idx]

    # If a label trails by more than the penalty, switching to it after that word scores higher.
    span_starts = np.where(
        trellis < -penalty, np.arange(1, len(scores) + 1, dtype=np.int32), 0
    )
    span_starts = np.maximum.accumulate(span_starts, axis=1)
    paths = []
    for offset, count in zip(sizes_to_offsets(counts).tolist(), counts.tolist()):
        spans, end = [], count
        while end:
            label = int(trellis[:, offset + end - 1].argmax())
            start = max(int(span_starts[label, offset + end - 1]) - offset, 0)
            spans.append((label, start, end))
            end = start
        paths.append(spans[::-1])
    return paths


def _words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").lower())


def _detect_scripts(words: list[str]) -> np.ndarray:
    return scripts.script_indices(
        np.fromiter((ord(word[0]) for word in words), int, len(words))
    )


def _hash_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return every n-gram's word index and bucket."""
    padded = "".join(f" {word} " for word in words)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_to_word, _ = expand_ranges(np.fromiter(map(len, words), int, len(words)) + 2)
    word_indices, buckets = [], []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = window_hashes(code_points, length)
        within_word = np.flatnonzero(
            char_to_word[: len(hashes)] == char_to_word[length - 1 :]
        )
        word_indices.append(char_to_word[within_word].astype(np.int32))
        buckets.append((hashes[within_word] % _NGRAM_BUCKETS).astype(np.int32))
    return np.concatenate(word_indices), np.concatenate(buckets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per language. Script feature ids follow the n-gram buckets."""
    for chunk in chunk_text_batches(batches):
        by_language: dict[str, Counter] = {}
        for language, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
            by_language.setdefault(language, Counter()).update(_words(text))
        for language, word_counts in by_language.items():
            words = list(word_counts)
            freqs = np.fromiter(word_counts.values(), float)
            word_idx, feature_ids = _hash_ngrams(words)
            feature_ids = np.concatenate(
                [feature_ids, _NGRAM_BUCKETS + _detect_scripts(words)]
            )
            counts = np.bincount(
                feature_ids, np.concatenate([freqs[word_idx], freqs])
            ).astype(float)
            nonzero = np.flatnonzero(counts)
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "slot": nonzero, "uses": counts[nonzero]}
            )
