"""Dense feature extraction and the term lexicon for toxicity classification."""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from railhouse.llm.batches import expand_ranges
from railhouse.llm.words import WordFeatureCache

# Words are also counted by a prefix of this length, so unseen inflections of a term still match.
STEM_LENGTH = 5

# Thresholds for grading terms by the confidence that a text containing the term is toxic.
GRADE_THRESHOLDS = (0.3, 0.4, 0.55, 0.7, 0.85)

# A term targets the reader if a second-person word occurs within this many words of it.
PROXIMITY_WINDOW = 4

_MAX_CACHED_WORDS = 500_000

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself yourselves youre u ur
    du dich dir dein deine ihr euch
    tu toi ton ta tes vous votre
    tú tus usted ustedes vosotros eres""".split())

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”„‘’…"
_PUNCTUATION = re.compile(r"[^\w\s]")
_NOT_LETTER = re.compile(r"[\W\d_]")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_OBFUSCATED_WORD = re.compile(r"[^\W\d_][\d@$!*._]+[^\W\d_]|^[\d@$][^\W\d_]{3}")

# Term density per grade, maximum term confidence, confidence-weighted density, and that density
# excluding the top term, which distinguishes repeated insults from a single ambiguous word.
_LEXICON_FEATURES = (*GRADE_THRESHOLDS, "strongest", "weight", "further_weight")

FEATURES = (
    *(
        f"{term_type}_{name}"
        for term_type in ("word", "stem")
        for name in _LEXICON_FEATURES
    ),
    "second_person",
    "aimed_terms",
    "capitals",
    "punctuation",
    "exclamation",
    "obfuscation",
)


def plain_form(word: str) -> str:
    """Normalise a word to lowercase letters, decoding leetspeak and collapsing elongations."""
    form = word.strip(_STRIP_CHARS).lower()
    if not form.isalpha():
        has_letters = any(map(str.isalpha, form))
        form = (
            _NOT_LETTER.sub("", form.translate(_LEETSPEAK_TABLE)) if has_letters else ""
        )
    return _REPEATED_CHARS.sub(r"\1", form) if _REPEATED_CHARS.search(form) else form


def stem(form: str) -> str:
    """Return the lexicon's prefix key for a word, or an empty string if the word is too short."""
    return f"{form[:STEM_LENGTH]}*" if len(form) >= STEM_LENGTH else ""


def terms_of(text: str | None) -> list[str]:
    """Return the distinct normalised words and stems in a text."""
    forms = set(map(plain_form, set((text or "").split())))
    return list((forms | set(map(stem, forms))) - {""})


def wilson_lower_bound(toxic_count, clean_count):
    """Return the Wilson lower bound (z = 2) on the proportion of a term's texts that are toxic.

    Accepts scalars, arrays or Spark columns. The total count must be at least 1.
    """
    total = toxic_count + clean_count
    return (toxic_count + 2 - 2 * (toxic_count * clean_count / total + 1) ** 0.5) / (
        total + 4
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms and their document frequencies in the toxic and clean training texts."""

    terms: list[str]
    toxic: np.ndarray
    clean: np.ndarray


class FeatureExtractor:
    """Converts texts to rows of ``FEATURES``. Use one instance per task."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._entries = {term: term_id for term_id, term in enumerate(lexicon.terms)}
        self._words = WordFeatureCache(self._describe, _MAX_CACHED_WORDS)

    def read(
        self, texts: Iterable[str | None], training_labels: np.ndarray
    ) -> np.ndarray:
        """Return the feature matrix for ``texts``.

        ``training_labels`` holds the label of each text used to build the lexicon, and -1 for the
        rest. Training texts use leave-one-out term counts, so they are scored like unseen texts.
        """
        word_features, word_counts = self._words.look_up(
            (text or "").split() for text in texts
        )
        (
            word_ids,
            stem_ids,
            is_second_person,
            lengths,
            capitals,
            punctuation,
            exclamations,
            is_obfuscated,
        ) = word_features.T
        row_idx, _ = expand_ranges(word_counts)

        def sum_per_text(values: np.ndarray, indices=slice(None)) -> np.ndarray:
            return np.bincount(row_idx[indices], values, len(word_counts))

        num_words = np.maximum(word_counts, 1)
        num_chars = np.maximum(sum_per_text(lengths), 1)
        columns = []
        targeted_weight = np.zeros(len(word_counts))
        for term_ids in (word_ids, stem_ids):
            hits = np.flatnonzero(term_ids >= 0)
            hit_labels = training_labels[row_idx[hits]]
            toxic_counts = self._lexicon.toxic[term_ids[hits]]
            clean_counts = self._lexicon.clean[term_ids[hits]]
            confidence = wilson_lower_bound(
                toxic_counts - (hit_labels == 1), clean_counts - (hit_labels == 0)
            )
            max_confidence = np.zeros(len(word_counts))
            np.maximum.at(max_confidence, row_idx[hits], confidence)
            columns += [
                sum_per_text(confidence >= threshold, hits) / num_words
                for threshold in GRADE_THRESHOLDS
            ]
            weight = sum_per_text(confidence**4, hits)
            columns += [
                max_confidence,
                weight / num_words,
                (weight - max_confidence**4) / num_words,
            ]
            targeted_weight += sum_per_text(
                confidence**4 * _has_marked_neighbour(hits, is_second_person, row_idx),
                hits,
            )
        columns += [
            sum_per_text(is_second_person) / num_words,
            targeted_weight / num_words,
        ]
        columns += [
            sum_per_text(values) / num_chars
            for values in (capitals, punctuation, exclamations)
        ]
        return np.column_stack([*columns, sum_per_text(is_obfuscated) / num_words])

    def _describe(self, words: list[str]) -> np.ndarray:
        return np.array([self._traits(word) for word in words], np.int32).reshape(-1, 8)

    def _traits(self, word: str) -> tuple[int, ...]:
        form, is_alpha = plain_form(word), word.isalpha()
        return (
            self._entries.get(form, -1),
            self._entries.get(stem(form), -1),
            form in SECOND_PERSON,
            len(word),
            0 if word.islower() else sum(map(str.isupper, word)),
            0 if is_alpha else len(_PUNCTUATION.findall(word)),
            word.count("!"),
            len(form) < len(word) if is_alpha else bool(_OBFUSCATED_WORD.search(word)),
        )


def _has_marked_neighbour(
    hits: np.ndarray, is_marked: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Return whether each hit has a marked word within ``PROXIMITY_WINDOW`` in the same text."""
    neighbour_idx = np.clip(
        hits[:, None] + np.arange(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1),
        0,
        len(row_idx) - 1,
    )
    return (
        (is_marked[neighbour_idx] > 0) & (row_idx[neighbour_idx] == row_idx[hits, None])
    ).any(axis=1)
