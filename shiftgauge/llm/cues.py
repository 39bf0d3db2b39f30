"""Feature selection for the word and character n-gram embeddings of a text classifier.

A network with an embedding for every distinct word overfits a few thousand labelled texts. It
generalises when limited to the most frequent words, for context, and the words and n-grams that are
significantly more frequent in positive texts. A stem that appears in several forms within a text
is counted several times, which distinguishes it from a chance match after only a few texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shiftgauge.llm.words import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    hash_char_ngrams,
    iter_chunk_slices,
    distinct,
    look_up_hashes,
    hash_strings,
    hash_windows,
    mix64,
    tokenise_unicode,
    concat_ranges,
)

NGRAM_SIZES = (3, 4, 5, 6)

# Within a text, an n-gram is counted once per distinct word containing it, up to this limit.
_MAX_FORMS = 4

# During counting, the low bits of a hash store the index of the text within its chunk.
_TEXT_INDEX_MASK = np.uint64(CHUNK_ROWS - 1)


@dataclass(frozen=True)
class FeatureSelectionConfig:
    """Criteria for giving a word or n-gram its own embedding. All other words share one.

    Attributes:
        min_ratio, min_evidence: Minimum log likelihood ratio and log odds ratio for significance.
        max_cues: Maximum number of significant features, applied separately to words and n-grams.
        common_words: Number of most frequent words to embed regardless of their evidence.
    """

    min_ratio: float = 7.5
    min_evidence: float = 1.0
    max_cues: int = 8192
    common_words: int = 64


@dataclass(frozen=True)
class SelectedFeatures:
    """Sorted word or n-gram hashes, each with a conservative log odds ratio in `evidence`."""

    keys: np.ndarray
    evidence: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash among the selected features, or -1 if absent."""
        return look_up_hashes(self.keys, hashes & ~_TEXT_INDEX_MASK)


def select_features(
    texts: pa.Array,
    is_positive: np.ndarray,
    config: FeatureSelectionConfig = FeatureSelectionConfig(),
) -> tuple[SelectedFeatures, SelectedFeatures]:
    """Select the words and the character n-grams to embed."""
    word_counts = _FeatureCounts()
    ngram_counts = _FeatureCounts()
    for rows in iter_chunk_slices(texts, CHUNK_BYTES // 2):
        words = tokenise_unicode(texts[rows])
        word_ids, text_ids = np.divmod(
            distinct(words.ids * CHUNK_ROWS + words.owners()), CHUNK_ROWS
        )
        word_counts.add(
            hash_strings(words.vocabulary)[word_ids], text_ids, is_positive[rows]
        )
        ngrams, offsets = hash_char_ngrams(words.vocabulary, NGRAM_SIZES)
        sizes = np.diff(offsets)[word_ids]
        ngram_counts.add(
            ngrams[concat_ranges(offsets[word_ids], sizes)],
            np.repeat(text_ids, sizes),
            is_positive[rows],
        )
    return word_counts.cues(config, config.common_words), ngram_counts.cues(config, 0)


def first_occurrence_mask(
    texts: pa.Array, labels: np.ndarray, num_hashes: int = 8
) -> np.ndarray:
    """Return a mask that excludes near duplicates of earlier texts with the same label.

    A text is excluded if it shares at least half of its MinHash values with such texts. Near
    duplicates of one positive text would otherwise make each of its rare words look significant.
    """
    minhashes = np.full((num_hashes, len(texts)), np.iinfo(np.uint64).max, np.uint64)
    for rows in iter_chunk_slices(texts):
        words = tokenise_unicode(texts[rows])
        hashes = np.append(words.hashes(), np.uint64(0))
        text_ids = words.owners()
        is_last_word = np.diff(text_ids, append=-1) != 0
        shingles = np.where(is_last_word, hashes[:-1], hash_windows(hashes, 2))
        for seed in range(num_hashes):
            np.minimum.at(
                minhashes[seed, rows], text_ids, mix64(shingles + np.uint64(seed))
            )
    first_seen_counts = np.zeros(len(texts), np.int64)
    for values in minhashes:
        first_seen_counts[np.unique(values ^ labels, return_index=True)[1]] += 1
    return first_seen_counts > num_hashes // 2


class _FeatureCounts:
    """Feature counts over all texts and over positive texts, capped at `_MAX_FORMS` per text."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.texts, self.positives = np.zeros((2, 0), np.int32)

    def add(
        self, hashes: np.ndarray, text_ids: np.ndarray, is_positive: np.ndarray
    ) -> None:
        pairs = np.sort(hashes & ~_TEXT_INDEX_MASK | text_ids.view(np.uint64))
        lagged = pairs[:-_MAX_FORMS]
        current = pairs[_MAX_FORMS:]
        pairs = np.append(pairs[:_MAX_FORMS], current[current != lagged])
        keys = distinct(np.concatenate([self.keys, pairs & ~_TEXT_INDEX_MASK]))
        existing_idx = np.searchsorted(keys, self.keys)
        pair_idx = np.searchsorted(keys, pairs, "right") - 1
        totals = np.bincount(pair_idx, minlength=len(keys)).astype(np.int32)
        positives = np.bincount(
            pair_idx, is_positive[pairs & _TEXT_INDEX_MASK], len(keys)
        ).astype(np.int32)
        totals[existing_idx] += self.texts
        positives[existing_idx] += self.positives
        self.keys, self.texts, self.positives = keys, totals, positives

    def cues(self, config: FeatureSelectionConfig, num_common: int) -> SelectedFeatures:
        positives = self.positives
        negatives = self.texts - self.positives
        prior = (positives.sum() + 1) / (self.texts.sum() + 2)
        llr = positives * np.log(np.maximum(positives, 1) / (self.texts * prior))
        llr += negatives * np.log(np.maximum(negatives, 1) / (self.texts * (1 - prior)))
        log_odds_ratio = np.log(
            (positives + prior) / (negatives + 1 - prior) * (1 - prior) / prior
        )
        evidence = log_odds_ratio - np.sqrt(1 / (positives + 1) + 1 / (negatives + 1))
        evidence[(llr < config.min_ratio) | (evidence < config.min_evidence)] = 0
        significant = np.flatnonzero(evidence)
        significant = significant[
            np.argsort(-llr[significant], kind="stable")[: config.max_cues]
        ]
        selected = np.union1d(
            significant, np.argsort(-self.texts, kind="stable")[:num_common]
        )
        return SelectedFeatures(self.keys[selected], evidence[selected])
