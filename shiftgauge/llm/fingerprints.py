"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010).

A text is a weighted set of terms. For each sample, two gamma variates and one uniform variate are
derived from each term's hash, so they are consistent across texts. They quantise the term's weight
on a random grid and give the term a rank. The sample is the lowest-ranked term together with its
quantised weight. The probability that two texts share a sample equals their generalised Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights.

A fingerprint depends only on its text, so fingerprints are comparable across runs and corpora.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    length,
    lit,
    sequence,
    substring,
)

from shiftgauge.llm.rows import pack_rows, text_or_empty, unpack_rows
from shiftgauge.llm.words import (
    binary_column,
    iter_chunk_slices,
    hash_strings,
    mix64,
    tokenise_whitespace,
)

# Each sample is stored as a two-byte hash, so the collision probability is 1 in 65,536.
_SAMPLE_BYTES = 2

# Uniform variates per term and sample: two for each gamma variate, and one for the grid offset.
_VARIATES = 5

# Scales a product of two 32-bit integers to a magnitude below 1, even after rounding.
_BELOW_ONE = np.float32(2**-62 * (1 - 2**-23))

# Terms ranked per batch, sized to fit in the CPU cache.
_BATCH_TERMS = 1 << 13


@dataclass(frozen=True)
class FingerprintConfig:
    """Term weighting and sampling settings. Fingerprints are only comparable under equal settings.

    Attributes:
        samples: Samples per fingerprint. At 128, similarity has a standard error of at most 0.044.
        damped: Whether to use sublinear term frequency, 1 + ln(n) instead of n, so that function
            words do not make unrelated texts look similar.
    """

    samples: int = 128
    damped: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1:
            raise ValueError("a fingerprint needs at least one sample")

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the fingerprint of each text as bytes."""
        words = tokenise_whitespace(texts, by_character=True)
        text_terms, counts = np.unique(
            words.owners() << 32 | words.ids, return_counts=True
        )
        # Rank each distinct (term, count) pair once and share the result across texts.
        term_counts, pair_indices = np.unique(
            text_terms << 32 | counts, return_inverse=True
        )
        terms = hash_strings(words.vocabulary)[term_counts >> 32]
        counts = term_counts & 0xFFFFFFFF
        weights = 1 + np.log(counts) if self.damped else counts
        offsets = np.searchsorted(text_terms >> 32, np.arange(len(texts) + 1))
        signatures = self.signatures(terms, weights, pair_indices, offsets)
        return binary_column(signatures, np.arange(len(texts) + 1))

    def signatures(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        term_indices: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Compute one row of samples per weighted set. An empty set gets all zeros.

        `terms` are 64-bit hashes with positive `weights`. Set i contains the terms at
        `term_indices[offsets[i]:offsets[i + 1]]`.
        """
        keys = mix64(np.arange(1, _VARIATES * (self.samples + 1) + 1, dtype=np.uint64))
        salts, *multipliers = mix64(keys + np.uint64(self.seed)).reshape(
            -1, _VARIATES, 1
        )
        states = _to_odd_int32(mix64(terms + salts))
        log_weights = np.log(weights).astype(np.float32)
        # Positive floats sort like their bit patterns, so the smallest pair as int64 has the lowest rank.
        entries = np.empty(len(terms), [("label", "<i4"), ("rank", "<f4")])
        batches = [
            (
                states[:, batch].copy(),
                log_weights[batch],
                terms[batch].astype(np.int32),
                entries[batch],
            )
            for batch in (
                slice(start, start + _BATCH_TERMS)
                for start in range(0, len(terms), _BATCH_TERMS)
            )
        ]
        non_empty = np.flatnonzero(np.diff(offsets))
        set_entries = np.empty(len(term_indices), "<i8")
        samples = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        for sample_idx, multiplier in enumerate(map(_to_odd_int32, multipliers)):
            for batch in batches:
                _fill_sample_entries(multiplier, *batch)
            entries.view("<i8").take(term_indices, out=set_entries, mode="clip")
            min_entries = np.minimum.reduceat(set_entries, offsets[non_empty]).view(
                np.uint64
            )
            samples[non_empty, sample_idx] = min_entries << np.uint64(32) | np.uint64(
                sample_idx + 1
            )
        return mix64(samples).astype(f">u{_SAMPLE_BYTES}")


def fingerprint(
    text: Column, config: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Compute the fingerprint of a whole text, using two bytes per sample.

    Terms are split on ASCII whitespace, with A to Z lowercased; in scripts without spaces each
    character is a term. Term order is ignored. Null, empty and blank texts get the all-zero
    fingerprint, which is similar only to itself.
    """

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [config.fingerprints(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return compute_fingerprints(text_or_empty(text))


def with_fingerprints(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Add a `fingerprint` column without a shuffle.

    Equal texts get equal fingerprints. Ids may be null or duplicated. Empty input returns no rows.
    """
    return unpack_rows(
        pack_rows(docs, fingerprint=fingerprint(col("text"), config)), "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    The result, from 0 to 1, estimates the generalised Jaccard similarity of their texts.
    """
    starts = sequence(lit(1), length(left), lit(_SAMPLE_BYTES))

    def samples_match(start: Column) -> Column:
        return substring(left, start, _SAMPLE_BYTES) == substring(
            right, start, _SAMPLE_BYTES
        )

    return array_size(F.filter(starts, samples_match)) * _SAMPLE_BYTES / length(right)


def _to_odd_int32(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) | 1


def _fill_sample_entries(
    multiplier: np.ndarray,
    states: np.ndarray,
    log_weights: np.ndarray,
    labels: np.ndarray,
    entries: np.ndarray,
) -> None:
    """Fill the terms' `entries` for one sample. This is the hot path, so it works in place."""
    variates = (states * multiplier).astype(np.float32)
    gammas, (spacing, ranks, steps, _, offset) = variates[:2], variates
    gammas *= variates[2:4]
    gammas *= _BELOW_ONE
    # These logarithms are negated gamma variates; the lines below account for the sign.
    np.log(np.abs(gammas, out=gammas), out=gammas)
    offset *= np.float32(2**-32)
    np.divide(log_weights, spacing, out=steps)
    np.ceil(np.subtract(offset, steps, out=steps), out=steps)
    np.subtract(steps, offset, out=offset)
    offset *= spacing
    ranks *= np.exp(offset, out=offset)
    np.negative(ranks, out=entries["rank"])
    np.add(labels, steps.astype(np.int32), out=entries["label"])
