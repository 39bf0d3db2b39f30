"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a logistic classifier over hashed character n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the codeword nearest to a text's bit
margins, weighting each bit by its accuracy for that language. The classifiers are fitted on a
bounded sample. Prediction reads every word of every text, in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shiftgauge.llm.recurrent import sigmoid
from shiftgauge.llm.rows import pack_rows, text_or_empty, unpack_rows
from shiftgauge.llm.sampling import Sample, draw_stratified_sample, text_identity
from shiftgauge.llm.words import (
    hash_char_ngrams,
    iter_chunk_slices,
    distinct,
    tokenise_unicode,
    concat_ranges,
    segment_sums,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4, 5)
_HASH_BITS = 18

# Split training texts into phrases of about this many words so the model also handles short texts.
_PHRASE_WORDS = 8
_BATCH_PHRASES = 512
_MIN_STEPS = 60
_LEARNING_RATE = 0.1

# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: -1/1 codewords, decoding weights (`trust`) and 1 MB of `weights` per bit."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        likelihoods = np.exp(
            -margins.shape[1] * (losses - losses.min(axis=1, keepdims=True))
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_prob_gap: float) -> pa.StructArray:
        """Return `lang_pred`, `score` and `ambiguous` for each text. Texts must not be null."""
        probs = np.zeros((len(texts), len(self.languages) + 2))
        for chunk in iter_chunk_slices(texts) if self.languages else ():
            words = tokenise_unicode(texts[chunk], "LM")
            margins = _compute_margins(
                self.weights,
                *_hash_ngram_buckets(words.vocabulary),
                words.ids,
                words.bounds
            )
            probs[chunk, 2:] = self.decode(margins)
        probs *= pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)[
            :, None
        ]
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        columns = [labels, pa.array(best), pa.array(best - second_best < min_prob_gap)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def codewords(
    n_languages: int, rng: np.random.Generator, n_candidates: int = 200
) -> np.ndarray:
    """Build a -1/1 codeword per language from the exhaustive or best-separated random code."""
    if n_languages <= _EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_code = np.tile(2.0 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(n_candidates))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * n_bits * np.eye(n_languages)).max(),
    )


def fit_language_model(
    labelled_docs: DataFrame,
    max_texts: int = 8000,
    max_bytes: int = 6 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model that predicts `lang`, using at most `max_texts` texts and `max_bytes` bytes.

    These limits are split equally across languages. Rows with a null language or an empty text are
    excluded, and texts are deduplicated within each language.
    """
    labels = labelled_docs.select(
        col("lang").cast("string").alias("label"), text_identity()
    )
    sample = draw_stratified_sample(labelled_docs, labels, max_texts, max_bytes)
    return _fit(sample, np.random.default_rng(seed))


def with_language(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.8
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score` and an `ambiguous` flag.

    A text is ambiguous if its top two probabilities differ by less than `min_prob_gap`, as in very
    short or mixed-language texts. Ties go to the language that sorts first. A null text or one
    without letters is `und`, with score 0, and is flagged ambiguous; so is every text if the model
    had no training data. The result depends only on the text, and empty input gives empty output.
    """

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts, min_prob_gap)

    rows = pack_rows(docs, found=predict_language(text_or_empty())).select(
        "row", "found.*"
    )
    return unpack_rows(rows, "lang_pred", "score", "ambiguous")


def _hash_ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hash_char_ngrams(vocabulary, _NGRAM_SIZES)
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64), bounds


def _length_scale(word_counts: np.ndarray) -> np.ndarray:
    """Return scale factors that let margins grow with text length, up to that of one phrase."""
    return np.sqrt(np.minimum(word_counts, _PHRASE_WORDS)) / np.maximum(word_counts, 1)


def _compute_margins(
    weights: np.ndarray,
    buckets: np.ndarray,
    ngram_bounds: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute every bit's margin for each text. `bounds` holds the text offsets in `word_ids`."""
    word_scores = (
        segment_sums(bit_weights.take(buckets), ngram_bounds).astype(float)
        for bit_weights in weights
    )
    sums = np.column_stack(
        [segment_sums(scores.take(word_ids), bounds) for scores in word_scores]
    )
    return sums * _length_scale(np.diff(bounds))[:, None]


def _fit(sample: Sample, rng: np.random.Generator) -> LanguageModel:
    """Fit each bit's classifier on phrases with AdaGrad, then measure its accuracy per language."""
    code = codewords(len(sample.labels), rng)
    words = tokenise_unicode(sample.texts, "LM")
    buckets, ngram_bounds = _hash_ngram_buckets(words.vocabulary)
    split_points = np.flatnonzero(rng.random(len(words.ids)) < 1 / _PHRASE_WORDS)
    bounds = distinct(np.append(words.bounds, split_points))
    lengths = np.diff(bounds)
    classes = sample.classes[words.owners()[bounds[:-1]]]
    class_counts = np.bincount(classes, minlength=len(code))

    weights = np.zeros((code.shape[1], 1 << _HASH_BITS), np.float32)
    sum_sq_grads = np.ones_like(weights)
    steps = max(len(classes) // _BATCH_PHRASES, _MIN_STEPS)
    sampling_probs = 1 / class_counts[classes] / np.count_nonzero(class_counts)
    shape = steps, _BATCH_PHRASES
    for batch in (
        rng.choice(len(classes), shape, p=sampling_probs) if class_counts.any() else ()
    ):
        word_ids = words.ids[concat_ranges(bounds[batch], lengths[batch])]
        ngram_counts = ngram_bounds[word_ids + 1] - ngram_bounds[word_ids]
        active_buckets, inverse = np.unique(
            buckets[concat_ranges(ngram_bounds[word_ids], ngram_counts)],
            return_inverse=True,
        )
        phrase_ids = np.repeat(
            np.repeat(np.arange(len(batch)), lengths[batch]), ngram_counts
        )
        scale = _length_scale(lengths[batch])
        for bit, targets in enumerate(code[classes[batch]].T > 0):
            margins = (
                np.bincount(phrase_ids, weights[bit, active_buckets][inverse]) * scale
            )
            gradient = np.bincount(
                inverse, ((sigmoid(margins) - targets) * scale)[phrase_ids]
            )
            sum_sq_grads[bit, active_buckets] += gradient**2
            weights[bit, active_buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[bit, active_buckets])
            )

    n_correct = np.ones(code.shape)
    margins = _compute_margins(weights, buckets, ngram_bounds, words.ids, bounds)
    np.add.at(n_correct, classes, margins * code[classes] > 0)
    return LanguageModel(
        sample.labels, code, n_correct / n_correct.sum(axis=1, keepdims=True), weights
    )
