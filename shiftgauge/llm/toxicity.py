"""Toxicity scores from a bidirectional recurrent network over words and their characters.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, which
lets the network recognise new forms of a known insult. Each text is split into overlapping windows
and gets the maximum score over all of them, so an insult at the end of a long text is neither
truncated nor diluted.

Labels apply to texts rather than windows, so training alternates between selecting each text's
top-scoring window and fitting on those windows. It runs on a bounded sample. Scoring is one pass
without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from shiftgauge.llm.cues import (
    NGRAM_SIZES,
    FeatureSelectionConfig,
    SelectedFeatures,
    first_occurrence_mask,
    select_features,
)
from shiftgauge.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from shiftgauge.llm.rows import text_or_empty
from shiftgauge.llm.sampling import Sample, draw_stratified_sample, text_identity
from shiftgauge.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    hash_char_ngrams,
    iter_chunk_slices,
    hash_strings,
    overlapping_windows,
    tokenise_unicode,
    concat_ranges,
    segment_sums,
)

_SCORING_BATCH = 256
_VOCABULARY_BATCH = 8192

# Gradients below this produce only small updates, which avoids overfitting to rare words.
_DAMPING = 3e-3


@dataclass(frozen=True)
class ToxicityConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        window: Window length in words.
        stride: Number of words between window starts; at most `window`.
        embedding: Dimension of each of the word and character embeddings.
        hidden: Number of recurrent units in each direction.
        cues: Feature selection settings for words and character n-grams.
        max_texts: Maximum number of labelled texts in the training sample, half for each label.
        max_bytes: Maximum bytes of text in the training sample.
        searches: Number of rounds of selecting each text's top-scoring window.
        steps: Gradient steps per round, with `batch` windows per step.
    """

    window: int = 128
    stride: int = 96
    embedding: int = 8
    hidden: int = 16
    max_texts: int = 6000
    max_bytes: int = 12 << 20
    searches: int = 3
    steps: int = 60
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 0
    cues: FeatureSelectionConfig = FeatureSelectionConfig()

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must lie between 1 and window, or words would be skipped"
            )


@dataclass(frozen=True)
class _Spellings:
    """Row indices into the word and n-gram embedding tables for each distinct word."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def take(self, ids: np.ndarray) -> "_Spellings":
        starts = self.gram_bounds[ids]
        counts = self.gram_bounds[ids + 1] - starts
        ngram_rows = self.gram_rows[concat_ranges(starts, counts)]
        return _Spellings(self.word_rows[ids], ngram_rows, counts_to_offsets(counts))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network with its word and n-gram vocabularies, under 1 MB in total."""

    settings: ToxicityConfig
    words: SelectedFeatures
    grams: SelectedFeatures
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic, or 0 if it has no words."""
        logits = np.full(len(texts), -np.inf)
        for chunk in iter_chunk_slices(texts):
            tokens = tokenise_unicode(texts[chunk])
            text_indices, starts, lengths = self._windows(tokens)
            window_logits = self._logits(tokens, self._spell(tokens), starts, lengths)
            np.maximum.at(logits[chunk], text_indices, window_logits)
        return sigmoid(logits)

    def _windows(
        self, tokens: TokenisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return overlapping_windows(
            tokens.bounds, self.settings.window, self.settings.stride
        )

    def _spell(self, tokens: TokenisedTexts) -> _Spellings:
        ngram_rows, counts = [], []
        for batch_start in range(0, len(tokens.vocabulary) + 1, _VOCABULARY_BATCH):
            batch = tokens.vocabulary[batch_start : batch_start + _VOCABULARY_BATCH]
            hashes, offsets = hash_char_ngrams(batch, NGRAM_SIZES)
            rows = self.grams.rows(hashes)
            known_indices = np.flatnonzero(rows >= 0)
            ngram_rows.append(rows[known_indices])
            counts.append(np.diff(np.searchsorted(known_indices, offsets)))
        word_rows = self.words.rows(hash_strings(tokens.vocabulary))
        return _Spellings(
            word_rows,
            np.concatenate(ngram_rows),
            counts_to_offsets(np.concatenate(counts)),
        )

    def _embed(self, features: _Spellings) -> np.ndarray:
        char_embeddings = segment_sums(
            self.weights["gram"][features.gram_rows], features.gram_bounds
        )
        return np.hstack([self.weights["word"][features.word_rows], char_embeddings])

    def _lay_out(
        self, tokens: TokenisedTexts, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return padded word ids of shape (steps, windows) and a mask of non-padding positions."""
        steps = np.arange(lengths.max())[:, None]
        return tokens.ids[starts + np.minimum(steps, lengths - 1)], steps < lengths

    def _logits(
        self,
        tokens: TokenisedTexts,
        features: _Spellings,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's logit, batching windows by length to reduce padding."""
        embeddings = self._embed(features)
        logits = np.empty(len(starts))
        by_length = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(starts), _SCORING_BATCH):
            batch = by_length[batch_start : batch_start + _SCORING_BATCH]
            ids, mask = self._lay_out(tokens, starts[batch], lengths[batch])
            logits[batch] = forward(
                self.weights, _look_up_embeddings(embeddings, ids), mask
            )[0]
        return logits

    def _gradients(
        self,
        features: _Spellings,
        ids: np.ndarray,
        mask: np.ndarray,
        is_toxic: np.ndarray,
    ) -> Weights:
        """Compute the gradient of the mean log loss over a batch of windows."""
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        features = features.take(unique_ids)
        embeddings = self._embed(features)
        logits, backward = forward(
            self.weights, _look_up_embeddings(embeddings, inverse), mask, True
        )
        gradients, d_inputs = backward((sigmoid(logits) - is_toxic) / len(is_toxic))
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, inverse[mask], d_inputs.mT[mask])
        d_words, d_chars = np.hsplit(d_embeddings, 2)
        d_ngrams = np.repeat(d_chars, np.diff(features.gram_bounds), axis=0)
        for table, rows, row_gradients in (
            ("word", features.word_rows, d_words),
            ("gram", features.gram_rows, d_ngrams),
        ):
            gradients[table] = np.zeros_like(self.weights[table])
            np.add.at(gradients[table], rows, row_gradients)
        return gradients

    def _train(
        self, texts: pa.Array, is_toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        config = self.settings
        tokens = tokenise_unicode(texts)
        features = self._spell(tokens)
        text_indices, starts, lengths = self._windows(tokens)
        if not len(text_indices):
            return
        # The network is untrained in the first round, so rank windows by feature evidence instead.
        evidence = self._embed(features)[:, :: config.embedding].sum(
            axis=1, dtype=float
        )
        prefix_sums = np.append(0, np.cumsum(evidence[tokens.ids] ** 2))
        window_scores = prefix_sums[starts + lengths] - prefix_sums[starts]
        optimiser = Adam(self.weights, _DAMPING)
        for round_index in range(config.searches):
            if round_index:
                window_scores = self._logits(tokens, features, starts, lengths)
            order = np.lexsort((-window_scores, text_indices))
            top_windows = order[np.flatnonzero(np.diff(text_indices, prepend=-1))]
            for _ in range(config.steps):
                batch = rng.choice(top_windows, config.batch)
                ids, mask = self._lay_out(tokens, starts[batch], lengths[batch])
                lr_scale = 1 - optimiser.steps / (config.searches * config.steps)
                gradients = self._gradients(
                    features, ids, mask, is_toxic[text_indices[batch]]
                )
                optimiser.step(gradients, config.learning_rate * lr_scale)

    @classmethod
    def fitted(cls, sample: Sample, config: ToxicityConfig) -> "ToxicityModel":
        """Train a model on a sample with boolean labels."""
        rng = np.random.default_rng(config.seed)
        is_toxic = np.array(sample.labels, bool)[sample.classes]
        dedup_mask = first_occurrence_mask(sample.texts, is_toxic)
        texts = sample.texts.filter(dedup_mask)
        is_toxic = is_toxic[dedup_mask]
        words, ngrams = select_features(texts, is_toxic, config.cues)
        weights = init_weights(2 * config.embedding, config.hidden, rng)
        # The last row is for out-of-vocabulary words. N-grams start smaller, as a word has many.
        weights["word"] = _init_embeddings(
            np.append(words.evidence, 0) / 2, config.embedding, rng
        )
        weights["gram"] = _init_embeddings(ngrams.evidence / 5, config.embedding, rng)
        model = cls(config, words, ngrams, weights)
        if len(sample.labels) < 2:
            weights["offset"] += np.inf if is_toxic.any() else -np.inf
            return model
        weights["offset"] += np.log(is_toxic.mean() / (1 - is_toxic.mean()))
        model._train(texts, is_toxic, rng)
        # The labels were sampled at different rates, so correct the bias to the corpus prior.
        clean_rate, toxic_rate = np.bincount(is_toxic) / sample.population
        weights["offset"] += np.log(clean_rate / toxic_rate)
        return model


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the documents that have `labels` (`doc_id`, `toxic` as 0 or 1).

    Rows with a null id, label or text are excluded, and texts are deduplicated per label. With no
    toxic examples the model scores every text 0; with only toxic examples, 1.
    """
    distinct_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("label")
    ).distinct()
    labelled = docs.select("doc_id", text_identity()).join(distinct_labels, "doc_id")
    sample = draw_stratified_sample(docs, labelled, config.max_texts, config.max_bytes)
    return ToxicityModel.fitted(sample, config)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column, from 0 to 1, that depends only on the text.

    Null texts and texts without words score 0. Ids may be null or duplicated, and an empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("score", _score(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Null and empty texts are kept."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(text_or_empty())


def _look_up_embeddings(embeddings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(embeddings.take(ids, axis=0).mT)


def _init_embeddings(
    evidence: np.ndarray, dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Create small random embeddings with each feature's evidence as the first component."""
    table = rng.normal(0, 0.01, (len(evidence), dim))
    table[:, 0] = evidence
    return table.astype(np.float32)
