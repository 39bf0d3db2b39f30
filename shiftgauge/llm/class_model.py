"""Text scoring with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Exchange clustering assigns
a class to every word that is frequent enough to be clustered by context. Rarer words share one
class, and the end-of-text token has its own. All counts cover the full training corpus, and word
counts are exact.

The vocabulary stays in a partitioned table throughout. During scoring, each slab (batch of encoded
texts) looks up each of its distinct words once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from shiftgauge.llm.encoded import (
    NUMBER_CODEC,
    PACKED_TYPE,
    EncodedCorpus,
    cogroup_messages,
    encoded,
    split_words,
    decode_token_ids,
    whole,
)
from shiftgauge.llm.word_classes import END, RARE, exchange_clustering
from shiftgauge.llm.words import segment_sums
from shiftgauge.session import checkpoint

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a class model.

    Attributes:
        classes: Number of classes to cluster words into.
        min_count: Minimum count for a word to be clustered.
        smoothing: Pseudo-counts that shrink each class's transitions towards the class frequencies.
            Counts within a class use add-one smoothing; unknown words count as one extra rare word.
        sweeps: Number of reassignment passes over the words.
    """

    classes: int = 32
    min_count: int = 20
    smoothing: float = 100.0
    sweeps: int = 3

    def __post_init__(self) -> None:
        if min(self.classes, self.min_count, self.smoothing) <= 0:
            raise ValueError("classes, min_count and smoothing must be positive")


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        vocabulary: Every training `word` with its `count` and `word_class`, split into `blocks`.
        log_steps: log10 of the ratio of P(next class | class) to the next class's smoothed word
            count. Multiplying that ratio by (word count + 1) gives the word's probability.
        texts: Number of training texts, which is also the count of the end-of-text token.
        tokens, types: Total and distinct training token counts, including end-of-text tokens.
    """

    vocabulary: DataFrame
    blocks: int
    log_steps: np.ndarray
    texts: int
    tokens: int
    types: int


def fit_class_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ClassModel:
    """Fit the model on all of `docs`, including duplicate rows. Null texts are treated as empty.

    Empty input produces a model for which every token is out of vocabulary.
    """
    with encoded(docs) as corpus:
        return _fit(corpus, config)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `n_tokens`, `n_known`, scores and `perplexity`.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended;
    a null or empty text has only that token. `score` is the text's log10 probability under the
    model, and `base_score` is the same under an add-one unigram baseline. `n_known` counts tokens
    seen in training. The scores are checkpointed. Ids may be null or duplicated, and empty input
    returns no rows.
    """
    with encoded(docs) as corpus:
        return _score(corpus, model)


def fit_and_score(
    docs: DataFrame, learn: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[ClassModel, DataFrame]:
    """Fit a model on the rows where `learn` is true and score all rows, reading `docs` once."""
    with encoded(docs, learn) as corpus:
        model = _fit(corpus, config)
        return model, _score(corpus, model)


def _fit(corpus: EncodedCorpus, config: TrainingConfig) -> ClassModel:
    clustering = exchange_clustering(
        corpus, config.classes, config.min_count, config.sweeps
    )
    transitions = clustering.transitions
    class_sizes = np.zeros(len(clustering.transitions), np.int64)
    for word_class, count in (
        clustering.vocabulary.groupBy("word_class").count().collect()
    ):
        class_sizes[word_class] = count
    n_texts = int(transitions[:, END].sum())
    n_types = int(class_sizes.sum()) + (n_texts > 0)
    class_sizes[[END, RARE]] += 1
    log_transitions = _log_transition_probs(transitions, class_sizes, config.smoothing)
    vocabulary = clustering.vocabulary
    n_tokens = corpus.n_learned
    return ClassModel(
        vocabulary, corpus.blocks, log_transitions, n_texts, n_tokens, n_types
    )


def _log_transition_probs(
    transitions: np.ndarray, class_sizes: np.ndarray, smoothing: float
) -> np.ndarray:
    class_totals = transitions.sum(axis=0) + class_sizes
    smoothed = transitions + smoothing * class_totals / class_totals.sum()
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log10(
        np.divide(probs, class_totals, out=np.ones_like(probs), where=class_totals > 0)
    )


def _score(corpus: EncodedCorpus, model: ClassModel) -> DataFrame:
    log_transitions = model.log_steps
    n_texts = model.texts
    log_total = np.log10(model.tokens + model.types + 1)

    def score_slab(slab: pa.Table, responses: pa.Table) -> pa.Table:
        counts = np.append(n_texts, NUMBER_CODEC.unpack(responses["counts"])[0])
        classes = np.append(END, NUMBER_CODEC.unpack(responses["classes"])[0]).astype(
            np.int32
        )
        tokens = decode_token_ids(slab)
        class_ids = classes.take(tokens)
        offsets = np.append(0, np.flatnonzero(tokens == 0) + 1)
        log_counts = segment_sums(np.log10(counts + 1).take(tokens), offsets)
        log_classes = segment_sums(
            log_transitions.take(
                np.roll(class_ids, 1) * len(log_transitions) + class_ids
            ),
            offsets,
        )
        return pa.table(
            {
                "doc_id": slab["doc_ids"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(np.minimum(counts, 1).take(tokens), offsets),
                "base_score": log_counts - np.diff(offsets) * log_total,
                "score": log_counts + log_classes,
            }
        )

    requests = corpus.word_parcels(model.blocks)
    response_schema = (
        f"slab int, block int, counts {PACKED_TYPE}, classes {PACKED_TYPE}"
    )
    responses = cogroup_messages(
        requests, model.vocabulary, "block", _look_up_words, response_schema
    )
    doc_id_field = StructField(
        "doc_id", corpus.slabs.schema["doc_ids"].dataType.elementType
    )
    schema = StructType([doc_id_field, *StructType.fromDDL(_SCORES_SCHEMA)])
    scores = checkpoint(
        cogroup_messages(responses, corpus.slabs, "slab", score_slab, schema)
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _look_up_words(vocabulary: pa.Table, questions: pa.Table) -> pa.Table:
    """Look up the count and class of each requested word in one vocabulary block."""
    indices = pc.index_in(split_words(questions["words"]), whole(vocabulary["word"]))
    offsets = NUMBER_CODEC.unpack(questions["counts"])[1]
    counts = vocabulary["count"].take(indices).fill_null(0).to_numpy()
    classes = vocabulary["word_class"].take(indices).fill_null(RARE).to_numpy()
    return pa.table(
        {
            "slab": questions["slab"],
            "block": questions["address"],
            "counts": NUMBER_CODEC.pack(counts, offsets),
            "classes": NUMBER_CODEC.pack(classes, offsets),
        }
    )
