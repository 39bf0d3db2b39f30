"""Test the class model against a pure-Python reference and a grammar with known word classes."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from shiftgauge.llm import encoded, queries
from shiftgauge.llm.class_model import (
    TrainingConfig,
    fit_and_score,
    fit_class_model,
    score_texts,
)
from shiftgauge.llm.word_classes import exchange_gains
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    is_held_out,
    prose,
    tokenize,
    table,
)

WORDS_BY_PART_OF_SPEECH = [
    [f"{pos}{index}" for index in range(8)] for pos in ("det", "adj", "noun", "verb")
]
END_TOKEN = " "
SIX_CLASS_CONFIG = TrainingConfig(classes=6, sweeps=5)


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(pos_words)
        for _ in range(count)
        for pos_words in WORDS_BY_PART_OF_SPEECH
    )


TRAINING_TEXTS = [generate_sentences(seed, 20) for seed in range(60)] + [
    None,
    "",
    "Rare RARE É",
    prose(0, 30),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(create_documents_df(spark, TRAINING_TEXTS), SIX_CLASS_CONFIG)


def collect_word_classes(model):
    return {row.word: row.word_class for row in model.vocabulary.collect()} | {
        END_TOKEN: 0
    }


def assert_parts_of_speech_have_disjoint_classes(model):
    class_by_word = collect_word_classes(model)
    class_sets = [
        {class_by_word[word] for word in pos_words}
        for pos_words in WORDS_BY_PART_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))


def test_exchange_clustering_recovers_parts_of_speech(spark, model):
    assert_parts_of_speech_have_disjoint_classes(model)
    text = generate_sentences("new", 30)
    scores = collect_by_doc_id(
        score_texts(
            create_documents_df(spark, [text, " ".join(text.split()[::-1])]), model
        )
    )
    assert scores[0].perplexity < 11 and scores[1].perplexity > 100


def test_exchange_clustering_handles_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(encoded, "BLOCK_TOKENS", 900)
    assert_parts_of_speech_have_disjoint_classes(
        fit_class_model(create_documents_df(spark, TRAINING_TEXTS), SIX_CLASS_CONFIG)
    )


def test_scores_match_smoothed_transition_and_emission_probabilities(spark, model):
    classes = collect_word_classes(model)
    token_counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize(text), END_TOKEN]
    )
    transition_counts = Counter(
        (classes[a], classes[b])
        for text in TRAINING_TEXTS
        for a, b in pairwise([END_TOKEN, *tokenize(text), END_TOKEN])
    )
    class_counts = Counter({1: 1})
    for token, count in token_counts.items():
        class_counts[classes[token]] += count + 1

    def bigram_probability(prev_token, token):
        a = classes.get(prev_token, 1)
        b = classes.get(token, 1)
        outgoing_count = sum(
            count for (source, _), count in transition_counts.items() if source == a
        )
        transition_prob = (
            transition_counts[a, b] + 100 * class_counts[b] / class_counts.total()
        ) / (outgoing_count + 100)
        return transition_prob * (token_counts[token] + 1) / class_counts[b]

    assert sum(
        bigram_probability("det0", token) for token in [*token_counts, "unknown"]
    ) == pytest.approx(1)
    texts = [None, "", "det1 unknown rare é É noun2", *TRAINING_TEXTS[:3]]
    for doc_id, row in collect_by_doc_id(
        score_texts(create_documents_df(spark, texts), model)
    ).items():
        bigrams = pairwise([END_TOKEN, *tokenize(texts[doc_id]), END_TOKEN])
        assert row.score == pytest.approx(
            sum(math.log10(bigram_probability(*bigram)) for bigram in bigrams)
        )


def test_exchange_gains_match_log_likelihood_deltas():
    rng, num_classes = random.Random(0), 4
    tokens = rng.choices(range(12), [1 / rank for rank in range(1, 13)], k=400)
    bigrams = list(pairwise([tokens[-1], *tokens]))
    assignments = [rng.randrange(num_classes) for _ in range(12)]

    def log_likelihood(classes):
        transition_counts = Counter((classes[a], classes[b]) for a, b in bigrams)
        class_counts = Counter(classes[token] for token in tokens)
        token_counts = Counter(tokens)
        return sum(
            math.log(
                transition_counts[classes[a], classes[b]] / class_counts[classes[a]]
            )
            + math.log(token_counts[b] / class_counts[classes[b]])
            for a, b in bigrams
        )

    transitions = np.zeros((num_classes, num_classes))
    contexts = np.zeros((12, 2 * num_classes + 1))
    for a, b in bigrams:
        transitions[assignments[a], assignments[b]] += 1
        contexts[a, assignments[b] if a != b else -1] += 1
        contexts[b, num_classes + assignments[a]] += a != b
    expected = [
        [
            log_likelihood([*assignments[:word], target, *assignments[word + 1 :]])
            for target in range(num_classes)
        ]
        for word in range(12)
    ]
    gains = exchange_gains(transitions, np.array(assignments), contexts)
    np.testing.assert_allclose(
        gains, np.subtract(expected, log_likelihood(assignments)), atol=1e-9
    )


def test_results_are_independent_of_slab_size(
    spark, model, monkeypatch, many_partitions
):
    docs = create_documents_df(
        spark, [*TRAINING_TEXTS, "never seen rare"], partitions=5
    )
    expected = collect_by_doc_id(score_texts(docs, model))
    monkeypatch.setattr(encoded, "SLAB_TOKENS", 300)
    refitted_model, scores = fit_and_score(
        docs, col("doc_id") < len(TRAINING_TEXTS), SIX_CLASS_CONFIG
    )
    assert collect_word_classes(refitted_model) == collect_word_classes(model)
    assert collect_by_doc_id(scores) == expected


def test_all_words_meeting_min_count_are_clustered_and_scored_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(encoded, "BLOCK_TOKENS", 20_000)
    rng = random.Random(1)
    nouns = [f"heron{index}" for index in range(300)]
    texts = [
        " ".join(
            [
                *map(rng.choice, WORDS_BY_PART_OF_SPEECH[:2]),
                noun,
                rng.choice(WORDS_BY_PART_OF_SPEECH[3]),
            ]
        )
        for noun in nouns * 20
    ]
    texts += [generate_sentences("more", 6000), "ha " * 300]
    texts += [*["det3 misty egret wades"] * 20, "misty lone egret"]
    model = fit_class_model(create_documents_df(spark, texts), SIX_CLASS_CONFIG)
    classes = collect_word_classes(model)
    non_noun_classes = {
        classes[word]
        for word in (
            *WORDS_BY_PART_OF_SPEECH[0],
            *WORDS_BY_PART_OF_SPEECH[1],
            *WORDS_BY_PART_OF_SPEECH[3],
        )
    }
    assert not non_noun_classes & {classes[word] for word in (*nouns, "ha")}
    token_counts = Counter(
        token for text in texts for token in [*tokenize(text), END_TOKEN]
    )
    assert all(
        (classes[token] != 1) == (count >= 20) for token, count in token_counts.items()
    )

    def get_class_bigrams(text):
        return pairwise(
            classes.get(token, 1) for token in [END_TOKEN, *tokenize(text), END_TOKEN]
        )

    transition_counts = Counter(
        bigram for text in texts for bigram in get_class_bigrams(text)
    )
    class_counts = Counter({1: 1})
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    for token, count in token_counts.items():
        class_counts[classes[token]] += count + 1
    eval_texts = [
        None,
        "heron1",
        "misty unknown heron2 heron2 lone wades det0 wades",
        *texts[-3:],
    ]
    for doc_id, row in collect_by_doc_id(
        score_texts(create_documents_df(spark, eval_texts), model)
    ).items():
        expected = 0
        for (a, b), token in zip(
            get_class_bigrams(eval_texts[doc_id]),
            [*tokenize(eval_texts[doc_id]), END_TOKEN],
        ):
            transition_prob = (
                transition_counts[a, b] + 100 * class_counts[b] / class_counts.total()
            ) / (outgoing_counts[a] + 100)
            expected += math.log10(
                transition_prob * (token_counts[token] + 1) / class_counts[b]
            )
        assert row.score == pytest.approx(expected)


def test_handles_empty_training_set(spark):
    row = score_texts(
        create_documents_df(spark, ["a b"]),
        fit_class_model(create_documents_df(spark, [])),
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -9 < row.score < 0


def test_token_counts_and_held_out_scores_on_sample_corpus(spark, corpus_dir):
    tokens_by_doc = {
        doc["doc_id"]: [*tokenize(doc["text"]), END_TOKEN]
        for doc in table(corpus_dir, "documents")
    }
    token_counts = Counter(
        t
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id, 7)
        for t in tokens
    )
    total = token_counts.total()
    actual = collect_by_doc_id(queries.language_model_scores(spark, corpus_dir))
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((token_counts[token] + 1) / (total + len(token_counts) + 1))
            for token in tokens
        )
        n_known = sum(token in token_counts for token in tokens)
        assert actual[doc_id][1:6] == (
            is_held_out(doc_id, 7),
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    held_out_rows = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
