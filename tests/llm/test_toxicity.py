"""Tests for the recurrent network's gradients and the toxicity classifier's predictions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftgauge.llm import queries
from shiftgauge.llm.cues import NGRAM_SIZES, FeatureSelectionConfig, select_features
from shiftgauge.llm.recurrent import forward, init_weights
from shiftgauge.llm.sampling import draw_stratified_sample, text_identity
from shiftgauge.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from shiftgauge.llm.words import hash_char_ngrams, hash_strings
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    is_held_out,
    prose,
    table,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed, words):
    """Generate text containing variants of a synthetic insult."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2):
        tokens.insert(
            rng.randrange(words), "zqwyx" + rng.choice(["", "er", "ish", "ing"])
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (insulting if index % 5 == 0 else prose)(index, 20 + index)
        for index in range(250)
    ]
    labels = [(index, int(index % 5 == 0)) for index in range(250)]
    labels += [(None, 1), (1, None), (999, 1), labels[0]]
    return fit_toxicity_model(
        create_documents_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = forward(weights, inputs, mask, learning=True)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            loss_plus = forward(weights, inputs, mask)[0] @ d_logits
            values[index] -= 2e-6
            loss_minus = forward(weights, inputs, mask)[0] @ d_logits
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            )


def test_padding_does_not_affect_logits():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(9, 3, 2))
    mask = np.arange(9)[:, None] < [4, 9]
    unpadded_logits = forward(weights, inputs[:4, :, :1], mask[:4, :1])[0]
    assert forward(weights, inputs, mask)[0][0] == pytest.approx(unpadded_logits[0])


def test_scores_match_naive_sliding_window_implementation(model):
    weights = {name: values.astype(float) for name, values in model.weights.items()}

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def embed_word(word):
        (row,) = model.words.rows(hash_strings(pa.array([word])))
        ngram_rows = model.grams.rows(
            hash_char_ngrams(pa.array([word]), NGRAM_SIZES)[0]
        )
        return np.append(
            weights["word"][row],
            weights["gram"][ngram_rows[ngram_rows >= 0]].sum(axis=0),
        )

    def run_gru(direction, inputs):
        state = np.zeros(model.settings.hidden)
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            update = sigmoid(input_proj[1] + hidden_proj[1])
            reset = sigmoid(input_proj[2] + hidden_proj[2])
            state = (1 - update) * state + update * np.tanh(
                input_proj[0] + reset * hidden_proj[0]
            )
            yield state

    def score_window(inputs):
        outputs = np.hstack(
            [list(run_gru(0, inputs)), list(run_gru(1, inputs[::-1]))[::-1]]
        )
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        return sigmoid(pooled @ weights["output"] + weights["offset"][0])

    texts = [
        make_text("plain", size)
        for size in (1, 40, 128, 129, 500)
        for make_text in (prose, insulting)
    ]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        inputs = list(map(embed_word, text.split()))
        last_start = max(len(inputs) - 128, 0)
        windows = [
            inputs[start : start + 128]
            for start in (*range(0, last_start, 96), last_start)
        ]
        assert score == pytest.approx(max(map(score_window, windows)), rel=1e-3)


def test_vocabulary_size_is_configurable():
    sample = pa.array([prose(index, 50) for index in range(20)])
    assert (
        len(
            select_features(
                sample, np.arange(20) < 5, FeatureSelectionConfig(common_words=500)
            )[0].keys
        )
        == 500
    )


def test_detects_toxicity_in_unseen_variants_and_at_end_of_long_text(model):
    long_text = prose("long", 30_000)
    toxic_texts = [
        f"{prose('a', 30)} ZQWYXO, zqwyxiest!",
        f"{long_text} zqwyx zqwyxer",
        insulting("b", 60),
    ]
    assert (model.scores(pa.array(toxic_texts)) > 0.5).all()
    assert (model.scores(pa.array([long_text, prose("a", 30), "word"])) < 0.1).all()


@pytest.mark.parametrize(("texts", "learned"), [(1, False), (2, True)])
def test_shared_stem_must_appear_in_two_documents_to_be_selected(texts, learned):
    variants = " ".join(f"zqwyx{suffix}" for suffix in "abcdefghik")
    sample = [
        f"{prose(index, 200)} {variants * (index < texts)}" for index in range(50)
    ]
    ngram_vocab = select_features(pa.array(sample), np.arange(50) < 10)[1]
    stem_hash = hash_char_ngrams(pa.array(["zqwyx"]), [6])[0][:1]
    assert (ngram_vocab.rows(stem_hash)[0] >= 0) == learned


def test_texts_without_words_score_zero_and_are_not_dropped(spark, model):
    docs = create_documents_df(spark, [None, "", " ?! ", insulting("c", 40)])
    scored = collect_by_doc_id(with_toxicity(docs, model))
    assert [scored[index].score for index in range(3)] == [0] * 3
    assert set(collect_by_doc_id(drop_toxic(docs, model, 0.3))) == {0, 1, 2}


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_predicts_constant_with_fewer_than_two_classes(spark, labels, score):
    fitted = fit_toxicity_model(
        create_documents_df(spark, ["some words"]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert fitted.scores(pa.array(["other words", ""])).tolist() == [score, 0]


def test_stratified_sample_respects_limits_and_includes_all_labels(spark):
    docs = create_documents_df(
        spark, [prose(index, 10) for index in range(300)] + ["x" * 5000, None]
    )
    labelled_df = docs.selectExpr("if(doc_id < 3, 'rare', 'common') AS label", "text")
    sample = draw_stratified_sample(
        docs, labelled_df.select("label", text_identity()), 40, 2000
    )
    assert sample.labels == ["common", "rare"] and sample.population.tolist() == [
        298,
        3,
    ]
    common_texts = sample.texts.filter(sample.classes == 0).to_pylist()
    assert (
        10 < len(common_texts) <= 20
        and sum(map(len, common_texts)) <= 1000
        and sample.classes.sum() == 3
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(row.held_out == is_held_out(doc_id, 4) for doc_id, row in scores.items())
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    held_out_rows = [
        row for row in table(data_dir, "labels") if scores[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scores[row["doc_id"]].predicted) for row in held_out_rows]
    ).T
    assert (
        y_true @ y_pred / y_true.sum() > 0.85 and y_true @ y_pred / y_pred.sum() > 0.85
    )
