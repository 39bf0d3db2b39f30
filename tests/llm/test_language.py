"""Test language identification on synthetic alphabets and the sample corpus."""

import numpy as np
import pytest

from shiftgauge.llm import queries
from shiftgauge.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    with_language,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    create_documents_df,
    is_held_out,
    prose,
    table,
)
from tests.support import create_df

ALPHABETS = {
    "aa": "aeklmn",
    "bb": "aeprst",
    "cc": "ioklmn",
    "dd": "ioprst",
    "ee": "абвгде",
    "ff": "あいうえお",
    "gg": "éèêçst",
    "hh": "uwxyzq",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (index, prose(f"{lang}{index}", 60, letters), lang, None)
        for lang, letters in ALPHABETS.items()
        for index in range(3 if lang == "hh" else 30)
    ]
    return fit_language_model(
        create_df(
            spark,
            [*rows, (0, "unlabelled", None, None), (1, None, "zz", None)],
            DOCUMENT_SCHEMA,
        )
    )


def test_identifies_every_language_from_short_text(spark, model):
    docs = create_documents_df(
        spark, [prose("new", 6, letters).upper() for letters in ALPHABETS.values()]
    )
    predictions = [
        row for _, row in sorted(collect_by_doc_id(with_language(docs, model)).items())
    ]
    assert [row.lang_pred for row in predictions] == list(ALPHABETS)
    assert not any(row.ambiguous for row in predictions)


def test_predicts_dominant_language_and_flags_even_mix_as_ambiguous(spark, model):
    first_alphabet = ALPHABETS["aa"]
    second_alphabet = ALPHABETS["dd"]
    mixed_texts = [
        f"{prose(1, n, first_alphabet)} {prose(2, 1000 - n, second_alphabet)}"
        for n in range(200, 801, 4)
    ]
    predictions = collect_by_doc_id(
        with_language(create_documents_df(spark, mixed_texts), model)
    )
    assert (predictions[0].lang_pred, predictions[0].ambiguous) == ("dd", False)
    assert predictions[len(mixed_texts) - 1].lang_pred == "aa"
    assert any(row.ambiguous for row in predictions.values())


def test_predictions_match_reference_loss_weighted_decoding(spark, model):
    def hash_to_bucket(ngram):
        hash_value = 0
        for letter in ngram:
            hash_value = (hash_value + ord(letter)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> 46

    letters = "".join(ALPHABETS.values())
    texts = [
        prose(seed, 1 + seed % 13, letters[seed : seed + 12]) for seed in range(36)
    ]
    for doc_id, row in collect_by_doc_id(
        with_language(create_documents_df(spark, texts), model)
    ).items():
        words = [f"<{word}>" for word in texts[doc_id].split()]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 6)
            for i in range(len(w) - n + 1)
        ]
        margins = sum(
            model.weights[:, hash_to_bucket(ngram)].astype(float) for ngram in ngrams
        )
        margins *= min(len(words), 8) ** 0.5 / len(words)
        losses = (model.trust * np.log1p(np.exp(-model.codewords * margins))).sum(
            axis=1
        )
        likelihoods = np.exp(-len(margins) * losses)
        second_prob, top_prob = np.sort(likelihoods / likelihoods.sum())[-2:]
        assert row.lang_pred == model.languages[losses.argmin()]
        assert row.score == pytest.approx(top_prob, rel=1e-4)
        assert row.ambiguous == (top_prob - second_prob < 0.8)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = with_language(
        create_documents_df(spark, [None, "", "123 ?!", "́ 😀"]), model
    ).collect()
    assert {(row.lang_pred, row.score, row.ambiguous) for row in predictions} == {
        ("und", 0, True)
    }


@pytest.mark.parametrize(
    ("texts", "expected"), [([], "und"), (["only one"], "en"), (["42"], "en")]
)
def test_handles_empty_or_single_language_training_set(spark, texts, expected):
    fitted_model = fit_language_model(create_documents_df(spark, texts))
    assert (
        with_language(create_documents_df(spark, ["word"]), fitted_model)
        .first()
        .lang_pred
        == expected
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codebook = codewords(languages, np.random.default_rng(0))
    num_bits = codebook.shape[1]
    min_distance = min(
        (codebook[i] != codebook[j]).sum() for i in range(languages) for j in range(i)
    )
    assert min_distance >= max(4, num_bits // 4)
    margins = 3.0 * codebook
    margins[:, : (min_distance - 1) // 2] *= -1
    decoder = LanguageModel([], codebook, np.full(codebook.shape, 1 / num_bits), None)
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    predictions = collect_by_doc_id(queries.language_predictions(spark, corpus_dir))
    held_out_rows = [
        row for row in table(corpus_dir, "documents") if is_held_out(row["doc_id"], 4)
    ]
    assert sum(row.held_out for row in predictions.values()) == len(held_out_rows)
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].lang_pred == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.98
    )
