"""Test fingerprint collision rates against the exact weighted Jaccard similarity."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shiftgauge.llm.fingerprints import (
    FingerprintConfig,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    create_documents_df,
    prose,
    tokenize,
    table,
)
from tests.support import create_df


def exact_weighted_jaccard(text_a, text_b, weigh=lambda count: 1 + math.log(count)):
    a, b = (
        Counter({word: weigh(count) for word, count in Counter(tokenize(text)).items()})
        for text in (text_a, text_b)
    )
    return (a & b).total() / (a | b).total()


def estimate_similarities(spark, pairs, config=FingerprintConfig()):
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_df(spark, indexed_pairs, "at int, a string, b string")
    pairs_df = pairs_df.withColumns(
        {name: fingerprint(col(name), config) for name in "ab"}
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select("at", fingerprint_similarity("a", "b")).collect()
        )
    ]


@pytest.mark.parametrize("terms", [1, 3, 400])
@pytest.mark.parametrize("spread", [0.1, 1, 3])
def test_collision_rate_matches_weighted_jaccard(terms, spread):
    rng = np.random.default_rng(terms)
    num_samples = 4000
    hashes = rng.integers(2**64, size=terms, dtype=np.uint64)
    weights = rng.lognormal(0, 2, terms)
    weights = np.stack([weights, weights * rng.lognormal(0, spread, terms)])
    signature_a, signature_b = FingerprintConfig(num_samples).signatures(
        np.tile(hashes, 2), weights.ravel(), np.arange(2 * terms), np.arange(3) * terms
    )
    exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert abs(np.mean(signature_a == signature_b) - exact) < 4 * math.sqrt(
        exact * (1 - exact) / num_samples
    )


def test_estimation_error_matches_independent_sampling_on_sample_corpus(
    spark, corpus_dir
):
    rng = random.Random(0)
    texts = [doc["text"] for doc in table(corpus_dir, "documents")]
    pairs = [
        (text, f"{text[: rng.randint(1, len(text))]} {prose(index, 20)}")
        for index, text in enumerate(texts)
    ]
    exact = np.array([exact_weighted_jaccard(*pair) for pair in pairs])
    errors = np.array(estimate_similarities(spark, pairs)) - exact
    assert abs(errors.mean()) < 0.01
    assert errors.std() == pytest.approx(
        np.sqrt(np.mean(exact * (1 - exact) / 128)), rel=0.15
    )


@pytest.mark.parametrize("damped", [True, False])
def test_similarity_accounts_for_term_frequency(spark, damped):
    pair = ("a " * 40 + "b", "a " + "b " * 9)
    exact = (
        exact_weighted_jaccard(*pair)
        if damped
        else exact_weighted_jaccard(*pair, weigh=float)
    )
    (estimate,) = estimate_similarities(spark, [pair], FingerprintConfig(4000, damped))
    assert estimate == pytest.approx(exact, abs=0.025)


def test_handles_edge_case_texts_and_unsegmented_scripts(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    chinese_text = "".join(map(chr, range(0x4E00, 0x4E64)))
    pairs = [(None, " \n"), ("", "one"), ("one two", "TWO\tone"), ("!!!", "???")]
    pairs += [
        (chinese_text, f"{chinese_text[:-1]}𠀀"),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    estimates = estimate_similarities(spark, pairs)
    assert estimates[:4] == [1, 0, 1, 0]
    assert estimates[4:] == pytest.approx(
        [99 / 101, exact_weighted_jaccard(*pairs[-1])], abs=0.13
    )


def test_fingerprint_depends_only_on_text_and_seed(spark, many_partitions):
    texts = [*EDGE_CASE_TEXTS[:-1], *(prose(seed, 30, "ab") for seed in range(20))]
    actual = collect_by_doc_id(with_fingerprints(create_documents_df(spark, texts)))
    expected = [
        FingerprintConfig().fingerprints(pa.array([text or ""]))[0].as_py()
        for text in texts
    ]
    assert [actual[doc_id].fingerprint for doc_id in range(len(texts))] == expected
    assert expected[0] == bytes(256)
    assert (
        FingerprintConfig(seed=1).fingerprints(pa.array(texts[-1:]))[0].as_py()
        != expected[-1]
    )


def test_handles_duplicate_rows_column_name_conflicts_and_empty_input(spark):
    docs = create_df(spark, [(None, "a b", None, None)] * 2, DOCUMENT_SCHEMA)
    docs = docs.withColumns({name: lit("own") for name in ("row", "Fingerprint")})
    first, second = with_fingerprints(docs).collect()
    assert first == second and first.row == "own" and len(first.fingerprint) == 256
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
