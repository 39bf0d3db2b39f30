"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftgauge.llm import near_dedup, queries, rows
from shiftgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shiftgauge.llm.sketches import MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    brute_force_near_duplicates,
    create_documents_df,
    prose,
    shingles,
    table,
)
from tests.support import create_df, collect_sorted_tuples


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    docs = sorted(table(corpus_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = brute_force_near_duplicates([doc["text"] for doc in docs])
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize(("block_size", "crowd"), [(4, 1000), (4, 0), (256, 12)])
def test_borderline_pairs_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, block_size, crowd
):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    template = prose("template", 150)
    words = prose("chain", 400).split()
    variants = [apply_random_edits(template, seed, 3 + seed % 5) for seed in range(120)]
    near_duplicates = [
        apply_random_edits(text, 1000 + seed, 3)
        for seed, text in enumerate(variants[60:])
    ]
    chain = [
        " ".join(words[start : start + 74]) for start in [*range(0, 200, 10), 201, 211]
    ]
    texts = [
        *variants,
        *near_duplicates,
        *chain,
        *EDGE_CASE_TEXTS,
        "",
        "a b c d",
        "A  b\nc D",
        "a b c d e",
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_size=block_size
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(texts)


@pytest.fixture
def sizes(monkeypatch):
    """Record the output row count of each `_block_tiles` call made during the test."""
    row_counts = []
    original_block_tiles = near_dedup._block_tiles

    def block_tiles_spy(members, block_size):
        tiles_df = original_block_tiles(members, block_size)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_block_tiles", block_tiles_spy)
    return row_counts


def test_templated_pages_avoid_all_pairs_comparison(spark, sizes):
    header = prose("head", 80)
    footer = prose("foot", 80)
    pages = [f"{header} {prose(seed, 36)} {footer}" for seed in range(3000)]
    near_duplicates = [
        apply_random_edits(page, seed, 4) for seed, page in enumerate(pages[:100])
    ]
    actual = collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, pages + near_duplicates))
    )
    assert [row[2] for row in actual] == [*range(3000), *range(100)]
    assert sum(sizes) < 3000


def test_templated_pages_with_varying_unique_content_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            [
                prose(seed % 2, 150),
                prose(f"box{seed % 23}", seed % 23),
                prose(-seed, unique_length),
            ]
        )
        for seed, unique_length in enumerate(rng.choices(range(12, 50), k=700), 10)
    ]
    expected = brute_force_near_duplicates(texts)
    assert 20 < len({row[2] for row in expected}) < 600
    assert (
        collect_sorted_tuples(
            find_near_duplicates(create_documents_df(spark, texts), block_size=16)
        )
        == expected
    )


def test_large_near_duplicate_group_needs_no_block_tiles(spark, sizes):
    texts = [apply_random_edits(prose("hot", 200), seed, 1) for seed in range(2000)]
    assert collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, texts))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sizes == [0, 0]


def test_odd_sketches_estimate_high_jaccard_similarities():
    minhash, errors = MinHash(), []
    for seed in range(300):
        pair = [prose(seed, 300), apply_random_edits(prose(seed, 300), seed, seed % 10)]
        sketch_a, sketch_b = np.array(
            minhash.signatures(pa.array(pair))["sketch"].to_pylist()
        )
        hamming_distance = np.bitwise_count((sketch_a ^ sketch_b).view(np.uint64)).sum()
        a, b = map(shingles, pair)
        errors.append(minhash.estimate(hamming_distance) - len(a & b) / len(a | b))
        assert hamming_distance <= minhash.most_differing_bits()
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.03


@pytest.mark.parametrize("broadcast_keys", [rows.BROADCAST_KEYS, 0])
def test_keeps_one_row_per_group_with_duplicate_and_null_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(rows, "BROADCAST_KEYS", broadcast_keys)
    text, other_text = prose(1, 100), prose(2, 100)
    ids_and_texts = [
        (5, text),
        (5, text),
        (None, text),
        (9, f"{text} more"),
        (5, other_text),
        (7, None),
        (8, None),
    ]
    docs_df = create_df(
        spark, [(*row, "en", None) for row in ids_and_texts], DOCUMENT_SCHEMA
    )
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert collect_sorted_tuples(deduplicated_df) == [
        *sorted([(5, text), (5, other_text)]),
        (7, None),
        (8, None),
    ]
