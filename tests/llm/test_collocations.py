"""Test the HAT-trie, phrase counts and collocation ranking against brute-force counts."""

import random
import re
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shiftgauge.llm import phrases, queries
from shiftgauge.llm.collocations import score_collocations, top_collocations
from shiftgauge.llm.hat_trie import HatTrie
from shiftgauge.llm.phrases import CountingConfig, PhraseCounts, count_phrases
from shiftgauge.llm.sorted_runs import pack_runs, unpack_runs
from shiftgauge.llm.word_codes import MIN_WORD_ID, build_word_codes
from shiftgauge.llm.words import counts_to_offsets
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    create_documents_df,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def reference_collocations(rows, min_count):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            words = tuple(re.findall(r"[^ \t]+", clause))
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in frequent.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in frequent.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, *split = min(
            (2_000_000 * count // sum(split[1:]), *split) for split in splits
        )
        results.append((lang, " ".join(words), count, *split, totals[lang], score))
    return sorted(results)


def get_trie_depth(trie):
    return 1 + max(
        get_trie_depth(child) if isinstance(child, HatTrie) else 0
        for child in trie.children
    )


def make_key_function(texts, min_count):
    codes = build_word_codes(
        phrases._vocabulary(texts, min_count, 0).dropna(subset="id")
    )
    return partial(
        phrases._build_phrase_keys,
        4,
        0,
        texts.sparkSession.sparkContext.broadcast(codes),
    )


@pytest.mark.parametrize("id_limit", [100, 2**63])
@pytest.mark.parametrize(("burst_keys", "levels"), [(2, 3), (50, 3), (1 << 15, 1)])
def test_trie_aggregates_counts_and_drains_in_key_order(burst_keys, levels, id_limit):
    rng = np.random.default_rng(burst_keys)
    alphabet = np.append(0, rng.integers(id_limit, size=200)).astype(np.uint64)
    trie, expected = HatTrie(3, burst_keys), Counter()
    for size in (0, 1, 3000, 10, 2000):
        keys = alphabet[rng.zipf(1.5, (size, 3)) % 201]
        counts = rng.integers(1, 2**40, size)
        trie.add(keys, counts)
        for key, count in zip(keys.tolist(), counts.tolist()):
            expected[tuple(key)] += count
    assert (len(trie), get_trie_depth(trie)) == (len(expected), levels)
    keys, counts = map(np.concatenate, zip(*trie.drain()))
    assert list(zip(map(tuple, keys.tolist()), counts.tolist())) == sorted(
        expected.items()
    )
    assert len(trie) == 0


@pytest.mark.parametrize("width", [2, 4])
def test_packed_runs_round_trip_in_any_order(width):
    rng = np.random.default_rng(width)
    boundary_values = [128**power + delta for power in range(1, 9) for delta in (-1, 0)]
    alphabet = np.array([0, 1, *boundary_values, 2**63 - 1], np.uint64)
    runs = [
        np.unique(rng.choice(alphabet, (size, width)), axis=0) for size in (1, 900, 40)
    ]
    runs.append(runs[-1][-1:])
    counts = [rng.choice([1, 31, 32, 2**40], len(run)) for run in runs]
    offsets = counts_to_offsets(list(map(len, runs)))
    table = pa.table(pack_runs(np.concatenate(runs), np.concatenate(counts), offsets))
    unpacked_keys, unpacked_counts = unpack_runs(table.take([3, 2, 1, 0]), width)
    assert unpacked_keys.tolist() == np.concatenate(runs[::-1]).tolist()
    assert unpacked_counts.tolist() == np.concatenate(counts[::-1]).tolist()


@pytest.mark.parametrize("listed_words", [0, 100, 1000])
def test_frequent_words_round_trip_for_any_code_table_size(spark, listed_words):
    frequent_ids, rare_ids = np.random.default_rng(0).integers(
        MIN_WORD_ID, 2**63, (2, 1000)
    )
    rows = [
        (word_id, 30_000 // rank)
        for rank, word_id in enumerate(frequent_ids.tolist(), 1)
    ]
    codes = build_word_codes(
        create_df(spark, rows, "id long, count long"), listed_words
    )
    assert 0.8 * listed_words <= len(codes.listed) <= listed_words
    assert codes.decode(codes.encode(frequent_ids)).tolist() == frequent_ids.tolist()
    assert codes.encode(frequent_ids)[0] == (1 if listed_words else frequent_ids[0])
    assert np.count_nonzero(codes.encode(rare_ids)) < 100


def test_rare_words_truncate_phrase_keys_and_never_start_them(spark):
    texts = create_documents_df(spark, ["a a b once a b twice", "twice b a"]).select(
        "lang", "text"
    )
    (batch,) = texts.toArrow().combine_chunks().to_batches()
    keys = make_key_function(texts, 3)(batch).tolist()
    assert keys == [[1, 1, 2, 0], [1, 2, 0, 0], [1, 2, 0, 0], [2, 1, 0, 0]]


@pytest.mark.parametrize(
    "layout",
    [
        CountingConfig(),
        CountingConfig(16, spill_keys=300, partition_keys=100, listed_words=20),
    ],
)
def test_collocations_match_reference_for_any_counting_config(spark, layout):
    rng = random.Random(1)
    fragments = [*"aAabéÉ,\t", "new york", "new york city hall", "x y z", ".\n"]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(0, 60))), lang, None)
        for doc_id, lang in enumerate(rng.choices(["en", "de", "und", None, ""], k=300))
    ]
    rows += [
        (None, text, "en", None) for text in [*EDGE_CASE_TEXTS[:-1], "q " * 5000]
    ] * 3
    rows += [
        (i, f"new york w{i // 2} city hall w{i // 3}x", "en", None) for i in range(60)
    ]
    scored = score_collocations(
        count_phrases(
            create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3), 4, 3, layout
        )
    )
    expected = reference_collocations(rows, 3)
    assert sorted(map(tuple, scored.collect())) == expected

    expected.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    top_rows = (
        top_collocations(scored, 25).filter("lang = 'und'").orderBy("rank").collect()
    )
    assert [row[:-1] for row in top_rows] == [
        row for row in expected if row[0] == "und"
    ][:25]
    assert [row.rank for row in top_rows] == list(range(1, 26))


def test_skewed_prefix_is_balanced_across_partitions(spark):
    docs = create_documents_df(spark, [f"posted by user name{i}" for i in range(8000)])
    texts = docs.select("lang", "text")
    key_fn = make_key_function(texts, 1)
    heavy_prefixes = phrases._find_heavy_prefixes(texts, key_fn, 3000)
    (runs,) = phrases._build_sorted_runs(
        key_fn, 4, CountingConfig(), heavy_prefixes, 8, texts.toArrow().to_batches()
    )
    sizes = [len(run) for run in runs["tails"].to_pylist()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_word_id_collision_retries_with_new_seed(spark, monkeypatch):
    seeds = []
    original_vocabulary = phrases._vocabulary

    def collide_on_first_seed(texts, min_count, seed):
        seeds.append(seed)
        return original_vocabulary(texts, min_count, seed).withColumn(
            "clashes", lit(seed == 0)
        )

    monkeypatch.setattr(phrases, "_vocabulary", collide_on_first_seed)
    scored = score_collocations(count_phrases(create_documents_df(spark, ["a b"] * 30)))
    assert (collect_sorted_tuples(scored), seeds) == (
        [("en", "a b", 30, 1, 30, 30, 60, 1_000_000)],
        [0, 1],
    )


def test_scoring_avoids_int64_overflow(spark):
    large_count = 2**62 + 1
    counts = PhraseCounts(
        create_df(
            spark,
            [("en", "a", 1, large_count), ("en", "b", 2, large_count + 1)],
            "lang string, word string, id long, count long",
        ),
        create_df(spark, [([1, 2], large_count)], "ids array<long>, count long"),
        create_df(spark, [("en", 2**63 - 1)], "lang string, n long"),
    )
    assert score_collocations(counts).first().score == 999_999


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    docs = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(("id", "count", "word"), lit("x"))
    )
    assert top_collocations(score_collocations(count_phrases(docs)), 5).collect() == []


def test_matches_duckdb_on_sample_corpus(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.STRONGEST_COLLOCATIONS_SQL).to_arrow_table()
    assert len(expected) > 50
    assert_same_rows(queries.strongest_collocations(spark, corpus_dir), expected)
