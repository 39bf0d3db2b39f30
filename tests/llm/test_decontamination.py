"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from shiftgauge.llm import decontamination, queries, wand
from shiftgauge.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    retrieve_candidates,
)
from shiftgauge.llm.wand import BlockMaxIndex
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose, table
from tests.support import create_df


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.1, 2.0, 50.0])
@pytest.mark.parametrize("widespread", [0, 20, 128])
def test_wand_retrieves_all_entries_above_threshold(
    monkeypatch, block_size, threshold, widespread
):
    monkeypatch.setattr(wand, "_WIDESPREAD", widespread)
    rng = np.random.default_rng(block_size)
    impacts = rng.random((60, 150)) * (rng.random((60, 150)) < 0.15)
    query_terms = rng.random((3000, 60)) < 0.15
    index = BlockMaxIndex.build(*impacts.nonzero(), impacts[impacts > 0], block_size)
    actual = np.zeros((3000, 150))
    for rows, entries, scores in index.search(*query_terms.nonzero(), threshold):
        np.add.at(actual, (rows, entries), scores)
    exhaustive_scores = query_terms @ impacts
    np.testing.assert_allclose(
        actual, exhaustive_scores * (exhaustive_scores >= threshold)
    )


@pytest.mark.parametrize("shard_words", [400, 1 << 20])
def test_verifies_question_and_answer_overlap(spark, shard_words):
    items = [
        (index, prose(f"q{index}", 30), prose(f"a{index}", 10)) for index in range(20)
    ]
    items += [(20, prose("essay", 300), "b"), (21, None, None), (22, "yes", None)]
    items += [items[1], (23, *items[1][1:])]
    benchmark = create_df(spark, items, "item_id long, question string, answer string")
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    reworded = [
        word if position % 12 else "changed"
        for position, word in enumerate(item_texts[2].split(), 1)
    ]
    cases = [
        (f"{prose('long', 20_000)} {item_texts[0]}", [0]),
        (item_texts[1].upper().replace(" ", ",\n"), [1, 23]),
        (f"{prose(1, 45)} {' '.join(reworded)} {prose(2, 45)}", [2]),
        (f"{items[3][1]} {prose('wrong answer', 50)} {item_texts[4]}", [3, 4]),
        (f"{prose(3, 77)} {item_texts[20]}", [20]),
        (" ".join(sorted(item_texts[5].split())), []),
        (f"yes {items[6][2]}", []),
        (None, []),
        ("", []),
        (f"{prose(4, 50)} {' '.join(item_texts[7].split()[22:])}", [7]),
    ]
    docs = create_documents_df(spark, [text for text, _ in cases])
    config = DecontaminationConfig(shard_words=shard_words)
    leaks = collect_by_doc_id(find_leaks(docs, benchmark, config))
    assert [leaks[doc_id].item_ids for doc_id in range(len(cases))] == [
        ids for _, ids in cases
    ]
    assert leaks[0][3:] == pytest.approx((1, 1, 1))
    assert set(collect_by_doc_id(drop_contaminated(docs, benchmark, config))) == {
        5,
        6,
        7,
        8,
    }


def test_detects_excerpts_at_every_offset(spark):
    shared_text = f"{prose('common', 4)} " * 2
    items = [
        f"{prose(f'a{size}', 15)} {shared_text}{prose(f'b{size}', size)}".split()
        for size in (9, 30, 70)
    ]
    benchmark = create_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    excerpts = [
        item[start : start + width]
        for item in items
        for width in range(12, 29)
        for start in range(len(item) - width + 1)
    ]
    texts = [
        f"{prose(doc_id, doc_id % 97)} {' '.join(words)} {prose(f'end{doc_id}', 40)}"
        for doc_id, words in enumerate(excerpts)
    ]

    def is_leaked(item, text):
        match_starts = [
            start
            for start in range(len(item) - 3)
            if f" {' '.join(item[start : start + 4])} " in text
        ]
        covered = {start + offset for start in match_starts for offset in range(4)}
        return any(covered.issuperset(range(start, start + 13)) for start in covered)

    leaks = collect_by_doc_id(find_leaks(create_documents_df(spark, texts), benchmark))
    assert [leaks[doc_id].item_ids for doc_id in range(len(texts))] == [
        [item_id for item_id, item in enumerate(items) if is_leaked(item, text)]
        for text in texts
    ]


def test_detects_short_question_without_its_long_answer(spark):
    item = (0, prose("question", 8), prose("answer", 24))
    benchmark = create_df(spark, [item], "item_id long, question string, answer string")
    docs = create_documents_df(spark, [f"{prose(1, 50)} {item[1]} {prose(2, 50)}"])
    assert find_leaks(docs, benchmark).first().item_ids == [0]


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_scans_corpus_once_for_all_shards(spark, monkeypatch, broadcast_bytes):
    items = [(i, prose(i, 30)) for i in range(12)]
    rows_read = spark.sparkContext.accumulator(0)
    benchmark = create_df(spark, items, "item_id long, text string")
    docs = create_documents_df(spark, [text for _, text in items])
    original_collect = DataFrame.collect

    def count_rows_read(batches):
        return (rows_read.add(len(batch)) or batch for batch in batches)

    def guarded_collect(df):
        assert broadcast_bytes or "content" not in df.columns
        return original_collect(df)

    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(DataFrame, "collect", guarded_collect)
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda _: pytest.fail("a table was collected")
    )
    config = DecontaminationConfig(shard_words=70)
    candidates = retrieve_candidates(
        docs.mapInArrow(count_rows_read, docs.schema), benchmark, config
    ).collect()
    assert len(candidates) == rows_read.value == 12
    leaks = collect_by_doc_id(find_leaks(docs, benchmark, config))
    assert [leaks[doc_id].item_ids for doc_id in range(12)] == [
        [item_id] for item_id in range(12)
    ]


def test_retrieval_matches_brute_force_bm25(spark):
    rng = random.Random(0)
    vocabulary = prose(0, 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    items = [rng.choices(vocabulary, weights, k=rng.randint(1, 70)) for _ in range(25)]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(1, 200)) for _ in range(30)]
    texts += [sorted(item) for item in items]

    def sliding_windows(words, width, stride):
        last_start = max(len(words) - width, 0)
        return [
            (start, words[start : start + width])
            for start in (*range(0, last_start, stride), last_start)
        ]

    segments = [
        (item_id, *window)
        for item_id, item in enumerate(items)
        for window in sliding_windows(item, 32, 20)
    ]
    mean_length = sum(len(words) for *_, words in segments) / len(segments)
    doc_freqs = Counter(word for item in items for word in set(item))
    expected = {}
    for item_id, segment_start, words in segments:
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / mean_length)
        impacts = {
            word: math.log(26 / (doc_freqs[word] + 0.5)) * tf * 2.2 / (tf + length_norm)
            for word, tf in Counter(words).items()
        }

        def score(query):
            return sum(impacts.get(word, 0) for word in set(query))

        item_length = len(items[item_id])
        question_length = min(math.ceil(0.75 * item_length), item_length - 1)
        min_match_length = max(
            min(
                math.ceil(question_length / 2)
                + math.ceil((item_length - question_length) / 2),
                question_length,
                13,
            ),
            4,
        )
        threshold = min(
            score(words) / 2,
            *(score(ngram) for _, ngram in sliding_windows(words, min_match_length, 1)),
        )
        for doc_id, text in enumerate(texts):
            for passage_start, query in sliding_windows(text, 64, 32):
                if score(query) >= threshold * (1 - 1e-9):
                    expected[doc_id, item_id, passage_start, segment_start] = score(
                        query
                    )

    benchmark = create_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    candidates = retrieve_candidates(
        create_documents_df(spark, map(" ".join, texts)),
        benchmark,
        DecontaminationConfig(shard_words=300),
    )
    assert len(expected) > 100
    assert {row[:4]: row.score for row in candidates.collect()} == pytest.approx(
        expected
    )


def test_handles_short_items_unsegmented_scripts_and_boilerplate(spark):
    # The benchmark items and documents are synthetic test data.
    items = [
        "水在标准大气压下的沸点是多少度？答案是一百摄氏度。",
        "กรุงเทพมหานครเป็นเมืองหลวง",
        "Wombats outrun ferries",
        "Which of the following is true? Mercury boils",
        "Photosynthesis",
        "?!",
    ]
    cases = [
        (items[0], [0]),
        (f"今天的课上老师问{items[0][:15]}，大家都说答案是一百摄氏度左右", [0]),
        ("度氏摄百一是案答，度少多是点沸的下压气大准标在水", []),
        (f"ที่นี่{items[1]}ครับ", [1]),
        (f"{prose(1, 63)} wombats, outrun ferries {prose(2, 50)}", [2]),
        (f"{prose(3, 9)} ferries outrun wombats", []),
        ("We asked which of the following is cheaper, tea or coffee.", []),
        (f"{prose(4, 40)} {items[3]} at room temperature", [3]),
        ("photosynthesis!", [4]),
        ("Photosynthesis converts sunlight inside chloroplasts", []),
        ("?!", []),
    ]
    benchmark = create_df(spark, list(enumerate(items)), "item_id long, text string")
    leaks = collect_by_doc_id(
        find_leaks(create_documents_df(spark, [text for text, _ in cases]), benchmark)
    )
    assert [leaks[doc_id].item_ids for doc_id in range(len(cases))] == [
        ids for _, ids in cases
    ]


def test_verifies_very_long_item_in_linear_time(spark):
    docs = create_documents_df(spark, [prose("book", 60_000)])
    row = find_leaks(docs, docs.select(col("doc_id").alias("item_id"), "text")).first()
    assert (row.item_ids, row.question_overlap, row.answer_overlap) == ([0], 1, 1)


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = create_df(spark, [], "item_id long, text string")
    assert (
        not find_leaks(create_documents_df(spark, ["a b c d e"]), benchmark)
        .first()
        .contaminated
    )


def test_matches_substring_search_on_sample_corpus(spark, corpus_dir):
    def normalise_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = {
        item["item_id"]: normalise_text(item) for item in table(corpus_dir, "benchmark")
    }
    leaks = collect_by_doc_id(queries.benchmark_leaks(spark, corpus_dir))
    for doc in table(corpus_dir, "documents"):
        text = normalise_text(doc)
        assert leaks[doc["doc_id"]].item_ids == sorted(
            item_id for item_id, item in items.items() if item in text
        )
    assert any(row.contaminated for row in leaks.values())
