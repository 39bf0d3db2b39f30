"""Test suffix arrays and line deduplication against brute-force implementations."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from shiftgauge.llm import intervals, queries
from shiftgauge.llm.line_dedup import drop_repeated_lines, find_maximal_runs
from shiftgauge.llm.suffixes import build_suffix_array
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose, table
from tests.support import create_df, collect_sorted_tuples


def brute_force_deduplicate_lines(texts, min_chars):
    """Deduplicate lines by checking each run, in corpus order, against a trie of earlier runs."""
    trie, cleaned = {}, []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        removed = set()
        for start in range(len(lines)):
            node, char_count, has_word = trie, 0, False
            for end in range(start, len(lines)):
                line = lines[end].strip(" \t\r")
                char_count += len(line) + 1
                has_word = has_word or any(map(str.isalnum, line))
                if line in node and char_count >= min_chars and has_word:
                    removed.update(range(start, end + 1))
                node = node.setdefault(line, {})
        retained = [line for index, line in enumerate(lines) if index not in removed]
        cleaned.append(
            (None if text is None else "\n".join(retained), len(lines), removed)
        )
    return cleaned


def assert_matches_brute_force(result_df, texts, min_chars):
    actual = []
    for _, row in sorted(collect_by_doc_id(result_df).items()):
        removed = {
            line for run in row.removed_runs for line in range(run.start, run.end)
        }
        assert row.n_removed == len(removed) and not any(
            run.end in removed for run in row.removed_runs
        )
        actual.append((row.text, row.n_lines, removed))
    assert actual == brute_force_deduplicate_lines(texts, min_chars)


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(2), k=rng.randint(1, 20)) for _ in range(40)]
    sequences += [[0] * 32, [0] * 16, [0, 1] * 9, [0, 1] * 9, [7]]
    rows, suffixes = [], []
    for sequence in sequences:
        start = len(rows)
        rows += [
            (start + i, start + len(sequence), symbol)
            for i, symbol in enumerate(sequence)
        ]
        suffixes += [(sequence[i:], start + i) for i in range(len(sequence))]
    suffixes = [([], None), *sorted(suffixes)]
    expected = [
        (offset, position, len(commonprefix([suffix, suffixes[position - 1][0]])))
        for position, (suffix, offset) in enumerate(suffixes)
    ]
    result_df = build_suffix_array(
        create_df(spark, rows, "place long, end long, symbol long")
    )
    assert list(map(tuple, result_df.orderBy("position").collect())) == expected[1:]


@pytest.mark.parametrize("min_chars", [1, 2, 14, 32])
def test_random_short_lines_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    lines = ["", "}", "", "a", " a\r", "bb", "ccccc", "a longer line here", "é漢"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(120)]
    texts += [None, "", texts[3], f"{texts[5]}\n{prose(1, 4)}\n{texts[5]}"]
    assert_matches_brute_force(
        drop_repeated_lines(create_documents_df(spark, texts), min_chars),
        texts,
        min_chars,
    )


def test_collapses_long_run_of_identical_lines(spark):
    line = "this line is long enough to count alone"
    (row,) = drop_repeated_lines(
        create_documents_df(spark, ["\n".join([line] * 4000)])
    ).collect()
    assert (row.text, row.removed_runs) == (line, [(1, 4000)])


def test_keeps_only_first_occurrence_of_short_footers(spark):
    bodies = [f"{prose(index, 6)}\n\n{prose(-index - 1000, 6)}" for index in range(40)]
    footers = ["All rights reserved.", "1"]
    texts = [f"{body}\n{footers[index % 2]}" for index, body in enumerate(bodies)]
    rows_by_id = collect_by_doc_id(
        drop_repeated_lines(create_documents_df(spark, texts))
    )
    assert [rows_by_id[index].text for index in range(40)] == texts[:2] + bodies[2:]


def test_removes_brackets_and_blank_lines_only_if_repeated_run_has_a_word(spark):
    closing = "    }\n  }\n}\n\n"
    texts = [
        "int f() {\n  return 1;\n}\n\nint g() {\n  return 2;\n}\n",
        "One.\n\n\nTwo.",
        "Three.\n\n\nFour.",
        f"first\n{closing}the end",
        f"second\n{closing}another end",
        f"third\n{closing}the end",
    ]
    rows_by_id = collect_by_doc_id(
        drop_repeated_lines(create_documents_df(spark, texts))
    )
    assert [rows_by_id[index].text for index in range(6)] == [*texts[:5], "third"]


def test_maximal_run_lengths_and_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(intervals, "_FAN_BITS", 3)
    monkeypatch.setattr(intervals, "_NEIGHBOUR_BITS", 4)
    rng = random.Random(3)
    docs = [rng.choices(["a", "b", "", "}"], k=rng.randint(1, 25)) for _ in range(60)]
    docs += [docs[0] + docs[1], docs[1], ["a"] * 30]
    occurrences_by_run = defaultdict(list)
    for doc_id, lines in enumerate(docs):
        for end in range(len(lines) + 1):
            for start in range(end):
                occurrences_by_run[tuple(lines[start:end])].append((doc_id, start))
    extendable = {
        subrun
        for run, occurrences in occurrences_by_run.items()
        for subrun in (run[1:], run[:-1])
        if len(occurrences_by_run.get(subrun, ())) == len(occurrences)
    }
    expected = [
        (*min(occurrences), len(run), len(occurrences))
        for run, occurrences in occurrences_by_run.items()
        if len(occurrences) > 1 and run not in extendable and {"a", "b"} & set(run)
    ]
    assert collect_sorted_tuples(
        find_maximal_runs(create_documents_df(spark, map("\n".join, docs)))
    ) == sorted(expected)


def test_nearest_smaller_values_across_partitions(spark, many_partitions):
    rng = random.Random(4)
    values = [
        0,
        *(rng.randrange(1, 1 << rng.randint(1, 9)) for _ in range(400)),
        *[5] * 200,
        0,
    ]
    values_df = create_df(spark, list(enumerate(values)), "position long, value long")
    smaller_positions = [
        [i for i, other in enumerate(values) if other < value] for value in values
    ]
    assert collect_sorted_tuples(intervals.find_nearest_smaller(values_df)) == [
        (
            i,
            values[i],
            max(p for p in positions if p < i),
            min(p for p in positions if p > i),
        )
        for i, positions in enumerate(smaller_positions)
        if positions
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    docs = sorted(table(corpus_dir, "documents"), key=lambda doc: doc["doc_id"])
    result_df = queries.texts_without_repeated_lines(spark, corpus_dir)
    assert_matches_brute_force(result_df, [doc["text"] for doc in docs], 2)
