"""Test NTT convolution against integer arithmetic, and periodic runs against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shiftgauge.llm import ntt, periodic
from shiftgauge.llm.periodic import with_periodic_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import create_df


def reference_periodic_runs(text, min_words=12):
    """Return the periodic runs and collapsed text by checking every possible period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    id_by_word = {word: word_id for word_id, word in enumerate(words)}
    ids = np.array([id_by_word[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(min_words, 2 * period)
        for run_span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(run_span, period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in removed)


def collect_periodic_runs(texts, min_words=12):
    rows = periodic._find_and_collapse_runs(pa.array(texts), min_words).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def fibonacci_text(steps):
    previous, current = "a", "a b"
    for _ in range(steps):
        previous, current = current, f"{current} {previous}"
    return current


@pytest.mark.parametrize("length", [3, 6, 48, 96, 768, 1536, 6144])
def test_convolution_is_exact(length):
    rng = np.random.default_rng(length)
    left, right = rng.integers(-ntt.PRIME // 2, ntt.PRIME // 2, (2, length, 2))
    left[:, 0] = right[:, 0] = ntt.PRIME // 2
    actual = ntt.convolve(left.astype(float), right.astype(float))
    for column in range(2):
        linear = np.append(np.convolve(left[:, column], right[:, column]), 0)
        cyclic = linear.reshape(2, length).sum(axis=0)
        assert np.array_equal(actual[:, column] % ntt.PRIME, cyclic % ntt.PRIME)


REPEAT_STRATEGY = st.tuples(st.text("abc", min_size=1, max_size=20), st.integers(1, 70))
TEXT_STRATEGY = st.lists(REPEAT_STRATEGY, max_size=5).map(
    lambda parts: " ".join("".join((unit * size)[:size] for unit, size in parts))
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([2, 3, 5, 12, 13, 29, 40]),
)
def test_periodic_runs_match_brute_force(texts, min_words):
    assert collect_periodic_runs(texts, min_words) == [
        reference_periodic_runs(text, min_words) for text in texts
    ]


def test_tandem_repeats_across_periods_and_offsets():
    texts = [
        " ".join(
            [
                *map(str, range(offset)),
                *(prose(period, period).split() * 12)[:length],
                "end",
            ]
        )
        for period in range(1, 70)
        for offset in range(33)
        for length in (max(12, 2 * period) - 1, max(12, 2 * period))
    ]
    assert collect_periodic_runs(texts) == [
        reference_periodic_runs(text) for text in texts
    ]


@pytest.mark.parametrize("largest_block", [4, 1 << 14])
def test_nested_runs_match_brute_force(monkeypatch, largest_block):
    monkeypatch.setattr(periodic, "_LARGEST_BLOCK", largest_block)
    random_text = " ".join(random.Random(0).choices("ab", k=3000))
    texts = [
        fibonacci_text(14),
        f"{'a ' * 90}b " * 5,
        random_text,
        f"{prose(1, 700)} " * 2,
    ]
    assert collect_periodic_runs(texts) == [
        reference_periodic_runs(text) for text in texts
    ]


def test_handles_edge_case_and_very_long_texts(spark):
    unit = prose("unit", 70_001)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 100_000,
        f"so {unit}\n{unit} on",
        "Go go " * 3 + "go " * 6,
    ]
    rows_by_id = collect_by_doc_id(
        with_periodic_runs(create_documents_df(spark, texts))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (
            rows_by_id[doc_id].runs,
            rows_by_id[doc_id].collapsed,
            rows_by_id[doc_id].text,
        ) == ([], " ".join(words), text)
    assert [
        rows_by_id[doc_id][-2:] for doc_id in range(len(EDGE_CASE_TEXTS), len(texts))
    ] == [
        ([(0, 100_000, 1)], "la"),
        ([(1, 140_002, 70_001)], f"so {unit} on"),
        ([], texts[-1].strip()),
    ]


def test_handles_duplicate_rows_column_name_conflicts_and_empty_input(spark):
    docs_df = create_df(spark, [(None, "a b " * 6, None, None)] * 2, DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("row", "found", "Runs")}
    )
    result_df = with_periodic_runs(docs_df)
    assert result_df.columns[4:] == ["row", "found", "runs", "collapsed"]
    assert [row[4:] for row in result_df.collect()] == [
        ("own", "own", [(0, 12, 2)], "a b")
    ] * 2
    assert with_periodic_runs(create_documents_df(spark, [])).collect() == []
