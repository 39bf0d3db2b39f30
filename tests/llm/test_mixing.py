"""Test source mixture targets against a reference implementation, and the resulting sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from shiftgauge.llm import queries
from shiftgauge.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    resample_off_target_sources,
    compute_sampling_rates,
    with_copies,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_doc_id, tokenize, table
from tests.support import create_df, collect_sorted_tuples


def reference_mixture_targets(sizes, weight_cycle, volume, max_repeats):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[index % len(weight_cycle)]
        for index, name in enumerate(names)
    }
    capped = {}
    while True:
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if targets[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("volume", [0, 0.3, 1.5, 1.99, 5])
def test_targets_match_reference_for_edge_case_sources(spark, volume):
    sizes = {"a": 900, "B": 10, "": 40, None: 300, "￿": 70, "😀": 200, "wordless": 0}
    rows = [(1, "w\t" * size, None, name) for name, size in sizes.items()] + [
        (2, None, None, "a")
    ]
    rates_df = compute_sampling_rates(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        round_robin_weights([5, 2, 1]),
        volume,
        2,
    )
    actual = {row.source: row.target for row in rates_df.collect()}
    assert actual == pytest.approx(
        reference_mixture_targets(sizes, [5, 2, 1], volume, 2)
    )


def test_sampling_compares_hash_with_fractional_rate(spark):
    docs_df = create_df(
        spark,
        [(i, "w " * (i % 7), None, "abc"[i % 3]) for i in range(300)],
        DOCUMENT_SCHEMA,
    )
    rates_df = compute_sampling_rates(docs_df, round_robin_weights([5, 2, 1]), 1.0, 2)
    rate_by_source = {row.source: row.rate for row in rates_df.collect()}
    expected = []
    hash_col = xxhash64(xxhash64(lit(9), "doc_id", "text"), lit(0))
    for doc_id, source, hash_value in docs_df.select(
        "doc_id", "source", hash_col
    ).collect():
        base_copies, fraction = divmod(rate_by_source[source], 1)
        expected.append((doc_id, base_copies + (hash_value % 2**64 / 2**64 < fraction)))
    assert (
        collect_sorted_tuples(
            with_copies(docs_df, rates_df, seed=9).select("doc_id", "copies")
        )
        == expected
    )


def test_copy_counts_are_stochastically_rounded_rates(spark):
    docs_df = create_df(
        spark,
        [(i, "two words", None, "abc"[i % 3]) for i in range(6000)],
        DOCUMENT_SCHEMA,
    )
    rates_df = compute_sampling_rates(docs_df, named_weights({"a": 3, "b": 1}))
    mixed_df = mix_sources(docs_df, rates_df)
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert [{copies[i] for i in range(start, 6000, 3)} for start in range(3)] == [
        {2, 3},
        {0, 1},
        {0},
    ]
    assert sum(copies[i] for i in range(0, 6000, 3)) == pytest.approx(4500, abs=80)
    assert sum(copies[i] for i in range(1, 6000, 3)) == pytest.approx(1500, abs=80)
    assert all(
        row.copies == copies[row.doc_id]
        for row in with_copies(docs_df, rates_df).collect()
    )
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(5), rates_df)
    ) == collect_sorted_tuples(mixed_df)
    assert collect_sorted_tuples(
        mix_sources(docs_df, rates_df, seed=1)
    ) != collect_sorted_tuples(mixed_df)


def test_sample_corpus_mixture_matches_targets(spark, corpus_dir):
    docs = table(corpus_dir, "documents")
    rows_by_id = collect_by_doc_id(queries.source_mixture(spark, corpus_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    sum_of_squares = Counter()
    for doc in docs:
        size, row = len(tokenize(doc["text"])), rows_by_id[doc["doc_id"]]
        assert row.size == size and row.taken in (0, size, 2 * size)
        sizes[row.source] += size
        sampled_sizes[row.source] += row.taken
        sum_of_squares[row.source] += size**2
    targets = reference_mixture_targets(sizes, [5, 2, 1], 1.5, 2)
    assert {row.source: row.target for row in rows_by_id.values()} == pytest.approx(
        targets
    )
    assert {row.source: row.source_size for row in rows_by_id.values()} == sizes
    assert all(
        abs(sampled_sizes[name] - targets[name]) < 2 * sum_of_squares[name] ** 0.5
        for name in sizes
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)


def test_resamples_only_off_target_sources(spark):
    small_sources = [None, *"abcdefghi"]
    rows = [(i, "w " * (1 + i % 29), None, small_sources[i % 10]) for i in range(400)]
    rows += [(i, "w", None, "large") for i in range(400, 30_000)] + [
        (None, None, None, "wordless")
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    rates_df = compute_sampling_rates(
        docs_df, named_weights({"large": 50}, default=1), volume=1.5
    )

    def compute_relative_errors(rates_df):
        sampled_df = with_copies(docs_df, rates_df).selectExpr(
            "source", "target", "size * copies AS taken"
        )
        totals = (
            sampled_df.filter("target > 0")
            .groupBy("source", "target")
            .sum("taken")
            .collect()
        )
        return {
            source: abs(word_count / target - 1)
            for source, target, word_count in totals
        }

    resampled_df = resample_off_target_sources(docs_df, rates_df, tolerance=0.02)
    off_target = {
        source
        for source, error in compute_relative_errors(rates_df).items()
        if error > 0.02
    }
    assert off_target and off_target == {
        row.source for row in resampled_df.filter("attempt > 0").collect()
    }
    assert max(compute_relative_errors(resampled_df).values()) <= 0.02
    assert collect_sorted_tuples(resampled_df.drop("attempt")) == collect_sorted_tuples(
        rates_df.drop("attempt")
    )
    assert collect_sorted_tuples(
        resample_off_target_sources(docs_df.repartition(5), rates_df, tolerance=0.02)
    ) == collect_sorted_tuples(resampled_df)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"a": -1})
