"""Test sort-based exact deduplication against duplicate groups computed in DuckDB."""

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shiftgauge.llm import exact_dedup, queries
from shiftgauge.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    create_documents_df,
    prose,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

SKEWED_TEXTS = [
    (
        "the same text" + " " * (index % 7)
        if index % 3
        else f"{'a shared opening ' * 5}{index % 400}"
    )
    for index in range(3000)
]


def query_duplicate_groups(arrow_table):
    connection = duckdb.connect()
    connection.register("documents", arrow_table)
    return connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_matches_duckdb_on_sample_corpus(spark, corpus_dir):
    expected = query_duplicate_groups(pq.read_table(f"{corpus_dir}/documents.parquet"))
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_handles_edge_case_texts_and_ties(spark):
    long_prefix = prose(0, 5000)
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "o n e",
            "on  e",
            "a b",
            "ab",
            long_prefix + "x",
            long_prefix + "y",
        ],
    )
    assert_same_rows(
        find_exact_duplicates(docs), query_duplicate_groups(docs.toArrow())
    )


def test_skewed_group_is_split_across_range_partitions_and_merged(spark):
    docs = create_documents_df(spark, SKEWED_TEXTS)
    splitters = exact_dedup._sample_splitters(docs, exact_dedup.WHITE_SPACE)
    assert sum(splitter.startswith(b"thesametext") for splitter in splitters) >= 3
    assert_same_rows(
        find_exact_duplicates(docs), query_duplicate_groups(docs.toArrow())
    )


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    original_hash_digits = exact_dedup._hash_digits

    def hash_with_collisions(column):
        return lit(b"0" * 16) if column == "content" else original_hash_digits(column)

    monkeypatch.setattr(exact_dedup, "_hash_digits", hash_with_collisions)
    docs = create_documents_df(spark, SKEWED_TEXTS)
    assert_same_rows(
        find_exact_duplicates(docs), query_duplicate_groups(docs.toArrow())
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(1, "a b", "en", None)] * 3 + [
        (None, "a b", None, None),
        (0, "ab", None, None),
    ]
    docs = create_df(spark, [*rows, (1, "other", None, None)], DOCUMENT_SCHEMA)
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == [
        rows[0],
        (1, "other", None, None),
    ]
    deduplicated_df = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "group_size")
    )
    assert collect_sorted_tuples(deduplicated_df) == [(1, 1), (1, 5)]
