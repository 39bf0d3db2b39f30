"""Test that document joins return the same result whichever strategy the key count selects."""

import pytest
from pyspark.sql.functions import lit

from shiftgauge.llm import rows
from shiftgauge.llm.exact_dedup import drop_exact_duplicates
from shiftgauge.llm.rows import document_key, join_documents
from tests.llm.corpora import DOCUMENT_SCHEMA, create_documents_df
from tests.support import create_df, collect_sorted_tuples

IDS_AND_TEXTS = [
    (1, "a"),
    (1, "a"),
    (1, "b"),
    (2, "a"),
    (None, "c"),
    (3, None),
    (None, None),
]


@pytest.fixture(params=["broadcast", "filter", "full filter", "shuffle"])
def each_plan(request, monkeypatch, many_partitions):
    if request.param != "broadcast":
        monkeypatch.setattr(rows, "BROADCAST_KEYS", 0)
    if request.param == "full filter":
        monkeypatch.setattr(rows, "_FILTER_WORDS", 1)
    if request.param == "shuffle":
        monkeypatch.setattr(rows, "FILTERED_KEYS", 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_every_join_strategy_matches_plain_join(spark, each_plan, how):
    records = IDS_AND_TEXTS + [(index, "text") for index in range(10, 200)]
    docs_df = create_df(spark, records, "doc_id long, text string").select(
        "*", document_key().alias("key")
    )
    annotations_df = docs_df.filter("doc_id IS NULL OR doc_id % 3 = 1 AND text != 'b'")
    annotations_df = annotations_df.select("key", lit("found").alias("note")).distinct()
    joined_df = join_documents(docs_df, annotations_df, annotations_df.count(), how)
    assert collect_sorted_tuples(joined_df.drop("key")) == collect_sorted_tuples(
        docs_df.join(annotations_df, "key", how).drop("key")
    )


def test_keeps_one_copy_of_duplicated_canonical_row(spark, each_plan):
    docs_df = create_df(
        spark, [(*row, None, None) for row in IDS_AND_TEXTS], DOCUMENT_SCHEMA
    )
    deduplicated = [
        tuple(row)
        for row in drop_exact_duplicates(docs_df).select("doc_id", "text").collect()
    ]
    assert sorted(deduplicated, key=str) == [(1, "a"), (1, "b"), (3, None), (None, "c")]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(rows, "_FILTER_WORDS", 256)
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    keys_df = docs_df.select(document_key().alias("key"))
    candidates_df, unmatched_df = rows._split_by_filter(
        keys_df, keys_df.filter("key.doc_id < 1000")
    )
    assert unmatched_df.filter("key.doc_id < 1000").isEmpty()
    assert 1000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 1300


def test_keys_above_size_thresholds_are_not_broadcast(
    spark, monkeypatch, many_partitions
):
    docs_df = create_documents_df(spark, ["a", "a", "b", "b", "c"])
    expected = collect_sorted_tuples(drop_exact_duplicates(docs_df))
    monkeypatch.setattr(rows, "BROADCAST_KEYS", 1)
    monkeypatch.setattr(rows, "FILTERED_KEYS", 1)
    shuffled_df = drop_exact_duplicates(docs_df)
    assert collect_sorted_tuples(shuffled_df) == expected
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
