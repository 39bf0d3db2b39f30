"""Test that shards are balanced, cover every row and preserve the corpus source distribution."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from shiftgauge.llm import queries
from shiftgauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    create_documents_df,
    table,
)
from tests.support import create_df, collect_sorted_tuples

STRATUM_SIZES = {"hot": 2003, "middling": 700, None: 250, "small": 45, "single": 1}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(STRATUM_SIZES).elements()
    return create_df(
        spark,
        [(i, f"text {i}", "en", name) for i, name in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def assert_shards_balanced_and_contiguous(rows, num_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_and_contiguous_slices_preserve_source_distribution(docs, shards):
    rows = sorted(
        assign_shards(docs, shards).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert sorted(row.doc_id for row in rows) == list(
        range(sum(STRATUM_SIZES.values()))
    )
    assert_shards_balanced_and_contiguous(rows, shards)
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(shards)
    ]
    for subset in [*rows_by_shard, rows[100:160]]:
        source_counts = Counter(row.source for row in subset)
        assert all(
            abs(source_counts[name] - size * len(subset) / len(rows)) < 3
            for name, size in STRATUM_SIZES.items()
        )


def test_shard_assignments_match_reference(docs):
    num_shards, sort_keys = 7, []
    hashed_df = docs.select(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1), "doc_id", "source"
    )
    shuffled = sorted(hashed_df.collect())
    for source, size in STRATUM_SIZES.items():
        stratum_rows = [row for row in shuffled if row.source == source]
        round_robin_rows = [
            row
            for bucket in range(num_shards)
            for row in stratum_rows[bucket::num_shards]
        ]
        sort_keys += [
            ((rank + 0.5) / size, *row[:2]) for rank, row in enumerate(round_robin_rows)
        ]
    expected, shard_sizes = [], Counter()
    for position, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * num_shards // len(sort_keys)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    projected_df = docs.select("doc_id", "source", xxhash64("text").alias("hash"))
    for sharded_df in (
        assign_shards(docs, num_shards),
        assign_shards(projected_df, num_shards, 0, col("hash")),
    ):
        assert collect_sorted_tuples(
            sharded_df.select("doc_id", "shard", "slot")
        ) == sorted(expected)


def test_assignments_depend_on_seed_but_not_partitioning(spark, docs, many_partitions):
    expected = collect_sorted_tuples(assign_shards(docs, 4))
    assert collect_sorted_tuples(assign_shards(docs, 4, seed=1)) != expected
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert collect_sorted_tuples(assign_shards(docs.repartition(5), 4)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_duplicate_documents_are_spread_across_shards(docs):
    rows = assign_shards(docs.unionAll(docs), 8).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    assert len({(row.doc_id, row.shard) for row in rows}) > 0.995 * len(rows)


def test_fewer_rows_than_shards(spark):
    assert_shards_balanced_and_contiguous(
        assign_shards(create_documents_df(spark, ["a", None, ""]), 8).collect(), 8
    )


def test_files_read_back_in_slot_order(spark, docs, tmp_path):
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns)
    ) == collect_sorted_tuples(docs)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_sample_corpus_manifest(spark, corpus_dir):
    manifest = collect_by_doc_id(queries.shard_manifest(spark, corpus_dir))
    assert_shards_balanced_and_contiguous(manifest.values(), 8)
    for doc in table(corpus_dir, "documents"):
        content = doc["text"].encode()
        row = manifest[doc["doc_id"]]
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
