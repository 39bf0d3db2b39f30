"""Detect benchmark items in training documents using BM25 retrieval and an overlap check.

Items are split into segments and stored in an inverted index. Each overlapping passage of each
document is a query, and block-max WAND retrieves all segments that score above a threshold. Each
retrieved item is then verified: its question and its answer must occur near the passage.

Executors build the index in shards of bounded size, using term statistics computed over the whole
benchmark. The corpus is read and tokenised once, regardless of the number of shards. An index of
up to about a million words is broadcast, which avoids shuffling the documents. A larger index stays
on the executors, where each shard is co-partitioned with every bucket of tokenised documents.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shiftgauge.llm.item_index import ItemIndex, DecontaminationConfig, Tokens
from shiftgauge.llm.rows import document_key, text_or_empty, exclude_documents
from shiftgauge.llm.words import chunk_batches
from shiftgauge.operators.ordering import with_running_total
from shiftgauge.session import checkpoint, get_shuffle_partitions

# Maximum index size to broadcast. Each benchmark word takes about 80 bytes.
BROADCAST_BYTES = 1 << 27

_MEASURES = ("bm25", "question_overlap", "answer_overlap")

Finder = Callable[[ItemIndex, Tokens], Iterator[dict]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and the highest scores for each row of `docs`.

    `benchmark` has an `item_id` and either `question` and `answer`, or just `text`. Words are
    lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks; in
    scripts without spaces each character is a word. Every item with at least one word is indexed.
    Items with the same text are all reported, and a duplicated item is reported once. `bm25`,
    `question_overlap` and `answer_overlap` are maxima over the leaked items, or 0 if none leaked.

    Null and empty texts are never contaminated, and an empty benchmark flags nothing. Ids may be
    null or duplicated. Empty input returns no rows.
    """
    leaks = _find_verified_leaks(docs, benchmark, config).groupBy("key")
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in _MEASURES),
    )
    joined = docs.select(document_key().alias("key")).join(leaks, "key", "left")
    return joined.select(
        "key.doc_id",
        isnotnull("bm25").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(zeroifnull(name).alias(name) for name in _MEASURES),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, leaving the rest unchanged."""
    return exclude_documents(
        docs, _find_verified_leaks(docs, benchmark, config).select("key").distinct()
    )


def retrieve_candidates(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the candidates `find_leaks` retrieves before verification, to inspect near misses.

    There is one row per `doc_id`, `item_id`, `passage` and `segment`. Passages and segments are
    identified by the position of their first word. The BM25 `score` is at least the segment's
    `threshold`.
    """
    columns = "passage long, segment long, score double, threshold double"
    hits = _search(docs, benchmark, config, ItemIndex.hits, columns)
    return hits.select("key.doc_id", *hits.columns[1:])


def _find_verified_leaks(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    columns = ", ".join(f"{name} double" for name in _MEASURES)
    return _search(docs, benchmark, config, ItemIndex.leaks, columns)


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    finder: Finder,
    columns: str,
) -> DataFrame:
    """Run `finder` on every shard and return each match's document `key`, `item_id` and `columns`."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    item_id_field = benchmark.select("item_id").schema[0]
    schema = StructType(
        [texts.schema["key"], item_id_field, *StructType.fromDDL(columns)]
    )
    shards = _build_index(benchmark, config)
    num_shards, index_bytes = shards.agg(
        F.count("*"), zeroifnull(F.sum(length("content")))
    ).first()
    if index_bytes > BROADCAST_BYTES:
        return _search_in_tiles(texts, shards, num_shards, finder, schema)
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        [row.content for row in shards.collect()]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = list(map(cloudpickle.loads, broadcast_shards.value))
        for chunk in chunk_batches(batches):
            tokens = Tokens.of(chunk["text"])
            for index in indexes:
                yield from _to_keyed_batches(chunk["key"], finder(index, tokens))

    return texts.mapInArrow(search, schema)


def _search_in_tiles(
    texts: DataFrame, shards: DataFrame, count: int, finder: Finder, schema: StructType
) -> DataFrame:
    """Search each tile: one index shard paired with one hash bucket (`lane`) of tokenised chunks.

    Rows are sorted so that a task loads the shard first and then streams the chunks.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            content = pa.concat_arrays([chunk["key"]]), *Tokens.of(chunk["text"])
            yield pa.record_batch({"content": [cloudpickle.dumps(content)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_chunk, content in zip(
                batch["is_chunk"].to_pylist(), batch["content"]
            ):
                if not is_chunk:
                    index = cloudpickle.loads(content.as_buffer())
                    continue
                keys, *tokens = cloudpickle.loads(content.as_buffer())
                yield from _to_keyed_batches(keys, finder(index, Tokens(*tokens)))

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = math.ceil(4 * num_partitions / count)
    shard_ids = [shard for (shard,) in shards.select("shard").collect()]
    shard_replicas = shards.select(
        "shard", explode(sequence(lit(0), lit(num_buckets - 1))), "content"
    )
    # Checkpoint first: a retried task may produce different chunks, which would hash to other buckets.
    chunks = checkpoint(texts.mapInArrow(tokenise, "content binary"))
    bucket = pmod(xxhash64("content"), lit(num_buckets))
    chunks = chunks.select(explode(lit(shard_ids)), bucket, "content")
    tiles = shard_replicas.withColumn("is_chunk", lit(False)).union(
        chunks.withColumn("_", lit(True))
    )
    tiles = tiles.toDF("shard", "lane", "content", "is_chunk")
    partitioned = tiles.repartitionById(
        num_partitions, (col("shard") * num_buckets + col("lane")).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "lane", "is_chunk").mapInArrow(
        search, schema
    )


def _to_keyed_batches(
    keys: pa.Array, matches: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    for columns in matches:
        if len(row_indices := columns.pop("row")):
            yield pa.record_batch({"key": keys.take(row_indices), **columns})


def _build_index(benchmark: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Build and checkpoint one row per `shard`, with its pickled `ItemIndex` in `content`."""
    items = _tokenise_items(benchmark, config).distinct()
    items = with_running_total(items, items.columns, size("words"), "through")
    items = checkpoint(
        items.withColumn("shard", floor(col("through") / config.shard_words))
    )
    terms = items.select("shard", explode(array_distinct("words")).alias("term"))
    term_stats = terms.distinct().join(terms.groupBy("term").count(), "term")
    term_stats = term_stats.withColumnRenamed("shard", "term_shard")
    segment_length = least(size("words"), lit(config.segment_words))
    num_segments = ceil((size("words") - segment_length) / config.segment_stride) + 1
    num_items, mean_length = items.agg(
        F.count("*"),
        try_divide(F.sum(num_segments * segment_length), F.sum(num_segments)),
    ).first()

    def build_shard(shard_items: pa.Table, shard_terms: pa.Table) -> pa.Table:
        index = ItemIndex(shard_items, shard_terms, num_items, mean_length, config)
        return pa.table(
            {"shard": shard_items["shard"][:1], "content": [cloudpickle.dumps(index)]}
        )

    cogrouped = items.groupBy("shard").cogroup(term_stats.groupBy("term_shard"))
    return checkpoint(cogrouped.applyInArrow(build_shard, "shard long, content binary"))


def _tokenise_items(benchmark: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Return `item_id`, hashed `words` and the `question` word count for each item that has words."""
    has_answers = {"question", "answer"} <= set(benchmark.columns)
    text_columns = ("question", "answer") if has_answers else ("text", lit(None))
    items = benchmark.select("item_id", *text_columns).toDF(
        "item_id", "question", "answer"
    )
    items = items.select(
        "item_id",
        make_valid_utf8(concat_ws(" ", "question", "answer")).alias("text"),
        make_valid_utf8(concat_ws(" ", "answer")).alias("answer"),
    )
    token_schema = StructType.fromDDL("words array<long>, question long")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = Tokens.of(chunk["text"])
            sizes = np.diff(tokens.bounds)
            answer_sizes = np.diff(Tokens.of(chunk["answer"]).bounds)
            default_split = np.minimum(
                np.ceil(sizes * config.question_share).astype(np.int64), sizes - 1
            )
            question_sizes = np.where(
                (0 < answer_sizes) & (answer_sizes < sizes),
                sizes - answer_sizes,
                default_split,
            )
            words = pa.ListArray.from_arrays(
                tokens.bounds, tokens.hashes().view(np.int64)
            )
            yield pa.record_batch(
                [chunk["item_id"], words, question_sizes],
                ["item_id", *token_schema.names],
            )

    tokenised = items.mapInArrow(
        tokenise, StructType([items.schema["item_id"], *token_schema])
    )
    return tokenised.filter(size("words") > 0)
