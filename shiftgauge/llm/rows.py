"""Helpers for preserving input columns through an operator and joining results by document key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shiftgauge.session import checkpoint, checkpoint_and_count

# Maximum number of document keys to broadcast, about 30 MB.
BROADCAST_KEYS = 250_000

# Bloom filter size in 64-bit words, and the key count at which its false positive rate is about 40%.
_FILTER_WORDS = 1 << 20
FILTERED_KEYS = 30_000_000


def text_or_empty(text: Column | None = None) -> Column:
    """Convert a column (`text` by default) to valid UTF-8, replacing null with an empty string."""
    text = col("text") if text is None else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return docs.select(struct("*"), *columns.values()).toDF("row", *columns)


def unpack_rows(rows: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten `row` and append the result columns, which replace input columns of the same name."""
    result_names = {*names, *columns}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    input_columns = (col("row")[name].alias(name) for name in fields)
    return rows.withColumns(columns).select(*input_columns, *names, *columns)


def join_documents(
    rows: DataFrame, lookup: DataFrame, size: int, how: str
) -> DataFrame:
    """Join wide `rows` to a materialised `lookup` on the document `key`, minimising the shuffle.

    `how` is inner, left or left_anti, and `size` is the row count of `lookup`. A small lookup is
    broadcast. For a larger one, only rows that pass a fixed-size Bloom filter of its keys are
    shuffled. If the keys would saturate the filter, all rows are shuffled. All three strategies
    give the same result.
    """
    if size <= BROADCAST_KEYS:
        return rows.join(broadcast(lookup), "key", how)
    if size > FILTERED_KEYS:
        return rows.join(lookup, "key", how)
    candidates, unmatched = _split_by_filter(rows, lookup)
    joined = candidates.join(lookup, "key", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document `key` is not in `keys`."""
    excluded_keys, num_keys = checkpoint_and_count(keys.select("key"))
    return unpack_rows(
        join_documents(
            pack_rows(docs, key=document_key()), excluded_keys, num_keys, "left_anti"
        )
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row per group, given each row's `key`, `group_size` and its group's `keeper`.

    Single-row groups pass through. If several rows share the `keeper` key, only one is kept.
    """
    members = groups.filter("group_size > 1").groupBy(
        "key", expr("key = keeper").alias("stays")
    )
    duplicate_keys = checkpoint(members.count().filter("NOT stays OR count > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keeper_keys, num_keys = checkpoint_and_count(
        duplicate_keys.filter("stays").select("key")
    )
    if not num_keys:
        return unique_docs
    keeper_rows = join_documents(
        pack_rows(docs, key=document_key()), repeated_keeper_keys, num_keys, "inner"
    )
    return unique_docs.union(unpack_rows(keeper_rows.dropDuplicates(["key"])))


def _split_by_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter of `keys`."""
    key_hash = xxhash64("key")
    word_index = pmod(key_hash, lit(_FILTER_WORDS)).alias("filter_word")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = broadcast(
        checkpoint(keys.groupBy(word_index).agg(bit_or(mask).alias("filter_bits")))
    )
    probed = rows.select("*", word_index).join(bloom_filter, "filter_word", "left")
    might_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)
