"""Encode a corpus as token ids, for iterative algorithms that keep per-word state.

Texts are tokenised once into slabs: batches of a few million tokens, each with its own word ids.
The global vocabulary is partitioned into blocks by hash range, and each slab sorts its words by the
same hash. A slab and a block can therefore exchange a value for every word they share in a single
packed row (a message) without including the words themselves. Nothing is broadcast, and a word has
one entry per message regardless of its frequency.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from shiftgauge.llm.rows import text_or_empty
from shiftgauge.llm.words import (
    binary_column,
    chunk_batches,
    hash_strings,
    tokenise_whitespace,
    utf8,
)
from shiftgauge.session import checkpoint, get_shuffle_partitions

# Target tokens per slab, and corpus tokens per vocabulary block.
SLAB_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 23

# Spark type of a column packed by `IntegerCodec`.
PACKED_TYPE = "struct<narrow:binary,wide:binary>"

_SLAB_SCHEMA = f"learns binary, tokens {PACKED_TYPE}, common binary, words string, counts {PACKED_TYPE}, n_learned long"


@dataclass(frozen=True)
class IntegerCodec:
    """Packs non-negative integers into a `narrow` dtype whose maximum marks overflow into `wide`."""

    narrow: type
    wide: type

    def pack(
        self, values: np.ndarray, offsets: np.ndarray | None = None
    ) -> pa.StructArray:
        """Pack the values into one row per segment of `offsets`, or a single row by default."""
        offsets = np.array([0, len(values)]) if offsets is None else offsets
        sentinel = np.iinfo(self.narrow).max
        overflow_idx = np.flatnonzero(values >= sentinel)
        narrow = binary_column(
            np.minimum(values, sentinel).astype(self.narrow), offsets
        )
        wide = binary_column(
            values[overflow_idx].astype(self.wide),
            np.searchsorted(overflow_idx, offsets),
        )
        return pa.StructArray.from_arrays([narrow, wide], ["narrow", "wide"])

    def unpack(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all rows, and the row offsets."""
        (narrow, offsets), (wide, _) = map(utf8, whole(column).flatten())
        narrow = narrow.view(self.narrow)
        values = narrow.astype(self.wide)
        values[np.flatnonzero(narrow == np.iinfo(self.narrow).max)] = wide.view(
            self.wide
        )
        return values, offsets // narrow.itemsize


NUMBER_CODEC = IntegerCodec(np.uint8, np.int64)
_TOKEN_CODEC = IntegerCodec(np.uint16, np.int32)


@dataclass(frozen=True)
class EncodedCorpus:
    """A tokenised corpus, materialised as slabs.

    Attributes:
        slabs: One cached row per `slab`, with `doc_ids` and the columns `decode_token_ids` reads.
        lexicons: One row per `slab`, with its `words` and their `counts` in the training texts.
        n_learned: Number of tokens in the training texts, including end-of-text markers.
    """

    slabs: DataFrame
    lexicons: DataFrame
    n_learned: int

    @property
    def blocks(self) -> int:
        """The recommended number of vocabulary blocks."""
        return self.n_learned // BLOCK_TOKENS + 1

    def word_parcels(self, num_blocks: int) -> DataFrame:
        """Return a message per `slab` and `block` with their shared `words` and the slab's `counts`."""

        def split_by_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_single_rows(batches):
                words = split_words(row["words"])
                block_ids = (hash_strings(words) >> np.uint64(32)).view(
                    np.int64
                ) * num_blocks >> 32
                offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
                if len(words):
                    yield pa.record_batch(
                        {
                            "slab": pa.repeat(row["slab"][0], len(offsets) - 1),
                            "block": block_ids[offsets[:-1]].astype(np.int32),
                            "words": join_words(words, offsets),
                            "counts": NUMBER_CODEC.pack(
                                NUMBER_CODEC.unpack(row["counts"])[0], offsets
                            ),
                        }
                    )

        return self.lexicons.mapInArrow(
            split_by_block, f"slab int, block int, words string, counts {PACKED_TYPE}"
        )


@contextmanager
def encoded(docs: DataFrame, learn: Column | None = None) -> Iterator[EncodedCorpus]:
    """Tokenise `docs` and keep the partitioned slabs cached for the duration of the context.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text marker appended.
    `learn` selects the training texts, whose words are counted; it defaults to all texts.
    """
    is_training = lit(True) if learn is None else learn.eqNullSafe(True)
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), is_training.alias("learns")
    )
    doc_ids_field = StructField("doc_ids", ArrayType(texts.schema["doc_id"].dataType))
    encoded_df = texts.mapInArrow(
        _encode_slabs, StructType([doc_ids_field, *StructType.fromDDL(_SLAB_SCHEMA)])
    )
    index_in_partition = monotonically_increasing_id() % 2**32
    encoded_df = checkpoint(
        encoded_df.withColumns(
            {"task": spark_partition_id(), "turn": index_in_partition}
        )
    )
    num_partitions, num_tokens = (
        encoded_df.agg(F.max("task") + 1, F.sum("n_learned")).fillna(0).first()
    )
    encoded_df = encoded_df.withColumn(
        "slab", (col("turn") * num_partitions + col("task")).cast("int")
    )
    slabs = partition_round_robin(
        encoded_df.select("slab", "doc_ids", "learns", "tokens", "common"), "slab"
    ).persist()
    try:
        slabs.count()
        yield EncodedCorpus(
            slabs, encoded_df.select("slab", "words", "counts"), num_tokens
        )
    finally:
        slabs.unpersist()


def cogroup_messages(
    messages: DataFrame,
    recipients: DataFrame,
    recipient_key: str,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Call `handler` with each slab's or block's rows in `recipients` and its incoming messages.

    `recipient_key` is `slab` or `block`. Messages are sorted by sender.
    """
    sender_key = "block" if recipient_key == "slab" else "slab"
    messages = partition_round_robin(
        messages.withColumnRenamed(recipient_key, "address"), "address"
    ).groupBy("address")
    partitioned = (
        recipients
        if recipients.is_cached
        else partition_round_robin(recipients, recipient_key)
    )
    cogrouped = partitioned.groupBy(recipient_key).cogroup(messages)
    return cogrouped.applyInArrow(
        lambda rows, incoming: handler(rows, incoming.sort_by(sender_key)), schema
    )


def decode_token_ids(slab: pa.Table, learned_only: bool = False) -> np.ndarray:
    """Return a slab's token ids. Word ids start at 1, and 0 marks the end of each text."""
    codes = _TOKEN_CODEC.unpack(slab["tokens"])[0]
    common_ids = _buffer_to_numpy(slab["common"], np.int32)
    if learned_only:
        lengths = np.diff(np.flatnonzero(codes == 0), prepend=-1)
        codes = codes[np.repeat(_buffer_to_numpy(slab["learns"], bool), lengths)]
    return np.append(common_ids, np.arange(codes.max(initial=0), dtype=np.int32)).take(
        codes
    )


def split_words(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Split rows produced by `join_words` into a flat array of words."""
    words = pc.split_pattern(whole(column), " ").flatten()
    return words.filter(pc.not_equal(words, ""))


def join_words(words: pa.Array, offsets: np.ndarray | None = None) -> pa.Array:
    """Join the words into one string per segment of `offsets`, or a single string by default."""
    word_lists = pa.ListArray.from_arrays(
        [0, len(words)] if offsets is None else offsets, words
    )
    return pc.binary_join(word_lists, " ")


def iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def partition_round_robin(df: DataFrame, key: str) -> DataFrame:
    """Repartition by slab or block id, assigning the ids to partitions round-robin."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), key)


def _buffer_to_numpy(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(column[0].as_buffer(), kind)


def _encode_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, vocabularies, tokens = [], [], []
    for chunk in chunk_batches(batches):
        words = tokenise_whitespace(chunk["text"])
        id_offset = sum(map(len, vocabularies))
        # Copy the rows, since a slice would keep the texts of the whole batch in memory.
        docs.append(chunk.drop_columns("text").take(np.arange(len(chunk))))
        vocabularies.append(words.vocabulary)
        tokens.append(
            np.insert(words.ids + id_offset + 1, words.bounds[1:], 0).astype(np.int32)
        )
        if sum(map(len, tokens)) >= SLAB_TOKENS:
            yield _encode_slab(
                pa.concat_batches(docs), pa.concat_arrays(vocabularies), tokens
            )
            docs, vocabularies, tokens = [], [], []
    if docs:
        yield _encode_slab(
            pa.concat_batches(docs), pa.concat_arrays(vocabularies), tokens
        )


def _encode_slab(
    docs: pa.RecordBatch, vocabularies: pa.Array, tokens: list[np.ndarray]
) -> pa.RecordBatch:
    """Assign word ids in hash order, storing `common` words and the end marker as short codes."""
    merged = vocabularies.dictionary_encode()
    hash_order = np.argsort(hash_strings(merged.dictionary))
    id_mapping = np.append(
        0, np.argsort(hash_order)[merged.indices.to_numpy()] + 1
    ).astype(np.int32)
    tokens = np.concatenate([id_mapping.take(chunk) for chunk in tokens])
    is_training = docs["learns"].to_numpy(zero_copy_only=False)
    training_tokens = tokens[
        np.repeat(is_training, np.diff(np.flatnonzero(tokens == 0), prepend=-1))
    ]
    ids_by_frequency = np.argsort(-np.bincount(tokens)[1:], kind="stable") + 1
    common_ids = np.append(
        0, ids_by_frequency[: np.iinfo(_TOKEN_CODEC.narrow).max - 1]
    ).astype(np.int32)
    codes = np.arange(len(hash_order) + 1, dtype=np.int32) + len(common_ids)
    codes[common_ids] = np.arange(len(common_ids))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "learns": [is_training.tobytes()],
            "tokens": _TOKEN_CODEC.pack(codes.take(tokens)),
            "common": [common_ids.tobytes()],
            "words": join_words(merged.dictionary.take(hash_order)),
            "counts": NUMBER_CODEC.pack(
                np.bincount(training_tokens, minlength=len(codes))[1:]
            ),
            "n_learned": [len(training_tokens)],
        }
    )
