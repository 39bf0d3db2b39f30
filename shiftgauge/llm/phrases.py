"""Count frequent phrases exactly by spilling HAT-tries and merging the spills by prefix.

Each word starts one key: its id followed by the ids of the next few words in its segment. A task
counts its keys in a HAT-trie and, whenever the trie is full, spills one sorted run per prefix
partition. Merging a partition's runs reassembles each subtree, and a phrase's count is the sum over
its subtree. This shuffles one key per word rather than one per word and phrase length.

A phrase cannot be more frequent than its rarest word, so rare words end a key just as delimiters
do. The remaining words are encoded as short codes; see `word_codes` and `sorted_runs`.

Subtrees are partitioned by their first word. If sampling shows that a prefix is a heavy hitter, the
next word is added to the partition key and the prefix's partial counts are summed afterwards.
Sampling only mitigates skew and does not affect the counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
    zeroifnull,
)

from shiftgauge.llm.counting import sum_counts_by_key
from shiftgauge.llm.hat_trie import (
    BURST_THRESHOLD,
    HatTrie,
    prefix_hashes,
    to_sortable_bytes,
)
from shiftgauge.llm.rows import text_or_empty
from shiftgauge.llm.sorted_runs import (
    RUN_SCHEMA,
    prefix_change_mask,
    pack_runs,
    unpack_runs,
)
from shiftgauge.llm.word_codes import (
    MIN_WORD_ID,
    MAX_LISTED_WORDS,
    WordCodes,
    build_word_codes,
)
from shiftgauge.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    chunk_batches,
    hash_strings,
    mix64,
    tokenise_whitespace,
    utf8,
)
from shiftgauge.session import checkpoint, get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# Phrases never span these punctuation marks and line breaks.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Batch sizes: bytes of text added to the trie, and keys emitted during a spill.
_BATCH_BYTES = 1 << 21
_SENT_KEYS = 1 << 16

# Keys sampled per partition, and the maximum number of heavy prefixes to broadcast.
_SAMPLED_KEYS = 1024
_MAX_HEAVY_PREFIXES = 1 << 20


@dataclass(frozen=True)
class CountingConfig:
    """Tuning parameters for phrase counting. They do not affect the counts.

    Attributes:
        burst_keys: Number of keys at which a trie container bursts.
        spill_keys: Number of keys at which a task spills its trie. Peak memory is about 100 bytes
            per key.
        partition_keys: Average number of keys per merge partition.
        listed_words: Maximum number of words assigned a short code.
        seed: Initial hash seed for word ids, incremented on a collision.
    """

    burst_keys: int = BURST_THRESHOLD
    spill_keys: int = 1 << 20
    partition_keys: int = 1 << 19
    listed_words: int = MAX_LISTED_WORDS
    seed: int = 0


@dataclass(frozen=True)
class PhraseCounts:
    """Checkpointed word and phrase counts. Word ids are specific to each language.

    Attributes:
        words: The `lang`, `word`, `id` and `count` of each frequent word.
        phrases: The word `ids` and the `count` of each frequent phrase of two or more words.
        totals: The total word count `n` for each `lang`.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    layout: CountingConfig = CountingConfig(),
) -> PhraseCounts:
    """Count the words and phrases that occur at least `min_count` times within a `lang`.

    Texts are split into segments on `. , ; : ! ?` and line breaks, then into words on spaces and
    tabs, with A to Z lowercased. Occurrences may overlap. Null text is treated as empty and a null
    language as `und`. Duplicate rows are all counted. Empty input returns empty counts.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has two words or more, and occurs at least once")
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    vocabulary = _vocabulary(texts, min_count, layout.seed)
    total_words, num_collisions = vocabulary.agg(
        zeroifnull(F.sum("count")), count_if("clashes")
    ).first()
    if num_collisions:
        return count_phrases(
            docs, max_words, min_count, replace(layout, seed=layout.seed + 1)
        )

    words = vocabulary.dropna(subset="id").select("lang", "word", "id", "count")
    codes = docs.sparkSession.sparkContext.broadcast(
        build_word_codes(words, layout.listed_words)
    )
    keys_of = partial(_build_phrase_keys, max_words, layout.seed, codes)
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    partitions = num_tasks * (total_words // (num_tasks * layout.partition_keys) + 1)
    heavy = _find_heavy_prefixes(texts, keys_of, total_words / partitions)
    build_runs = partial(
        _build_sorted_runs, keys_of, max_words, layout, heavy, partitions
    )
    runs = texts.mapInArrow(build_runs, f"partition int, {RUN_SCHEMA}")

    def merge_partition(partition_runs: pa.Table) -> pa.Table:
        return _merge_runs(
            partition_runs, max_words, min_count, heavy.value, codes.value
        )

    merged = runs.repartitionById(num_tasks, "partition").groupBy("partition")
    merged = merged.applyInArrow(merge_partition, "ids array<long>, count long")
    phrases = merged.groupBy("ids").agg(F.sum("count").alias("count"))
    return PhraseCounts(
        words=words,
        phrases=checkpoint(phrases.filter(col("count") >= min_count)),
        totals=vocabulary.groupBy("lang").agg(F.sum("count").alias("n")),
    )


def _vocabulary(texts: DataFrame, min_count: int, seed: int) -> DataFrame:
    """Count each frequent word, and aggregate rare words into one null-id row per language.

    Ids are hashes, so they are consistent across tasks without a shared dictionary. `clashes` flags
    hash collisions; if there are none, counts by id are exact.
    """

    def count_words(chunk: pa.RecordBatch) -> dict:
        words = tokenise_whitespace(chunk["text"], separators=_PHRASE_DELIMITERS)
        langs = chunk["lang"]
        encoded_langs = langs.dictionary_encode()
        pairs = (
            words.ids * len(chunk) + encoded_langs.indices.to_numpy()[words.owners()]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        word_indices, lang_indices = np.divmod(pairs, len(chunk))
        return {
            "lang": encoded_langs.dictionary.take(lang_indices),
            "word": words.vocabulary.take(word_indices),
            "id": _word_ids(
                words.vocabulary,
                word_indices,
                encoded_langs.dictionary,
                lang_indices,
                seed,
            ),
            "count": counts,
        }

    words = sum_counts_by_key(texts, count_words, "lang string, word string, id long")
    by_id = words.groupBy("id").agg(
        collect_list(struct("lang", "word", "count")).alias("words"),
        (F.sum("count") >= min_count).alias("frequent"),
    )
    has_collision = expr("frequent AND size(words) > 1").alias("clashes")
    masked_cols = [
        when(col("frequent"), col(name)).alias(name) for name in ("word", "id")
    ]
    rows = by_id.select("id", "frequent", has_collision, inline("words"))
    return checkpoint(
        rows.groupBy("lang", *masked_cols, "clashes").agg(F.sum("count").alias("count"))
    )


def _word_ids(
    words: pa.Array,
    word_indices: np.ndarray,
    langs: pa.Array,
    lang_indices: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Hash each indexed (word, language) pair to an id below 2**63."""
    hashes = mix64(
        hash_strings(words, seed)[word_indices]
        + mix64(hash_strings(langs, seed))[lang_indices]
    )
    return np.maximum(hashes >> np.uint64(1), MIN_WORD_ID).view(np.int64)


def _build_phrase_keys(
    width: int, seed: int, codes: Broadcast, chunk: pa.RecordBatch
) -> np.ndarray:
    """Build a key for each word except the last in its segment, zero-padded past the segment."""
    words = tokenise_whitespace(chunk["text"], separators=_PHRASE_DELIMITERS)
    ids = _word_ids(words.vocabulary, words.ids, chunk["lang"], words.owners(), seed)
    ids = codes.value.encode(ids)
    words_left = _words_left_in_segment(chunk["text"], words, np.flatnonzero(ids == 0))
    starts = np.flatnonzero(words_left > 1)
    columns = [
        ids.take(starts + offset, mode="clip") * (words_left[starts] > offset)
        for offset in range(width)
    ]
    return np.stack(columns, axis=1)


def _words_left_in_segment(
    texts: pa.Array, words: TokenisedTexts, rare_positions: np.ndarray
) -> np.ndarray:
    """Count the words from each position to the end of its segment, inclusive.

    Each word at `rare_positions` forms its own segment.
    """
    delimiter_table = bytes(byte in _PHRASE_DELIMITERS for byte in range(256))
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(utf8(texts)[0].tobytes().translate(delimiter_table), bool)
    )
    split_points = [
        words.bounds,
        np.searchsorted(words.starts, delimiter_offsets),
        rare_positions,
        rare_positions + 1,
    ]
    bounds = np.sort(np.concatenate(split_points))
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words.ids))


def _find_heavy_prefixes(
    texts: DataFrame, keys_of: Callable, partition_keys: float
) -> Broadcast:
    """Broadcast the sorted hashes of prefixes estimated to fill a quarter partition or more."""

    def count_prefixes(chunk: pa.RecordBatch) -> dict:
        hashes = np.concatenate(prefix_hashes(keys_of(chunk))[:-1])
        return dict(
            zip(
                ("prefix", "count"),
                np.unique(hashes.view(np.int64), return_counts=True),
            )
        )

    sample_size = max(min(_SAMPLED_KEYS, partition_keys), 1)
    sample = texts.sample(sample_size / max(partition_keys, 1), seed=0)
    heavy = sum_counts_by_key(sample, count_prefixes, "prefix long").filter(
        col("count") >= sample_size / 4
    )
    top_prefixes = (
        heavy.orderBy(desc("count"))
        .limit(_MAX_HEAVY_PREFIXES)
        .select("prefix")
        .toArrow()
    )
    hashes = np.sort(top_prefixes["prefix"].to_numpy().view(np.uint64))
    return texts.sparkSession.sparkContext.broadcast(hashes)


def _build_sorted_runs(
    keys_of: Callable,
    width: int,
    layout: CountingConfig,
    heavy: Broadcast,
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trie = HatTrie(width, layout.burst_keys)
    for chunk in chunk_batches(batches, _BATCH_BYTES):
        keys = keys_of(chunk)
        for batch in np.array_split(keys, len(keys) // layout.spill_keys + 1):
            trie.add(batch, np.ones(len(batch), np.int64))
            if len(trie) >= layout.spill_keys:
                yield from _spill(trie, heavy.value, partitions)
    yield from _spill(trie, heavy.value, partitions)


def _spill(
    trie: HatTrie, heavy: np.ndarray, partitions: int
) -> Iterator[pa.RecordBatch]:
    """Drain the trie into one sorted run per partition."""
    size, offset = len(trie), 0
    keys = np.empty((size, trie.width), np.uint64)
    counts = np.empty(size, np.int64)
    partition_ids = np.empty(size, np.min_scalar_type(partitions))
    for batch_keys, batch_counts in trie.drain():
        rows = slice(offset, offset + len(batch_keys))
        offset = offset + len(batch_keys)
        keys[rows], counts[rows] = batch_keys, batch_counts
        partition_ids[rows] = _partition_prefix_hashes(batch_keys, heavy) % np.uint64(
            partitions
        )
    run_partitions, run_sizes = np.unique(partition_ids, return_counts=True)
    order = np.argsort(partition_ids, kind="stable")
    bounds = counts_to_offsets(run_sizes)
    split_points = np.flatnonzero(
        np.diff(bounds[:-1] // _SENT_KEYS, prepend=-1, append=-1)
    )
    for start, end in pairwise(split_points):
        rows = order[bounds[start] : bounds[end]]
        run_offsets = bounds[start : end + 1] - bounds[start]
        runs = pack_runs(keys.take(rows, axis=0), counts[rows], run_offsets)
        yield pa.record_batch(
            {"partition": run_partitions[start:end].astype(np.int32), **runs}
        )


def _partition_prefix_hashes(keys: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """Return the hash of each key's shortest non-heavy prefix, used as its partition key."""
    partition_hashes, *longer_hashes = prefix_hashes(keys)
    active_rows = np.arange(len(keys))
    for hashes in longer_hashes:
        active_rows = active_rows[_is_heavy(partition_hashes[active_rows], heavy)]
        partition_hashes[active_rows] = hashes[active_rows]
    return partition_hashes


def _is_heavy(prefixes: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    return heavy.searchsorted(prefixes) < heavy.searchsorted(prefixes, "right")


def _merge_runs(
    runs: pa.Table, width: int, min_count: int, heavy: np.ndarray, codes: WordCodes
) -> pa.Table:
    """Merge a partition's runs into frequent phrase counts and partial counts of heavy prefixes."""
    keys, counts = unpack_runs(runs, width)
    # The stable sort for byte strings is a merge sort that takes advantage of presorted runs.
    order = np.argsort(to_sortable_bytes(keys), kind="stable")
    keys = keys.take(order, axis=0)
    counts = counts[order]
    is_new_prefix = prefix_change_mask(keys)
    tables = []
    for depth, hashes in enumerate(prefix_hashes(keys)[1:], 1):
        starts = np.flatnonzero(is_new_prefix[:, depth])
        prefix_counts = np.add.reduceat(counts, starts)
        keep_mask = (prefix_counts >= min_count) | _is_heavy(hashes[starts], heavy)
        keep_mask &= keys[starts, depth] > 0
        ids = codes.decode(keys[starts[keep_mask], : depth + 1].ravel())
        offsets = np.arange(0, len(ids) + 1, depth + 1)
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        tables.append(pa.table({"ids": id_lists, "count": prefix_counts[keep_mask]}))
    return pa.concat_tables(tables)
