"""Exchange clustering of words into the classes of a Brown bigram model.

Each word is reassigned to the class that most increases the class bigram likelihood (Martin,
Liermann and Ney, 1998). As in Uszkoreit and Brants (2008), the class assignments are partitioned
into blocks, and in each step every block reassigns a subset of its words using a local copy of the
class counts:

1. Each block sends its words' classes to the corpus shards (slabs) that contain those words.
2. Each slab counts the classes that precede and follow each of this step's candidate words.
3. Each block aggregates those partial counts and reassigns the candidates.

The same steps apply at any scale. Only the class transition counts are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, zeroifnull

from shiftgauge.llm.encoded import (
    NUMBER_CODEC,
    PACKED_TYPE,
    EncodedCorpus,
    partition_round_robin,
    cogroup_messages,
    join_words,
    iter_single_rows,
    split_words,
    decode_token_ids,
)
from shiftgauge.llm.words import counts_to_offsets, hash_strings, mix64
from shiftgauge.session import checkpoint

# Reserved class ids for end of text and for rare words, then the first id for learned classes.
END, RARE, FIRST_CLASS = 0, 1, 2

# One in this many words may move per step. Moving more at once would make the counts too stale.
_STEPS_PER_SWEEP = 3

# A block reassigns words in batches, limited by number of words and by share of corpus tokens.
_BATCH_WORDS = 64
_BATCH_SHARE = 1 / 2000

# `hashes` and `classes` describe a block's frequent words. `members` has one entry per word in each
# of its `slabs`: 0 for a rare word, otherwise the delta-encoded index of the frequent word.
# `news` holds the class updates for each slab: 2 * class per word, plus 1 if it may move next step.
_STATE_SCHEMA = f"""
    block int, hashes binary, slabs array<int>, sizes {PACKED_TYPE}, members {PACKED_TYPE},
    classes {PACKED_TYPE}, news array<{PACKED_TYPE}>
"""
_ROUTING_COLUMNS = ["block", "hashes", "slabs", "sizes", "members"]


@dataclass(frozen=True)
class Clustering:
    """Word class assignments and the class-to-class `transitions` count matrix.

    `vocabulary` has the `block`, `word`, `count` and `word_class` of every training word.
    """

    vocabulary: DataFrame
    transitions: np.ndarray


def exchange_clustering(
    corpus: EncodedCorpus, num_classes: int, min_count: int, max_sweeps: int
) -> Clustering:
    """Cluster words that occur at least `min_count` times, and assign the rest to `RARE`.

    Each frequent word is considered for reassignment once per sweep. Returns the clustering with
    the highest likelihood seen.
    """
    size = FIRST_CLASS + num_classes
    parcels = corpus.word_parcels(corpus.blocks)

    def init_state(messages: pa.Table) -> pa.Table:
        return _init_block(messages.sort_by("slab"), num_classes, min_count)

    blocks = partition_round_robin(parcels, "block").groupBy("block")
    blocks = checkpoint(
        blocks.applyInArrow(
            init_state, f"{_STATE_SCHEMA}, words string, counts {PACKED_TYPE}"
        )
    )
    state = blocks.drop("words", "counts")
    transitions = _count_transitions(corpus, state, size)
    best, idle_steps = (state, transitions), 0
    for step in range(max_sweeps * _STEPS_PER_SWEEP):
        state, num_moves = _run_exchange_step(corpus, state, transitions, step)
        idle_steps = 0 if num_moves else idle_steps + 1
        if num_moves:
            transitions = _count_transitions(corpus, state, size)
            best = max(
                best, (state, transitions), key=lambda pair: log_likelihood(pair[1])
            )
        elif idle_steps >= _STEPS_PER_SWEEP and (step + 1) % _STEPS_PER_SWEEP == 0:
            break
    return Clustering(_vocabulary(blocks, best[0], min_count), best[1])


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the bigram log likelihood, up to a constant independent of the clustering."""
    marginal_terms = _x_log_x(transitions.sum(axis=0)) + _x_log_x(
        transitions.sum(axis=1)
    )
    return float(_x_log_x(transitions).sum() - marginal_terms.sum())


def exchange_gains(
    transitions: np.ndarray, current_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return the gain in `log_likelihood` from moving each word individually to each class.

    Each row of `contexts` holds a word's successor class counts, then its predecessor class counts,
    and finally its self-loop count. Self-loops are excluded from the first two.
    """
    words, (after, before, self_loops) = np.arange(len(current_classes)), _sides(
        contexts
    )
    residual = np.repeat(transitions[None], len(current_classes), axis=0)
    residual[words, current_classes] -= after
    residual[words, :, current_classes] -= before
    residual[words, current_classes, current_classes] -= self_loops[:, 0]
    # Clamp at zero: neighbours that moved earlier in this step still count in their old class.
    np.maximum(residual, 0, out=residual)

    def gain(base: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _x_log_x(base + added) - _x_log_x(base)

    base_terms = _x_log_x(residual)
    diagonal = residual.diagonal(axis1=1, axis2=2)
    gains = (_x_log_x(residual + after[:, None, :]) - base_terms).sum(axis=2)
    gains += (_x_log_x(residual + before[:, :, None]) - base_terms).sum(axis=1)
    gains += (
        gain(diagonal, after + before + self_loops)
        - gain(diagonal, after)
        - gain(diagonal, before)
    )
    gains -= gain(
        residual.sum(axis=2) + before, after.sum(axis=1, keepdims=True) + self_loops
    )
    gains -= gain(
        residual.sum(axis=1) + after, before.sum(axis=1, keepdims=True) + self_loops
    )
    return gains - gains[words, current_classes, None]


def _init_block(parcels: pa.Table, num_classes: int, min_count: int) -> pa.Table:
    """Sum a block's word counts and assign frequent words to classes round-robin, by count."""
    entries, (counts, offsets) = split_words(parcels["words"]), NUMBER_CODEC.unpack(
        parcels["counts"]
    )
    entries = entries.dictionary_encode()
    hashes = hash_strings(entries.dictionary)
    order = np.argsort(hashes)
    word_indices = np.argsort(order)[entries.indices.to_numpy()]
    totals = np.bincount(word_indices, counts).astype(np.int64)
    is_frequent = totals >= min_count

    members = np.zeros(len(word_indices), np.int64)
    frequent_entries = np.flatnonzero(is_frequent[word_indices])
    deltas = np.diff(np.cumsum(is_frequent)[word_indices[frequent_entries]], prepend=0)
    members[frequent_entries] = (deltas - 1) % max(is_frequent.sum(), 1) + 1
    ranks = (
        np.argsort(np.argsort(-totals[is_frequent], kind="stable"))
        + parcels["block"][0].as_py()
    )
    routing = {
        "block": parcels["block"][:1],
        "hashes": [hashes[order][is_frequent].tobytes()],
        "slabs": [parcels["slab"].to_numpy()],
        "sizes": NUMBER_CODEC.pack(np.diff(offsets)),
        "members": NUMBER_CODEC.pack(members),
    }
    block = _with_classes(
        pa.table(routing), FIRST_CLASS + ranks % num_classes, next_step=0
    )
    block = block.append_column(
        "words", join_words(entries.dictionary.take(order[totals > 0]))
    )
    return block.append_column("counts", NUMBER_CODEC.pack(totals[totals > 0]))


def _decode_members(block: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's 1-based word index (0 if rare) and a mask of the words that may move."""
    hashes = np.frombuffer(block["hashes"][0].as_buffer(), np.uint64)
    deltas = NUMBER_CODEC.unpack(block["members"])[0]
    word_indices = np.where(
        deltas > 0, (np.cumsum(deltas) - 1) % max(len(hashes), 1) + 1, 0
    )
    is_candidate = (
        mix64(hashes + np.uint64(step // _STEPS_PER_SWEEP))
        % np.uint64(_STEPS_PER_SWEEP)
        == step % _STEPS_PER_SWEEP
    )
    return word_indices, np.append(False, is_candidate)


def _with_classes(routing: pa.Table, classes: np.ndarray, next_step: int) -> pa.Table:
    word_indices, is_candidate = _decode_members(routing, next_step)
    offsets = counts_to_offsets(NUMBER_CODEC.unpack(routing["sizes"])[0])
    updates = NUMBER_CODEC.pack(
        (2 * np.append(RARE, classes) + is_candidate)[word_indices], offsets
    )
    block = routing.append_column("classes", NUMBER_CODEC.pack(classes))
    return block.append_column(
        "news", pa.ListArray.from_arrays([0, len(updates)], updates)
    )


def _class_update_messages(state: DataFrame) -> DataFrame:
    return state.select(
        "block", inline(arrays_zip("slabs", "news")).alias("slab", "news")
    )


def _count_transitions(
    corpus: EncodedCorpus, state: DataFrame, size: int
) -> np.ndarray:
    def count_bigrams(slab: pa.Table, parcels: pa.Table) -> pa.Table:
        classes = np.append(END, NUMBER_CODEC.unpack(parcels["news"])[0] >> 1).astype(
            np.int32
        )
        token_classes = classes.take(decode_token_ids(slab, learned_only=True))
        counts = np.bincount(np.roll(token_classes, 1) * size + token_classes)
        return pa.table({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})

    partial_counts = cogroup_messages(
        _class_update_messages(state),
        corpus.slabs,
        "slab",
        count_bigrams,
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    transitions = np.zeros(size * size)
    transitions[totals[0].to_numpy()] = totals[1].to_numpy()
    return transitions.reshape(size, size)


def _run_exchange_step(
    corpus: EncodedCorpus, state: DataFrame, transitions: np.ndarray, step: int
) -> tuple[DataFrame, int]:
    """Move each candidate word to its best class. Return the new state and the number of moves."""
    context_schema = f"slab int, block int, gaps {PACKED_TYPE}, counts {PACKED_TYPE}"
    sum_contexts = partial(_sum_contexts, len(transitions))
    reassign = partial(_reassign_words, transitions, step)
    contexts = cogroup_messages(
        _class_update_messages(state),
        corpus.slabs,
        "slab",
        sum_contexts,
        context_schema,
    )
    new_state = cogroup_messages(
        contexts, state.drop("news"), "block", reassign, f"{_STATE_SCHEMA}, moves long"
    )
    observation = Observation()
    new_state = checkpoint(
        new_state.observe(observation, zeroifnull(F.sum("moves")).alias("moves"))
    )
    return new_state.drop("moves"), observation.get["moves"]


def _sum_contexts(size: int, slab: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return a slab's sparse context counts for the candidate words, with one row per block."""
    updates, offsets = NUMBER_CODEC.unpack(parcels["news"])
    tokens = decode_token_ids(slab, learned_only=True)
    width = 2 * size + 1
    class_codes = (
        np.append(2 * END, updates).astype(np.min_scalar_type(width)).take(tokens)
    )
    positions = np.flatnonzero(class_codes & 1 > 0)
    row_offsets = counts_to_offsets(updates & 1) * width
    candidate_ids = tokens[positions]
    row_starts = row_offsets[candidate_ids - 1]
    non_repeats = np.flatnonzero(tokens[positions - 1] != candidate_ids)
    after = row_starts + np.where(
        tokens[positions + 1] == candidate_ids,
        2 * size,
        class_codes[positions + 1] >> 1,
    )
    before = (
        row_starts[non_repeats] + size + (class_codes[positions[non_repeats] - 1] >> 1)
    )
    cells, counts = np.unique(np.append(after, before), return_counts=True)

    block_offsets = np.searchsorted(cells, row_offsets[offsets])
    deltas = np.diff(cells, prepend=0)
    non_empty = np.flatnonzero(np.diff(block_offsets))
    deltas[block_offsets[non_empty]] = (
        cells[block_offsets[non_empty]] - row_offsets[offsets[non_empty]]
    )
    return pa.table(
        {
            "slab": parcels["address"],
            "block": parcels["block"],
            "gaps": NUMBER_CODEC.pack(deltas, block_offsets),
            "counts": NUMBER_CODEC.pack(counts, block_offsets),
        }
    )


def _reassign_words(
    transitions: np.ndarray, step: int, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Sum a block's per-slab context counts and reassign its candidates, most frequent first."""
    (word_indices, is_candidate), classes = (
        _decode_members(block, step),
        NUMBER_CODEC.unpack(block["classes"])[0],
    )
    width = 2 * len(transitions) + 1
    entry_mask = is_candidate[word_indices]
    candidates = np.flatnonzero(is_candidate[1:])
    deltas, offsets = NUMBER_CODEC.unpack(parcels["gaps"])
    slab_starts = (
        counts_to_offsets(entry_mask)[
            counts_to_offsets(NUMBER_CODEC.unpack(block["sizes"])[0])
        ]
        * width
    )
    cells = np.cumsum(deltas) + np.repeat(
        (slab_starts - counts_to_offsets(deltas)[offsets])[:-1], np.diff(offsets)
    )
    entries, columns = np.divmod(cells, width)
    cells = (np.cumsum(is_candidate) - 1)[word_indices[entry_mask]][
        entries
    ] * width + columns
    contexts = np.bincount(
        cells, NUMBER_CODEC.unpack(parcels["counts"])[0], len(candidates) * width
    )
    contexts = contexts.reshape(-1, width)
    counts = transitions.copy()
    assignments = classes[candidates]

    order = np.argsort(-contexts.sum(axis=1), kind="stable")
    weight_buckets = np.cumsum(contexts.sum(axis=1)[order]) // (
        2 * _BATCH_SHARE * max(counts.sum(), 1)
    )
    split_points = (
        np.flatnonzero(np.diff(weight_buckets + np.arange(len(order)) // _BATCH_WORDS))
        + 1
    )
    for batch in np.split(order, split_points):
        current_classes, (after, before, self_loops) = assignments[batch], _sides(
            contexts[batch]
        )
        gains = exchange_gains(counts, current_classes, contexts[batch])[
            :, FIRST_CLASS:
        ]
        best_classes = FIRST_CLASS + gains.argmax(axis=1)
        assignments[batch] = np.where(
            gains.max(axis=1) > 1e-6, best_classes, current_classes
        )
        class_deltas = (
            np.eye(len(counts))[assignments[batch]]
            - np.eye(len(counts))[current_classes]
        )
        counts += (
            class_deltas.T @ after
            + before.T @ class_deltas
            + np.diag(self_loops[:, 0] @ class_deltas)
        )
    num_moves = np.count_nonzero(assignments != classes[candidates])
    classes[candidates] = assignments
    updated_block = _with_classes(block.select(_ROUTING_COLUMNS), classes, step + 1)
    return updated_block.append_column("moves", pa.array([num_moves], pa.int64()))


def _vocabulary(blocks: DataFrame, state: DataFrame, min_count: int) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(batches):
            counts = NUMBER_CODEC.unpack(block["counts"])[0]
            classes = np.full(len(counts), RARE, np.int32)
            classes[counts >= min_count] = NUMBER_CODEC.unpack(block["classes"])[0]
            block_ids = pa.repeat(block["block"][0], len(counts))
            columns = [block_ids, split_words(block["words"]), counts, classes]
            yield pa.record_batch(columns, ["block", "word", "count", "word_class"])

    word_counts = blocks.select("block", "words", "counts")
    joined = word_counts.join(state.select("block", "classes"), "block")
    return joined.mapInArrow(
        unpack, "block int, word string, count long, word_class int"
    )


def _sides(contexts: np.ndarray) -> list[np.ndarray]:
    return np.split(contexts, [contexts.shape[1] // 2, contexts.shape[1] - 1], axis=1)


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))
