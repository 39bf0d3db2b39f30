"""Detect and collapse periodic runs of words, such as output from a generator stuck in a loop.

In a run of period q, at least q consecutive words repeat q words later. For q between 2b and 4b,
those words contain a full aligned block of b words. So at each scale b = 2, 4, 8, ... every block
is compared with the window that follows it. The sum of squared differences is computed exactly for
all distances at once by NTT convolution, and is zero wherever the block repeats. Each match seeds
an extension in both directions, which compares the words themselves and so also discards false
positives whose sum is zero only modulo the prime.

A text of n words takes O(n log(n)**2) time regardless of content, and no text is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shiftgauge.llm.ntt import convolve, reduce_mod_prime
from shiftgauge.llm.rows import pack_rows, text_or_empty, unpack_rows
from shiftgauge.llm.words import (
    TokenisedTexts,
    counts_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    tokenise_whitespace,
)

# At larger scales, a block prefix of this size is compared with several windows of this scale.
_LARGEST_BLOCK = 1 << 14

# Values per NTT batch, small enough to fit in the CPU cache.
_BATCH_VALUES = 1 << 14

_RESULT_SCHEMA = (
    "runs array<struct<start:long,length:long,period:long>>, collapsed string"
)


def with_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each text's periodic `runs` and a `collapsed` text that keeps one period of each run.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. A run is a maximal
    periodic span whose length is at least `min_words` and at least twice its smallest `period`.
    Runs are sorted by `start`, then period, and may overlap or nest. A word is dropped if it falls
    after the first period of any run containing it; the rest are joined by single spaces.

    A text that is null or has no words has no runs and collapses to an empty string. Rows are
    processed independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    @arrow_udf(_RESULT_SCHEMA)
    def detect_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(texts[rows], min_words)
                for rows in iter_chunk_slices(texts)
            ]
        )

    rows = pack_rows(docs, found=detect_runs(text_or_empty()))
    return unpack_rows(rows, runs=col("found.runs"), collapsed=col("found.collapsed"))


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = tokenise_whitespace(texts, keep_case=True)
    starts, ends, periods = _find_runs(words, min_words)
    offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(offsets))
    fields = {"start": relative_starts, "length": ends - starts, "period": periods}
    runs = pa.StructArray.from_arrays(fields.values(), list(fields))

    size = len(words.ids) + 1
    coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
        ends, minlength=size
    )
    keep_mask = np.cumsum(coverage_deltas)[:-1] == 0
    tokens = words.vocabulary.take(words.ids[keep_mask])
    token_lists = pa.ListArray.from_arrays(
        counts_to_offsets(keep_mask)[words.bounds], tokens
    )
    columns = [
        pa.ListArray.from_arrays(offsets, runs),
        pc.binary_join(token_lists, " "),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _find_runs(words: TokenisedTexts, min_words: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and then period."""
    substring_ids = _build_substring_ids(words)
    doc_indices = words.owners()
    runs = np.zeros((3, 0), np.int64)
    for seeds, periods in _find_seeds(words, min_words):
        doc_starts = words.bounds[doc_indices[seeds]]
        doc_ends = words.bounds[doc_indices[seeds] + 1]
        left_lengths, right_lengths = _extend_seeds(substring_ids, seeds, periods)
        starts = np.maximum(seeds - left_lengths, doc_starts)
        ends = np.minimum(seeds + periods + right_lengths, doc_ends)
        is_run = ends - starts >= np.maximum(2 * periods, min_words)
        # Multiples of a period match the same span, so deduplicate and keep the smallest period.
        runs = np.append(runs, np.stack([starts, ends, periods])[:, is_run], axis=1)
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_seeds(
    words: TokenisedTexts, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and repeat distances of candidate blocks at each scale."""
    values = reduce_mod_prime(words.ids.astype(float))
    cumulative_squares = counts_to_offsets(
        reduce_mod_prime(values * values).astype(np.int64)
    )
    # At least half of a run repeats, however short its period, so it contains a first-scale block.
    scale = 1 << ((min_words + 3) // 4).bit_length() - 1
    min_period = 1
    while 2 * min_period <= words.counts.max():
        size = min(scale, _LARGEST_BLOCK)
        block_counts = np.where(
            words.counts >= 2 * min_period, (words.counts - min_period) // scale, 0
        )
        starts = (
            np.repeat(words.bounds[:-1], block_counts)
            + concat_ranges(0 * block_counts, block_counts) * scale
        )
        words_left = np.repeat(words.bounds[1:], block_counts) - starts - size
        square_sums = (cumulative_squares[size:] - cumulative_squares[:-size]).astype(
            float
        )
        for min_distance in range(min_period, 4 * scale, 2 * size):
            distances = range(min_distance, min(min_distance + 2 * size, 4 * scale))
            yield _find_recurrences(
                values, square_sums, starts[words_left >= min_distance], size, distances
            )
        scale, min_period = 2 * scale, 4 * scale


def _find_recurrences(
    values: np.ndarray,
    square_sums: np.ndarray,
    starts: np.ndarray,
    size: int,
    distances: range,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block starts and distances whose squared error is zero modulo the prime.

    `square_sums` is the sum of squares over the `size` values starting at each position.
    """
    offsets = np.arange(3 * size)[:, None]
    batch_size = max(_BATCH_VALUES // (3 * size), 8)
    matches = [np.zeros((2, 0), np.int64)]
    for batch_start in range(0, len(starts), batch_size):
        block_starts = starts[batch_start : batch_start + batch_size]
        window_indices = offsets + (block_starts + distances.start)
        reversed_blocks = np.zeros(window_indices.shape)
        reversed_blocks[:size] = values.take(block_starts + offsets[size - 1 :: -1])
        dot_products = convolve(
            reversed_blocks, values.take(window_indices, mode="clip")
        )[size - 1 :]
        squared_error = (
            square_sums.take(window_indices[: len(distances)], mode="clip")
            + square_sums[block_starts]
        )
        squared_error -= 2 * dot_products[: len(distances)]
        shifts, block_indices = np.divmod(
            np.flatnonzero(reduce_mod_prime(squared_error) == 0), len(block_starts)
        )
        matches.append(
            np.stack([block_starts[block_indices], shifts + distances.start])
        )
    return tuple(np.concatenate(matches, axis=1))


def _build_substring_ids(words: TokenisedTexts) -> list[np.ndarray]:
    """Assign ids to the substrings of 1, 2, 4, ... words at each position by prefix doubling.

    At a given width, equal non-negative ids imply equal substrings. The sentinel -1 marks
    substrings that cannot match another, and the position after the last word.
    """
    substring_ids = [np.append(words.ids, -1).astype(np.int32)]
    candidates = np.arange(len(words.ids))
    while len(candidates) and 1 << len(substring_ids) <= words.counts.max():
        prev_ids = substring_ids[-1]
        width = 1 << len(substring_ids) - 1
        candidates = candidates[prev_ids[candidates + width] >= 0]
        pairs = (
            prev_ids[candidates].astype(np.int64) << 32 | prev_ids[candidates + width]
        )
        _, pair_ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        substring_ids.append(np.full(len(prev_ids), -1, np.int32))
        is_repeated = counts[pair_ids] > 1
        candidates = candidates[is_repeated]
        substring_ids[-1][candidates] = pair_ids[is_repeated]
    return substring_ids


def _extend_seeds(
    substring_ids: list[np.ndarray], seeds: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right match lengths between each seed and seed + distance.

    Lengths are in words, and the right length includes the seed position.
    """
    left_lengths = np.zeros_like(seeds)
    right_lengths = np.zeros_like(seeds)
    for level in reversed(range(len(substring_ids))):
        width = 1 << level
        level_ids = substring_ids[level]
        for lengths, positions in (
            (left_lengths, seeds - left_lengths - width),
            (right_lengths, seeds + right_lengths),
        ):
            ids = level_ids[np.maximum(positions, -1)]
            lengths += width * (
                (ids >= 0) & (ids == level_ids.take(positions + distances, mode="clip"))
            )
    return left_lengths, right_lengths
