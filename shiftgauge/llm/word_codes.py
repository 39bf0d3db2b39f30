"""Dictionary encoding of frequent words, which every task can apply without a join.

The most frequent words are listed in a dictionary with codes from 1 by descending count. Other
frequent words are marked in a bitmap and keep their full ids. A word in neither is guaranteed to be
rare and gets code 0. Both structures have a fixed maximum size, 28 MB in total by default. A larger
vocabulary only raises the false positive rate, so more rare words are treated as frequent.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, log2

from shiftgauge.llm.words import look_up_hashes

MAX_LISTED_WORDS = 1 << 20

# Word ids start here so that they cannot collide with dictionary codes.
MIN_WORD_ID = 1 << 32

# Maximum number of 64-bit cells in the bitmap. An id's top six bits select its bit within a cell.
_BITMAP_CELLS = 1 << 20
_BIT_SHIFT = 57


@dataclass(frozen=True)
class WordCodes:
    """Lookup tables: `listed` ids by code, `sorted_ids` with codes in `numbers`, and the bitmap."""

    listed: np.ndarray
    sorted_ids: np.ndarray
    numbers: np.ndarray
    bitmap: np.ndarray

    def encode(self, ids: np.ndarray) -> np.ndarray:
        """Map each word id to its dictionary code, else to itself if in the bitmap, else to 0."""
        dict_array = pa.array(ids.view(np.uint64)).dictionary_encode()
        ids = dict_array.dictionary.to_numpy()
        codes = ids * (self.bitmap[ids % len(self.bitmap)] >> (ids >> _BIT_SHIFT) & 1)
        positions = look_up_hashes(self.sorted_ids, ids)
        codes[positions >= 0] = self.numbers[positions[positions >= 0]]
        return codes[dict_array.indices.to_numpy()]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the word id for each non-zero code."""
        ids = codes.astype(np.int64)
        is_listed = ids < MIN_WORD_ID
        ids[is_listed] = self.listed[ids[is_listed] - 1]
        return ids


def build_word_codes(
    words: DataFrame, max_listed_words: int = MAX_LISTED_WORDS
) -> WordCodes:
    """Build codes for materialised `words` with a `count` and an `id` in [`MIN_WORD_ID`, 2**63)."""
    # A histogram of the counts gives the dictionary's frequency cutoff without a global sort.
    bucket = floor(4 * log2("count"))
    histogram = sorted(words.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    overflow = {
        key: size
        for (key, size), total in zip(histogram, running_totals)
        if total > max_listed_words
    }
    is_listed = bucket > max(overflow, default=-1)

    top_words = words.filter(is_listed).select("id", "count").toArrow()
    listed_ids = top_words.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()
    order = np.argsort(listed_ids).astype(np.int32)
    bitmap = _build_bitmap(words.filter(~is_listed), sum(overflow.values()))
    return WordCodes(listed_ids, listed_ids[order].view(np.uint64), order + 1, bitmap)


def _build_bitmap(words: DataFrame, num_words: int) -> np.ndarray:
    """Build a bitmap with one bit set per word, allocating 16 bits per word up to the size cap."""
    bitmap = np.zeros(min(num_words // 4 + 1, _BITMAP_CELLS), np.int64)
    bits = expr(f"bit_or(shiftleft(1L, int(shiftright(id, {_BIT_SHIFT}))))").alias(
        "bits"
    )
    cells = words.groupBy((col("id") % len(bitmap)).alias("cell")).agg(bits).toArrow()
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint64)
