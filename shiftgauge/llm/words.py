"""Splitting Arrow batches of texts into words, and hashing them, inside tasks.

Each batch is cut into chunks of about a megabyte, which bounds a task's memory by its longest text.
The words of a chunk are dictionary-encoded, so work on spellings is done once per distinct word.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

# The multipliers of the SplitMix64 finaliser, and the golden ratio in 64 bits.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Half-open ranges of the code points of scripts that are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),  # Thai and Lao
    (0x1000, 0x10A0),  # Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x2E80, 0xA000),  # Chinese characters, kana and their punctuation
    (0xF900, 0xFB00),  # compatibility forms of Chinese characters
    (0xFF66, 0xFFA0),  # half-width kana
    (0x20000, 0x40000),  # rare Chinese characters
)


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of some texts. Those of text i are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`.

    `starts` and `lengths` locate each word in the concatenated UTF-8 bytes of the texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash of its spelling."""
        return hash_strings(self.vocabulary)[self.ids]


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of `texts`, each within the chunk limits or else a single text."""
    offsets = utf8(texts)[1]
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a column `text`, cut into chunks."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], size):
            yield batch[rows]


def utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated bytes of non-null strings, and the offsets of the strings in them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    width = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(offsets, width, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def tokenise_whitespace(
    texts: pa.Array,
    keep_case: bool = False,
    separators: bytes = b"",
    by_character: bool = False,
) -> TokenisedTexts:
    """The words between ASCII white space and any ASCII `separators`, with A to Z in lower case.

    With `by_character`, each character of a script that has no spaces is a word of its own.
    """
    data, offsets = utf8(texts)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    for separator in separators:
        inside &= data != separator
    fold = (lambda words: words) if keep_case else pc.ascii_lower
    return _split(data, offsets, inside, fold, by_character)


def tokenise_unicode(
    texts: pa.Array, categories: str = "LMN", by_character: bool = False
) -> TokenisedTexts:
    """Runs of letters, marks and numbers, or of other Unicode `categories`, in lower case.

    With `by_character`, each character of a script that has no spaces is a word of its own.
    """

    def belongs(points: Iterable[int]) -> bytes:
        return bytes(
            unicodedata.category(chr(point))[0] in categories for point in points
        )

    data, offsets = utf8(texts)
    inside = np.frombuffer(bytearray(data).translate(belongs(range(256))), bool)
    wide = np.flatnonzero(data >= 0x80)
    points = _code_points(data[wide])
    present = distinct(points)
    verdicts = np.frombuffer(belongs(present.tolist()), bool)[
        np.searchsorted(present, points)
    ]
    inside[wide] = verdicts[np.cumsum(data[wide] >= 0xC0) - 1]
    return _split(data, offsets, inside, pc.utf8_lower, by_character)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string. Each small `seed` gives an unrelated one."""
    data, offsets = utf8(strings)
    positions = np.arange(len(data)) - np.repeat(
        offsets[:-1] - (seed << 32), np.diff(offsets)
    )
    return mix64(
        segment_sums(
            mix64(((positions + 1) << 8 | data).view(np.uint64) * _GOLDEN_GAMMA),
            offsets,
        )
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def hash_char_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of each word with its two ends marked, and their bounds.

    Those of word i are `hashes[bounds[i]:bounds[i + 1]]`. Their high bits are the well-mixed ones.
    """
    opening, closing, nothing = (
        pa.scalar(mark, vocabulary.type) for mark in ("<", ">", "")
    )
    marked = pc.binary_join_element_wise(opening, vocabulary, closing, nothing)
    lengths = pc.utf8_length(marked).to_numpy().astype(np.int64)
    points = np.pad(_code_points(utf8(marked)[0]), (0, max(sizes))).astype(np.uint64)
    count = int(lengths.sum())
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(count)
    hashes = np.empty((count, len(sizes)), np.uint64)
    fits = np.empty((count, len(sizes)), bool)
    rolling = np.zeros(count, np.uint64)
    for size in range(1, max(sizes) + 1):
        rolling += points[size - 1 : size - 1 + count]
        rolling *= _GOLDEN_GAMMA
        if size in sizes:
            hashes[:, sizes.index(size)], fits[:, sizes.index(size)] = (
                rolling,
                room >= size,
            )
    return hashes[fits], counts_to_offsets(
        sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    )


def overlapping_windows(
    bounds: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and length of windows that cover every word of every text.

    A text's last window ends with the text. A text without words has no window.
    """
    counts = np.diff(bounds)
    slack = np.maximum(counts - width, 0)
    per_text = np.where(counts > 0, -(-slack // stride) + 1, 0)
    texts = np.repeat(np.arange(len(counts)), per_text)
    shifts = np.minimum(
        concat_ranges(np.zeros_like(per_text), per_text) * stride, slack[texts]
    )
    return texts, bounds[texts] + shifts, np.minimum(counts[texts], width)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for large integer arrays, sorting is faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def look_up_hashes(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The index of each 64-bit hash among sorted `keys`, or -1. Most misses cost one lookup."""
    shift = np.uint64(44)
    occupied = np.zeros(1 << 20, bool)
    occupied[keys >> shift] = True
    possible = np.flatnonzero(occupied[(hashes >> shift).view(np.int64)])
    places = np.minimum(np.searchsorted(keys, hashes[possible]), len(keys) - 1)
    found = np.full(len(hashes), -1)
    found[possible] = np.where(keys[places] == hashes[possible], places, -1)
    return found


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of consecutive segments of these lengths, and the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive integers from each `starts[i]`, concatenated."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each of the segments that `bounds` cuts all of `values` into; 0 for empty ones."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each of the segments that `bounds` cuts the rows of `data` into."""
    data = np.ascontiguousarray(data)
    offsets = (bounds * (data.nbytes // max(len(data), 1))).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def _unspaced_char_boundaries(data: np.ndarray) -> np.ndarray:
    """The byte offsets at which a character of a script without spaces starts or ends."""
    leads = np.flatnonzero(data >= 0xE0)
    first, *others = (
        data.take(leads + at, mode="clip").astype(np.int64) for at in range(4)
    )
    points = (first & 0x0F) << 12 | (others[0] & 0x3F) << 6 | others[1] & 0x3F
    points = np.where(first < 0xF0, points, points << 6 | others[2] & 0x3F)
    unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), points, "right") % 2 == 1
    )
    return np.append(leads[unspaced], (leads + 3 + (first >= 0xF0))[unspaced])


def _split(
    data: np.ndarray,
    offsets: np.ndarray,
    inside: np.ndarray,
    fold: Callable,
    by_character: bool,
) -> TokenisedTexts:
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = (
        np.append(offsets, _unspaced_char_boundaries(data)) if by_character else offsets
    )
    cuts = cuts[cuts < len(data)]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    letters = data[inside]
    edges = np.append(np.flatnonzero(opens[inside]), len(letters))
    buffers = pa.py_buffer(edges), pa.py_buffer(letters)
    spelled = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    folded = fold(spelled.dictionary).dictionary_encode()
    ids = folded.indices.to_numpy().astype(np.int64)[spelled.indices.to_numpy()]
    vocabulary = folded.dictionary.cast(pa.string())
    return TokenisedTexts(
        vocabulary, ids, np.searchsorted(starts, offsets), starts, np.diff(edges)
    )
