"""Compact binary encoding of sorted runs of keys and counts, to reduce shuffle size.

Keys are prefix-compressed: each omits the leading ids it shares with the previous key. Its head
stores its count and the shared prefix length, and its tail stores the remaining ids. All values are
varints: seven bits per byte, least significant first, with the high bit set on all but the last byte.
"""

import numpy as np
import pyarrow as pa

from shiftgauge.llm.words import binary_column, counts_to_offsets, utf8

RUN_SCHEMA = "heads binary, tails binary"

# The smallest values that need two bytes, three bytes, and so on.
_VARINT_THRESHOLDS = 128 ** np.arange(1, 10, dtype=np.uint64)


def prefix_change_mask(keys: np.ndarray) -> np.ndarray:
    """Flag, per key and depth, whether the prefix ending there differs from the previous key's."""
    changed = np.ones(keys.shape, bool)
    changed[1:] = keys[1:] != keys[:-1]
    for depth in range(1, keys.shape[1]):
        changed[:, depth] |= changed[:, depth - 1]
    return changed


def pack_runs(
    keys: np.ndarray, counts: np.ndarray, run_offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode the runs delimited by `run_offsets` as `RUN_SCHEMA` columns.

    Each run must be non-empty and contain no duplicate keys.
    """
    width = keys.shape[1]
    changed = prefix_change_mask(keys)
    changed[run_offsets[:-1]] = True
    suffix_lengths = sum(changed.T)
    heads = (counts * width + width - suffix_lengths).view(np.uint64)
    tails = _encode_varints(
        keys[changed], counts_to_offsets(suffix_lengths)[run_offsets]
    )
    return {"heads": _encode_varints(heads, run_offsets), "tails": tails}


def unpack_runs(runs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode all runs and return their concatenated keys and counts."""
    counts, prefix_lengths = np.divmod(
        _decode_varints(runs["heads"]).view(np.int64), width
    )
    tails = _decode_varints(runs["tails"])
    starts = np.cumsum(width - prefix_lengths) - width
    keys = np.empty((len(counts), width), np.uint64)
    for depth in range(width):
        keys[:, depth] = tails[
            np.maximum.accumulate((starts + depth) * (prefix_lengths <= depth))
        ]
    return keys, counts


def _encode_varints(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    byte_offsets = counts_to_offsets(
        np.searchsorted(_VARINT_THRESHOLDS, values, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 127
    return binary_column(data, byte_offsets[run_offsets])


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    data = utf8(column.combine_chunks())[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
