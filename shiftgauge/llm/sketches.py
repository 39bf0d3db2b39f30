"""Shingle sets, MinHash bands, odd sketches and task-local similarity comparisons.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two sets share cancel in the XOR of their sketches, so its population count measures only where
they differ. That makes a 64-byte sketch most precise for the similar pairs that matter here.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, groupby, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shiftgauge.llm.words import (
    counts_to_offsets,
    chunk_batches,
    distinct,
    hash_windows,
    mix64,
    concat_ranges,
    tokenise_whitespace,
)

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, sketch array<long>, bands array<long>"
)

# Columns that describe a document's tile membership; see `TileMember`.
TILE_MEMBER_COLUMNS = ("tile", "held", "probing", "node", "label")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of near duplicates, in percent.
        shingle_words: Number of words per shingle.
        bands, rows: Number of bands and samples per band. With the defaults, the probability of
            sharing no band is 2e-6 for a pair at the threshold and 5e-9 for a pair at 80 percent.
        sketch_bits: Size of the odd sketch; must be a multiple of 64.
        margin: Standard errors below the threshold that an estimate must fall to reject a pair.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    sketch_bits: int = 512
    margin: float = 5.0
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A too-short text is one shingle."""
        tokens = tokenise_whitespace(texts)
        width = self.shingle_words
        hashes = tokens.hashes()
        shingles = hash_windows(hashes, width)
        return [
            (
                distinct(shingles[start : end - width + 1])
                if end - start >= width
                else hash_windows(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(tokens.bounds.tolist())
        ]

    def signatures(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the `SIGNATURE_SCHEMA` columns. `digest` uniquely identifies a shingle set."""
        sets = self.shingle_sets(texts)
        samples = self._samples(sets)
        bands = mix64(samples.reshape(len(sets), self.bands, self.rows).sum(axis=2))
        parity = np.zeros((len(sets), self.sketch_bits), np.uint8)
        np.bitwise_xor.at(
            parity, (np.arange(len(sets))[:, None], samples % self.sketch_bits), 1
        )
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            "sketch": _to_list_array(np.packbits(parity, axis=1).view(np.int64)),
            "bands": _to_list_array(bands.view(np.int64)),
        }

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.bands * self.rows) * np.log(parity_bias), 0
        )

    def most_differing_bits(self) -> int:
        """Return the maximum sketch Hamming distance at which a pair remains a candidate."""
        num_samples = self.bands * self.rows
        num_bits = self.sketch_bits
        threshold = self.percent / 100
        num_unshared = 2 * num_samples * (1 - threshold)
        collision_variance = (
            num_bits / 4 * math.expm1(4 * num_unshared / num_bits) - num_unshared
        ) / (2 * num_samples) ** 2
        std_error = math.sqrt(
            threshold * (1 - threshold) / num_samples + collision_variance
        )
        within_margin = (
            self.estimate(np.arange(num_bits + 1))
            >= threshold - self.margin * std_error
        )
        return int(within_margin.sum()) - 1

    def confirms(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check which pairs meet the Jaccard threshold. `total_sizes` is |A| + |B| per pair."""
        return 100 * intersection_sizes >= self.percent * (
            total_sizes - intersection_sizes
        )

    def _samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's hashed minimum under each random permutation."""
        offsets = counts_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.bands * self.rows, dtype=np.uint32) | 1
        )
        minima = np.zeros((len(multipliers), len(sets)), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(minima, multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        salts = np.arange(len(multipliers), dtype=np.uint64) << np.uint64(32)
        return mix64(np.ascontiguousarray(minima.T) | salts)


class TileMember(NamedTuple):
    """A document in a tile, on the in-memory build side (`held`), the streamed probe side
    (`probing`), or both.

    Members with the same `label` are known to be in the same connected component.
    """

    tile: dict
    held: bool
    probing: bool
    node: int
    label: int
    sketch: np.ndarray
    shingles: np.ndarray | None


class _Tile:
    """A tile's build side, buffered for vectorised comparison with each probe member."""

    def __init__(self, members: Iterable[TileMember], limit: int) -> None:
        self.limit = limit
        self._sides = groupby(members, lambda member: member.held)
        has_build_side, first_side = next(self._sides)
        self.held = list(first_side) if has_build_side else []

    def candidates(self) -> Iterator[tuple[TileMember, np.ndarray]]:
        """Yield probe members with the indices of earlier build members with similar sketches."""
        if not self.held:
            return
        sketches = np.array([member.sketch for member in self.held])
        labels = np.array([member.label for member in self.held])
        for index, member in enumerate(
            chain(self.held, next(self._sides, (False, ()))[1])
        ):
            if member.probing:
                matches = (
                    np.bitwise_count(sketches[:index] ^ member.sketch).sum(axis=1)
                    <= self.limit
                )
                matches = np.flatnonzero(matches & (labels[:index] != member.label))
                if len(matches):
                    yield member, matches

    def overlaps(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each build member's intersection size with `shingles`, and its own set size."""
        postings, member_indices, sizes = self._inverted
        starts = postings.searchsorted(shingles)
        ends = postings.searchsorted(shingles, "right")
        return (
            np.bincount(
                member_indices[concat_ranges(starts, ends - starts)],
                minlength=len(sizes),
            ),
            sizes,
        )

    @cached_property
    def _inverted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(member.shingles) for member in self.held])
        postings = np.concatenate([member.shingles for member in self.held])
        order = np.argsort(postings, kind="stable")
        member_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        return postings[order], member_indices[order], sizes


def screen_tiles(minhash: MinHash, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the `TILE_MEMBER_COLUMNS` of each member whose sketch matches another in its tile."""
    members = chain.from_iterable(
        _iter_members(batch, repeat(None)) for batch in batches
    )
    for tile in _iter_tiles(minhash, members):
        matched, build_mask = {}, np.zeros(len(tile.held), bool)
        for member, indices in tile.candidates():
            matched[member.node], build_mask[indices] = member, True
        matched |= {member.node: member for member in compress(tile.held, build_mask)}
        yield from (
            dict(zip(TILE_MEMBER_COLUMNS, member)) for member in matched.values()
        )


def confirm_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield label edges (`a`, `b`) that form a spanning forest of each tile's verified pairs."""
    members = chain.from_iterable(
        _iter_members(chunk, minhash.shingle_sets(chunk["text"]))
        for chunk in chunk_batches(batches)
    )
    for tile in _iter_tiles(minhash, members):
        parents: dict[int, int] = {}
        for member, indices in tile.candidates():
            intersection_sizes, sizes = tile.overlaps(member.shingles)
            is_match = minhash.confirms(
                intersection_sizes[indices], sizes[indices] + len(member.shingles)
            )
            for index in indices[is_match].tolist():
                probe_root = _find_root(parents, member.label)
                build_root = _find_root(parents, tile.held[index].label)
                if probe_root != build_root:
                    parents[max(probe_root, build_root)] = min(probe_root, build_root)
        yield from (
            {"a": _find_root(parents, label), "b": label} for label in list(parents)
        )


def _iter_tiles(minhash: MinHash, members: Iterable[TileMember]) -> Iterator[_Tile]:
    max_distance = minhash.most_differing_bits()
    return (
        _Tile(group, max_distance)
        for _, group in groupby(members, lambda member: member.tile)
    )


def _iter_members(
    batch: pa.RecordBatch, shingles: Iterable[np.ndarray | None]
) -> Iterator[TileMember]:
    columns = (batch[name].to_pylist() for name in TILE_MEMBER_COLUMNS)
    sketches = (
        batch["sketch"].flatten().to_numpy().astype(np.uint64).reshape(len(batch), -1)
    )
    return map(TileMember, *columns, sketches, shingles)


def _find_root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
