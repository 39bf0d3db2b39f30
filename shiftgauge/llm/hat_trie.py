"""A HAT-trie that counts sequences of word ids within a single task (Askitis and Sinha, 2007).

Keys are fixed-width rows of ids below 2**63 and are inserted in batches. Most of each key is stored
in a hash container, which covers a range of values of the next id. A container that grows too large
bursts: its range is split, and any id that accounts for many of its keys gets its own trie node.
The trie therefore deepens only under frequent prefixes, and sorting one small container at a time
yields all keys in order.
"""

from collections.abc import Iterator

import numpy as np

from shiftgauge.llm.words import counts_to_offsets, mix64

BURST_THRESHOLD = 1 << 15


class HatTrie:
    """A trie node. Child i is a container for ids starting at `firsts[i]`, or a node for that id."""

    def __init__(self, width: int, burst_threshold: int = BURST_THRESHOLD) -> None:
        self.width = width
        self.burst_keys = burst_threshold
        self.firsts = np.zeros(1, np.uint64)
        self.children: list[HatTrie | _Container] = [_Container(width)]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add `counts` to the totals for `keys`. The batch may contain duplicate keys."""
        child_indices = np.searchsorted(self.firsts, keys[:, 0], "right") - 1
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self.firsts))), kind="stable"
        )
        offsets = counts_to_offsets(np.bincount(child_indices))
        # Iterate in reverse, because a burst shifts the indices of later children.
        for child_idx in np.flatnonzero(np.diff(offsets))[::-1]:
            child = self.children[child_idx]
            rows = order[offsets[child_idx] : offsets[child_idx + 1]]
            child.add(keys.take(rows, axis=0)[:, -child.width :], counts[rows])
            if isinstance(child, _Container) and len(child) > self.burst_keys:
                self._burst(child_idx)

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the trie, yielding keys and counts in sorted order, one container at a time."""
        stack = list(zip(self.firsts, self.children))[::-1]
        self.firsts, self.children = self.firsts[:1], [_Container(self.width)]
        while stack:
            first_id, child = stack.pop()
            if isinstance(child, HatTrie):
                for suffixes, counts in child.drain():
                    yield np.insert(suffixes, 0, first_id, axis=1), counts
            else:
                order = np.argsort(to_sortable_bytes(child.suffixes))
                yield child.suffixes.take(order, axis=0), child.counts[order]

    def _burst(self, child_idx: int) -> None:
        container = self.children[child_idx]
        split_size = max(self.burst_keys // 2, 1)
        leading_ids = np.sort(container.suffixes[:, 0])
        heavy_hitters = np.unique(
            leading_ids[split_size:][
                leading_ids[split_size:] == leading_ids[:-split_size]
            ]
        )
        split_points = [
            self.firsts[child_idx : child_idx + 1],
            leading_ids[split_size::split_size],
            heavy_hitters,
            heavy_hitters + np.uint64(1),
        ]
        lower_bounds = np.unique(np.concatenate(split_points))
        self.firsts = np.concatenate(
            [self.firsts[:child_idx], lower_bounds, self.firsts[child_idx + 1 :]]
        )
        self.children[child_idx : child_idx + 1] = [
            (
                HatTrie(self.width - 1, self.burst_keys)
                if is_heavy_hitter
                else _Container(self.width)
            )
            for is_heavy_hitter in np.isin(lower_bounds, heavy_hitters)
        ]
        self.add(container.suffixes, container.counts)


class _Container:
    """An open-addressing hash table whose slots point into dense arrays of suffixes and counts."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.suffixes = np.zeros((0, width), np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.slots = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self.counts)

    def add(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        rows = np.concatenate([self.suffixes, suffixes])
        num_inserted = len(self)
        if 2 * len(rows) > len(self.slots):
            self.slots, num_inserted = (
                np.full(2 << len(rows).bit_length(), -1, np.int32),
                0,
            )
        canonical_idx = np.arange(len(rows))
        mask = len(self.slots) - 1
        pending = canonical_idx[num_inserted:].copy()
        slots = prefix_hashes(rows[num_inserted:])[-1].view(np.int64)
        while len(pending):
            slots &= mask
            is_empty = self.slots[slots] < 0
            self.slots[slots[is_empty]] = pending[is_empty]
            canonical_idx[pending] = stored_idx = self.slots[slots]
            occupied = np.flatnonzero(stored_idx != pending)
            mismatches = rows.take(stored_idx[occupied], axis=0) != rows.take(
                pending[occupied], axis=0
            )
            collisions = occupied[mismatches.any(axis=1)]
            pending = pending[collisions]
            slots = slots[collisions] + 1

        is_canonical = canonical_idx == np.arange(len(rows))
        dense_idx = np.append(np.cumsum(is_canonical) - 1, -1).astype(np.int32)
        totals = np.zeros(np.count_nonzero(is_canonical), np.int64)
        np.add.at(totals, dense_idx[canonical_idx], np.append(self.counts, counts))
        self.suffixes, self.counts = rows.compress(is_canonical, axis=0), totals
        self.slots = dense_idx.take(self.slots)


def to_sortable_bytes(keys: np.ndarray) -> np.ndarray:
    """Encode each key as an order-preserving byte string."""
    return np.ascontiguousarray(keys, ">u8").view(f"S{8 * keys.shape[1]}").ravel()


def prefix_hashes(keys: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of the keys' prefixes, one array per prefix length starting at 1."""
    hashes = [mix64(keys[:, 0])]
    for ids in keys.T[1:]:
        hashes.append(mix64(hashes[-1] + ids))
    return hashes
