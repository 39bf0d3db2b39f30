"""Batched threshold retrieval from an inverted index using block-max WAND.

Blocks are fixed ranges of entry ids, so they are aligned across posting lists (Dimopoulos,
Nepomnyachiy and Suel, 2013). A query skips every block in which its terms' maxima cannot reach the
threshold. In each remaining block, its cursors advance by WAND pivoting (Broder et al., 2003) on
those maxima. Each step is vectorised across queries. No entry above the threshold is ever skipped.

A few frequent terms account for most of the block maxima that queries read. Their maxima are also
stored in a dense matrix, so that a single matrix product sums them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shiftgauge.llm.words import counts_to_offsets, concat_ranges

# Number of block maxima that one query batch may read, which bounds its memory use.
_STEP_CELLS = 1 << 18

# Number of terms in the dense matrix. The terms that occur in the most blocks are chosen.
_WIDESPREAD = 128

_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry. A cell is the part of one posting list in one block.

    Each frequent term has its own row of `row_maxima`. All others map to the last, all-zero row.
    """

    block_size: int
    blocks: int
    entries: np.ndarray
    impacts: np.ndarray
    term_cells: np.ndarray
    cell_postings: np.ndarray
    cell_blocks: np.ndarray
    cell_maxima: np.ndarray
    cell_keys: np.ndarray
    term_rows: np.ndarray
    row_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> "BlockMaxIndex":
        """Build an index of one or more postings. Term and entry ids must be contiguous from 0."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        num_blocks = int(entries.max()) // block_size + 1
        keys, starts = np.unique(
            terms * num_blocks + entries // block_size, return_index=True
        )
        cell_counts = np.bincount(keys // num_blocks)
        maxima = np.maximum.reduceat(impacts, starts)
        term_rows = np.minimum(np.argsort(np.argsort(-cell_counts)), _WIDESPREAD)
        row_maxima = np.zeros((_WIDESPREAD + 1, num_blocks))
        row_maxima[term_rows[keys // num_blocks], keys % num_blocks] = maxima
        row_maxima[-1] = 0
        return cls(
            block_size,
            num_blocks,
            entries.astype(np.int32),
            impacts,
            term_cells=counts_to_offsets(cell_counts),
            cell_postings=np.append(starts, len(terms)).astype(np.int32),
            cell_blocks=(keys % num_blocks).astype(np.int32),
            cell_maxima=maxima,
            cell_keys=keys,
            term_rows=term_rows,
            row_maxima=row_maxima,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, entry, score) arrays for matches whose impacts sum to at least `threshold`.

        `queries` and `terms` are parallel arrays of each query's distinct terms, sorted by query.
        """
        sizes = (np.diff(self.term_cells) * (self.term_rows == _WIDESPREAD))[terms]
        batch_ids = (
            np.cumsum(np.bincount(queries, sizes) + self.blocks + _WIDESPREAD)
            // _STEP_CELLS
        )
        batch_offsets = np.flatnonzero(
            np.diff(batch_ids[queries], prepend=-1, append=-1)
        )
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            first_query = queries[batch.start]
            candidates = self._live_cells(
                queries[batch] - first_query, terms[batch], sizes[batch], threshold
            )
            for matched_lanes, entries, scores in self._pivot(*candidates, threshold):
                yield matched_lanes // self.blocks + first_query, entries, scores

    def _live_cells(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel (lane, cell) arrays for lanes whose upper bound reaches the threshold.

        A lane is a (query, block) pair. It is repeated for each of the query's cells in that block.
        """
        num_queries = queries[-1] + 1
        query_matrix = np.zeros((num_queries, _WIDESPREAD + 1))
        query_matrix[queries, self.term_rows[terms]] = 1
        cells = concat_ranges(self.term_cells[terms], sizes)
        lanes = np.repeat(queries * self.blocks, sizes) + self.cell_blocks.take(cells)
        upper_bounds = (query_matrix @ self.row_maxima).ravel()
        upper_bounds += np.bincount(
            lanes, self.cell_maxima.take(cells), len(upper_bounds)
        )

        candidates = np.flatnonzero(upper_bounds >= threshold - _SCORE_TOLERANCE)
        offsets = counts_to_offsets(np.bincount(queries))
        lengths = np.diff(offsets)[candidates // self.blocks]
        lanes = np.repeat(candidates, lengths)
        lane_terms = terms[concat_ranges(offsets[candidates // self.blocks], lengths)]
        keys = lane_terms.astype(np.int64) * self.blocks + lanes % self.blocks
        cells = np.searchsorted(self.cell_keys, keys)
        cell_exists = self.cell_keys.take(cells, mode="clip") == keys
        return lanes[cell_exists], cells[cell_exists]

    def _pivot(
        self, lanes: np.ndarray, cells: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run WAND in every lane, which is a (query, block) pair with one cursor per cell."""
        cursors = self.cell_postings[cells]
        while len(lanes):
            order = np.argsort(
                lanes * self.block_size + self.entries[cursors] % self.block_size
            )
            lanes = lanes[order]
            cells = cells[order]
            cursors = cursors[order]
            is_lane_start = np.diff(lanes, prepend=-1) != 0
            lane_starts = np.flatnonzero(is_lane_start)
            lane_indices = np.cumsum(is_lane_start) - 1
            current_entries = self.entries[cursors]
            maxima = self.cell_maxima[cells]

            # The pivot is the first cursor at which the running sum of maxima meets the threshold.
            prefix_sums = np.cumsum(maxima)
            below_threshold = (
                prefix_sums - (prefix_sums - maxima)[lane_starts][lane_indices]
                < threshold - _SCORE_TOLERANCE
            )
            pivot_offsets = np.bincount(lane_indices, below_threshold).astype(np.int64)
            has_pivot = pivot_offsets < np.bincount(lane_indices)
            pivots = current_entries[lane_starts + pivot_offsets * has_pivot]
            is_aligned = has_pivot & (current_entries[lane_starts] == pivots)

            is_scored = is_aligned[lane_indices] & (
                current_entries == pivots[lane_indices]
            )
            scores = np.bincount(
                lane_indices[is_scored],
                self.impacts[cursors[is_scored]],
                len(lane_starts),
            )
            is_match = is_aligned & (scores >= threshold - _SCORE_TOLERANCE)
            yield lanes[lane_starts[is_match]], pivots[is_match], scores[is_match]

            targets = (pivots + is_aligned)[lane_indices]
            ends = self.cell_postings[cells + 1]
            to_advance = np.flatnonzero(current_entries < targets)
            while len(to_advance):
                cursors[to_advance] += 1
                to_advance = to_advance[cursors[to_advance] < ends[to_advance]]
                to_advance = to_advance[
                    self.entries[cursors[to_advance]] < targets[to_advance]
                ]
            is_active = has_pivot[lane_indices] & (cursors < ends)
            lanes = lanes[is_active]
            cells = cells[is_active]
            cursors = cursors[is_active]
