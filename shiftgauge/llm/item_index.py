"""One shard of a benchmark's BM25 index, with the retrieval and verification run in each task.

Items are indexed as overlapping segments. Every excerpt that would count as a leak is fully
contained in one segment, and a segment's threshold never exceeds the lowest score of any such
excerpt, so retrieval misses none of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shiftgauge.llm.wand import BlockMaxIndex
from shiftgauge.llm.words import (
    counts_to_offsets,
    distinct,
    look_up_hashes,
    hash_strings,
    hash_windows,
    overlapping_windows,
    tokenise_unicode,
    concat_ranges,
)

# Standard BM25 parameters: term frequency saturation and length normalisation strength.
_K1, _B = 1.2, 0.75

# Verification batch size, in tokens of retrieved items.
_VERIFIED_TOKENS = 1 << 19


@dataclass(frozen=True)
class DecontaminationConfig:
    """Retrieval and verification settings. In scripts without spaces, each character is a word.

    Attributes:
        segment_words: Maximum words per indexed segment. Segments overlap by at least `min_run` - 1
            words. Passages are twice as long and overlap by half, so a copied segment is fully
            contained in one passage.
        min_bm25: The BM25 score, as a fraction of a segment's self-score, that always retrieves
            the segment. The threshold is lowered if a leaking verbatim excerpt would score less.
        gram_words: The n-gram size. A word overlaps if it is in an n-gram common to both texts. A
            shorter item must match in full.
        min_overlap: An item leaks if this fraction of both its question and its answer overlaps.
        min_run: An item also leaks, regardless of its answer, if this many consecutive words or
            its entire question overlap.
        min_words: Items with fewer words occur in any long text by chance, so they only count as
            leaked if they make up at least `min_overlap` of the text.
        question_share: The fraction used as the question when an item has no answer and is
            treated as a text completion.
        shard_words: Number of item words per index shard. Does not affect results.
    """

    segment_words: int = 32
    min_bm25: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.5
    min_run: int = 13
    min_words: int = 3
    question_share: float = 0.75
    shard_words: int = 1 << 20

    def __post_init__(self) -> None:
        if max(self.min_run, self.gram_words) > self.segment_words:
            raise ValueError("segment_words must be at least min_run and gram_words")

    @property
    def segment_stride(self) -> int:
        """The number of words between the starts of consecutive segments."""
        return self.segment_words - max(self.min_run, self.gram_words) + 1

    def shortest_leaks(
        self, sizes: np.ndarray, question_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the length of each item's shortest excerpt that can leak. Sizes are in words."""

        def required_overlap(word_counts: np.ndarray) -> np.ndarray:
            return np.ceil(self.min_overlap * word_counts - 1e-9).astype(np.int64)

        min_lengths = np.minimum(
            required_overlap(question_sizes) + required_overlap(sizes - question_sizes),
            question_sizes,
        )
        return np.minimum(
            np.maximum(np.minimum(min_lengths, self.min_run), self.gram_words), sizes
        )


class Tokens(NamedTuple):
    """Tokenised texts. The word hashes of text i are `spellings[ids[bounds[i]:bounds[i + 1]]]`."""

    spellings: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise into lowercase alphanumeric words, or characters for scripts without spaces."""
        words = tokenise_unicode(texts, by_character=True)
        return cls(
            hash_strings(words.vocabulary), words.ids.astype(np.int32), words.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return self.spellings.take(self.ids)


class ItemIndex:
    """A BM25 index over `items`, each with its hashed `words` and its `question` length in words.

    `statistics` gives the document frequency (`count`) of each `term`. Like the item count and the
    mean segment length, it is computed over the whole benchmark.
    """

    def __init__(
        self,
        items: pa.Table,
        statistics: pa.Table,
        count: int,
        mean_length: float,
        config: DecontaminationConfig,
    ) -> None:
        word_lists = items["words"].combine_chunks()
        words = word_lists.flatten().to_numpy().view(np.uint64)
        sizes = word_lists.value_lengths().to_numpy()
        self.rule = config
        self.item_ids = items["item_id"].combine_chunks()
        self.bounds = counts_to_offsets(sizes)
        self.questions = items["question"].to_numpy()

        self.widths = np.minimum(sizes, config.gram_words)
        ngrams = np.zeros(len(words), np.uint64)
        for width in np.unique(self.widths):
            has_width = self.widths == width
            starts = concat_ranges(
                self.bounds[:-1][has_width], sizes[has_width] - width + 1
            )
            ngrams[starts] = hash_windows(words, width)[starts]
        self.grams = distinct(ngrams[ngrams > 0])
        self.gram_ids = look_up_hashes(self.grams, ngrams).astype(np.int32)

        hashes = statistics["term"].to_numpy().view(np.uint64)
        self.terms = np.sort(hashes)
        doc_freqs = statistics["count"].to_numpy()[np.argsort(hashes)]
        idf = np.log1p((count - doc_freqs + 0.5) / (doc_freqs + 0.5))
        self._index_segments(look_up_hashes(self.terms, words), idf, mean_length)

    def _index_segments(
        self, term_ids: np.ndarray, idf: np.ndarray, mean_length: float
    ) -> None:
        config = self.rule
        item_indices, starts, lengths = overlapping_windows(
            self.bounds, config.segment_words, config.segment_stride
        )
        segments = np.repeat(np.arange(len(item_indices)), lengths)
        occurrences = segments << 32 | term_ids[concat_ranges(starts, lengths)]
        postings, posting_ids, term_freqs = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        posting_segments = postings >> 32
        terms = postings & 0xFFFFFFFF
        length_norm = _K1 * (1 - _B + _B * lengths[posting_segments] / mean_length)
        impacts = idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        self_scores = np.bincount(posting_segments, impacts)
        min_leak_lengths = config.shortest_leaks(np.diff(self.bounds), self.questions)[
            item_indices
        ]
        min_scores = _min_window_scores(posting_ids, impacts, lengths, min_leak_lengths)
        thresholds = np.minimum(config.min_bm25 * self_scores, min_scores).clip(
            impacts.min()
        )

        # Impacts are normalised by threshold, so sorting by threshold keeps block maxima tight.
        order = np.argsort(thresholds)
        self.segment_items = item_indices[order]
        self.segment_starts = (starts - self.bounds[item_indices])[order]
        self.thresholds, self.own_scores = thresholds[order], self_scores[order]
        self.index = BlockMaxIndex.build(
            terms,
            np.argsort(order)[posting_segments],
            impacts / thresholds[posting_segments],
        )

    def hits(self, tokens: Tokens) -> Iterator[dict]:
        """Yield each retrieved segment with the matching `row`, `passage`, `item_id` and scores."""
        for rows, starts, segments, scores in self._retrieve(tokens):
            yield {
                "row": rows,
                "item_id": self.item_ids.take(self.segment_items[segments]),
                "passage": starts - tokens.bounds[rows],
                "segment": self.segment_starts[segments],
                "score": scores,
                "threshold": self.thresholds[segments],
            }

    def leaks(self, tokens: Tokens) -> Iterator[dict]:
        """Yield the `row`, `item_id` and metrics of each retrieved item that passes verification.

        The search region extends one item length around the passage. Nearby passages share a
        region, so a long item copied in full is verified a few times rather than once per passage.
        """
        if not (retrieved := list(self._retrieve(tokens))):
            return
        rows, starts, segments, scores = map(np.concatenate, zip(*retrieved))
        items = self.segment_items[segments]
        sizes = np.diff(self.bounds)
        starts -= (starts - tokens.bounds[rows]) % sizes[items]
        _, first_hits, group_ids = np.unique(
            items << 32 | starts, return_index=True, return_inverse=True
        )
        normalised_scores = np.zeros(len(first_hits))
        np.maximum.at(
            normalised_scores,
            group_ids,
            np.minimum(scores / self.own_scores[segments], 1),
        )
        rows = rows[first_hits]
        starts = starts[first_hits]
        items = items[first_hits]

        occurrences = self._gram_occurrences(tokens)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[items]) // _VERIFIED_TOKENS)) + 1
        )
        for batch in np.split(np.arange(len(items)), split_points):
            size, (text_start, text_end) = (
                sizes[items[batch]],
                tokens.bounds[[rows[batch], rows[batch] + 1]],
            )
            search_end = starts[batch] + 2 * (size + self.rule.segment_words)
            region = np.maximum(starts[batch] - size, text_start), np.minimum(
                search_end, text_end
            )
            question_overlap, answer_overlap, is_leak = self._verify(
                occurrences, items[batch], *region
            )
            fills_text = size >= self.rule.min_overlap * (text_end - text_start)
            is_leak &= (size >= self.rule.min_words) | fills_text
            yield {
                "row": rows[batch][is_leak],
                "item_id": self.item_ids.take(items[batch][is_leak]),
                "bm25": normalised_scores[batch][is_leak],
                "question_overlap": question_overlap[is_leak],
                "answer_overlap": answer_overlap[is_leak],
            }

    def _retrieve(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, ...]]:
        """Query with every passage and yield each hit's row, passage start, segment and score."""
        width = 2 * self.rule.segment_words
        rows, starts, lengths = overlapping_windows(tokens.bounds, width, width // 2)
        terms = (
            look_up_hashes(self.terms, tokens.spellings)
            .astype(np.int32)
            .take(tokens.ids)
        )
        passages = np.lib.stride_tricks.sliding_window_view(
            np.pad(terms, (0, width)), width
        )
        query_terms = np.where(
            np.arange(width) < lengths[:, None], passages[starts], -1
        )
        query_terms.sort(axis=1)
        unique_indices = np.flatnonzero(
            np.diff(query_terms, axis=1, prepend=np.int32(-1)) > 0
        )
        for query_ids, segments, scores in self.index.search(
            unique_indices // width, query_terms.take(unique_indices), 1
        ):
            yield rows[query_ids], starts[
                query_ids
            ], segments, scores * self.thresholds[segments]

    def _gram_occurrences(self, tokens: Tokens) -> np.ndarray:
        """Find the items' n-grams in the texts, as sorted, packed (n-gram id, position) keys."""
        hashes, occurrences = tokens.hashes(), []
        for width in np.unique(self.widths):
            ngram_ids = look_up_hashes(self.grams, hash_windows(hashes, width))
            positions = np.flatnonzero(ngram_ids >= 0)
            occurrences.append(ngram_ids[positions] << 32 | positions)
        return np.sort(np.concatenate(occurrences))

    def _verify(
        self,
        occurrences: np.ndarray,
        items: np.ndarray,
        region_starts: np.ndarray,
        region_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's question and answer overlap with its region, and whether it leaks."""
        sizes = np.diff(self.bounds)[items]
        config = self.rule
        bounds = counts_to_offsets(sizes)
        item_indices = np.repeat(np.arange(len(items)), sizes)
        ngram_keys = (
            self.gram_ids[concat_ranges(self.bounds[items], sizes)].astype(np.int64)
            << 32
        )
        widths = self.widths[items][item_indices]
        lower_bounds = np.searchsorted(
            occurrences, ngram_keys + region_starts[item_indices]
        )
        is_match = lower_bounds < np.searchsorted(
            occurrences, ngram_keys + region_ends[item_indices] - widths, "right"
        )
        positions = np.arange(len(item_indices))
        cum_overlap = counts_to_offsets(
            np.maximum.accumulate((positions + widths) * is_match) > positions
        )

        def overlap_ratio(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (cum_overlap[end] - cum_overlap[start]) / (end - start)

        answer_starts = bounds[:-1] + self.questions[items]
        question_overlap = overlap_ratio(
            bounds[:-1], np.maximum(answer_starts, bounds[:-1] + 1)
        )
        answer_overlap = overlap_ratio(answer_starts, bounds[1:])
        run_ends = np.minimum(positions + config.min_run, bounds[1:][item_indices])
        has_run = (
            np.bincount(
                item_indices,
                cum_overlap[run_ends] - cum_overlap[positions] == config.min_run,
            )
            > 0
        )
        has_both = np.minimum(question_overlap, answer_overlap) >= config.min_overlap
        return (
            question_overlap,
            answer_overlap,
            has_both | has_run | (question_overlap == 1),
        )


def _min_window_scores(
    postings: np.ndarray,
    impacts: np.ndarray,
    lengths: np.ndarray,
    window_sizes: np.ndarray,
) -> np.ndarray:
    """Return each segment's minimum sliding-window score, counting repeated terms once.

    `postings` holds the posting index of every word, for consecutive segments of `lengths` words.
    """
    order = np.argsort(postings, kind="stable")
    previous = np.full(len(postings), -1)
    previous[order[1:]] = np.where(np.diff(postings[order]) == 0, order[:-1], -1)
    counts = lengths - window_sizes + 1
    starts = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    widths = np.repeat(window_sizes, counts)
    scores = np.zeros(len(starts))
    for offset in range(window_sizes.max()):
        positions = starts + np.minimum(offset, widths - 1)
        scores += impacts[postings[positions]] * (
            (offset < widths) & (previous[positions] < starts)
        )
    return np.minimum.reduceat(scores, counts_to_offsets(counts)[:-1])
