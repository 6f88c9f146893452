"""Score a block of queries against a block of items within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.ranges import sizes_to_offsets, expand_ranges, runs
from sightline.functions.text import WordCounts, count_words
from sightline.functions.vectors import to_matrix, normalize_rows
from sightline.search.blocks import Matches, iter_query_batches

QUERY = "_query"
ITEM = "_item"

# Scores equal to nine decimal places are ties, so that floating-point noise never affects the ranking.
SCORE_ROUNDING_SCALE = 1e9
MIN_SCORE = np.finfo(np.float64).min
# A task caches each query's running top-k scores only if the total across queries is within this limit.
MAX_CACHED_SCORES = 2**22

POSTINGS_PER_STEP = 2**20
# Above this many possible pairs per posting, sorting the postings is cheaper than summing them in a dense array.
SPARSITY_THRESHOLD = 16


class TopKSelector:
    """Selects each query's top ``k`` items in a block, pruning those already outranked by earlier blocks."""

    def __init__(self, query_count: int, k: int):
        self.k = k
        self.floor = np.full(query_count, MIN_SCORE)
        self.best = (
            np.full((query_count, k), MIN_SCORE)
            if 0 < query_count * k <= MAX_CACHED_SCORES
            else None
        )

    def pick(self, query_rows: np.ndarray, scores: np.ndarray) -> Matches:
        """Select the top ``k`` from each row of ``scores``, breaking ties by lowest item index."""
        item_count = scores.shape[1]
        if item_count > self.k:
            kth_best = np.partition(scores, -self.k, axis=1)[:, -self.k]
            self.floor[query_rows] = np.maximum(self.floor[query_rows], kth_best)
        thresholds = self.floor[query_rows, None] - 1 / SCORE_ROUNDING_SCALE
        rows, items = np.divmod(np.flatnonzero(scores >= thresholds), item_count)
        return self._without_surplus(query_rows, rows, items, scores[rows, items])

    def pick_listed(
        self,
        query_rows: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
        scores: np.ndarray,
    ) -> Matches:
        """Like ``pick``, for sparse query-item pairs. ``rows`` holds ascending indices into ``query_rows``."""
        by_query = np.split(
            scores, np.searchsorted(rows, np.arange(1, len(query_rows)))
        )
        kth_best = [
            np.partition(group, -self.k)[-self.k] if len(group) > self.k else -np.inf
            for group in by_query
        ]
        self.floor[query_rows] = thresholds = np.maximum(
            self.floor[query_rows], kth_best
        )
        selected = np.flatnonzero(scores >= thresholds[rows] - 1 / SCORE_ROUNDING_SCALE)
        return self._without_surplus(
            query_rows, rows[selected], items[selected], scores[selected]
        )

    def _without_surplus(
        self,
        query_rows: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
        scores: np.ndarray,
    ) -> Matches:
        tied = np.flatnonzero(np.bincount(rows)[rows] > self.k)
        tied = tied[
            np.lexsort(
                (items[tied], -np.rint(scores[tied] * SCORE_ROUNDING_SCALE), rows[tied])
            )
        ]
        beyond_k = tied[
            np.arange(len(tied)) - np.searchsorted(rows[tied], rows[tied]) >= self.k
        ]
        rows, items, scores = (
            np.delete(column, beyond_k) for column in (rows, items, scores)
        )
        if self.best is not None:
            self._remember(query_rows, rows, scores)
        return Matches(query_rows[rows], items, scores)

    def _remember(
        self, query_rows: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Raise each threshold to the k-th best score across all blocks, so that small blocks emit few matches."""
        block_scores = np.full((len(query_rows), self.k), MIN_SCORE)
        block_scores[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = scores
        best = np.partition(
            np.hstack([self.best[query_rows], block_scores]), self.k, axis=1
        )[:, self.k :]
        self.best[query_rows], self.floor[query_rows] = best, np.maximum(
            self.floor[query_rows], best[:, 0]
        )


class VectorMatcher:
    """Finds the items with the highest, or lowest, dot product or cosine similarity."""

    def __init__(self, queries: pa.Table, k: int, cosine: bool, lowest: bool):
        self.cosine = cosine
        self.sign = -1 if lowest else 1
        self.queries = self.sign * self._matrix(queries[QUERY])
        self.leaders = TopKSelector(queries.num_rows, k)

    def match(self, query_rows: np.ndarray, items: pa.Table) -> Iterator[Matches]:
        matrix = self._matrix(items[ITEM])
        batch_matches = [
            self.leaders.pick(batch, self.queries[batch] @ matrix.T)
            for batch in iter_query_batches(query_rows, len(matrix))
        ]
        matches = joined(batch_matches)
        yield matches._replace(scores=self.sign * matches.scores + 0.0)

    def _matrix(self, vectors: pa.ChunkedArray) -> np.ndarray:
        matrix = to_matrix(vectors)
        return normalize_rows(matrix) if self.cosine else matrix


class WordMatcher:
    """Finds the texts with the highest positive cosine similarity of word counts.

    A per-block inverted index maps each word to the texts containing it, so only pairs that share a word are scored.
    """

    def __init__(self, queries: pa.Table, k: int):
        query_terms = count_words(queries[QUERY].combine_chunks())
        by_query = np.argsort(query_terms.rows, kind="stable")
        self.vocabulary = query_terms.vocabulary
        self.words = query_terms.words[by_query]
        self.counts = query_terms.counts[by_query]
        self.starts = np.searchsorted(
            query_terms.rows[by_query], np.arange(queries.num_rows + 1)
        )
        self.lengths = _l2_norms(query_terms, queries.num_rows)
        self.leaders = TopKSelector(queries.num_rows, k)

    def match(self, query_rows: np.ndarray, items: pa.Table) -> Iterator[Matches]:
        item_terms = count_words(items[ITEM].combine_chunks())
        item_norms = _l2_norms(item_terms, items.num_rows)
        shared_words = (
            pc.index_in(self.vocabulary, item_terms.vocabulary).fill_null(-1).to_numpy()
        )
        word_starts, word_stops = (
            np.searchsorted(item_terms.words, shared_words, side)
            for side in ("left", "right")
        )

        def match_batch(batch: np.ndarray) -> Matches:
            query_idx, entries = expand_ranges(
                self.starts[batch], self.starts[batch + 1]
            )
            starts = word_starts[self.words[entries]]
            stops = word_stops[self.words[entries]]
            pairs, dots = np.zeros(0, np.int64), np.zeros(0)
            for chunk in runs(sizes_to_offsets(stops - starts), POSTINGS_PER_STEP):
                entry_idx, postings = expand_ranges(starts[chunk], stops[chunk])
                chunk_pairs = (query_idx[chunk] * items.num_rows)[
                    entry_idx
                ] + item_terms.rows[postings]
                products = (
                    self.counts[entries[chunk]][entry_idx] * item_terms.counts[postings]
                )
                pairs, dots = _sum_by_index(
                    np.append(pairs, chunk_pairs), np.append(dots, products)
                )
            rows, texts = np.divmod(pairs, items.num_rows)
            return self.leaders.pick_listed(
                batch,
                rows,
                texts,
                dots / (self.lengths[batch][rows] * item_norms[texts]),
            )

        yield joined(
            [
                match_batch(batch)
                for batch in iter_query_batches(query_rows, items.num_rows)
            ]
        )


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices in ascending order and the sum of ``values`` for each. Values must be positive.

    Sparse indices are grouped by sorting; dense ones go straight to ``bincount``.
    """
    if indices.max(initial=0) > SPARSITY_THRESHOLD * len(indices):
        distinct, inverse = np.unique(indices, return_inverse=True)
        return distinct, np.bincount(inverse, values)
    sums = np.bincount(indices, values)
    distinct = np.flatnonzero(sums > 0)
    return distinct, sums[distinct]


def _l2_norms(counts: WordCounts, text_count: int) -> np.ndarray:
    """Return the L2 norm of each text's word counts, or 1 for a text with no words, which matches nothing anyway."""
    return np.sqrt(
        np.maximum(np.bincount(counts.rows, counts.counts**2, text_count), 1)
    )


def joined(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts, strict=True)))
