"""Top-k inner product search between one block of queries and one block of items, within a single task.

Items are sorted by norm and split into buckets. To enter a query's top k, an item needs a cosine similarity of at
least the query's k-th best score divided by the product of the query's norm and the bucket's maximum norm. This local
threshold determines, per query and bucket, how candidates are generated before exact scoring:

- above 1, the bucket is skipped;
- if it is high, only items whose direction agrees on the query's largest coordinates are candidates;
- otherwise every item with a large enough norm is a candidate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.ranges import expand_ranges
from sightline.functions.vectors import normalize_rows
from sightline.llm.arrays import unpack_lists

NORM_RATIO = 0.9
MIN_BUCKET_ROWS = 32
MAX_BUCKET_ROWS = 1024
QUERIES_PER_BATCH = 256
FOCUS_COORDINATES = 8
# Below this local threshold, coordinate pruning removes too few candidates to beat one matrix multiplication.
COORDINATE_PRUNING_THRESHOLD = 0.9
# Bounds are widened by this tolerance so that rounding errors never prune a true result.
EPSILON = 1e-9
EXACT_DOUBLE_LIMIT = 2**52
MAX_SCORE = 2**63 - 1


class BlockSearch:
    """Top-k search over tables with ``id``, ``vector`` and ``norm``. Queries may set a minimum score in ``floor``."""

    def __init__(self, queries: pa.Table, items: pa.Table, k: int, skip_own_id: bool):
        self.queries, self.k = queries, k
        self.items = items = items.sort_by(
            [("norm", "descending"), ("id", "ascending")]
        )
        self.query_norms = queries["norm"].to_numpy()
        self.item_norms = items["norm"].to_numpy()
        self.query_vectors, self.item_vectors = _to_padded_matrices(
            queries["vector"], items["vector"]
        )
        self.score_type = self.query_vectors.dtype
        self.lowest = -MAX_SCORE if self.score_type == np.int64 else -np.inf
        may_lose_precision = (
            self.query_norms.max(initial=0) * self.item_norms.max(initial=0)
            >= EXACT_DOUBLE_LIMIT
        )
        compute_dtype = (
            object if self.score_type == np.int64 and may_lose_precision else float
        )
        self.query_vectors = self.query_vectors.astype(compute_dtype)
        self.item_vectors = self.item_vectors.astype(compute_dtype)

        # Ids are compared by rank. The index len(items) is a sentinel for an unfilled top-k entry.
        ids = pc.unique(items["id"]).sort()
        self.id_ranks = np.append(pc.index_in(items["id"], ids).to_numpy(), len(ids))
        self.own_ranks = np.where(
            skip_own_id, pc.index_in(queries["id"], ids).fill_null(-1).to_numpy(), -1
        )
        self.best_items = np.full((len(queries), k), len(items))
        self.best_scores = np.full((len(queries), k), self.lowest, self.score_type)
        if "floor" in queries.column_names:
            self.best_scores[:] = queries["floor"].to_numpy()[:, None]

    @property
    def thresholds(self) -> np.ndarray:
        return self.best_scores[:, -1]

    def lengths_needed(self) -> np.ndarray:
        """Return the minimum item norm needed to reach each query's threshold."""
        min_norms = np.zeros(len(self.queries))
        has_bound = (self.thresholds > 0) & (self.query_norms > 0)
        return np.divide(self.thresholds, self.query_norms, min_norms, where=has_bound)

    def run(self) -> "BlockSearch":
        for bucket in self._buckets():
            min_norms = self.lengths_needed()
            max_norm = self.item_norms[bucket.start] * (1 + EPSILON)
            active_rows = np.flatnonzero(min_norms <= max_norm)
            if not active_rows.size:
                break
            active_rows = active_rows[np.argsort(min_norms[active_rows])]
            min_cosines = min_norms / (max_norm or 1)
            low, high = np.split(
                active_rows,
                [
                    np.searchsorted(
                        min_cosines[active_rows], COORDINATE_PRUNING_THRESHOLD
                    )
                ],
            )
            for rows in _iter_batches(low):
                self._by_length(rows, bucket, min_norms[rows[0]])
            if high.size:
                self._by_coordinates(high, bucket, min_cosines)
        return self

    def leaders(self, *query_columns: str) -> pa.Table:
        rows, ranks = np.nonzero(self.best_items < len(self.items))
        query_arrays = self.queries.select([*query_columns, "id"]).take(rows).columns
        result_arrays = [
            self.items["id"].take(self.best_items[rows, ranks]),
            self.best_scores[rows, ranks],
        ]
        return pa.table(
            query_arrays + result_arrays,
            [*query_columns, "query_id", "item_id", "score"],
        )

    def _buckets(self) -> Iterator[slice]:
        start, negated_norms = 0, -self.item_norms
        while start < len(negated_norms):
            num_similar = (
                np.searchsorted(
                    negated_norms, negated_norms[start] * NORM_RATIO, "right"
                )
                - start
            )
            stop = min(
                start + int(np.clip(num_similar, MIN_BUCKET_ROWS, MAX_BUCKET_ROWS)),
                len(negated_norms),
            )
            yield slice(start, stop)
            start = stop

    def _by_length(self, rows: np.ndarray, bucket: slice, min_norm: float) -> None:
        num_candidates = np.count_nonzero(
            self.item_norms[bucket] * (1 + EPSILON) >= min_norm
        )
        candidates = slice(bucket.start, bucket.start + num_candidates)
        scores = self._scores(
            self.query_vectors[rows] @ self.item_vectors[candidates].T
        )
        thresholds = self.thresholds[rows, None]
        if (
            num_candidates > self.k
            and np.count_nonzero(scores >= thresholds) > len(rows) * self.k
        ):
            masked_scores = np.where(
                self.id_ranks[candidates] == self.own_ranks[rows, None],
                self.lowest,
                scores,
            )
            thresholds = np.maximum(
                thresholds, np.partition(masked_scores, -self.k)[:, [-self.k]]
            )
        batch_indices, items = np.nonzero(scores >= thresholds)
        self._offer(
            rows[batch_indices], bucket.start + items, scores[batch_indices, items]
        )

    def _by_coordinates(
        self, query_rows: np.ndarray, bucket: slice, min_cosines: np.ndarray
    ) -> None:
        """Find candidates by a range scan on each query's largest coordinate, then filter on the next largest ones."""
        unit_items = normalize_rows(self.item_vectors[bucket].astype(float))
        sorted_items = np.argsort(unit_items.T)
        # Coordinates lie in [-1, 1], so shifting successive lists by 4 concatenates them into one sorted array.
        shifts = 4 * np.arange(unit_items.shape[1])
        sorted_values = (
            np.take_along_axis(unit_items.T, sorted_items, 1) + shifts[:, None]
        ).ravel()
        for rows in _iter_batches(query_rows):
            unit_queries = normalize_rows(self.query_vectors[rows].astype(float))
            top_dims = np.argsort(-np.abs(unit_queries))[:, :FOCUS_COORDINATES]
            lower, upper = _compute_coordinate_bounds(
                np.take_along_axis(unit_queries, top_dims, 1), min_cosines[rows, None]
            )
            starts = np.searchsorted(
                sorted_values, lower[:, 0] + shifts[top_dims[:, 0]], "left"
            )
            stops = np.searchsorted(
                sorted_values, upper[:, 0] + shifts[top_dims[:, 0]], "right"
            )
            batch_indices, entries = expand_ranges(starts, stops)
            items = sorted_items.ravel()[entries]
            for dim_rank in range(1, top_dims.shape[1]):
                values = unit_items[items, top_dims[batch_indices, dim_rank]]
                in_bounds = (lower[batch_indices, dim_rank] <= values) & (
                    values <= upper[batch_indices, dim_rank]
                )
                batch_indices = batch_indices[in_bounds]
                items = items[in_bounds]
            for pairs in _iter_batches(np.arange(len(items)), 8 * MAX_BUCKET_ROWS):
                query_indices = rows[batch_indices[pairs]]
                candidates = bucket.start + items[pairs]
                products = (
                    self.query_vectors[query_indices] * self.item_vectors[candidates]
                ).sum(axis=1)
                self._offer(query_indices, candidates, self._scores(products))

    def _scores(self, products: np.ndarray) -> np.ndarray:
        if products.dtype == object and np.abs(products).max(initial=0) > MAX_SCORE:
            raise OverflowError(
                "an inner product doesn't fit a bigint; scale the vectors down or cast them to double"
            )
        return products.astype(self.score_type, copy=False)

    def _offer(self, rows: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into each query's top k."""
        thresholds = self.thresholds[rows]
        ranks = self.id_ranks[items]
        wins_tie = (scores == thresholds) & (
            ranks < self.id_ranks[self.best_items[rows, -1]]
        )
        accepted = ((scores > thresholds) | wins_tie) & (ranks != self.own_ranks[rows])
        updated_rows = np.unique(rows[accepted])
        rows = np.append(rows[accepted], updated_rows.repeat(self.k))
        items = np.append(items[accepted], self.best_items[updated_rows])
        scores = np.append(scores[accepted], self.best_scores[updated_rows])
        order = np.lexsort((self.id_ranks[items], -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.best_items[updated_rows], self.best_scores[updated_rows] = (
            items[top_k],
            scores[top_k],
        )


def _compute_coordinate_bounds(
    coordinates: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each coordinate's bounds over all unit vectors whose cosine with the query is at least ``min_cosines``."""
    angles = np.arccos(np.clip(coordinates, -1, 1))
    margin = np.arccos(min_cosines - EPSILON)
    return (
        np.cos(np.minimum(angles + margin, np.pi)) - EPSILON,
        np.cos(np.maximum(angles - margin, 0)) + EPSILON,
    )


def _iter_batches(
    rows: np.ndarray, batch_size: int = QUERIES_PER_BATCH
) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to a common width."""
    unpacked = [unpack_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in unpacked)
    for values, offsets in unpacked:
        matrix = np.zeros((len(offsets) - 1, width), values.dtype)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        yield matrix
