"""Compute a sequence packing plan from the histogram of piece lengths alone (Krell et al., 2021).

The cost depends on the window size, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Repeat counts are rounded afterwards, so a fit within a fraction of a piece is as good as an exact one.
PIECE_TOLERANCE = 0.5
RELATIVE_TOLERANCE = 1e-7
LINEAR_DEPENDENCE_TOLERANCE = 1e-8
MAX_COMBINATIONS = 2**23
UPDATES_PER_MERGE = 64


class Slot(NamedTuple):
    """Space reserved for ``pieces`` pieces of one ``length`` in consecutive sequences with the same layout.

    The slot holds the pieces of that length numbered from ``first``. With all sequences concatenated, its
    n-th piece starts at ``position + n // abreast * window + n % abreast * length``.
    """

    length: int
    first: int
    pieces: int
    abreast: int
    position: int


class PackingStrategy(NamedTuple):
    """A sequence layout, as piece counts by length, and the number of sequences that use it."""

    lengths: Counter
    repeats: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.lengths.items())


def plan_slots(histogram: np.ndarray, depth: int, max_padding: int) -> list[Slot]:
    """Allocate slots for all pieces. ``histogram`` holds the piece count for each length from 0 to the window size.

    Pieces that even the greedy step can't pack within ``max_padding`` are concatenated and split at sequence
    boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    strategies = [*pack_least_squares(remaining, depth), *pack_greedy(remaining)]
    slots = []
    assigned_counts = Counter()
    position = 0

    def add_slot(
        length: int, num_pieces: int, pieces_per_sequence: int, start: int
    ) -> int:
        slots.append(
            Slot(
                length, assigned_counts[length], num_pieces, pieces_per_sequence, start
            )
        )
        assigned_counts[length] += num_pieces
        return start + length * pieces_per_sequence

    for strategy in strategies:
        if window - strategy.filled <= max_padding:
            start = position
            for length, count in sorted(strategy.lengths.items(), reverse=True):
                start = add_slot(length, count * strategy.repeats, count, start)
            position += strategy.repeats * window
    for length in range(window, 0, -1):
        if num_pieces := int(histogram[length]) - assigned_counts[length]:
            position = add_slot(length, num_pieces, num_pieces, position)
    return slots


def pack_least_squares(remaining: np.ndarray, depth: int) -> Iterator[PackingStrategy]:
    """Yield exact-fit strategies from rounded least-squares counts, capped by and subtracted from ``remaining``."""
    combinations = find_exact_fit_combinations(
        np.flatnonzero(remaining), len(remaining) - 1, depth
    )
    repeats = nonnegative_least_squares(combinations, remaining)
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(np.rint(repeats))
    ]:
        lengths = Counter(length for length in combinations[index].tolist() if length)
        if (
            strategy := _allocate_pieces(remaining, lengths, round(repeats[index]))
        ).repeats:
            yield strategy


def pack_greedy(remaining: np.ndarray) -> Iterator[PackingStrategy]:
    """Pack all of ``remaining`` in place, longest fitting piece first, repeating each strategy as often as possible."""
    while remaining.any():
        capacity, lengths = len(remaining) - 1, Counter()
        while (
            candidates := np.flatnonzero(remaining[: min([capacity + 1, *lengths])])
        ).size:
            length = int(candidates[-1])
            lengths[length] = min(int(remaining[length]), capacity // length)
            capacity -= length * lengths[length]
        yield _allocate_pieces(remaining, lengths, int(remaining.max()))


def find_exact_fit_combinations(
    lengths: np.ndarray, window: int, depth: int
) -> np.ndarray:
    """Return all combinations of up to ``depth`` lengths that sum to ``window``, as descending, zero-padded rows."""
    choices = np.append(0, lengths)
    rows = np.empty((1, 0), np.int32)
    capacity = np.array([window])
    for remaining_depth in range(depth, 0, -1):
        max_lengths = np.minimum(capacity, rows.min(axis=1, initial=window))
        starts = np.searchsorted(choices, -(-capacity // remaining_depth))
        sizes = np.maximum(np.searchsorted(choices, max_lengths, "right") - starts, 0)
        if sizes.sum() > MAX_COMBINATIONS:
            raise ValueError(
                f"a window of {window} has too many combinations of {depth} lengths; lower the depth"
            )
        parents = np.repeat(np.arange(len(rows)), sizes)
        chosen = choices[
            np.arange(len(parents)) + (starts + sizes - np.cumsum(sizes))[parents]
        ]
        rows = np.column_stack([rows[parents], chosen.astype(np.int32)])
        capacity = capacity[parents] - chosen
    return rows


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the non-negative repeat count per combination that minimises squared error against the histogram.

    This is the active-set method of Lawson and Hanson (1974). It uses no more combinations than there are
    lengths, so rounding affects few pieces regardless of the total count.
    """
    repeats = np.zeros(len(combinations))
    basis = _Basis(combinations, histogram)
    tolerance = max(PIECE_TOLERANCE, RELATIVE_TOLERANCE * histogram.max())
    lengths_by_position = np.ascontiguousarray(combinations.T, np.intp)
    current = basis.solution.copy()
    for _ in range(3 * len(combinations)):
        residual = basis.missing(current)
        gains = sum(residual[lengths] for lengths in lengths_by_position)
        best_index = int(gains.argmax())
        if gains[best_index] <= tolerance or not basis.add(
            best_index, gains[best_index]
        ):
            break
        while (negative := np.flatnonzero(basis.solution < 0)).size:
            step_sizes = current[negative] / (
                current[negative] - basis.solution[negative]
            )
            current = np.maximum(
                current + step_sizes.min() * (basis.solution - current), 0
            )
            basis.remove(negative[step_sizes.argmin()])
        current = basis.solution.copy()
    repeats[basis.members[basis.members >= 0]] = current[basis.members >= 0]
    return repeats


class _Basis:
    """The combinations in use, with their unconstrained least-squares ``solution``.

    Adding or removing a combination is a rank-one update to the inverse Gram matrix. Updates are buffered and
    merged in batches, which is much faster than rewriting the matrix each time.
    """

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        capacity = np.count_nonzero(histogram) + 1
        self.combinations = combinations
        self.histogram = histogram
        self.members = np.full(capacity, -1)
        self.solution = np.zeros(capacity)
        self._inverse = np.zeros((capacity, capacity))
        self._vectors = np.zeros((UPDATES_PER_MERGE, capacity))
        self._factors = []

    def missing(self, repeats: np.ndarray) -> np.ndarray:
        """Return the residual piece count per length, given the repeat counts of the basis members."""
        rows = self.combinations[self.members]
        return self.histogram - self._pieces(rows, np.repeat(repeats, rows.shape[1]))

    def add(self, combination_index: int, gain: float) -> bool:
        """Add a combination to the basis. Return False if it is linearly dependent or the basis is full."""
        piece_counts = self._pieces(self.combinations[combination_index])
        free_index = self.members.argmin()
        dot_products = piece_counts[self.combinations[self.members]].sum(axis=1) * (
            self.members >= 0
        )
        nonzero_indices = np.flatnonzero(dot_products)
        direction = -self._inverse_times(nonzero_indices, dot_products[nonzero_indices])
        schur_complement = piece_counts @ piece_counts + dot_products @ direction
        if (
            schur_complement < LINEAR_DEPENDENCE_TOLERANCE
            or self.members[free_index] >= 0
        ):
            return False
        direction[free_index], self.members[free_index] = 1, combination_index
        self.solution += direction * gain / schur_complement
        self._update(direction, 1 / schur_complement)
        return True

    def remove(self, index: int) -> None:
        column = self._inverse_times(np.array([index]), np.ones(1))
        self.solution -= column * self.solution[index] / column[index]
        self.solution[index], self.members[index] = 0, -1
        self._update(column, -1 / column[index])

    def _pieces(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        counts = np.bincount(rows.ravel(), weights, len(self.histogram)).astype(float)
        counts[0] = 0
        return counts

    def _inverse_times(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        pending = self._vectors[: len(self._factors)]
        product = (
            values @ self._inverse[indices]
            + (pending[:, indices] @ values * self._factors) @ pending
        )
        return product * (self.members >= 0)

    def _update(self, vector: np.ndarray, factor: float) -> None:
        self._vectors[len(self._factors)] = vector
        self._factors.append(factor)
        if len(self._factors) == UPDATES_PER_MERGE:
            self._inverse += self._vectors.T * self._factors @ self._vectors
            self._factors = []


def _allocate_pieces(
    remaining: np.ndarray, lengths: Counter, max_repeats: int
) -> PackingStrategy:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in lengths.items()),
    )
    for length, count in lengths.items():
        remaining[length] -= count * repeats
    return PackingStrategy(lengths, repeats)
