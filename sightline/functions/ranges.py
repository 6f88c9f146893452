"""NumPy helpers for contiguous index ranges, such as those defined by a list array's offsets."""

from collections.abc import Iterator

import numpy as np


def runs(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows spanning at most ``max_size`` elements, given ascending ``offsets``.

    An oversized row is yielded on its own.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts)[1:], strict=True))
