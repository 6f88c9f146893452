"""Size-based chunking of Arrow batches.

Spark's batches contain up to 10,000 rows, which can use a lot of memory with long texts or wide vectors.
"""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

# Approximate number of vector elements a task produces per chunk.
MAX_ELEMENTS_PER_CHUNK = 2**18

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, pa.Table)


def chunk_by_bytes(batch: Rows, max_bytes: int) -> Iterator[Rows]:
    """Yield zero-copy slices of at most ``max_bytes``, in order. An oversized row is yielded on its own."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
        return
    midpoint = len(batch) // 2
    for half in (batch[:midpoint], batch[midpoint:]):
        yield from chunk_by_bytes(half, max_bytes)


def chunk_by_width(batches: Iterable[pa.Array], width: int) -> Iterator[pa.Array]:
    """Yield slices in order, sized to bound the output when each value expands to ``width`` elements."""
    chunk_size = max(1, MAX_ELEMENTS_PER_CHUNK // width)
    return (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )
