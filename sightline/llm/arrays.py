"""Arrow and NumPy helpers for work inside a task."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, uncopied, and the offsets at which each starts and the last ends."""
    _, offsets, data = texts.buffers()
    kind = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, kind, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists of numbers, and the offsets at which each list starts and the last ends."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def unpack_binaries(values: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The same for binary values that each hold numbers of one ``kind``."""
    data, bounds = unpack_strings(values)
    return data.view(kind), bounds // kind.itemsize


def compute_checksums(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """The CRC-32 of each range of ``ids``, taken as little-endian unsigned 32-bit integers."""
    ranges = zip(starts.tolist(), stops.tolist(), strict=True)
    return pa.array(
        [zlib.crc32(ids[start:stop].astype("<u4")) for start, stop in ranges],
        pa.int64(),
    )


def build_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """UTF-8 bytes cut into strings at ``bounds``, uncopied."""
    offsets = pa.py_buffer(bounds.astype(np.int32, copy=False))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def build_binary_array(numbers: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Numbers cut into binary values at ``bounds``, uncopied. ``binary_parts`` undoes it."""
    return build_string_array(numbers, bounds * numbers.itemsize).view(pa.binary())


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What lies between ASCII white space in reading order, and the text that each piece comes from."""
    pieces = pc.ascii_split_whitespace(texts)
    is_filled = pc.greater(pc.binary_length(pieces.flatten()), 0)
    return (
        pieces.flatten().filter(is_filled),
        pc.list_parent_indices(pieces).filter(is_filled).to_numpy(),
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
