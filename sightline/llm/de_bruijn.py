"""Represent a block of texts as walks through the corpus's De Bruijn graph, within a single task.

An edge is a window of k words, from the node of its first k - 1 words to the node of its last k - 1. A node is a
junction unless all its occurrences have the same preceding word and the same following word, with a text boundary
treated as a sentinel word. The graph doesn't branch between junctions, so a text that enters such a path follows
it to the end (Minkin et al., 2017).
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from sightline.functions.ranges import expand_ranges
from sightline.llm.arrays import (
    build_binary_array,
    unpack_binaries,
    split_on_whitespace,
    find_run_starts,
    unpack_strings,
)

# An occurrence is packed into one integer: node id within its bucket (high bits) and context hash (low bits).
OCCURRENCE_DTYPE = np.dtype("<u8")
HALF_BITS = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PATH_KEY_BYTES = 16


class Walks:
    """The ordered nodes visited by each text. Texts shorter than ``window`` have no edges and are skipped."""

    def __init__(self, texts: pa.Array, window: int, buckets: int):
        self.window = window
        self.words, text_indices = split_on_whitespace(texts)
        self.word_hashes = _hash_words(self.words)
        self.bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        self.owners, self.places = expand_ranges(
            starts, starts + np.where(sizes < window, 0, sizes - window + 2)
        )
        self.is_first = np.diff(self.owners, prepend=-1) > 0
        self.is_last = np.roll(self.is_first, -1)
        self.node_hashes = _rolling_hash(self.word_hashes, window - 1)[self.places]
        self.nodes = self.node_hashes % np.uint64(buckets << HALF_BITS)

    def sightings(self) -> dict[str, pa.Array]:
        """Return the packed node occurrences (``sightings``) for each ``bucket``, keeping at most two per node."""
        prev_hashes = np.where(self.is_first, 0, self.word_hashes[self.places - 1])
        next_hashes = np.where(
            self.is_last,
            0,
            self.word_hashes.take(self.places + self.window - 1, mode="clip"),
        )
        order = np.argsort(self.nodes)
        nodes = self.nodes[order]
        contexts = _contexts(prev_hashes, next_hashes)[order]
        starts = find_run_starts(nodes)
        min_max = np.column_stack(
            [
                np.minimum.reduceat(contexts, starts),
                np.maximum.reduceat(contexts, starts),
            ]
        )
        keep_mask = np.column_stack(
            [np.ones(len(starts), bool), min_max[:, 0] < min_max[:, 1]]
        )
        nodes = np.repeat(nodes[starts], 1 + keep_mask[:, 1])
        starts = find_run_starts(nodes >> HALF_BITS)
        payloads = build_binary_array(
            nodes << HALF_BITS | min_max[keep_mask], np.append(starts, len(nodes))
        )
        return {
            "bucket": pa.array(np.int64(nodes[starts] >> HALF_BITS)),
            "sightings": payloads,
        }

    def visits(
        self, junctions: pa.Array | None
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Split the walks at ``junctions`` (at every node if None) and return each segment's text index and columns.

        The columns are the ``start`` and ``stop`` word offsets, hashes of the first edge (``head``) and last edge
        (``tail``), and ``spelling``, a cryptographic digest of the words in exactly that range.
        """
        is_split = (
            True
            if junctions is None
            else np.asarray(pc.is_in(self.nodes.view(np.int64), junctions))
        )
        heads = np.flatnonzero((is_split | self.is_first) & ~self.is_last)
        tails = np.flatnonzero((is_split | self.is_last) & ~self.is_first) - 1
        text_indices = self.owners[heads]
        starts = self.places[heads]
        stops = self.places[tails] + self.window
        data, offsets = unpack_strings(pc.binary_join_element_wise(self.words, "", " "))
        byte_ranges = zip(
            offsets[starts].tolist(), offsets[stops].tolist(), strict=True
        )
        digests = [
            blake2b(data[start:stop], digest_size=PATH_KEY_BYTES).digest()
            for start, stop in byte_ranges
        ]
        return text_indices, {
            "start": starts - self.bounds[text_indices],
            "stop": stops - self.bounds[text_indices],
            "head": self._edges_from(heads),
            "tail": self._edges_from(tails),
            "spelling": pa.array(digests, pa.binary()),
        }

    def _edges_from(self, node_indices: np.ndarray) -> np.ndarray:
        last_word_hashes = self.word_hashes[self.places[node_indices] + self.window - 1]
        return (
            self.node_hashes[node_indices] * HASH_MULTIPLIER + last_word_hashes
        ).view(np.int64)


def junctions_of_bucket(parcels: pa.Table) -> pa.Table:
    """Return the ``junctions`` at which to split each ``block``, given all blocks' occurrences for one bucket."""
    occurrences, bounds = unpack_binaries(
        parcels["sightings"].combine_chunks(), OCCURRENCE_DTYPE
    )
    sorted_occurrences = np.sort(occurrences)
    bit_diffs = sorted_occurrences[1:] ^ sorted_occurrences[:-1]
    junction_ids = (
        sorted_occurrences[1:][(bit_diffs > 0) & (bit_diffs >> HALF_BITS == 0)]
        >> HALF_BITS
    )
    match_indices = np.flatnonzero(
        np.asarray(pc.is_in(occurrences >> HALF_BITS, pa.array(junction_ids)))
    )
    nodes = parcels["bucket"][0].as_py() << HALF_BITS | np.int64(
        occurrences[match_indices] >> HALF_BITS
    )
    offsets = np.int32(np.searchsorted(match_indices, bounds))
    block_junctions = pa.table(
        {
            "block": parcels["block"],
            "junctions": pa.ListArray.from_arrays(offsets, nodes),
        }
    )
    return block_junctions.filter(np.diff(offsets) > 0)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.view(pa.binary()).dictionary_encode()
    vocab_hashes = map(
        xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(vocab_hashes, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    combined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset in range(width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return combined


def _contexts(prev_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    return (prev_hashes * HASH_MULTIPLIER + next_hashes) >> HALF_BITS
