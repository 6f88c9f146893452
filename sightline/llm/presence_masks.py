"""Build an inverted index for a shard of documents and retrieve the top k for a query, within a single task.

Each query term sets its bit in the presence masks of the documents that contain it. Documents with the same mask
share an upper bound on their score: the sum of its terms' maximum impacts in the shard. Masks are evaluated in
descending order of that bound, and the search stops at the first one that can't reach the k-th best score.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.ranges import sizes_to_offsets, expand_ranges, runs
from sightline.llm.arrays import split_on_whitespace, build_string_array, unpack_strings

DOCUMENTS_PER_SHARD = 2**14
BYTES_PER_CHUNK = 2**21
MAX_DOCUMENTS_PER_ROUND = 512
HOLDER, COUNT = np.dtype("<u2"), np.dtype("<u4")

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
TERM_TRANSLATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms and the source text index of each. ``texts`` must not contain nulls."""
    data, offsets = unpack_strings(texts)
    return split_on_whitespace(
        build_string_array(
            np.frombuffer(data.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8),
            offsets,
        )
    )


def index_shard(docs: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Build a single-row index: ascending ``doc_ids``, their ``lengths``, and postings for the vocabulary's terms.

    ``terms`` lists the terms that occur and ``documents`` their document frequencies. ``holders`` (document indices)
    and ``counts`` (term frequencies) are packed binary arrays, ordered by term.
    """
    docs = docs.sort_by("doc_id")
    lengths = []
    posting_keys = []
    counts = []
    for rows in runs(unpack_strings(docs["text"])[1], BYTES_PER_CHUNK):
        terms, text_indices = split_terms(docs["text"][rows])
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(term_ids >= 0)
        postings = np.unique_counts(
            np.int64(term_ids[in_vocab]) * DOCUMENTS_PER_SHARD
            + rows.start
            + text_indices[in_vocab]
        )
        lengths.append(np.bincount(text_indices, minlength=rows.stop - rows.start))
        posting_keys.append(postings.values)
        counts.append(postings.counts)
    order = np.argsort(np.concatenate(posting_keys), kind="stable")
    terms, doc_indices = np.divmod(
        np.concatenate(posting_keys)[order], DOCUMENTS_PER_SHARD
    )
    terms, doc_freqs = np.unique(terms, return_counts=True)
    list_cols = {
        "doc_ids": docs["doc_id"],
        "lengths": np.concatenate(lengths),
        "terms": terms,
        "documents": doc_freqs,
    }
    binary_cols = {
        "holders": doc_indices.astype(HOLDER),
        "counts": np.concatenate(counts)[order].astype(COUNT),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_cols.items()
        }
        | {name: [values.tobytes()] for name, values in binary_cols.items()}
    )


class ScoredShard:
    """Postings sorted by term and document, with their impact scores. ``sizes`` is the posting count per term."""

    def __init__(
        self,
        documents: int,
        sizes: np.ndarray,
        holders: np.ndarray,
        impacts: np.ndarray,
    ):
        self.documents = documents
        self.holders = holders
        self.impacts = impacts
        self.bounds = sizes_to_offsets(sizes)
        self.cells = np.repeat(np.arange(len(sizes)) * documents, sizes) + holders
        self.ceilings = np.zeros(len(sizes), np.int64)
        self.ceilings[sizes > 0] = np.maximum.reduceat(
            impacts, self.bounds[:-1][sizes > 0]
        )

    def best(
        self, terms: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` documents and scores of at least ``min_score``, best first. Lower indices win ties."""
        terms = terms[self.ceilings[terms] > 0]
        top_docs = scores = np.zeros(0, np.int64)
        if self.ceilings[terms].sum() < min_score:
            return top_docs, scores
        masks = self._masks(terms)
        candidates, upper_bounds = self._by_falling_maximum(masks, terms, min_score)
        start, batch_size = 0, k
        while start < len(candidates) and upper_bounds[start] >= min_score:
            batch = candidates[start : start + batch_size][
                upper_bounds[start : start + batch_size] >= min_score
            ]
            top_docs = np.append(top_docs, batch)
            scores = np.append(scores, self._scores(batch, masks, terms))
            order = np.lexsort((top_docs, -scores))[
                : min(k, np.count_nonzero(scores >= min_score))
            ]
            top_docs, scores = top_docs[order], scores[order]
            min_score = scores[-1] if len(scores) == k else min_score
            start = start + batch_size
            batch_size = min(2 * batch_size, MAX_DOCUMENTS_PER_ROUND)
        return top_docs, scores

    def _masks(self, terms: np.ndarray) -> np.ndarray:
        """Build a term presence bitmap per document, using as many 64-bit words as needed."""
        masks = np.zeros((self.documents, -(-len(terms) // 64)), "<u8")
        for position, term in enumerate(terms.tolist()):
            word, bit = divmod(position, 64)
            masks[:, word][
                self.holders[self.bounds[term] : self.bounds[term + 1]]
            ] |= np.uint64(1 << bit)
        return masks

    def _by_falling_maximum(
        self, masks: np.ndarray, terms: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents that can reach ``min_score`` and their upper bounds, grouped by mask, highest first."""
        order = np.argsort(masks[:, 0]) if masks.shape[1] == 1 else np.lexsort(masks.T)
        sorted_masks = masks[order]
        offsets = np.flatnonzero(
            np.concatenate(
                [[True], (sorted_masks[1:] ^ sorted_masks[:-1]).any(axis=1), [True]]
            )
        )
        byte_tables = (
            np.pad(self.ceilings[terms], (0, -len(terms) % 8)).reshape(-1, 8)
            @ BYTE_TO_BITS.T
        )
        upper_bounds = sum(
            table[byte]
            for table, byte in zip(
                byte_tables, sorted_masks[offsets[:-1]].view(np.uint8).T, strict=False
            )
        )
        candidate_groups = np.flatnonzero(upper_bounds >= min_score)
        candidate_groups = candidate_groups[np.argsort(-upper_bounds[candidate_groups])]
        group_indices, positions = expand_ranges(
            offsets[candidate_groups], offsets[candidate_groups + 1]
        )
        return order[positions], upper_bounds[candidate_groups][group_indices]

    def _scores(
        self, doc_indices: np.ndarray, masks: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores, reading only the postings whose mask bits are set."""
        rows, term_indices = np.nonzero(
            np.unpackbits(masks[doc_indices].view(np.uint8), axis=1, bitorder="little")
        )
        impacts = self.impacts[
            np.searchsorted(
                self.cells, terms[term_indices] * self.documents + doc_indices[rows]
            )
        ]
        return np.add.reduceat(
            impacts, np.searchsorted(rows, np.arange(len(doc_indices)))
        )
