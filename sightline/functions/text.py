"""Tokenization, feature hashing and text templates.

A word is a maximal run of Unicode letters or numbers, lowercased. Text is tokenized one Arrow batch at a
time: the regex makes a single pass over the distinct tokens, which is several times faster than running
``regexp_extract_all`` over the full text.
"""

import hashlib
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, concat_ws, lit

from sightline.functions.batches import chunk_by_bytes, chunk_by_width
from sightline.functions.ranges import sizes_to_offsets
from sightline.functions.vectors import from_matrix, normalize_rows

NON_WORD_PATTERN = re.compile(r"[^\w\n]")
TEXT_DIMENSION = 768
SLOTS_PER_WORD = 4
# Word counting uses many times the input size in memory, so tasks process text in chunks of this size.
TEXT_BYTES_PER_CHUNK = 2**19


class WordCounts(NamedTuple):
    """Sparse document-term matrix in COO format, sorted by word index.

    Text ``rows[i]`` contains ``counts[i]`` occurrences of ``vocabulary[words[i]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize a batch, returning its dictionary-encoded words in order and the row index of each."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_words = _split_tokens_into_words(encoded_tokens.dictionary)
    encoded_words = token_words.flatten().dictionary_encode()
    token_word_ids = pa.ListArray.from_arrays(
        token_words.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    row_indices = pc.list_parent_indices(tokens).take(
        pc.list_parent_indices(token_word_ids)
    )
    return (
        pa.DictionaryArray.from_arrays(
            token_word_ids.flatten(), encoded_words.dictionary
        ),
        row_indices.to_numpy(),
    )


def count_words(texts: pa.Array) -> WordCounts:
    encoded_words, row_indices = split_words(texts)
    keys, counts = np.unique(
        encoded_words.indices.to_numpy() * np.int64(len(texts)) + row_indices,
        return_counts=True,
    )
    return WordCounts(
        encoded_words.dictionary,
        keys // len(texts),
        keys % len(texts),
        counts.astype(np.float64),
    )


def words(text: Column) -> Column:
    """Tokenize text into an ordered array of words. Null text gives an empty array."""

    @arrow_udf("array<string>")
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded_words, row_indices = split_words(texts)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), encoded_words.dictionary_decode()
        )

    return tokenize_batch(text)


def hashed_word_vector(text: Column, dimension: int = TEXT_DIMENSION) -> Column:
    """Hash text into a unit vector, or return null if it contains no words.

    Uses signed feature hashing (Weinberger et al., 2009). Dot products approximate the cosine similarity of
    word counts, so they measure lexical overlap, not semantic similarity. Each word is hashed to several
    slots, which limits the impact of a collision and keeps two words from cancelling out. Weights are
    integers, so their sum doesn't depend on word order.
    """

    @arrow_udf("array<float>")
    def vectorize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_by_width(batches, dimension):
            for chunk in chunk_by_bytes(texts, TEXT_BYTES_PER_CHUNK):
                yield _hash_vectorize(chunk, dimension)

    return vectorize_batches(text)


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with ``values[name]``, falling back to the column of that name.

    Values are inserted literally, so braces and percent signs need no escaping. Nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(values.get(name, col(name)).cast("string"))
    return concat_ws("", *parts)


def _split_tokens_into_words(tokens: pa.Array) -> pa.ListArray:
    """Split each token into words. Tokens have no whitespace, so they can be cleaned as one newline-joined string."""
    lines = pc.binary_join(
        pa.ListArray.from_arrays([0, len(tokens)], tokens), pa.scalar("\n", tokens.type)
    )[0].as_py()
    cleaned = pa.array([NON_WORD_PATTERN.sub(" ", lines).replace("_", " ").lower()])
    parts = pc.split_pattern(
        pc.split_pattern(cleaned, "\n").flatten()[: len(tokens)], " "
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return pa.ListArray.from_arrays(
        np.int32(sizes_to_offsets(is_word)[parts.offsets]), parts.values.filter(is_word)
    )


def _hash_vectorize(texts: pa.Array, dimension: int) -> pa.Array:
    doc_term = count_words(texts)
    slots, weights = _hash_vocabulary(doc_term.vocabulary.to_pylist(), dimension)
    has_words = np.bincount(doc_term.rows, minlength=len(texts)) > 0
    offsets = (np.cumsum(has_words) - 1)[doc_term.rows] * dimension
    matrix = np.zeros((has_words.sum(), dimension), np.float32)
    for slot, weight in zip(slots.T, weights.T, strict=True):
        np.add.at(
            matrix.ravel(),
            offsets + slot[doc_term.words],
            np.float32(weight[doc_term.words] * doc_term.counts),
        )
    return from_matrix(normalize_rows(matrix), has_words)


def _hash_vocabulary(
    vocabulary: list[str], dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word to one slot per equal-sized vector segment, with a signed weight of magnitude 64 to 71."""
    digests = b"".join(
        hashlib.blake2b(word.encode(), digest_size=8 * SLOTS_PER_WORD).digest()
        for word in vocabulary
    )
    slot_hashes, signs = (
        np.frombuffer(digests, "<i4").reshape(-1, 2, SLOTS_PER_WORD).swapaxes(0, 1)
    )
    segment_size = dimension // SLOTS_PER_WORD
    return slot_hashes % segment_size + segment_size * np.arange(
        SLOTS_PER_WORD
    ), np.copysign(64 + signs % 8, signs)
