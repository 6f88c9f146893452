"""Apply pretrained tokenizers to whole Arrow batches.

Most tokenizers never let a token cross the space before a word. For those, a batch is split at such spaces, and
where possible before punctuation, and each distinct word is tokenized only once. This produces the same ids
several times faster. Tokenizers with no known safe split points receive the full texts.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from sightline.functions.ranges import sizes_to_offsets, runs
from sightline.llm.arrays import unpack_lists, build_string_array, unpack_strings

# Chunk sizes in bytes of text: per dictionary of distinct words, per yielded result, and per tokenizer call.
SHARED_WORDS_BYTES = 2**25
RESULT_BYTES = 2**20
CALL_BYTES = 2**13

SPACE_BYTE = 0x20
PUNCTUATION = ".,;:!?\n"
# The UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# SentencePiece's marker for a space.
SPACE_MARK = "▁"


class TokenSpans(NamedTuple):
    """Token counts for a chunk of texts, and each token's code point range in the concatenated texts."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Vocabulary(ABC):
    """A tokenizer loaded from a file on the driver and broadcast. Input texts must not be null."""

    size: int
    # Per token id: whether it is a fallback for a raw byte of an out-of-vocabulary character.
    is_fallback: np.ndarray
    # Per byte: whether it is safe to split before a space followed by this byte.
    _opens_word: np.ndarray
    # Per byte: whether it is safe to split between an ASCII letter and this byte.
    _closes_word = np.zeros(256, bool)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield each text's token ids without adding special tokens, in chunks of rows to bound memory use."""
        for chunk in runs(unpack_strings(texts)[1], SHARED_WORDS_BYTES):
            for row_slice, ids in self._encode_together(texts[chunk]):
                yield slice(
                    chunk.start + row_slice.start, chunk.start + row_slice.stop
                ), ids
            # Spark keeps idle workers alive, and each would otherwise retain the memory of its largest batch.
            pa.default_memory_pool().release_unused()

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each chunk's row slice, flattened token ids with ``end_id`` after each text, and text offsets."""
        for row_slice, id_lists in self.encode(texts):
            ids, offsets = unpack_lists(id_lists)
            yield row_slice, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    def _encode_together(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        words, first_word_indices = self._cut(self._prepared(texts))
        ids_by_word = self._encode_words(words.dictionary)
        for row_slice in runs(unpack_strings(texts)[1], RESULT_BYTES):
            offsets = first_word_indices[row_slice.start : row_slice.stop + 1]
            id_lists = ids_by_word.take(words.indices[offsets[0] : offsets[-1]])
            yield row_slice, pa.ListArray.from_arrays(
                id_lists.offsets.take(offsets - offsets[0]), id_lists.values
            )

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word produced by ``_cut``."""

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and the index of each text's first word."""
        data, text_offsets = unpack_strings(texts)
        split_points = []
        for row_slice in runs(text_offsets, RESULT_BYTES):
            start = text_offsets[row_slice.start]
            chunk = data[text_offsets[row_slice.start] : text_offsets[row_slice.stop]]
            is_split = np.zeros(len(chunk) + 1, bool)
            candidates = np.flatnonzero(chunk[1:-1] < ord("A")) + 1
            prev_byte = chunk[candidates - 1]
            curr_byte = chunk[candidates]
            is_word_start = (
                (curr_byte == SPACE_BYTE)
                & self._opens_word[chunk[candidates + 1]]
                & (prev_byte != SPACE_MARK.encode()[-1])
            )
            is_word_end = (
                self._closes_word[curr_byte]
                & (prev_byte | SPACE_BYTE >= ord("a"))
                & (prev_byte | SPACE_BYTE <= ord("z"))
            )
            is_split[candidates] = (prev_byte > SPACE_BYTE) & (
                is_word_start | is_word_end
            )
            is_split[
                text_offsets[row_slice.start + 1 : row_slice.stop + 1] - start - 1
            ] = False
            is_split[text_offsets[row_slice] - start] = True
            split_points.append(
                (start + np.flatnonzero(is_split[:-1])).astype(np.int32)
            )
        word_offsets = np.concatenate([*split_points, np.int32([len(data)])])
        return build_string_array(
            data, word_offsets
        ).dictionary_encode(), np.searchsorted(
            word_offsets, text_offsets.astype(np.int32)
        )


class JsonVocabulary(Vocabulary):
    """A vocabulary loaded from a ``tokenizers`` JSON file, with any configured truncation or padding disabled."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.size = max(vocab.values()) + 1
        self._byte_level = _is_plain_byte_level(tokenizer)
        special_tokens = [token.content for token in added_tokens.values()]
        self._opens_word = _build_word_start_mask(special_tokens) & self._byte_level
        self._closes_word = (
            np.isin(
                range(256), [*map(ord, set(PUNCTUATION).difference(*special_tokens))]
            )
            & self._byte_level
        )
        # A byte-level vocabulary represents each byte as one character.
        self._widths = np.zeros(self.size, np.int32)
        self._widths[list(vocab.values())] = list(map(len, vocab))
        self.is_fallback = np.zeros(self.size, bool)
        if self._byte_level:
            single_byte_ids = np.flatnonzero(self._widths == 1)
            self.is_fallback[single_byte_ids] = [
                tokenizer.decode([token_id]) == "�"
                for token_id in single_byte_ids.tolist()
            ]
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def spans(self, texts: pa.Array) -> Iterator[tuple[slice, TokenSpans]]:
        """Yield token character spans in chunks of rows. Tokens that share a character each span all of it."""
        if not self._byte_level:
            yield from (
                (row_slice, self._reported_spans(texts[row_slice]))
                for row_slice in runs(unpack_strings(texts)[1], RESULT_BYTES)
            )
            return
        for row_slice, id_lists in self.encode(texts):
            ids, list_offsets = unpack_lists(id_lists)
            byte_offsets = sizes_to_offsets(self._widths[ids])
            cumulative_chars = np.cumsum(
                unpack_strings(texts[row_slice])[0] & 0xC0 != 0x80, dtype=np.int32
            )
            yield row_slice, TokenSpans(
                np.diff(list_offsets),
                cumulative_chars[byte_offsets[:-1]] - 1,
                cumulative_chars[byte_offsets[1:] - 1],
            )

    def _reported_spans(self, texts: pa.Array) -> TokenSpans:
        spans_by_text, text_start = [], 0
        for text in texts.to_pylist():
            offsets = np.int64(
                self._tokenizer.value.encode(text, add_special_tokens=False).offsets
            ).reshape(-1, 2)
            starts = np.minimum(offsets[:, 0], len(text) - 1)
            spans_by_text.append(
                text_start + np.stack([starts, np.maximum(offsets[:, 1], starts + 1)])
            )
            text_start += len(text)
        return TokenSpans(
            np.int64([spans.shape[1] for spans in spans_by_text]),
            *np.hstack(spans_by_text)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._byte_level:
            return pa.array(self._ids(words), pa.list_(pa.int32()))
        # Words with a leading space can be encoded as one string, since token widths recover the word boundaries.
        data, offsets = unpack_strings(words)
        starts = offsets[:-1]
        has_second_byte = np.diff(offsets) > 1
        can_concat = (
            has_second_byte
            & (data[starts] == SPACE_BYTE)
            & self._opens_word[data[starts + has_second_byte]]
        )
        can_concat[[chunk.start for chunk in runs(offsets, CALL_BYTES)]] = False
        concatenated = build_string_array(
            data, np.append(starts[~can_concat], len(data))
        )
        ids = np.fromiter(chain.from_iterable(self._ids(concatenated)), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets).astype(
                np.int32
            ),
            ids,
        )

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        # Spark gives each task one core, so tokenizer threads would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in runs(unpack_strings(texts)[1], CALL_BYTES):
            encodings = self._tokenizer.value.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary loaded from a ``sentencepiece`` model file."""

    def __init__(self, spark: SparkSession, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = list(range(self.size))
        self.is_fallback = np.array(model.is_byte(ids)) | np.array(
            model.is_unknown(ids)
        )
        has_multiword_pieces = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.id_to_piece(ids)
        )
        adds_prefix_space = model.encode("a b") == model.encode("a") + model.encode("b")
        self._opens_word = _build_word_start_mask([]) & (
            adds_prefix_space and not has_multiword_pieces
        )
        self._model = spark.sparkContext.broadcast(model)

    def _prepared(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's implicit prefix space, so that each text's first word is handled like any other."""
        return pc.binary_replace_slice(texts, 0, 0, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        stripped_words = pc.utf8_slice_codeunits(words, 1)
        batches = (
            stripped_words[chunk].to_pylist()
            for chunk in runs(unpack_strings(words)[1], 16 * CALL_BYTES)
        )
        encoded_batches = (
            self._model.value.encode(batch, num_threads=1) for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded_batches]
        )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    return (SentencePieceVocabulary if path.endswith(".model") else JsonVocabulary)(
        spark, path
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce a text's bytes exactly and always split at the space before a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            t.content.isascii() and " " not in t.content and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )


def _build_word_start_mask(special_tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed not to start whitespace or a special token."""
    mask = np.arange(256) > SPACE_BYTE
    mask[
        [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False
    return mask
