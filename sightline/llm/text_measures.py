"""Counts and tokenizer statistics of a batch of texts, inside a task."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.ranges import expand_ranges, runs
from sightline.llm.arrays import unpack_lists, find_run_starts, unpack_strings
from sightline.llm.vocabularies import RESULT_BYTES, Vocabulary

WHITESPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
NO_SCRIPT = "NONE"
WINDOW_TOKENS = 48

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_COLUMNS = (
    "chars_per_token",
    "fallback_share",
    "token_entropy",
    "window_entropy",
)
METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} array<double>" for name in FERTILITY_COLUMNS),
    ]
)


def measure_texts(
    texts: pa.Array, vocabularies: Sequence[Vocabulary]
) -> dict[str, pa.Array]:
    """The ``MEASURES`` of texts without nulls. The lists have one entry per vocabulary."""
    parts = [texts[rows] for rows in runs(unpack_strings(texts)[1], RESULT_BYTES)]
    columns = dict(
        zip(
            COUNT_COLUMNS,
            np.hstack([_compute_counts(part) for part in parts]),
            strict=True,
        )
    )
    columns["script"] = pa.concat_arrays(
        [_detect_dominant_scripts(part) for part in parts]
    )
    by_vocabulary = [
        np.hstack(
            [
                _compute_fertility(texts[rows], ids, vocabulary)
                for rows, ids in vocabulary.encode(texts)
            ]
        )
        for vocabulary in vocabularies
    ]
    offsets = len(vocabularies) * np.arange(len(texts) + 1, dtype=np.int32)
    for name, values in zip(
        FERTILITY_COLUMNS, np.stack(by_vocabulary, axis=-1), strict=True
    ):
        columns[name] = pa.ListArray.from_arrays(
            offsets, values.ravel(), pa.list_(pa.float64())
        )
    return columns


def _compute_counts(texts: pa.Array) -> np.ndarray:
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.flatten(), "")
    owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
    words = _dictionary_encode(split.flatten().filter(is_word))

    # A window is numbered by its text and its three words. Those that run into the next text are unique anyway.
    pairs = _dictionary_encode(
        _dictionary_encode(owners[:-2] * len(words) + words[:-2]) * len(words)
        + words[1:-1]
    )
    windows = _dictionary_encode(pairs * len(words) + words[2:])
    whole = owners[:-2] == owners[2:]
    repeated = np.flatnonzero(whole & (np.bincount(windows, whole)[windows] > 1))
    covered = np.zeros(len(words), bool)
    covered[repeated[:, None] + np.arange(3)] = True

    contents = texts.cast(pa.binary()).to_pylist()
    blanks, symbols = (
        [len(c) - len(c.translate(None, marks)) for c in contents]
        for marks in (WHITESPACE, SYMBOLS)
    )
    lines = (
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    )
    return np.int64(
        [
            np.bincount(owners, minlength=len(texts)),
            pc.utf8_length(texts).to_numpy() - blanks,
            symbols,
            [len(own) - len(set(own)) for own in lines],
            np.bincount(owners[covered], minlength=len(texts)),
        ]
    )


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """The script of most of each text's letters, by the first word of their Unicode names; ties go by that name."""
    points = np.frombuffer(
        unpack_strings(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    present = np.flatnonzero(np.bincount(points)).tolist()
    named = {
        point: unicodedata.name(chr(point), "OTHER").split()[0]
        for point in present
        if chr(point).isalpha()
    }
    names = [NO_SCRIPT, *sorted(set(named.values()))]
    script_of = np.zeros(points.max(initial=0) + 1, np.int32)
    script_of[list(named)] = list(map(names.index, named.values()))
    cells = (
        np.repeat(len(names) * np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
        + script_of[points]
    )
    letters = np.bincount(cells, minlength=len(texts) * len(names)).reshape(
        len(texts), -1
    )
    letters[:, 0] = 0
    return pa.array(names).take(letters.argmax(axis=1))


def _compute_fertility(
    texts: pa.Array, lists: pa.ListArray, vocabulary: Vocabulary
) -> np.ndarray:
    """Characters per token, the share of tokens that are raw bytes, and two entropies in bits; 0 if empty."""
    ids, bounds = unpack_lists(lists)
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    tokens = np.maximum(np.diff(bounds), 1)
    cells, counts = np.unique(owners * vocabulary.size + ids, return_counts=True)
    holders = cells // vocabulary.size
    shares = counts / tokens[holders]
    return np.stack(
        [
            pc.utf8_length(texts).to_numpy() / tokens,
            np.bincount(owners[vocabulary.is_fallback[ids]], minlength=len(texts))
            / tokens,
            0.0 - np.bincount(holders, shares * np.log2(shares), len(texts)),
            _compute_window_entropy(ids, bounds),
        ]
    )


def _compute_window_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean entropy of the windows that cover each text, the last of which ends with it; 0 if none fits."""
    sizes = np.diff(bounds)
    windows = np.where(sizes < WINDOW_TOKENS, 0, -(-sizes // WINDOW_TOKENS))
    owners, numbers = expand_ranges(np.zeros_like(windows), windows)
    starts = np.minimum(
        bounds[owners] + numbers * WINDOW_TOKENS, bounds[owners + 1] - WINDOW_TOKENS
    )
    ordered = (
        np.sort(ids[starts[:, None] + np.arange(WINDOW_TOKENS)])
        + (np.arange(len(starts)) << 32)[:, None]
    )
    firsts = find_run_starts(ordered.ravel())
    shares = np.diff(firsts, append=ordered.size) / WINDOW_TOKENS
    totals = np.bincount(
        owners[firsts // WINDOW_TOKENS], shares * np.log2(shares), len(sizes)
    )
    return 0.0 - totals / np.maximum(windows, 1)
