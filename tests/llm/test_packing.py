from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.llm.packing import pack_documents, get_packed_id_dtype
from sightline.llm.packing_plan import (
    find_exact_fit_combinations,
    pack_least_squares,
    nonnegative_least_squares,
    plan_slots,
)
from sightline.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    checksum,
    documents,
    ids_with_end,
    sample_texts,
)
from tests.support import get_executed_plan, collect_records

PAD = -1
HISTOGRAMS = st.lists(st.just(0) | st.integers(0, 60), max_size=20).map(
    lambda counts: np.array([0, *counts, 0])
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


def assert_valid_packing(sequences, rows):
    """Assert that each input token is in exactly one piece and that pieces are contiguous from offset 0."""
    packed_tokens = Counter()
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    for sequence in sequences:
        pieces, ids = sequence["pieces"], sequence["input_ids"]
        boundaries = list(accumulate((piece["length"] for piece in pieces), initial=0))
        assert boundaries == [
            *(piece["offset"] for piece in pieces),
            sequence["n_tokens"],
        ]
        assert set(ids[boundaries[-1] :]) <= {PAD}
        for piece in pieces:
            indexed_tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            packed_tokens.update(
                (piece["doc_id"], piece["doc_tokens"], *entry)
                for entry in indexed_tokens
            )
    tokenized_docs = ((doc_id, ids_with_end(text)) for doc_id, text, *_ in rows)
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_finds_all_exact_fit_combinations(depth):
    lengths = [1, 2, 3, 5, 8, 9, 11, 12]
    expected = [
        list(c)
        for c in combinations_with_replacement([*reversed(lengths), 0], depth)
        if sum(c) == 12
    ]
    assert sorted(
        find_exact_fit_combinations(np.array(lengths), 12, depth).tolist()
    ) == sorted(expected)


@HYPOTHESIS_SETTINGS
@given(HISTOGRAMS)
def test_repeat_counts_satisfy_optimality_conditions(histogram):
    histogram = 1000 * histogram
    combinations = find_exact_fit_combinations(
        np.flatnonzero(histogram), len(histogram) - 1, 3
    )
    packing_matrix = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=1
    )
    repeats = nonnegative_least_squares(combinations, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (
        (repeats >= 0).all()
        and (neg_gradient <= 0.501).all()
        and np.allclose(neg_gradient[repeats > 0], 0, atol=1e-4)
    )


@HYPOTHESIS_SETTINGS
@given(HISTOGRAMS, st.integers(0, 21))
def test_slots_cover_all_pieces_without_overlaps_or_gaps(histogram, max_padding):
    window, positions, indices_by_length = len(histogram) - 1, [], defaultdict(list)
    for slot in plan_slots(histogram, 3, max_padding):
        for n in range(slot.pieces):
            start = (
                slot.position
                + n // slot.abreast * window
                + n % slot.abreast * slot.length
            )
            positions += range(start, start + slot.length)
            indices_by_length[slot.length].append(slot.first + n)
    assert all(
        indices_by_length[length] == list(range(count))
        for length, count in enumerate(histogram)
    )
    occupied = set(positions)
    assert len(occupied) == len(positions) and all(
        position % window == 0 or position - 1 in occupied for position in positions
    )
    assert (
        sum(
            window - token_count > max_padding
            for token_count in Counter(p // window for p in positions).values()
        )
        <= 1
    )


def test_least_squares_leaves_small_residual_on_large_histogram():
    remaining = np.int64(3e7 * np.exp(-np.abs(np.arange(257) - 100) / 150))
    remaining[[0, -1]] = 0
    assert all(
        pattern.filled == 256 for pattern in list(pack_least_squares(remaining, 3))
    )
    assert 0 <= remaining.min() and remaining.sum() < 2000


def test_packs_edge_case_rows_without_losing_tokens(
    odd_docs, no_docs, vocabulary, any_size
):
    sequences = collect_records(
        pack_documents(odd_docs, vocabulary, window=128, pad_id=PAD), "sequence_id"
    )
    assert_valid_packing(sequences, EDGE_CASE_ROWS)
    assert {len(sequence["input_ids"]) for sequence in sequences} == {128}
    assert pack_documents(no_docs, vocabulary).isEmpty()


@pytest.mark.parametrize(("most_padding", "sequences"), [(1, 80), (0.01, 50)])
def test_equal_length_documents_are_split_only_to_meet_padding_limit(
    spark, vocabulary, most_padding, sequences
):
    rows = [(doc_id, " a" * 9) for doc_id in range(80)]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, 16, most_padding=most_padding, pad_id=PAD
    )
    packed_rows = collect_records(packed_df, "sequence_id")
    assert_valid_packing(packed_rows, rows)
    assert len(packed_rows) == sequences


@pytest.mark.parametrize(("words", "size"), [(3, 4), (4, 16)])
def test_padding_can_be_disabled_for_power_of_two_lengths(
    spark, vocabulary, words, size
):
    packed_df = pack_documents(
        documents(spark, [(1, " a" * words)]), vocabulary, 16, pad_powers_of_two=False
    )
    assert len(packed_df.first().input_ids) == size


@pytest.mark.parametrize(
    ("pad_id", "kind"), [(50_256, "<u2"), (70_000, "<i4"), (PAD, "<i4")]
)
def test_binary_output_matches_array_output_without_python_operators(
    spark, vocabulary, pad_id, kind
):
    docs = documents(spark, [(doc_id, " a b" * doc_id) for doc_id in range(30)])
    array_df, binary_df = (
        pack_documents(docs, vocabulary, 16, pad_id=pad_id, as_bytes=as_bytes)
        for as_bytes in (False, True)
    )
    assert get_packed_id_dtype(
        vocabulary, pad_id=pad_id
    ) == kind and "Arrow" not in get_executed_plan(binary_df)
    rows = collect_records(binary_df, "sequence_id")
    decoded_rows = [
        row | {"input_ids": np.frombuffer(row["input_ids"], kind).tolist()}
        for row in rows
    ]
    assert decoded_rows == collect_records(array_df, "sequence_id") and any(
        pad_id in row["input_ids"] for row in decoded_rows
    )


def test_sample_pieces_cover_their_documents_with_little_padding(spark, data_dir):
    tokens_by_doc = {
        doc_id: ids_with_end(text) for doc_id, text in sample_texts(data_dir).items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in collect_records(packed_pieces(spark, data_dir), "start"):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == checksum(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 1024
        and sequence_lengths.total() / len(sequence_lengths) > 0.995 * 1024
    )
