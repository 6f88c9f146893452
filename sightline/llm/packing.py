"""Pack tokenized documents into fixed-length sequences using non-negative least squares.

Each document is split into as many full sequences as possible, plus one shorter piece. Spark counts the pieces by
length, ``packing_plan`` computes slots from that histogram, and each piece is assigned a slot by its index among
pieces of the same length. Pieces are numbered within each partition and then offset by the counts of earlier
partitions, so pieces of one length never have to be gathered in a single task. Only the short pieces are shuffled.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from sightline.functions.ranges import expand_ranges, runs
from sightline.llm.arrays import unpack_binaries
from sightline.llm.frames import (
    repartition_small_input,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.llm.packing_plan import plan_slots
from sightline.llm.vocabularies import Vocabulary
from sightline.operators.running import sum_before
from sightline.operators.sizing import broadcast_if_small
from sightline.session import create_local_df
from sightline.sources.scratch import materialize

PIECE_COLUMNS = ("offset", "length", "doc_id", "start", "doc_tokens")
IDS_PER_BATCH = 2**19


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    depth: int = 3,
    most_padding: float = 0.01,
    *,
    end_id: int = 0,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    as_bytes: bool = False,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sequence: a zero-based ``sequence_id``, ``pieces``, ``n_tokens`` and padded ``input_ids``.

    A document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly one piece. A
    piece records its ``offset`` and ``length`` in the sequence, its ``doc_id``, its ``start`` in the document and
    ``doc_tokens``.

    Least squares fills sequences exactly with up to ``depth`` pieces, and pieces left over after rounding are packed
    greedily. Pieces that would still leave a padding fraction above ``most_padding`` are split again, so at most
    one sequence exceeds it; set it to 1 to disable this. If ``pad_powers_of_two`` is false, sequences whose length is
    a power of two are not padded. Planning takes about a second for a window of 1,024 and scales cubically, so use
    a depth of 2 for windows of 4,096 or more.

    ``input_ids`` is a list of integers. With ``as_bytes`` it is one binary value in the dtype returned by
    ``get_packed_id_dtype``, which a data loader can map without parsing and which needs no Python worker to build.

    An empty text becomes a one-token document, and duplicate rows are not deduplicated. Pieces of equal length are
    assigned in input order. Sequence ids are permuted, with ``seed`` as an offset, so that any contiguous range of
    ids has a representative mix of long and short documents.
    """
    if window < 1 or depth < 1:
        raise ValueError(
            f"the window and the depth must be positive, not {window} and {depth}"
        )
    id_dtype = get_packed_id_dtype(vocabulary, end_id, pad_id)
    texts = repartition_small_input(
        docs.select(key, text_or_empty(text)).toDF("doc_id", "text")
    )
    pieces = materialize_to_parquet(
        _cut(texts, vocabulary, window, end_id, id_dtype), compression="zstd"
    )

    counts = pieces.groupBy("length", "task").count()
    counts = materialize(
        counts.withColumn("earlier", sum_before("count", ["length"], ["task"]))
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, total in counts.groupBy("length").sum("count").collect():
        histogram[length] = total
    num_full, histogram[window] = int(histogram[window]), 0
    plan = list(plan_slots(histogram, depth, int(most_padding * window)))
    slots = create_local_df(
        docs.sparkSession,
        plan,
        "length long, first long, pieces long, abreast long, position long",
    )

    is_full = col("length") == window
    entry = struct(struct(*PIECE_COLUMNS).alias("piece"), "ids")
    full_pieces = _assign_global_numbers(
        pieces.filter(is_full), counts.filter(is_full)
    ).withColumn("offset", lit(0).cast("bigint"))
    full_sequences = full_pieces.select(
        col("number").alias("sequence_id"), array(entry).alias("entries")
    )
    short_pieces = _assign_to_sequences(
        _assign_global_numbers(pieces.filter(~is_full), counts),
        slots,
        window,
        num_full,
        id_dtype.itemsize,
    )
    packed_sequences = (
        short_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(entry)))
    )
    sequences = _concat_and_pad(
        full_sequences.union(packed_sequences),
        window,
        id_dtype,
        pad_id,
        pad_powers_of_two,
    )
    sequences = sequences.withColumn(
        "sequence_id", _permute_ids(num_full + _count_sequences(plan, window), seed)
    )
    return sequences if as_bytes else _unpack_input_ids(sequences, id_dtype)


def get_packed_id_dtype(
    vocabulary: Vocabulary, end_id: int = 0, pad_id: int = 0
) -> np.dtype:
    """Return the little-endian dtype for serialized token ids: uint16 if all ids fit, otherwise int32."""
    fits_uint16 = all(
        0 <= token_id < 2**16 for token_id in (vocabulary.size - 1, end_id, pad_id)
    )
    return np.dtype("<u2" if fits_uint16 else "<i4")


def _cut(
    texts: DataFrame,
    vocabulary: Vocabulary,
    window: int,
    end_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize texts into binary pieces of at most ``window`` tokens, numbered from 0 per partition and length."""

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_counts = np.zeros(window + 1, np.int64)
        for batch in batches:
            for rows, ids, doc_offsets in vocabulary.encode_documents(
                batch["text"], end_id
            ):
                doc_lengths = np.diff(doc_offsets)
                doc_indices, piece_indices = expand_ranges(
                    np.zeros_like(doc_lengths), -(-doc_lengths // window)
                )
                offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * window, len(ids)
                )
                lengths = np.diff(offsets)
                buffers = [
                    None,
                    pa.py_buffer(np.int32(offsets * id_dtype.itemsize)),
                    pa.py_buffer(ids.astype(id_dtype)),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "doc_tokens": doc_lengths[doc_indices],
                        "start": piece_indices * window,
                        "length": lengths,
                        "task": np.full(
                            len(doc_indices), TaskContext.get().partitionId()
                        ),
                        "number": length_counts[lengths] + _cumcount(lengths),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(doc_indices), buffers
                        ),
                    }
                )
                length_counts += np.bincount(lengths, minlength=len(length_counts))

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("doc_tokens", "start", "length", "task", "number")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {bigint_fields}, ids binary",
    )


def _cumcount(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    counts = np.empty_like(values)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def _assign_global_numbers(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Convert each piece's partition-local ``number`` to a global index among pieces of the same length."""
    broadcast_counts = broadcast_if_small(counts)
    joined = pieces.join(
        counts if broadcast_counts is None else broadcast_counts, ["task", "length"]
    )
    return joined.withColumn("number", col("earlier") + col("number"))


def _assign_to_sequences(
    pieces: DataFrame, slots: DataFrame, window: int, first_sequence: int, id_bytes: int
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, splitting it in two if it crosses a sequence boundary."""
    # Safe to broadcast: there are only a few slots per length, regardless of the number of pieces.
    joined = pieces.join(broadcast(slots), "length").withColumn(
        "n", col("number") - col("first")
    )
    positioned = joined.filter("n >= 0 AND n < pieces").withColumn(
        "position", expr(f"position + n DIV abreast * {window} + n % abreast * length")
    )
    capacity = window - col("position") % window
    skipped = col("skipped")
    split_offsets = when(col("length") > capacity, array(lit(0), capacity)).otherwise(
        array(lit(0))
    )
    length = when(skipped == 0, least("length", capacity)).otherwise(
        col("length") - capacity
    )
    return positioned.withColumn("skipped", explode(split_offsets)).select(
        expr(f"{first_sequence} + (position + skipped) DIV {window}").alias(
            "sequence_id"
        ),
        ((col("position") + skipped) % window).alias("offset"),
        length.alias("length"),
        "doc_id",
        (col("start") + skipped).alias("start"),
        "doc_tokens",
        substring(
            "ids", (skipped * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        ).alias("ids"),
    )


def _count_sequences(plan: list[tuple], window: int) -> int:
    """Return the number of sequences spanned by the plan's slots."""
    ends = [0]
    for length, _, num_pieces, pieces_per_sequence, position in plan:
        sequence_index, piece_index = divmod(num_pieces - 1, pieces_per_sequence)
        ends.append(position + sequence_index * window + (piece_index + 1) * length)
    return int(-(-max(ends) // window))


def _permute_ids(total: int, seed: int) -> Column:
    """Permute the sequence ids below ``total``, using a golden-ratio stride to spread consecutive ids evenly."""
    stride = next(
        step
        for step in count(round(total * (math.sqrt(5) - 1) / 2))
        if math.gcd(step, total) == 1
    )
    return pmod(
        col("sequence_id").cast("decimal(19)") * stride + seed, lit(max(total, 1))
    ).cast("bigint")


def _concat_and_pad(
    sequences: DataFrame,
    window: int,
    id_dtype: np.dtype,
    pad_id: int,
    pad_powers_of_two: bool,
) -> DataFrame:
    """Concatenate and pad each sequence's pieces as bytes, entirely in the JVM."""
    concatenated = aggregate("entries.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    num_tokens = aggregate(
        "entries.piece.length", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    size = when(
        lit(pad_powers_of_two) | (bit_count("n_tokens") != 1), window
    ).otherwise(col("n_tokens"))
    padded = rpad(
        concatenated,
        (size * id_dtype.itemsize).cast("int"),
        lit(np.array(pad_id, id_dtype).tobytes()),
    )
    return sequences.withColumn("n_tokens", num_tokens).select(
        "sequence_id",
        col("entries.piece").alias("pieces"),
        "n_tokens",
        padded.alias("input_ids"),
    )


def _unpack_input_ids(sequences: DataFrame, id_dtype: np.dtype) -> DataFrame:
    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs(
                unpack_binaries(batch["input_ids"], id_dtype)[1], IDS_PER_BATCH
            ):
                ids, offsets = unpack_binaries(batch["input_ids"][rows], id_dtype)
                id_lists = pa.ListArray.from_arrays(
                    np.int32(offsets), ids.astype(np.int32)
                )
                yield batch[rows].drop_columns("input_ids").append_column(
                    "input_ids", id_lists
                )

    return sequences.mapInArrow(
        unpack_batches,
        sequences.withColumn("input_ids", lit(None).cast("array<int>")).schema,
    )
