"""Exact substring deduplication across documents, using the corpus's compacted De Bruijn graph.

Word windows are not materialized as Spark rows. The algorithm uses three joins, each with bounded skew on hot passages:

1. Blocks of texts send their nodes to buckets (eight bytes per node), which return the branching nodes (junctions).
2. Each text is joined with its junctions and split into maximal non-branching paths. All windows of a path occur in
   the same documents, so one row represents them all, regardless of path length.
3. Each visit (an occurrence of a path) is joined with the path's source (its first occurrence), and is a duplicate
   if the words at both positions match.

Short hashes only determine split points. Node collisions add harmless splits. Context collisions hide a junction,
which is detected when paths share an end but differ in content (``spelling``); those are compared edge by edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from sightline.functions.names import get_unused_column_name
from sightline.functions.ranges import sizes_to_offsets, runs
from sightline.llm.arrays import unpack_lists, build_string_array, unpack_strings
from sightline.llm.de_bruijn import Walks, junctions_of_bucket
from sightline.llm.frames import (
    identity_of,
    null_safe_join_key,
    get_shuffle_partitions,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.operators.joins import semi_join, salted_join
from sightline.session import freeing_shuffles

WINDOW_WORDS = 13
BLOCK_BYTES = 2**22
BYTES_PER_CHUNK = 2**21
DOCUMENT_KEYS = ["doc_id", "identity"]


def drop_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the words covered by ``find_repeated_spans`` from each text, and add ``n_words`` and ``n_removed``.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. ``n_words`` is the word count
    before removal. A null text stays null and has zero words.
    """
    join_key, spans_col, result_col = (
        get_unused_column_name(docs, name) for name in ("identity", "spans", "cut")
    )
    with freeing_shuffles(docs.sparkSession):
        repeated_spans = _find_repeats(docs, window, key, text, block_bytes)
        by_document = repeated_spans.groupBy(
            null_safe_join_key(col("doc_id"), col("identity")).alias(join_key)
        )
        removals = materialize_to_parquet(
            by_document.agg(collect_list(struct("start", "stop")).alias(spans_col))
        )
    keyed_docs = docs.withColumn(
        join_key, null_safe_join_key(col(key), identity_of(key, text))
    )
    with_spans = keyed_docs.join(removals.hint("shuffle_hash"), join_key, "left")
    result = col(result_col)
    output_columns = {
        text: when(col(text).isNotNull(), result["text"]),
        "n_words": result["n_words"],
        "n_removed": result["n_removed"],
    }
    deduplicated = with_spans.withColumn(
        result_col, _remove_spans(text_or_empty(text), col(spans_col))
    )
    return deduplicated.withColumns(output_columns).drop(
        join_key, spans_col, result_col
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans covering exactly the ``window``-word n-grams that also occur in a document with a smaller id.

    Each span has a ``doc_id``, ``start`` and exclusive ``stop`` word offsets, and the ``source_id`` and
    ``source_start`` of its first occurrence. Spans end where the graph branches, so they may overlap.

    Words are split on ASCII whitespace and compared verbatim. Repeats within a document or across rows with the
    same id are ignored, as are rows with a null id. Duplicate rows emit their spans only once. Each task needs
    about 30 times ``block_bytes`` of memory; larger blocks shuffle fewer rows.
    """
    with freeing_shuffles(docs.sparkSession):
        return _find_repeats(docs, window, key, text, block_bytes).drop("identity")


def _find_repeats(
    docs: DataFrame, window: int, key: str, text: str, block_bytes: int
) -> DataFrame:
    if window < 2:
        raise ValueError(f"an edge needs at least 2 words, not {window}")
    texts = (
        docs.select(key, identity_of(key, text), text_or_empty(text))
        .toDF(*DOCUMENT_KEYS, "text")
        .dropna()
    )
    visits = materialize_to_parquet(_compacted(texts, window, block_bytes))
    paths = materialize_to_parquet(_build_compacted_graph(visits))
    conflicting_paths = materialize_to_parquet(_find_conflicting_paths(paths))
    if not conflicting_paths.isEmpty():
        visits = materialize_to_parquet(
            _split_conflicting_paths(visits, conflicting_paths, texts, window)
        )
        paths = materialize_to_parquet(_build_compacted_graph(visits))
    sources = paths.filter("last_id > source_id").select(
        "spelling", "source_id", "source_start"
    )
    matches = salted_join(visits.drop("head", "tail"), sources, ["spelling"], "inner")
    return matches.filter("doc_id > source_id").drop("spelling")


def _compacted(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Split each text into non-branching paths and return one row per visit."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(get_shuffle_partitions(texts), 1 + total_bytes // block_bytes)
    partitioned = texts.withColumn(
        "block", pmod("identity", lit(n_blocks))
    ).repartition("block")
    blocks = partitioned.dropDuplicates(["block", *DOCUMENT_KEYS]).groupBy("block")

    def emit_nodes(block: pa.Table) -> pa.Table:
        nodes = pa.table(
            Walks(block["text"].combine_chunks(), window, n_blocks).sightings()
        )
        return nodes.append_column("block", pa.repeat(block["block"][0], len(nodes)))

    def compact_block(block: pa.Table, junctions: pa.Table) -> pa.Table:
        walks = Walks(block["text"].combine_chunks(), window, n_blocks)
        return _build_visit_table(
            block,
            *walks.visits(pc.list_flatten(junctions["junctions"].combine_chunks())),
        )

    nodes = blocks.applyInArrow(
        emit_nodes, "bucket bigint, sightings binary, block bigint"
    )
    junctions = nodes.groupBy("bucket").applyInArrow(
        junctions_of_bucket, "block bigint, junctions array<bigint>"
    )
    return blocks.cogroup(junctions.groupBy("block")).applyInArrow(
        compact_block, _visit_schema(texts)
    )


def _build_compacted_graph(visits: DataFrame) -> DataFrame:
    """Return one row per path with the position of its first occurrence and the highest id containing it (``last_id``)."""
    source = F.min(
        struct(col("doc_id").alias("source_id"), col("start").alias("source_start"))
    )
    paths = visits.groupBy("head", "tail", "spelling").agg(
        source.alias("source"), F.max("doc_id").alias("last_id")
    )
    return paths.select("head", "tail", "spelling", "source.*", "last_id")


def _find_conflicting_paths(paths: DataFrame) -> DataFrame:
    """Return the ``spelling`` of each path that shares an end edge with another, indicating a missed junction."""
    end_edges = paths.select(
        "spelling", explode(array_distinct(array("head", "tail"))).alias("edge")
    )
    return semi_join(
        end_edges, end_edges.groupBy("edge").count().filter("count > 1"), ["edge"]
    ).select("spelling")


def _split_conflicting_paths(
    visits: DataFrame, conflicting_paths: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Replace each visit to a conflicting path with one visit per edge."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs(unpack_strings(batch["text"])[1], BYTES_PER_CHUNK):
                yield from _build_visit_table(
                    batch[rows], *Walks(batch["text"][rows], window, 1).visits(None)
                ).to_batches()

    conflicting_visits = materialize_to_parquet(
        semi_join(visits, conflicting_paths, ["spelling"])
    )
    starts = conflicting_visits.select(
        *DOCUMENT_KEYS, explode(sequence("start", col("stop") - window)).alias("start")
    )
    edges = semi_join(texts, conflicting_visits, DOCUMENT_KEYS).mapInArrow(
        emit_edges, _visit_schema(texts)
    )
    valid_visits = visits.join(conflicting_paths.hint("merge"), "spelling", "left_anti")
    return valid_visits.unionByName(semi_join(edges, starts, starts.columns))


def _visit_schema(texts: DataFrame) -> str:
    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("identity", "start", "stop", "head", "tail")
    )
    return f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {bigint_fields}, spelling binary"


def _build_visit_table(
    texts: pa.Table | pa.RecordBatch,
    text_indices: np.ndarray,
    visits: dict[str, pa.Array],
) -> pa.Table:
    return pa.table(
        {name: texts[name].take(text_indices) for name in DOCUMENT_KEYS} | visits
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def remove_words(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        chunks = runs(unpack_strings(texts)[1], BYTES_PER_CHUNK)
        return pa.concat_arrays(
            [_cut(texts[rows], starts[rows], stops[rows]) for rows in chunks]
        )

    return remove_words(text, spans["start"], spans["stop"])


def _cut(texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray) -> pa.StructArray:
    """Remove word spans by splitting texts into segments: any leading whitespace, then each word with trailing whitespace."""
    data, text_offsets = unpack_strings(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_segments = np.flatnonzero(~is_whitespace[bounds[:-1]])
    word_offsets = np.searchsorted(bounds[word_segments], text_offsets)

    def count_endpoints(endpoints: pa.ListArray) -> np.ndarray:
        positions, offsets = unpack_lists(endpoints)
        return np.bincount(
            positions + np.repeat(word_offsets[:-1], np.diff(offsets)),
            minlength=len(word_segments) + 1,
        )

    is_removed = np.cumsum(count_endpoints(starts) - count_endpoints(stops))[:-1] > 0
    sizes = np.diff(bounds)
    keep = np.ones(len(bounds) - 1, bool)
    keep[word_segments[is_removed]] = False
    output = build_string_array(
        data[np.repeat(keep, sizes)],
        sizes_to_offsets(sizes * keep)[np.searchsorted(bounds, text_offsets)],
    )
    counts = np.diff(word_offsets), np.diff(sizes_to_offsets(is_removed)[word_offsets])
    return pa.StructArray.from_arrays(
        [output, *counts], ["text", "n_words", "n_removed"]
    )
