"""Exact BM25 ranking (Robertson and Zaragoza, 2009) of a full corpus for each query item in a table.

The corpus is never shuffled. Each task indexes its own documents into shards of postings, Spark aggregates the shard
statistics, each shard is searched using ``presence_masks``, and Spark merges the per-shard top-k results. Frequent
terms and heavily duplicated documents therefore cause no skew. Items are broadcast in batches of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    octet_length,
)

from sightline.llm.frames import (
    repartition_small_input,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.llm.presence_masks import (
    COUNT,
    HOLDER,
    DOCUMENTS_PER_SHARD,
    ScoredShard,
    index_shard,
    split_terms,
)
from sightline.operators.ranking import top_k_per_group
from sightline.operators.running import with_running_sums
from sightline.session import run_concurrently

BATCH_BYTES = 2**24
# Per-item overhead counted towards the batch size, in addition to the text.
ITEM_BYTES = 64


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that ranks are independent of summation order. ``k1`` is in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"not usable parameters: {self}")

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_length: int, num_docs: int, total_terms: int) -> int:
        """Return the term frequency, in thousandths, at which a term reaches half its weight for ``doc_length``."""
        return self.k1_tenths * (
            100
            - self.b_percent
            + self.b_percent * doc_length * num_docs // max(total_terms, 1)
        )

    def saturation(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of its weight that each term contributes at the given frequency, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    item_key: str = "item_id",
    item_text: str = "text",
    key: str = "doc_id",
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Only positive scores are returned. Terms are sequences of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased. Each distinct term in an item counts once. Texts without terms, including nulls, match nothing
    and are excluded from the statistics. Ties are broken by the smaller id, with nulls last. Every document row is a
    candidate, including duplicates. Items are deduplicated, and different texts with the same id are ranked separately.

    The corpus is scanned once per ``batch_bytes`` of items, and items are collected and broadcast one batch at a time.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    corpus = repartition_small_input(
        docs.select(key, text_or_empty(text)).toDF("doc_id", "text")
    )
    queries = (
        items.select(item_key, text_or_empty(item_text))
        .toDF("item_id", "text")
        .distinct()
    )
    with_offsets = with_running_sums(
        queries, [], queries.columns, {"bytes": octet_length("text") + ITEM_BYTES}
    )
    queries = materialize_to_parquet(
        with_offsets.select(
            *queries.columns, expr(f"bytes_before DIV {batch_bytes}").alias("batch")
        )
    )
    batch_ids = [row.batch for row in queries.select("batch").distinct().collect()] or [
        0
    ]
    batches = (queries.filter(col("batch") == batch_id) for batch_id in batch_ids)
    return reduce(
        DataFrame.union, (_rank_batch(batch, corpus, k, scoring) for batch in batches)
    )


def _rank_batch(
    batch: DataFrame, corpus: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    items = batch.toArrow()
    sc = batch.sparkSession.sparkContext
    terms, term_item_indices = split_terms(items["text"].combine_chunks())
    encoded_terms = terms.dictionary_encode()
    item_terms = np.split(
        np.int64(encoded_terms.indices.to_numpy()),
        np.searchsorted(term_item_indices, np.arange(len(items))),
    )[1:]
    shards = _build_index_shards(corpus, encoded_terms.dictionary)
    num_docs, total_terms, doc_freqs = _compute_corpus_stats(
        shards, len(encoded_terms.dictionary)
    )
    weights = np.int64(
        [scoring.weight(doc_freq, num_docs) for doc_freq in doc_freqs.tolist()]
    )
    query_broadcast = sc.broadcast(
        (items["item_id"].combine_chunks(), list(map(np.unique, item_terms)), weights)
    )

    def score_shard(shard: pa.StructScalar, weights: np.ndarray) -> ScoredShard:
        doc_lengths, term_ids, posting_counts = (
            shard[name].values.to_numpy() for name in ("lengths", "terms", "documents")
        )
        doc_indices = np.int64(np.frombuffer(shard["holders"].as_buffer(), HOLDER))
        term_freqs = np.int64(np.frombuffer(shard["counts"].as_buffer(), COUNT))
        length_norms = np.int64(
            [
                scoring.damping(length, num_docs, total_terms)
                for length in doc_lengths.tolist()
            ]
        )
        impacts = np.repeat(weights[term_ids], posting_counts) * scoring.saturation(
            term_freqs, length_norms[doc_indices]
        )
        return ScoredShard(
            len(doc_lengths),
            np.int64(np.bincount(term_ids, posting_counts, len(weights))),
            doc_indices,
            impacts,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_terms, weights = query_broadcast.value
        # The k-th best score from a task's earlier shards prunes most masks in its later shards.
        thresholds = np.ones(len(item_ids), np.int64)
        for shard in (
            shard
            for shards in batches
            for shard in shards.to_struct_array()
            if len(shard["terms"])
        ):
            postings = score_shard(shard, weights)
            hits = [
                postings.best(query_terms, k, threshold)
                for query_terms, threshold in zip(item_terms, thresholds, strict=True)
            ]
            thresholds = np.maximum(
                thresholds,
                [scores[-1] if len(scores) == k else 1 for _, scores in hits],
            )
            item_indices = np.repeat(
                np.arange(len(hits)), [len(scores) for _, scores in hits]
            )
            top_doc_indices, scores = map(np.concatenate, zip(*hits, strict=True))
            columns = [
                item_indices,
                item_ids.take(item_indices),
                shard["doc_ids"].values.take(top_doc_indices),
                scores,
            ]
            yield pa.record_batch(columns, ["item", "item_id", "doc_id", "score"])

    item_id_type, doc_id_type = (
        df.schema[0].dataType.simpleString() for df in (batch, corpus)
    )
    candidates = shards.mapInArrow(
        search_partition,
        f"item bigint, item_id {item_id_type}, doc_id {doc_id_type}, score bigint",
    )
    ranked = top_k_per_group(
        candidates, ["item"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _build_index_shards(corpus: DataFrame, vocabulary: pa.Array) -> DataFrame:
    vocabulary_broadcast = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_SHARD):
                yield index_shard(
                    batch.slice(start, DOCUMENTS_PER_SHARD), vocabulary_broadcast.value
                )

    schema = f"""doc_ids array<{corpus.schema["doc_id"].dataType.simpleString()}>, lengths array<bigint>,
                 terms array<bigint>, documents array<bigint>, holders binary, counts binary"""
    return materialize_to_parquet(corpus.mapInArrow(index_partition, schema))


def _compute_corpus_stats(
    shards: DataFrame, vocabulary_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with any terms, the total term count, and per-term document frequencies."""
    doc_lengths = shards.select(explode("lengths").alias("length"))
    doc_freq_df = (
        shards.select(inline(arrays_zip("terms", "documents")))
        .groupBy("terms")
        .sum("documents")
    )
    (num_docs, total_terms), doc_freq_table = run_concurrently(
        shards.sparkSession,
        doc_lengths.agg(count_if(col("length") > 0), F.sum("length")).first,
        doc_freq_df.toArrow,
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[doc_freq_table[0].to_numpy()] = doc_freq_table[1].to_numpy()
    return num_docs, total_terms or 0, doc_freqs
