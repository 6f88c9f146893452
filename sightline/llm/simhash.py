"""Near-duplicate detection using SimHash (Charikar, 2002) and a binary trie self-join."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, struct
from xxhash import xxh64_intdigest

from sightline.functions.names import get_unused_column_name
from sightline.llm.components import find_connected_components
from sightline.llm.frames import (
    identity_of,
    repartition_small_input,
    null_safe_join_key,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from sightline.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a ``bigint``, by strict majority vote on each bit of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle is counted. A text
    shorter than ``shingle_words`` forms a single shingle. Null and blank texts have fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return compute_fingerprints(text.cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is labelled with
    its minimum id. Fingerprints are deduplicated before the join, so exact duplicates generate no pairs. All blank
    texts share a component. Duplicate rows are preserved. ``component_id`` is null only if all of its ids are null.
    """
    assignments = _assign_components(docs, shingle_words, max_distance, key, text)
    components = assignments.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return lookup_join(
        assignments,
        materialize_to_parquet(components.filter(col("size") > 1)),
        ["root"],
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id, unchanged, from each ``cluster_near_duplicates`` component.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    join_key = get_unused_column_name(docs, "identity")
    duplicate_col = get_unused_column_name(docs, "repeats")
    row_counts = (
        _assign_components(docs, shingle_words, max_distance, key, text)
        .groupBy("root", "doc_id", "identity")
        .count()
    )
    first = F.min(struct(col("doc_id").isNull(), "doc_id", "identity", "count"))
    aggs = null_safe_join_key(first["doc_id"], first["identity"]).alias(join_key), (
        first["count"] > 1
    ).alias(duplicate_col)
    representatives = materialize_to_parquet(
        row_counts.groupBy("root").agg(*aggs).drop("root")
    )
    keyed_docs = docs.withColumn(
        join_key, null_safe_join_key(col(key), identity_of(key, text))
    )
    # Texts are shuffled once for this join. Only duplicate rows need a second shuffle.
    result = keyed_docs.join(representatives.hint("shuffle_hash"), join_key)
    if not representatives.filter(col(duplicate_col)).isEmpty():
        result = result.filter(~col(duplicate_col)).union(
            result.filter(col(duplicate_col)).dropDuplicates([join_key])
        )
    return result.drop(join_key, duplicate_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each document's id, identity hash and fingerprint, plus the ``root`` fingerprint of its component."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            f"can't link shingles of {shingle_words} words at a distance of {max_distance}"
        )
    texts = repartition_small_input(
        docs.select(key, text_or_empty(text)).toDF("doc_id", "text")
    )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize_to_parquet(
        texts.select(
            "doc_id", identity_of("doc_id", "text").alias("identity"), fingerprint
        )
    )
    roots = find_connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    with_roots = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return materialize_to_parquet(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
