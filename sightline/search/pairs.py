"""Pairwise cosine similarity within a collection of vectors. All vectors must be valid and non-zero."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from sightline.functions.vectors import from_matrix, to_matrix, normalize_rows
from sightline.operators.joins import lookup_join, lookup_join_computed
from sightline.search.blocks import BlockSearch, Matches, iter_query_batches
from sightline.search.matchers import ITEM, QUERY
from sightline.sources.scratch import materialize

MATRIX_TILE_ROWS = 256
BUCKET_ROWS = 2048
BUCKETS_PER_BLOCK = 2
FLOAT32_TOLERANCE = 1e-4


def pairwise_cosine_similarity(vectors: DataFrame, key: str) -> DataFrame:
    """Return the full similarity matrix of a small input as ``<key>_a``, ``<key>_b`` and ``cosine``.

    The output is quadratic in the input size. For large collections, use ``similar_pairs`` instead.
    """
    left = vectors.select(col(key).alias(f"{key}_a"), col("embedding").alias(QUERY))
    right = vectors.select(col(key).alias(f"{key}_b"), col("embedding").alias(ITEM))
    matrix = BlockSearch(_CosineMatcher, [f"{key}_a"], [f"{key}_b"]).by_tiles(
        left, right, MATRIX_TILE_ROWS
    )
    return matrix.withColumnRenamed("score", "cosine")


class _CosineMatcher:
    def __init__(self, queries: pa.Table):
        self.queries = normalize_rows(to_matrix(queries[QUERY]))

    def match(self, query_rows: np.ndarray, items: pa.Table) -> Iterator[Matches]:
        matrix = normalize_rows(to_matrix(items[ITEM]))
        for query_batch in iter_query_batches(query_rows, len(matrix)):
            rows, columns = np.indices((len(query_batch), len(matrix))).reshape(2, -1)
            yield Matches(
                query_batch[rows],
                columns,
                np.clip(self.queries[query_batch] @ matrix.T, -1, 1).ravel(),
            )


def similar_pairs(
    vectors: DataFrame,
    dimension: int,
    threshold: float,
    false_negative_rate: float = 0.02,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Find distinct pairs ``id_a < id_b`` whose exact ``cosine`` is at least ``threshold``.

    Random-hyperplane LSH (Charikar, 2002) assigns the vectors to buckets of about ``bucket_rows`` in several hash
    tables, and only vectors that share a bucket are compared. Regardless of the data and its size, a pair at the
    threshold is missed with probability at most ``false_negative_rate``, and more similar pairs far less often.
    """
    vectors = materialize(vectors.select("id", "embedding"))
    num_bits = math.ceil(math.log2(max(1.0, vectors.count() / bucket_rows)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        1
        if collision_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (num_tables, num_bits, dimension)
    )
    hashed = vectors.withColumn("buckets", _buckets(col("embedding"), hyperplanes))
    members = hashed.select(
        "*", posexplode_outer("buckets").alias("division", "bucket")
    )

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_similar_pairs_in_tile(
            pa.Table.from_batches(batches).sort_by("id"), threshold
        )

    id_type = vectors.schema["id"].dataType.simpleString()
    tiles = _assign_tiles(members, BUCKETS_PER_BLOCK * bucket_rows).groupBy(
        "division", "bucket", "low", "high"
    )
    return tiles.applyInArrow(
        find_tile_pairs, f"id_a {id_type}, id_b {id_type}, cosine double"
    )


def similar_classes(
    vectors: DataFrame, dimension: int, threshold: float, **options: float
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate vectors before running ``similar_pairs``, so the output stays linear in the number of duplicates.

    Returns each ``id`` with its ``class_id`` (the minimum id with an identical vector), and the pairs between classes.
    Two rows are similar if they share a class or their classes form a pair.
    """
    vectors = materialize(vectors.select("id", "embedding"))
    classes = materialize(
        vectors.groupBy("embedding").agg(
            F.min("id").alias("id"), count("*").alias("size")
        )
    )
    duplicates = classes.filter("size > 1").select(
        "embedding", col("id").alias("class_id")
    )
    members = lookup_join(vectors, duplicates, ["embedding"]).select(
        "id", coalesce("class_id", "id").alias("class_id")
    )
    return members, similar_pairs(classes, dimension, threshold, **options)


def _buckets(vector: Column, hyperplanes: np.ndarray) -> Column:
    """Compute the vector's LSH bucket in each hash table, using one sign bit per hyperplane."""
    num_tables, num_bits, dimension = hyperplanes.shape

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        sign_bits = to_matrix(vectors) @ hyperplanes.reshape(-1, dimension).T > 0
        return from_matrix(
            sign_bits.reshape(len(vectors), num_tables, num_bits)
            @ 2 ** np.arange(num_bits)
        )

    return compute_signatures(vector)


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split skewed buckets into blocks and replicate each row to every tile (``low``, ``high``) with its block."""
    bucket_keys = ["division", "bucket"]
    block_counts = members.groupBy(bucket_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    with_counts = lookup_join_computed(
        members, block_counts.filter(col("blocks") > 1), bucket_keys
    )
    num_blocks = coalesce("blocks", lit(1))
    replicated = with_counts.select(
        *members.columns,
        pmod(xxhash64("id"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    return replicated.select(
        *members.columns,
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        (col("block") <= col("partner")).alias("in_low"),
    )


def _find_similar_pairs_in_tile(
    tile: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield similar pairs within a tile's one block or across its two, skipping those an earlier hash table finds."""
    ids = tile["id"].combine_chunks()
    in_low = tile["in_low"].to_numpy()
    matrix = normalize_rows(to_matrix(tile["embedding"]))
    earlier_buckets = to_matrix(tile["buckets"], np.int64).T[
        : tile["division"][0].as_py()
    ]
    is_diagonal = tile["low"][0] == tile["high"][0]
    right_rows = np.flatnonzero(in_low if is_diagonal else ~in_low)
    right_float32 = np.float32(matrix[right_rows])
    for query_batch in iter_query_batches(np.flatnonzero(in_low), len(right_rows)):
        # Prefilter in single precision, so only the few rows with a candidate match are scored exactly.
        start = query_batch[0] if is_diagonal else 0
        is_candidate = (
            np.float32(matrix[query_batch]) @ right_float32[start:].T
            >= threshold - FLOAT32_TOLERANCE
        )
        rows = query_batch[is_candidate.any(axis=1)]
        columns = right_rows[start:][is_candidate.any(axis=0)]
        cosines = matrix[rows] @ matrix[columns].T
        is_match = cosines >= threshold
        if is_diagonal:
            is_match &= rows[:, None] < columns
        for bucket in earlier_buckets:
            is_match &= bucket[rows, None] != bucket[columns]
        a, b = np.nonzero(is_match)
        smaller = np.minimum(rows[a], columns[b])
        greater = np.maximum(rows[a], columns[b])
        if len(a):
            yield pa.record_batch(
                {
                    "id_a": ids.take(smaller),
                    "id_b": ids.take(greater),
                    "cosine": np.minimum(cosines[a, b], 1),
                }
            )
