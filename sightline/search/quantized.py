"""A product-quantized vector index whose searches scan codes one sixteenth the size of the vectors.

Each row is stored as its tree cell and a code for its residual from that cell's centroid. A search scores the codes
in the probed cells with lookup tables and keeps a shortlist. It then fetches the original vectors, which are stored
separately, for those rows only and reranks them by exact score.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    try_divide,
    xxhash64,
)

from sightline.functions.splits import hash_uniform
from sightline.functions.vectors import from_matrix, to_matrix, normalize_rows
from sightline.operators.joins import lookup_join_computed, prefilter_by_keys
from sightline.search.blocks import (
    CELL,
    CELLS,
    BlockSearch,
    Matches,
    iter_query_batches,
)
from sightline.search.codebooks import CODEWORDS, Codebooks, fit_codebooks
from sightline.search.exact import nearest_vectors
from sightline.search.index import TRIAL_QUERIES, VectorIndex, to_index_space
from sightline.search.matchers import ITEM, QUERY, TopKSelector, joined
from sightline.search.sides import Side, top_k_matches, score_sort_key
from sightline.session import run_concurrently
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import materialize
from sightline.sources.store import StoredTable

# The codebooks are fitted to about this many rows; all rows are then encoded.
SAMPLE_ROWS = 64 * CODEWORDS
SHORTLIST_FACTOR = 10
MIN_SHORTLIST_SIZE = 100


@dataclass(frozen=True, eq=False)
class QuantizedIndex:
    """A compressed index. ``coded`` holds the tree and ``id``, ``cell``, ``code`` rows; ``originals``, the vectors."""

    coded: VectorIndex
    codebooks: Codebooks
    originals: StoredTable

    @classmethod
    def store(
        cls,
        index: VectorIndex,
        table: StoredTable,
        properties: dict | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "QuantizedIndex":
        """Quantize an index, atomically replace the stored one, and return the reopened index."""
        centres = table.spark.sparkContext.broadcast(index.centres)
        version_id = uuid.uuid4().hex

        @arrow_udf("array<float>")
        def compute_residuals(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            return from_matrix(
                _to_float32(to_matrix(vectors) - centres.value[cells.to_numpy()])
            )

        residual = compute_residuals(to_index_space(index.metric), CELL)
        draw = hash_uniform(col("id"), 1)
        sample = index.vectors.filter(draw * index.size < sample_rows)
        files = {
            "codebooks": f"codebooks-{version_id}.parquet",
            "originals": f"originals-{version_id}",
        }
        codebooks, _ = run_concurrently(
            table.spark,
            lambda: fit_codebooks(
                sample.select(residual.alias("residual"), draw.alias("draw")),
                index.dimension,
            ),
            lambda: StoredTable(table.spark, table.path(files["originals"])).replace(
                index.vectors, cluster_by=[CELL]
            ),
        )
        StoragePath(table.spark, table.path(files["codebooks"])).publish_table(
            codebooks.to_arrow()
        )

        @arrow_udf("binary")
        def encode_residuals(residuals: pa.Array) -> pa.Array:
            return codebooks.encode(to_matrix(residuals))

        codes = index.vectors.select(
            "id", CELL, encode_residuals(residual).alias("code")
        )
        replace(index, vectors=codes).save(table, (properties or {}) | files)
        return cls.open(table)

    @classmethod
    def open(cls, table: StoredTable) -> "QuantizedIndex":
        """Load the index from its table without reading the original vectors."""
        rows, metadata = table.snapshot()
        codebook_table = StoragePath(
            table.spark, table.path(metadata["codebooks"])
        ).read_table()
        originals = StoredTable(table.spark, table.path(metadata["originals"]))
        return cls(
            VectorIndex.of(table, rows, metadata),
            Codebooks.from_arrow(codebook_table, metadata["dimension"]),
            originals,
        )

    def decoded(self) -> DataFrame:
        """Return every row with a ``decoded`` vector reconstructed from its cell and code."""
        centres = self._shared_centres()
        codebooks = self.codebooks

        @arrow_udf("array<float>")
        def decode_vectors(cells: pa.Array, codes: pa.Array) -> pa.Array:
            return from_matrix(
                _to_float32(
                    centres.value[cells.to_numpy()]
                    + codebooks.decode(codebooks.bytes_of(codes))
                )
            )

        return self.coded.vectors.withColumn("decoded", decode_vectors(CELL, "code"))

    def shortlist(self, queries: Side, size: int, scan_fraction: float) -> DataFrame:
        """Return each valid query's top ``size`` rows by approximate score, scanning ``scan_fraction`` of the index.

        Rows have the query key, ``rank``, ``id``, ``cell`` and a ``score`` against the normalized query.
        """
        routed = self.coded.route(
            queries, lit(max(scan_fraction * self.coded.size, size))
        )
        matcher = partial(
            _CodeMatcher,
            k=size,
            centres=self._shared_centres(),
            codebooks=self.codebooks,
        )
        codes = self.coded.vectors.select("id", CELL, col("code").alias(ITEM))
        matches = BlockSearch(matcher, queries.key, ["id"], [CELL]).run(
            routed.as_block_input(QUERY, CELLS), codes
        )
        return top_k_matches(matches, queries.key, ["id"], size)

    def search(
        self,
        queries: Side,
        k: int,
        scan_fraction: float | None = None,
        shortlist: int | None = None,
    ) -> DataFrame:
        """Return the approximate top ``k`` rows for each valid query, with exact scores.

        ``scan_fraction`` is the fraction of codes that each query scans. It defaults to the index's search budget, or
        to a full scan if ``k`` exceeds what the index was calibrated for.
        """
        max_k, budget = self.coded.budget
        size = shortlist or max(SHORTLIST_FACTOR * k, MIN_SHORTLIST_SIZE)
        candidates = self.shortlist(
            queries, size, scan_fraction or (budget if k <= max_k else 1)
        )
        candidates = materialize(candidates.select(*queries.key, "id", CELL))
        vectors = prefilter_by_keys(self.originals.read(), candidates, CELL).select(
            "id", col("embedding").alias(ITEM)
        )
        candidate_vectors = lookup_join_computed(
            vectors, candidates.drop(CELL), ["id"], "inner"
        )
        pairs = lookup_join_computed(
            candidate_vectors, queries.as_block_input(QUERY), queries.key, "inner"
        )
        scored = pairs.select(
            *queries.key, "id", _exact_score(self.coded.metric).alias("score")
        )
        return top_k_matches(scored, queries.key, ["id"], k)

    def recall(
        self, queries: Side, hits: DataFrame, k: int, max_queries: int = TRIAL_QUERIES
    ) -> DataFrame:
        """Return one row with the recall@k of ``hits`` over up to ``max_queries`` queries. Ties count as correct.

        The search budget is calibrated on the queries with the lowest hashes, so the highest are used for evaluation.
        """
        held_out = queries.rows.orderBy(
            xxhash64(*queries.key).desc(), *queries.key
        ).limit(max_queries)
        eval_queries = replace(queries, rows=held_out)
        exact = nearest_vectors(
            eval_queries,
            Side(self.originals.read(), ["id"], "embedding"),
            k,
            self.coded.metric,
        )
        sort_key = score_sort_key(col("score"))
        cutoffs = exact.groupBy(*queries.key).agg(
            F.min(sort_key).alias("bar"), count("*").alias("expected")
        )
        hit_counts = (
            cutoffs.join(hits, list(queries.key), "left")
            .groupBy(*cutoffs.columns)
            .agg(count_if(sort_key >= col("bar")))
        )
        return hit_counts.toDF(*cutoffs.columns, "found").agg(
            count("*").alias("searches"),
            try_divide(F.sum("found"), F.sum("expected")).alias("recall"),
        )

    def _shared_centres(self) -> Broadcast:
        return self.originals.spark.sparkContext.broadcast(self.coded.centres)


class _CodeMatcher:
    """Selects each query's top-scoring codes, one cell at a time."""

    def __init__(
        self, queries: pa.Table, k: int, centres: Broadcast, codebooks: Codebooks
    ):
        self.queries = normalize_rows(to_matrix(queries[QUERY]))
        self.centres = centres.value
        self.codebooks = codebooks
        self.leaders = TopKSelector(queries.num_rows, k)

    def match(self, query_rows: np.ndarray, items: pa.Table) -> Iterator[Matches]:
        centre = self.centres[items[CELL][0].as_py()]
        codes = self.codebooks.bytes_of(items[ITEM].combine_chunks())

        def select_top_k(query_batch: np.ndarray) -> Matches:
            query_vectors = self.queries[query_batch]
            return self.leaders.pick(
                query_batch,
                (query_vectors @ centre)[:, None]
                + self.codebooks.dot_products(query_vectors, codes),
            )

        yield joined(
            [
                select_top_k(query_batch)
                for query_batch in iter_query_batches(
                    query_rows, len(items) + self.codebooks.parts * CODEWORDS
                )
            ]
        )


def _exact_score(metric: str) -> Column:
    @arrow_udf("double")
    def compute_dot_products(queries: pa.Array, items: pa.Array) -> pa.Array:
        matrices = [
            normalize_rows(to_matrix(side)) if metric == "cosine" else to_matrix(side)
            for side in (queries, items)
        ]
        return pa.array(np.einsum("ij,ij->i", *matrices))

    return compute_dot_products(QUERY, ITEM)


def _to_float32(matrix: np.ndarray) -> np.ndarray:
    limits = np.finfo(np.float32)
    return np.float32(np.clip(matrix, limits.min, limits.max))
