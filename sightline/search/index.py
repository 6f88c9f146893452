"""An inverted-file (IVF) vector index (Jégou et al., 2011), partitioned into the cells of a ``CellTree``.

A search probes only the cells whose centroids score highest for the query. Indexed rows have a unique ``id``, an
``embedding`` and any additional columns; merging updates also requires a ``revision``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit, xxhash64

from sightline.functions.vectors import (
    normalize_vector,
    is_nonzero_vector,
    to_matrix,
    normalize_rows,
    vector_defect,
)
from sightline.search.blocks import CELL, CELLS, iter_query_batches
from sightline.search.cell_tree import CellTree, fit_tree
from sightline.search.exact import METRICS, nearest_to_batch, nearest_vectors
from sightline.search.matchers import QUERY
from sightline.search.sides import Side
from sightline.session import run_concurrently
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import materialize
from sightline.sources.store import StoredTable

MAX_CENTROID_VALUES = 2**26
TARGET_RECALL = 0.97
TRIAL_QUERIES = 100
BY_TRIAL_AND_RANK = [("trial", "ascending"), ("rank", "ascending")]


def validate_vectors(df: DataFrame, dimension: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a valid ``embedding``, and the invalid rows with a rejection ``reason``."""
    reason = vector_defect(col("embedding"), dimension)
    return df.filter(reason.isNull()), df.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index: the rows with their assigned ``cell``, the cell tree, the cell sizes and the similarity metric.

    ``budget`` holds a ``k`` and the fraction of the vectors a top-k search must scan, as measured by ``calibrated``.
    """

    vectors: DataFrame
    tree: CellTree
    cell_sizes: np.ndarray
    metric: str
    budget: Sequence[float] = (0, 1.0)

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        dimension: int,
        metric: str = "dot",
        cells: int | None = None,
    ) -> "VectorIndex":
        """Train a tree of about ``cells`` cells and index the vectors, which must be valid and are read repeatedly."""
        empty_index = cls._unfilled(vectors_df, dimension, metric, cells)
        return empty_index._holding(materialize(empty_index.placed(vectors_df)))

    @classmethod
    def build_into(
        cls,
        table: StoredTable,
        vectors_df: DataFrame,
        dimension: int,
        metric: str = "dot",
        cells: int | None = None,
        calibration: tuple[Side, int] | None = None,
    ) -> "VectorIndex":
        """Overwrite a stored index with a new one, calibrated on the queries and ``k`` in ``calibration`` if given.

        Returns the reopened index. Equivalent to ``build``, ``calibrated`` and ``save``, but the vectors are
        written only once, and the ground-truth search runs on the cores left idle while the tree is trained.
        """
        train = partial(cls._unfilled, vectors_df, dimension, metric, cells)
        if calibration is None:
            empty_index = train()
            populate = empty_index._holding
        else:
            (queries, k), items = calibration, Side(vectors_df, ["id"], "embedding")
            run_trial = partial(
                _compute_ground_truth,
                _filter_nonzero_queries(queries, dimension),
                items,
                k,
                metric,
                TRIAL_QUERIES,
            )
            empty_index, (query_vectors, hits) = run_concurrently(
                table.spark, train, run_trial
            )
            populate = partial(
                empty_index._holding_with_budget, aims=query_vectors, hits=hits, k=k
            )
        table.replace(
            empty_index.placed(vectors_df),
            lambda df: populate(df)._describe(table),
            cluster_by=[CELL],
        )
        return cls.open(table)

    @classmethod
    def open(cls, table: StoredTable) -> "VectorIndex":
        """Load the most recently saved or merged index from its location alone, without reading any vectors."""
        return cls.of(table, *table.snapshot())

    @classmethod
    def of(cls, table: StoredTable, df: DataFrame, metadata: dict) -> "VectorIndex":
        """Load the index from a given snapshot of its table."""
        tree = CellTree.from_arrow(
            StoragePath(table.spark, table.path(metadata["tree"])).read_table(),
            metadata["dimension"],
        )
        return cls(
            df,
            tree,
            np.int64(metadata["sizes"]),
            metadata["metric"],
            metadata["budget"],
        )

    @property
    def centres(self) -> np.ndarray:
        return self.tree.centres

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    @property
    def size(self) -> int:
        return int(self.cell_sizes.sum())

    @cached_property
    def _headings(self) -> np.ndarray:
        """Centroids, normalised for cosine, whose dot product with a query estimates its score in each cell."""
        return normalize_rows(self.centres) if self.metric == "cosine" else self.centres

    def placed(self, df: DataFrame) -> DataFrame:
        """Assign each row to a ``cell``. All vectors must be valid."""
        return df.withColumn(
            CELL, self.tree.cell_of(df.sparkSession, to_index_space(self.metric))
        )

    def with_tree(self, expanded_tree: CellTree) -> "VectorIndex":
        """Return a copy with the same rows and an expanded tree, whose new cells are empty."""
        num_new_cells = len(expanded_tree.centres) - len(self.centres)
        return replace(
            self,
            tree=expanded_tree,
            cell_sizes=np.pad(self.cell_sizes, (0, num_new_cells)),
        )

    def calibrated(
        self, queries: Side, k: int, recall: float = TARGET_RECALL
    ) -> "VectorIndex":
        """Return a copy with a search budget calibrated on these queries, for reuse by similar later batches."""
        return self._with_budget(k, self.candidates_for_recall(queries, k, recall))

    def save(self, table: StoredTable, properties: dict | None = None) -> None:
        """Overwrite a stored index with the vectors clustered by cell, the index metadata and any ``properties``."""
        table.replace(
            self.vectors, (properties or {}) | self._describe(table), cluster_by=[CELL]
        )

    def search(
        self,
        queries: Side,
        k: int,
        num_candidates: Column | None = None,
        payload: Sequence[str] = (),
    ) -> DataFrame:
        """Return the approximate top ``k`` rows for each valid query, with exact scores.

        A query probes its highest-scoring cells until it has scanned ``num_candidates`` vectors. This defaults to the
        index's budget, or is calibrated on these queries if the budget doesn't cover ``k``. Setting
        ``num_candidates`` to the index size makes the search exact.
        """
        if num_candidates is None:
            max_k, fraction = self.budget
            num_candidates = lit(
                fraction * self.size
                if k <= max_k
                else self.candidates_for_recall(queries, k)
            )
        routed = self.route(queries, greatest(num_candidates, lit(k)))
        return nearest_vectors(
            routed, self.items(payload), k, self.metric, by_cell=True
        )

    def items(self, payload: Sequence[str] = ()) -> Side:
        return Side(self.vectors, ["id"], "embedding", payload)

    def route(self, queries: Side, num_candidates: Column) -> Side:
        """Add a ``cells`` column listing the cells that each query should probe."""
        cells_bc = queries.rows.sparkSession.sparkContext.broadcast(
            (self._headings, self.cell_sizes)
        )

        @arrow_udf("array<int>")
        def select_probe_cells(vectors: pa.Array, budgets: pa.Array) -> pa.Array:
            (centres, sizes), points, budgets = (
                cells_bc.value,
                to_matrix(vectors),
                budgets.to_numpy(),
            )
            probe_lists = []
            for rows in iter_query_batches(np.arange(len(points)), len(sizes)):
                mask = (
                    _count_vectors_before_cell(points[rows], centres, sizes)
                    < budgets[rows, None]
                ) & (sizes > 0)
                offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
                probe_lists.append(
                    pa.ListArray.from_arrays(
                        offsets, np.nonzero(mask)[1].astype(np.int32)
                    )
                )
            return pa.concat_arrays(probe_lists)

        cells = select_probe_cells(queries.column, num_candidates.cast("double"))
        return replace(queries, rows=queries.rows.withColumn(CELLS, cells))

    def candidates_for_recall(
        self,
        queries: Side,
        k: int,
        recall: float = TARGET_RECALL,
        trials: int = TRIAL_QUERIES,
    ) -> int:
        """Estimate from a sample of the queries how many vectors a query must scan to reach ``recall`` at ``k``."""
        _, min_candidates = self.trial(
            _filter_nonzero_queries(queries, self.dimension), k, trials
        )
        return _candidate_count_for_recall(min_candidates, k, recall)

    def trial(
        self, queries: Side, k: int, trials: int, payload: Sequence[str] = ()
    ) -> tuple[pa.Table, np.ndarray]:
        """Run an exact search for up to ``trials`` queries, sampled by the hash of their key.

        Returns the hits sorted by query and rank, and one row per query of the candidate counts needed to find them.
        """
        query_vectors, hits = _compute_ground_truth(
            queries, self.items([CELL, *payload]), k, self.metric, trials
        )
        return hits, self._needed(query_vectors, hits, k)

    @classmethod
    def _unfilled(
        cls, vectors_df: DataFrame, dimension: int, metric: str, cells: int | None
    ) -> "VectorIndex":
        if metric not in METRICS:
            raise ValueError(f"the metric must be one of {METRICS}, not {metric!r}")
        training_df = vectors_df.select("id", to_index_space(metric).alias("embedding"))
        tree = fit_tree(training_df, dimension, cells, MAX_CENTROID_VALUES // dimension)
        return cls(vectors_df, tree, np.zeros(len(tree.centres), np.int64), metric)

    def _holding(self, assigned_df: DataFrame) -> "VectorIndex":
        cell_ids, sizes = (
            column.to_numpy()
            for column in assigned_df.groupBy(CELL).count().toArrow().columns
        )
        return replace(
            self,
            vectors=assigned_df,
            cell_sizes=np.int64(np.bincount(cell_ids, sizes, len(self.centres))),
        )

    def _holding_with_budget(
        self, assigned_df: DataFrame, aims: np.ndarray, hits: pa.Table, k: int
    ) -> "VectorIndex":
        """Populate the index and calibrate it on query vectors ``aims``, joining their precomputed hits to cells."""
        spark = assigned_df.sparkSession
        hit_cells_df = assigned_df.select("id", CELL).join(
            broadcast(spark.createDataFrame(hits)), "id"
        )
        index, hits = run_concurrently(
            spark, partial(self._holding, assigned_df), hit_cells_df.toArrow
        )
        min_candidates = index._needed(aims, hits.sort_by(BY_TRIAL_AND_RANK), k)
        return index._with_budget(
            k, _candidate_count_for_recall(min_candidates, k, TARGET_RECALL)
        )

    def _with_budget(self, k: int, num_candidates: int) -> "VectorIndex":
        return replace(self, budget=(k, num_candidates / max(1, self.size)))

    def _needed(self, aims: np.ndarray, hits: pa.Table, k: int) -> np.ndarray:
        min_candidates = np.int64(hits[CELL].to_numpy()).reshape(
            len(aims), min(k, self.size)
        )
        for query, cells in zip(aims, min_candidates, strict=True):
            cells[:] = (
                1
                + _count_vectors_before_cell(
                    query[None], self._headings, self.cell_sizes
                )[0, cells]
            )
        return min_candidates

    def _describe(self, table: StoredTable) -> dict:
        """Write the tree alongside the table data and return the properties needed to reopen the index."""
        return publish_tree(table, self.tree) | {
            "build": uuid.uuid4().hex,
            "dimension": self.dimension,
            "metric": self.metric,
            "budget": self.budget,
            "sizes": self.cell_sizes.tolist(),
            "built_cell_size": self.size
            / max(1, int(np.count_nonzero(self.cell_sizes))),
        }


def publish_tree(table: StoredTable, tree: CellTree) -> dict[str, str]:
    """Write a tree alongside the index data and return the table property that references it."""
    filename = f"tree-{uuid.uuid4().hex}.parquet"
    StoragePath(table.spark, table.path(filename)).publish_table(tree.to_arrow())
    return {"tree": filename}


def to_index_space(metric: str) -> Column:
    """Return ``embedding`` in the space that the tree partitions: normalised for cosine, otherwise unchanged."""
    return (
        normalize_vector(col("embedding")) if metric == "cosine" else col("embedding")
    )


def _filter_nonzero_queries(queries: Side, dimension: int) -> Side:
    """Keep the queries usable for calibration. A zero vector ties on every row, so its recall is meaningless."""
    return replace(
        queries,
        rows=queries.rows.filter(is_nonzero_vector(col(queries.column), dimension)),
    )


def _compute_ground_truth(
    queries: Side, items: Side, k: int, metric: str, trials: int
) -> tuple[np.ndarray, pa.Table]:
    """Sample up to ``trials`` queries and return their vectors and exact hits, sorted by query and rank."""
    sample_df = queries.rows.orderBy(xxhash64(*queries.key), *queries.key).limit(trials)
    vectors = sample_df.select(queries.column).toArrow()[0]
    batch = pa.table({"trial": np.arange(len(vectors)), QUERY: vectors})
    return to_matrix(vectors), nearest_to_batch(
        batch, items, k, metric
    ).toArrow().sort_by(BY_TRIAL_AND_RANK)


def _candidate_count_for_recall(
    min_candidates: np.ndarray, k: int, recall: float
) -> int:
    return (
        max(k, int(np.quantile(min_candidates, recall, method="higher")))
        if min_candidates.size
        else k
    )


def _count_vectors_before_cell(
    queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and cell, count the vectors in the cells that come earlier in the query's probe order."""
    probe_order = np.argsort(-(queries @ centres.T), axis=1)
    ordered_sizes = sizes[probe_order]
    counts = np.empty_like(ordered_sizes)
    np.put_along_axis(
        counts, probe_order, np.cumsum(ordered_sizes, axis=1) - ordered_sizes, axis=1
    )
    return counts
