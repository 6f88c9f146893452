"""Distributed flat k-means for clustering vectors.

MLlib's implementation doesn't accept initial centroids, and its own initialisation leaves some clusters without a
centroid. Here Spark oversamples seeds (Bahmani et al., 2012) and aggregates all rows by nearest seed, a single task
fits centroids to those aggregates, and Lloyd iterations over the full dataset refine them. Rows must have a unique
``id`` and a valid ``embedding``, and are scanned once per pass.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, log1p, try_divide

from sightline.functions.splits import hash_uniform
from sightline.functions.vectors import from_matrix, squared_norms, to_matrix
from sightline.search import kmeans
from sightline.search.cell_tree import fit_centroids_on_executor
from sightline.sources.scratch import materialize

# Seeds per centroid in each sampling round: first uniform, then weighted by squared distance to the earlier seeds.
SEEDS_PER_CENTROID = (3, 3)
MIN_SEEDS = 256
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.01

log = logging.getLogger(__name__)


class Cells(NamedTuple):
    """Centroids, with the count and mean of the rows assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def fit_centroids(
    vectors_df: DataFrame, dimension: int, k: int, seed: int = 42
) -> Cells:
    """Fit up to ``k`` non-empty cells. The result is independent of row order and partitioning."""
    centres = np.empty((0, dimension))
    for round_idx, oversampling in enumerate(SEEDS_PER_CENTROID):
        sampled = _sample_seeds(
            vectors_df, centres, max(oversampling * k, MIN_SEEDS), seed + round_idx
        )
        centres = np.unique(
            np.vstack([centres, sampled.reshape(-1, dimension)]), axis=0
        )
    if not len(centres):
        return Cells(centres, np.zeros(0, np.int64), centres)
    centres = fit_centroids_on_executor(
        _aggregate_by_cell(vectors_df, centres).withColumnRenamed("cell", "draw"), k
    )
    for _ in range(MAX_ITERATIONS):
        cells, cost = _compute_cells_and_cost(vectors_df, centres)
        if (
            cells.sizes @ squared_norms(cells.means - cells.centres)
            <= CONVERGENCE_TOLERANCE * cost
        ):
            return cells
        centres = cells.means
    log.warning("the centres had not settled after %d passes", MAX_ITERATIONS)
    return cells


def cluster_vectors(
    vectors_df: DataFrame, dimension: int, k: int, seed: int = 42
) -> DataFrame:
    """Replace each ``embedding`` with its 1-based ``cluster_id`` and its ``distance`` to that cluster's mean."""
    vectors_df = materialize(vectors_df)
    cells = fit_centroids(vectors_df, dimension, k, seed)
    assignment = _assign_cell(
        vectors_df.sparkSession, col("embedding"), cells.centres, cells.means
    )
    return vectors_df.withColumn("_member", assignment).select(
        *vectors_df.drop("embedding").columns,
        (col("_member.cell") + 1).alias("cluster_id"),
        "_member.distance"
    )


def _assign_cell(
    spark: SparkSession,
    vector: Column,
    centres: np.ndarray,
    reference_points: np.ndarray,
) -> Column:
    """Return a struct of the nearest centroid's ``cell`` and the ``distance`` to that cell's reference point."""
    cells_bc = spark.sparkContext.broadcast((centres, reference_points))

    @arrow_udf("struct<cell: int, distance: double>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        cell_ids = kmeans.nearest(points, cells_bc.value[0])
        distances = np.sqrt(squared_norms(points - cells_bc.value[1][cell_ids]))
        return pa.StructArray.from_arrays(
            [np.int32(cell_ids), distances], ["cell", "distance"]
        )

    return assign_batch(vector)


def _sample_seeds(
    vectors_df: DataFrame, centres: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Take a weighted sample without replacement by keeping the rows with the smallest exponential random keys."""
    sort_key = -log1p(-hash_uniform(col("id"), seed))
    if len(centres):
        distance = _assign_cell(
            vectors_df.sparkSession, col("embedding"), centres, centres
        )["distance"]
        sort_key = try_divide(sort_key, F.pow(distance, 2))
    keyed_df = vectors_df.select("id", "embedding", sort_key.alias("clock"))
    return to_matrix(
        keyed_df.orderBy(asc_nulls_last("clock"), "id")
        .limit(count)
        .toArrow()["embedding"]
    )


def _compute_cells_and_cost(
    vectors_df: DataFrame, centres: np.ndarray
) -> tuple[Cells, float]:
    """Compute the non-empty cells and the sum of squared distances to their centroids in a single scan."""
    stats = _aggregate_by_cell(vectors_df, centres).toArrow().sort_by("cell")
    cell_ids, sizes, costs = (
        stats[name].to_numpy() for name in ("cell", "weight", "spread")
    )
    return (
        Cells(centres[cell_ids], np.int64(sizes), to_matrix(stats["embedding"])),
        costs.sum(),
    )


def _aggregate_by_cell(vectors_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Aggregate by ``cell``: row count (``weight``), mean (``embedding``) and sum of squared errors (``spread``)."""
    centres_bc = vectors_df.sparkSession.sparkContext.broadcast(centres)
    shape = (len(centres), 2 + centres.shape[1])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = to_matrix(batch["embedding"])
            cell_ids = kmeans.nearest(points, centres_bc.value)
            residuals = points - centres_bc.value[cell_ids]
            terms = [
                np.ones(len(points)),
                squared_norms(residuals),
                *np.ascontiguousarray(residuals.T),
            ]
            totals += np.column_stack(
                [np.bincount(cell_ids, term, len(totals)) for term in terms]
            )
        non_empty = np.flatnonzero(totals[:, 0])
        yield pa.record_batch(
            {"cell": non_empty, "totals": from_matrix(totals[non_empty])}
        )

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell = key[0].as_py()
        totals = sum(to_matrix(batch["totals"]).sum(axis=0) for batch in batches)
        # Round to float32: a sum's last digits depend on summation order, and the inputs are single precision anyway.
        mean = from_matrix(
            np.float32([centres_bc.value[cell] + totals[2:] / totals[0]])
        )
        yield pa.record_batch(
            {
                "cell": [cell],
                "weight": totals[:1],
                "spread": totals[1:2],
                "embedding": mean,
            }
        )

    partials_df = vectors_df.select("embedding").mapInArrow(
        aggregate_partition, "cell bigint, totals array<double>"
    )
    schema = "cell bigint, weight double, spread double, embedding array<float>"
    return partials_df.groupBy("cell").applyInArrow(merge_partials, schema)
