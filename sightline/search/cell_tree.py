"""Hierarchical k-means tree that partitions the vector space into a few branches, their cells, and any child cells.

One task fits the branches, then one task per branch fits its cells, so parallelism grows with the tree and only the
fitted centroids are collected. Training uses a bounded sample; all rows are assigned afterwards. A vector's cell
depends only on the vector and the tree, and splitting a cell never reassigns rows in other cells.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
)

from sightline.functions.ranges import group_indices_by_value
from sightline.functions.splits import hash_uniform
from sightline.functions.vectors import from_matrix, to_matrix
from sightline.operators.ranking import top_k_per_group
from sightline.search import kmeans
from sightline.search.blocks import CELL
from sightline.session import create_local_df
from sightline.sources.scratch import materialize

# Sample size limits: rows per cell, minimum rows overall and for the root fit, and maximum values per fit task.
SAMPLE_ROWS_PER_CELL = 128
LEAST_SAMPLE_ROWS = 2**16
MIN_ROOT_ROWS = 2**12
VALUES_PER_FIT = 2**23
# Number of branches searched when assigning a vector to a cell.
BEAM_WIDTH = 3
# The cell count can grow to this multiple of the requested count when extra cells give unusually high gains.
MAX_CELLS_FACTOR = 3
MAX_CHILDREN = 256
FIRST = -1


@dataclass(frozen=True, eq=False)
class CellTree:
    """Branch centroids, plus each cell's centroid, branch and parent (an earlier cell, or ``FIRST`` for a root cell)."""

    branch_centres: np.ndarray
    centres: np.ndarray
    branches: np.ndarray
    parents: np.ndarray

    @classmethod
    def from_arrow(cls, nodes: pa.Table, dimension: int) -> "CellTree":
        centroids = to_matrix(nodes["centre"]).reshape(-1, dimension)
        cells = nodes.drop_null()
        centroid_groups = np.split(centroids, [len(nodes) - len(cells)])
        return cls(
            *centroid_groups, cells["branch"].to_numpy(), cells["parent"].to_numpy()
        )

    def to_arrow(self) -> pa.Table:
        """Serialize to one row per branch followed by one row per ``cell``, each with its ``centre``."""
        branches = {
            "branch": np.arange(len(self.branch_centres)),
            "centre": from_matrix(self.branch_centres),
        }
        cells = {
            "branch": self.branches,
            "centre": from_matrix(self.centres),
            "parent": self.parents,
        }
        nodes = [
            pa.table(branches),
            pa.table(cells | {CELL: np.arange(len(self.centres))}),
        ]
        return pa.concat_tables(nodes, promote_options="default")

    def lineage(self, spark: SparkSession) -> DataFrame:
        """Return each ``cell`` with its ``branch`` and ``root_cell``, its ancestor in the original unsplit tree."""
        roots = []
        for cell, parent in enumerate(self.parents.tolist()):
            roots.append(cell if parent == FIRST else roots[parent])
        rows = zip(range(len(roots)), self.branches.tolist(), roots, strict=True)
        return broadcast(
            create_local_df(spark, rows, f"{CELL} int, branch int, root_cell int")
        )

    def cell_of(self, spark: SparkSession, vector: Column) -> Column:
        broadcast_tree = spark.sparkContext.broadcast(
            (self.branch_centres, self.centres, self.branches, self.parents)
        )

        @arrow_udf("int")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                CellTree(*broadcast_tree.value).place(to_matrix(vectors)), pa.int32()
            )

        return assign_cells(vector)

    def place(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the nearest root cell in its nearest branches, then descend by nearest child to a leaf."""
        branch_scores = points @ self.branch_centres.T - kmeans.half_squared_norms(
            self.branch_centres
        )
        branch_scores[
            :, np.setdiff1d(np.arange(len(self.branch_centres)), self.branches)
        ] = -np.inf
        beams = np.argsort(-branch_scores)[:, :BEAM_WIDTH]
        half_sq_norms = kmeans.half_squared_norms(self.centres)
        cells = np.zeros(len(points), np.int64)
        best_scores = np.full(len(points), -np.inf)
        for branch, branch_cells in group_indices_by_value(
            self.branches[self._children[FIRST]]
        ).items():
            rows = np.flatnonzero((beams == branch).any(axis=1))
            scores = (
                points[rows] @ self.centres[branch_cells].T
                - half_sq_norms[branch_cells]
            )
            is_nearer = scores.max(axis=1) > best_scores[rows]
            cells[rows[is_nearer]] = branch_cells[scores[is_nearer].argmax(axis=1)]
            best_scores[rows[is_nearer]] = scores[is_nearer].max(axis=1)
        while (non_leaf_rows := np.flatnonzero(np.isin(cells, self.parents))).size:
            for cell, members in group_indices_by_value(cells[non_leaf_rows]).items():
                rows = non_leaf_rows[members]
                children = self._children[cell]
                cells[rows] = children[
                    kmeans.nearest(points[rows], self.centres[children])
                ]
        return cells

    def with_splits(
        self, sample: DataFrame, target_size: float, max_size: float
    ) -> "CellTree":
        """Return a tree with each sampled ``cell`` split into cells of about ``target_size`` rows, up to ``max_size``.

        The sample must have distinct ``embedding`` vectors, each with a ``weight`` in rows and a unique ``draw``.
        """

        def split_cell(rows: pa.Table) -> pa.Table:
            centroids, parents = _subdivide_cell(
                *_to_points_and_weights(rows), target_size, max_size
            )
            id_cols = {
                CELL: pa.repeat(rows[CELL][0], len(parents)),
                "node": np.arange(len(parents)),
                "parent": parents,
            }
            return pa.table(id_cols | {"centre": from_matrix(centroids)})

        schema = f"{CELL} int, node bigint, parent bigint, centre array<double>"
        nodes = (
            _repartition_and_group(sample, CELL)
            .applyInArrow(split_cell, schema)
            .toArrow()
        )
        nodes = nodes.sort_by([(CELL, "ascending"), ("node", "ascending")])
        source_cells, node_ids, parents = (
            nodes[name].to_numpy() for name in (CELL, "node", "parent")
        )
        offsets = len(self.centres) + np.arange(len(nodes)) - node_ids
        return replace(
            self,
            centres=np.vstack(
                [
                    self.centres,
                    to_matrix(nodes["centre"]).reshape(-1, self.centres.shape[1]),
                ]
            ),
            branches=np.append(self.branches, self.branches[source_cells]),
            parents=np.append(
                self.parents,
                np.where(parents == FIRST, source_cells, offsets + parents),
            ),
        )

    @cached_property
    def _children(self) -> dict[int, np.ndarray]:
        return group_indices_by_value(self.parents)


def default_cell_count(vector_count: int) -> int:
    """Return the square root of the vector count, which balances the costs of selecting and scanning cells."""
    return max(1, math.isqrt(vector_count))


def fit_tree(
    vectors: DataFrame, dimension: int, cells: int | None, max_cells: int
) -> CellTree:
    """Fit a tree of about ``cells`` cells, independent of row order. Requires a unique ``id`` and valid ``embedding``.

    Importance sampling oversamples and downweights large-magnitude vectors so that rare outliers are represented
    (Bachem et al., 2018). Each branch estimates the marginal gain of extra cells, which are then allocated greedily.
    """
    sq_max_norm = F.pow(greatest(array_max("embedding"), -array_min("embedding")), 2)
    count, mean_sq_max_norm = vectors.agg(F.count("*"), avg(sq_max_norm)).first()
    cells = cells or default_cell_count(count)
    if cells > max_cells:
        raise ValueError(
            f"the centres of {cells} cells are too large to broadcast; ask for fewer cells"
        )
    if not count:
        return CellTree(*np.zeros((2, 0, dimension)), *np.zeros((2, 0), np.int64))
    # Round the mean for determinism, since its last digits depend on floating-point summation order.
    importance = (1 + sq_max_norm / float(f"{mean_sq_max_norm or 1:.3g}")) / 2
    sampling_rate = (
        importance * max(SAMPLE_ROWS_PER_CELL * cells, LEAST_SAMPLE_ROWS) / count
    )
    draw = hash_uniform(col("id"), 0) / sampling_rate
    weight = 1 / least(sampling_rate, lit(1))
    sample = vectors.select(
        "embedding", weight.alias("weight"), draw.alias("draw")
    ).filter("draw < 1")

    num_branches = math.ceil(math.sqrt(cells))
    max_rows = VALUES_PER_FIT // dimension
    root_rows = min(max(SAMPLE_ROWS_PER_CELL * num_branches, MIN_ROOT_ROWS), max_rows)
    branch_centroids = fit_centroids_on_executor(
        sample.orderBy("draw").limit(root_rows), num_branches
    )
    with_branch = sample.withColumn(
        "branch",
        nearest_centroid(sample.sparkSession, col("embedding"), branch_centroids),
    )
    by_branch = _repartition_and_group(materialize(with_branch), "branch", max_rows)
    cell_counts = _allocate_cells_to_branches(
        by_branch, cells / count, cells, min(MAX_CELLS_FACTOR * cells, max_cells)
    )

    def fit_cells(rows: pa.Table) -> pa.Table:
        centroids = kmeans.fit(
            *_to_points_and_weights(rows), cell_counts[rows["branch"][0].as_py()]
        )
        return pa.table(
            {
                "branch": pa.repeat(rows["branch"][0], len(centroids)),
                "centre": from_matrix(centroids),
            }
        )

    nodes = (
        by_branch.applyInArrow(fit_cells, "branch bigint, centre array<double>")
        .toArrow()
        .sort_by("branch")
    )
    return CellTree(
        branch_centroids,
        to_matrix(nodes["centre"]),
        nodes["branch"].to_numpy(),
        np.full(len(nodes), FIRST),
    )


def fit_centroids_on_executor(sample: DataFrame, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids to a bounded sample of ``embedding`` and ``weight``, ordered by ``draw``."""

    def fit(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"centre": from_matrix(kmeans.fit(*_to_points_and_weights(rows), k))}
        )

    return to_matrix(
        sample.groupBy().applyInArrow(fit, "centre array<double>").toArrow()["centre"]
    )


def nearest_centroid(
    spark: SparkSession, vector: Column, centres: np.ndarray
) -> Column:
    """Return the index in ``centres`` of the centroid nearest to ``vector``, which must be valid."""
    broadcast_centroids = spark.sparkContext.broadcast(centres)

    @arrow_udf("bigint")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(kmeans.nearest(to_matrix(vectors), broadcast_centroids.value))

    return find_nearest(vector)


def _allocate_cells_to_branches(
    by_branch: GroupedData, cells_per_row: float, min_cells: int, max_cells: int
) -> dict[int, int]:
    """Allocate cells greedily by gain, exceeding ``min_cells`` only while the gain is above the mean inertia per cell.

    Such gains occur when a tight cluster has no cell of its own yet or straddles a branch boundary.
    """

    def estimate_gains(rows: pa.Table) -> pa.Table:
        points, weights = _to_points_and_weights(rows)
        gains, residual = kmeans.estimate_split_gains(
            points, weights, math.ceil(cells_per_row * weights.sum())
        )
        return pa.table(
            {
                "branch": rows["branch"][:1],
                "gains": from_matrix(np.float64([gains])),
                "rest": [residual],
            }
        )

    estimates = by_branch.applyInArrow(
        estimate_gains, "branch bigint, gains array<double>, rest double"
    ).collect()
    cell_counts = {estimate.branch: 1 for estimate in estimates}
    inertia = math.fsum(
        term for estimate in estimates for term in (*estimate.gains, estimate.rest)
    )
    ranked_gains = sorted(
        ((gain, estimate.branch) for estimate in estimates for gain in estimate.gains),
        reverse=True,
    )
    for num_allocated, (gain, branch) in enumerate(ranked_gains, len(cell_counts)):
        if num_allocated >= max_cells or (
            num_allocated >= min_cells and gain * num_allocated <= inertia
        ):
            break
        cell_counts[branch] += 1
        inertia -= gain
    return cell_counts


def _subdivide_cell(
    points: np.ndarray, weights: np.ndarray, target_size: float, max_size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split a cell and return its descendants' centroids and parents, with parents ordered before their children."""
    centroids, parents, stack = [points[:0]], [], [(FIRST, np.arange(len(points)))]
    while stack:
        parent, rows = stack.pop()
        # Cap the weights, since any number of duplicates of a vector end up in a single cell.
        num_children = round(np.minimum(weights[rows], target_size).sum() / target_size)
        child_centroids = kmeans.fit(
            points[rows], weights[rows], min(max(num_children, 2), MAX_CHILDREN)
        )
        children = group_indices_by_value(kmeans.nearest(points[rows], child_centroids))
        if len(children) > 1:
            child_nodes = (
                (len(parents) + child, rows[members])
                for child, members in children.items()
            )
            stack += [
                (node, node_rows)
                for node, node_rows in child_nodes
                if weights[node_rows].sum() > max_size
            ]
            centroids.append(child_centroids)
            parents += [parent] * len(child_centroids)
    return np.vstack(centroids), np.int64(parents)


def _repartition_and_group(
    sample: DataFrame, by: str, max_rows: int | None = None
) -> GroupedData:
    """Group the sample with an explicit partition count so AQE does not coalesce the small, compute-heavy fits."""
    partitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, by
    )
    return (
        partitioned
        if max_rows is None
        else top_k_per_group(partitioned, [by], ["draw"], max_rows)
    ).groupBy(by)


def _to_points_and_weights(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_sample = sample.sort_by("draw")
    return to_matrix(sorted_sample["embedding"]), sorted_sample["weight"].to_numpy()
