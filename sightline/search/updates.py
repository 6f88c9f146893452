"""Incremental updates to a stored vector index, at a cost proportional to the change rather than the index size.

Rows are stored by cell. A separate directory, partitioned by id hash, maps each id to the cells that may contain it.
A merge therefore reads only the partitions and cells of its own ids, and writes only the rows added or removed.
Overfull cells are split individually, so the index is never rebuilt. The task count scales with the size of the moved
rows, so a small batch isn't shuffled across the whole cluster at every step.

The directory is written before the rows and records both the new and the previous cell of each id. It therefore stays
valid whether or not the rows are then committed, and an interrupted step can safely be retried.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from sightline.functions.splits import hash_uniform
from sightline.operators.joins import semi_join, isin_numbers, prefilter_by_keys
from sightline.operators.ranking import latest
from sightline.search.blocks import CELL
from sightline.search.cell_tree import VALUES_PER_FIT, default_cell_count
from sightline.search.index import VectorIndex, to_index_space, publish_tree
from sightline.session import create_local_df, run_concurrently
from sightline.sources.scratch import materialize
from sightline.sources.store import StoredTable

BUCKET = "id_bucket"
IDS_PER_BUCKET = 2**18
# When the index grows by this factor, the directory is rebuilt with this many times as many buckets.
BUCKET_STEP = 4
OVERFULL_FACTOR = 3
VALUES_PER_TASK = 2**22
PREVIOUS_CELL = "_former_cell"
# Table property listing the overfull cells that contain only duplicates of one vector, each with that vector's hash.
UNIFORM_CELLS = "uniform_cells"


def merge_into_index(
    table: StoredTable,
    updates: DataFrame,
    dimension: int,
    metric: str = "dot",
    growth: float | None = None,
) -> None:
    """Upsert valid vectors by ``id``, keeping the highest revision. Build the index if it is missing or empty.

    Updates are assigned to existing cells, so the merge is idempotent. ``split_overfull_cells`` runs afterwards as a
    separate step.
    """
    num_tasks = _estimate_task_count(updates.count(), dimension)
    latest_updates = _materialize(latest(updates, ["id"], "revision"), num_tasks)
    index = VectorIndex.open(table) if table.exists() else None
    if index is None or not index.size:
        VectorIndex.build_into(table, latest_updates, dimension, metric)
        CellDirectory(table)
    elif index.dimension != dimension:
        raise ValueError(
            f"the index holds vectors of {index.dimension} elements, not {dimension}"
        )
    else:
        directory = CellDirectory(table)
        candidates = prefilter_by_keys(
            index.vectors, directory.cells_of(latest_updates), CELL
        )
        matched = semi_join(
            candidates.select("id", "revision", CELL), latest_updates, ["id"]
        )
        existing = matched.repartition(num_tasks).toDF("id", "_revision", PREVIOUS_CELL)
        upserts = latest_updates.join(existing.hint("merge"), "id", "left").filter(
            "_revision IS NULL OR revision > _revision"
        )
        _publish_moves(
            table,
            directory,
            index,
            _materialize(index.placed(upserts.coalesce(num_tasks)), num_tasks),
            {},
        )
    split_overfull_cells(table, growth)


def split_overfull_cells(table: StoredTable, growth: float | None = None) -> None:
    """Split each cell over the size limit, unless its vectors are identical. Only those cells are read and rewritten.

    The limit is ``growth`` times the mean cell size at build time. Without ``growth`` it scales with the square root
    of the index size, as the optimal cell count does.
    """
    if growth is not None and growth < 1:
        raise ValueError(f"growth must be at least 1, not {growth}")
    while True:
        metadata = table.properties
        sizes = np.int64(metadata["sizes"])
        uniform_cells = dict(metadata.get(UNIFORM_CELLS, []))
        target_size = (
            metadata["built_cell_size"] if growth else default_cell_count(sizes.sum())
        )
        max_size = target_size * (growth or OVERFULL_FACTOR)
        overfull_cells = set(np.flatnonzero(sizes > max_size).tolist()).difference(
            uniform_cells
        )
        if not overfull_cells:
            return
        full_index = VectorIndex.open(table)
        num_tasks = _estimate_task_count(
            int(sizes[list(overfull_cells)].sum()), metadata["dimension"]
        )
        overfull_rows = full_index.vectors.filter(
            isin_numbers(CELL, overfull_cells)
        ).repartition(num_tasks)
        index = replace(full_index, vectors=_materialize(overfull_rows, num_tasks))
        sample, hashes = _different_vectors(index)
        split_index = index.with_tree(
            index.tree.with_splits(sample, target_size, max_size)
        )
        split_cells = overfull_cells.intersection(split_index.tree.parents.tolist())
        rows_to_move = index.vectors.filter(
            isin_numbers(CELL, split_cells)
        ).withColumnRenamed(CELL, PREVIOUS_CELL)
        uniform_cells |= {cell: hashes[cell] for cell in overfull_cells - split_cells}
        new_properties = publish_tree(table, split_index.tree) | {
            UNIFORM_CELLS: list(uniform_cells.items())
        }
        _publish_moves(
            table,
            CellDirectory(table),
            split_index,
            _materialize(split_index.placed(rows_to_move), num_tasks),
            new_properties,
        )


class CellDirectory:
    """Maps each id in a stored index to the one or two ``cells`` that may contain it. Created if it doesn't exist."""

    def __init__(self, index_table: StoredTable):
        rows, metadata = index_table.snapshot()
        exponent = math.ceil(
            math.log(
                max(sum(metadata["sizes"]) / IDS_PER_BUCKET, BUCKET_STEP), BUCKET_STEP
            )
        )
        self._bucket = pmod(
            xxhash64(col("id").cast("string")), lit(BUCKET_STEP**exponent)
        ).alias(BUCKET)
        self.table = StoredTable(
            rows.sparkSession,
            index_table.path(f"directory-{metadata['build']}-{exponent}"),
        )
        if not self.table.exists():
            self.table.replace(
                self._entries(rows, CELL), partition_by=[BUCKET], cluster_by=[BUCKET]
            )

    def cells_of(self, rows: DataFrame) -> DataFrame:
        """Return every ``cell`` that may contain an ``id`` in ``rows``, reading only those ids' buckets."""
        ids = rows.select(self._bucket, "id")
        entries = semi_join(
            prefilter_by_keys(self.table.read(), ids, BUCKET), ids, ["id"]
        )
        return entries.select(explode("cells").alias(CELL))

    def announce(self, moves: DataFrame) -> None:
        self.table.upsert(self._entries(moves, CELL, PREVIOUS_CELL), [BUCKET, "id"])

    def _entries(self, rows: DataFrame, *cells: str) -> DataFrame:
        return rows.select(
            self._bucket,
            "id",
            array_distinct(array_compact(array(*cells))).alias("cells"),
        )


def _estimate_task_count(vector_count: int, dimension: int) -> int:
    return 1 + vector_count * dimension // VALUES_PER_TASK


def _materialize(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Materialize rows in at most ``num_tasks`` partitions. Grouping or joining a single partition needs no shuffle."""
    return materialize(rows.coalesce(num_tasks)).coalesce(num_tasks)


def _publish_moves(
    table: StoredTable,
    directory: CellDirectory,
    index: VectorIndex,
    moves: DataFrame,
    properties: dict,
) -> None:
    """Upsert materialized rows into their ``cell``, delete them from their ``PREVIOUS_CELL``, and update cell sizes."""
    vector_hash = xxhash64(to_index_space(index.metric))
    additions = moves.select(CELL, lit(1).alias("change"), vector_hash.alias("hash"))
    deltas = additions.union(
        moves.dropna(subset=PREVIOUS_CELL).select(PREVIOUS_CELL, lit(-1), lit(None))
    )
    deltas_by_cell = deltas.groupBy(CELL).agg(
        F.sum("change"), F.min("hash"), F.max("hash")
    )
    changes, _ = run_concurrently(
        table.spark, deltas_by_cell.collect, lambda: directory.announce(moves)
    )
    sizes = index.cell_sizes.copy()
    uniform_cells = dict((table.properties | properties).get(UNIFORM_CELLS, []))
    for cell, change, *hashes in changes:
        sizes[cell] += change
        if not set(hashes) <= {None, uniform_cells.get(cell)}:
            uniform_cells.pop(cell, None)
    delete_keys = moves.filter(col(PREVIOUS_CELL) != col(CELL)).select(
        col(PREVIOUS_CELL).alias(CELL), "id"
    )
    new_properties = properties | {
        "sizes": sizes.tolist(),
        UNIFORM_CELLS: list(uniform_cells.items()),
    }
    table.upsert(moves, [CELL, "id"], new_properties, delete_keys)


def _different_vectors(index: VectorIndex) -> tuple[DataFrame, dict[int, int]]:
    """Return a bounded, weighted sample of each cell's distinct vectors, and each cell's minimum vector hash."""
    rows = index.vectors.select(CELL, to_index_space(index.metric).alias("embedding"))
    vector_counts = materialize(rows.groupBy(CELL, "embedding").count())
    cell_stats = (
        vector_counts.groupBy(CELL)
        .agg(F.sum("count"), count("*"), F.min(xxhash64("embedding")))
        .collect()
    )
    # Safe to broadcast: there is one row per cell, and all cell centroids are broadcast anyway.
    totals = broadcast(
        create_local_df(
            rows.sparkSession,
            cell_stats,
            f"{CELL} int, size long, kinds long, hash long",
        )
    )
    fraction = greatest(1 / col("kinds"), col("count") / col("size"))
    inclusion_prob = least(VALUES_PER_FIT // (2 * index.dimension) * fraction, lit(1))
    with_draws = vector_counts.join(totals, CELL).withColumn(
        "draw", hash_uniform(col("embedding"), len(index.centres))
    )
    sample = with_draws.filter(col("draw") < inclusion_prob).withColumn(
        "weight", col("count") / inclusion_prob
    )
    return sample.select(CELL, "embedding", "weight", "draw"), {
        cell: min_hash for cell, _, _, min_hash in cell_stats
    }
