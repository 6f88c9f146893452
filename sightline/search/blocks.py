"""Block nested-loop join of queries and items, with bounded block sizes.

Similarity search scores far more pairs than it keeps, so candidate pairs are never materialized as Spark rows. Each
task receives a query block and an item block, a ``Matcher`` scores them with NumPy, and only the matches are
returned. If the queries have a ``CELLS`` column, each is compared only with items whose ``CELL`` it lists.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from sightline.functions.batches import chunk_by_bytes
from sightline.functions.ranges import group_indices_by_value
from sightline.functions.vectors import VECTOR_BYTES_PER_CHUNK
from sightline.operators.joins import isin_numbers, lookup_join
from sightline.operators.sizing import broadcast_if_small, collect_if_small
from sightline.session import run_concurrently

CELL = "cell"
CELLS = "_cells"
BLOCK_ROWS = 16_384
MIN_BLOCK_ROWS = 512
SCORES_PER_BATCH = 2**19


class Matches(NamedTuple):
    """Parallel arrays of query block row indices, item block row indices and scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class Matcher(Protocol):
    """A scorer built once per query block and reused across item blocks."""

    def match(self, query_rows: np.ndarray, items: pa.Table) -> Iterator[Matches]: ...


def iter_query_batches(query_rows: np.ndarray, item_count: int) -> Iterator[np.ndarray]:
    """Yield batches of query row indices, sized to keep each score matrix to a few megabytes."""
    batch_size = max(16, SCORES_PER_BATCH // max(item_count, 1))
    return (
        query_rows[start : start + batch_size]
        for start in range(0, len(query_rows), batch_size)
    )


@dataclass(frozen=True)
class BlockSearch:
    """Runs a matcher on each pair of blocks. Results contain the query key, item key, payload and ``score``.

    The matcher receives items in chunks of ``step_bytes``, each sorted by item key, so it can break ties by position.
    """

    matcher: Callable[[pa.Table], Matcher]
    query_key: Sequence[str]
    item_key: Sequence[str]
    payload: Sequence[str] = ()
    step_bytes: int = VECTOR_BYTES_PER_CHUNK

    def run(
        self, queries: DataFrame, items: DataFrame, query_block: int = BLOCK_ROWS
    ) -> DataFrame:
        """Broadcast the queries if they fit the broadcast limits; otherwise shuffle both sides into tiles."""
        collected_queries = collect_if_small(queries)
        if collected_queries is None:
            return self.by_tiles(queries, items, query_block)
        return self.by_broadcast(collected_queries, items)

    def by_tiles(
        self, queries: DataFrame, items: DataFrame, query_block: int = BLOCK_ROWS
    ) -> DataFrame:
        """Split each cell's queries and items into blocks and score each block pair (tile) in one task.

        A skewed cell is spread over many tiles, so no task holds much more than two blocks.
        """
        schema = self._schema(queries.schema, items)
        arrow_schema = to_arrow_schema(schema)
        add_block_counts = (
            _with_cell_block_counts
            if CELLS in queries.columns
            else _with_global_block_counts
        )
        queries, items = add_block_counts(queries, items, query_block)

        def match_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
            if not query_table.num_rows or not item_table.num_rows:
                return arrow_schema.empty_table()
            query_table = query_table.combine_chunks()
            matches = self._match(
                self.matcher(query_table),
                query_table,
                np.arange(len(query_table)),
                item_table,
            )
            return pa.Table.from_batches(matches, arrow_schema)

        query_tiles = _group_by_tile(
            queries,
            _hash_block_id(self.query_key, "_query_blocks"),
            _explode_block_ids("_item_blocks"),
        )
        item_tiles = _group_by_tile(
            items,
            _explode_block_ids("_query_blocks"),
            _hash_block_id(self.item_key, "_item_blocks"),
        )
        return query_tiles.cogroup(item_tiles).applyInArrow(match_tile, schema)

    def by_broadcast(self, batch: pa.Table, items: DataFrame) -> DataFrame:
        """Broadcast a collected batch of queries and match it against each item partition."""
        schema = self._schema(from_arrow_schema(batch.schema), items)
        has_cells = CELLS in batch.column_names
        if has_cells:
            items = items.where(
                isin_numbers(CELL, pc.unique(pc.list_flatten(batch[CELLS])).to_pylist())
            )
        broadcast_queries = items.sparkSession.sparkContext.broadcast(batch)

        def match_partition(
            item_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_table = broadcast_queries.value
            if not query_table.num_rows:
                return
            matcher = self.matcher(query_table)
            query_rows_by_cell = _query_rows_by_cell(query_table) if has_cells else None
            for item_table in map(pa.table, item_batches):
                if query_rows_by_cell is None:
                    yield from self._match(
                        matcher, query_table, np.arange(len(query_table)), item_table
                    )
                    continue
                for cell, rows in group_indices_by_value(
                    item_table[CELL].to_numpy()
                ).items():
                    yield from self._match(
                        matcher,
                        query_table,
                        query_rows_by_cell[cell],
                        item_table.take(rows),
                    )

        return items.mapInArrow(match_partition, schema)

    def _match(
        self,
        matcher: Matcher,
        queries: pa.Table,
        query_rows: np.ndarray,
        items: pa.Table,
    ) -> Iterator[pa.RecordBatch]:
        query_output = queries.select(self.query_key)
        names = [*self.query_key, *self.item_key, *self.payload, "score"]
        for chunk in chunk_by_bytes(items, self.step_bytes):
            sorted_items = chunk.sort_by(
                [(name, "ascending") for name in self.item_key]
            ).combine_chunks()
            item_output = sorted_items.select([*self.item_key, *self.payload])
            for matches in matcher.match(query_rows, sorted_items):
                columns = [
                    *query_output.take(matches.queries).columns,
                    *item_output.take(matches.items).columns,
                    matches.scores,
                ]
                yield from pa.table(columns, names).to_batches()

    def _schema(self, queries: StructType, items: DataFrame) -> StructType:
        fields = [queries[name] for name in self.query_key]
        fields += [items.schema[name] for name in [*self.item_key, *self.payload]]
        nullable_fields = [StructField(field.name, field.dataType) for field in fields]
        return StructType([*nullable_fields, StructField("score", DoubleType())])


def _with_global_block_counts(
    queries: DataFrame, items: DataFrame, query_block: int
) -> list[DataFrame]:
    """Add query and item block counts to every row. Small query sets get smaller blocks to use all cores."""
    spark = items.sparkSession
    query_count, item_count = run_concurrently(spark, queries.count, items.count)
    item_blocks = 1 + item_count // BLOCK_ROWS
    min_query_blocks = min(
        2 * spark.sparkContext.defaultParallelism // item_blocks,
        query_count // MIN_BLOCK_ROWS,
    )
    query_blocks = max(1 + query_count // query_block, min_query_blocks)
    block_exprs = [
        "0 AS _meet",
        f"{query_blocks}L AS _query_blocks",
        f"{item_blocks}L AS _item_blocks",
    ]
    return [df.selectExpr("*", *block_exprs) for df in (queries, items)]


def _with_cell_block_counts(
    queries: DataFrame, items: DataFrame, query_block: int
) -> list[DataFrame]:
    """Explode queries by cell and add query and item block counts to the rows of skewed cells."""
    queries = queries.withColumn("_meet", explode(CELLS)).drop(CELLS)
    items = items.withColumn("_meet", col(CELL))
    join_keys = queries.select("_meet", lit(True).alias("asks")).union(
        items.select("_meet", lit(False))
    )
    block_counts = join_keys.groupBy("_meet").agg(
        (1 + floor(count_if("asks") / query_block)).alias("_query_blocks"),
        (1 + floor(count_if(~col("asks")) / BLOCK_ROWS)).alias("_item_blocks"),
    )
    skewed_cells = block_counts.where(greatest("_query_blocks", "_item_blocks") > 1)
    broadcast_cells = broadcast_if_small(skewed_cells)
    if broadcast_cells is None:
        return [lookup_join(df, skewed_cells, ["_meet"]) for df in (queries, items)]
    return [df.join(broadcast_cells, "_meet", "left") for df in (queries, items)]


def _hash_block_id(key: Sequence[str], block_count_col: str) -> Column:
    return pmod(xxhash64(*key), coalesce(block_count_col, lit(1)))


def _explode_block_ids(block_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(block_count_col, lit(1)) - 1))


def _group_by_tile(
    rows: DataFrame, query_block: Column, item_block: Column
) -> GroupedData:
    tiled = rows.select(
        "*", query_block.alias("_query_block"), item_block.alias("_item_block")
    )
    # Tiles are small but compute-heavy. An explicit partition count stops AQE from coalescing them by size.
    tile_key = ["_meet", "_query_block", "_item_block"]
    num_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        tiled.drop("_query_blocks", "_item_blocks")
        .repartition(int(num_partitions), *tile_key)
        .groupBy(tile_key)
    )


def _query_rows_by_cell(queries: pa.Table) -> dict[int, np.ndarray]:
    query_rows = pc.list_parent_indices(queries[CELLS]).to_numpy()
    indices_by_cell = group_indices_by_value(pc.list_flatten(queries[CELLS]).to_numpy())
    return {cell: query_rows[indices] for cell, indices in indices_by_cell.items()}
