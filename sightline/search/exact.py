"""Exact top-k vector and lexical search for a batch of queries.

Results contain the query key, a 1-based ``rank``, the item key, the payload and ``score``. Scores equal to nine
decimal places are ties, which are broken by ascending item key.
"""

from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sightline.functions.text import TEXT_BYTES_PER_CHUNK
from sightline.operators.sizing import collect_if_small
from sightline.search.blocks import CELL, CELLS, BlockSearch
from sightline.search.matchers import ITEM, QUERY, VectorMatcher, WordMatcher
from sightline.search.sides import Side, top_k_matches
from sightline.search.word_index import WordIndex
from sightline.sources.store import Store

METRICS = ("dot", "cosine")


def nearest_vectors(
    queries: Side,
    items: Side,
    k: int,
    metric: str = "dot",
    *,
    lowest: bool = False,
    by_cell: bool = False,
    in_tiles: bool = False,
) -> DataFrame:
    """Return each query's ``k`` highest-scoring items, or the ``lowest`` to find outliers. All vectors must be valid.

    With ``by_cell``, a query is compared only with items whose ``cell`` is in its ``cells``. ``in_tiles``
    shuffles the queries without trying to broadcast them, for when the batch is itself a full dataset.
    """
    if metric not in METRICS:
        raise ValueError(f"the metric must be one of {METRICS}, not {metric!r}")
    matcher = partial(VectorMatcher, k=k, cosine=metric == "cosine", lowest=lowest)
    search = BlockSearch(matcher, queries.key, items.key, items.payload)
    queries_df = queries.as_block_input(QUERY, *([CELLS] if by_cell else []))
    items_df = items.as_block_input(ITEM, *([CELL] if by_cell else []))
    matches_df = (
        search.by_tiles(queries_df, items_df)
        if in_tiles
        else search.run(queries_df, items_df)
    )
    return top_k_matches(matches_df, queries.key, items.key, k, lowest)


def nearest_to_batch(batch: pa.Table, items: Side, k: int, metric: str) -> DataFrame:
    """Like ``nearest_vectors``, for a small query batch on the driver: a key column first, and vectors in ``QUERY``."""
    matcher = partial(VectorMatcher, k=k, cosine=metric == "cosine", lowest=False)
    key = batch.column_names[:1]
    matches_df = BlockSearch(matcher, key, items.key, items.payload).by_broadcast(
        batch, items.as_block_input(ITEM)
    )
    return top_k_matches(matches_df, key, items.key, k)


def nearest_texts(queries: Side, items: Side, k: int) -> DataFrame:
    """Return up to ``k`` items per query by cosine similarity of word counts. Matches must share at least one word.

    The matched text is also returned, after the payload. Each text is tokenised once: a batch within the broadcast
    limits is searched in a single scan, and a larger one uses a ``WordIndex`` in the shared folder.
    """
    queries_df = queries.as_block_input(QUERY)
    batch = collect_if_small(queries_df)
    if batch is None:
        items_with_kind = replace(
            items, rows=items.rows.withColumn("kind", lit("text"))
        )
        return (
            WordIndex.build(items_with_kind, Store(queries_df.sparkSession)["words"])
            .search(queries, k)
            .drop("kind")
        )
    search = BlockSearch(
        partial(WordMatcher, k=k),
        queries.key,
        items.key,
        [*items.payload, ITEM],
        TEXT_BYTES_PER_CHUNK,
    )
    matches_df = search.by_broadcast(batch, items.as_block_input(ITEM))
    return top_k_matches(matches_df, queries.key, items.key, k).withColumnRenamed(
        ITEM, items.column
    )
