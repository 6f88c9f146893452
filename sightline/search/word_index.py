"""A stored inverted index for exact cosine similarity search over word counts, without rereading the texts.

Items are numbered and grouped into blocks of a few thousand. Each postings row lists the items in one block that
contain one word, along with the word's maximum weight in that block. A common word thus spans many small rows, and
scoring needs only one block's rows at a time.

A search first sums those maximum weights, without reading any posting list, to get an upper bound on each block's
score (block-max pruning; Ding and Suel, 2011). It scores the blocks with the highest bounds, and then only those that
can still reach its k-th best score. A common word's posting lists are therefore used only where they can affect the
result. Texts are fetched only for the hits.

Query batches small enough to broadcast run these steps in ``word_batch``; larger batches use joins.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from sightline.functions.ranges import sizes_to_offsets, runs
from sightline.functions.text import WordCounts, count_words
from sightline.operators.joins import (
    semi_join,
    lookup_join_computed,
    prefilter_by_keys,
    salted_join,
)
from sightline.operators.ranking import top_k_per_group
from sightline.operators.sizing import broadcast_if_small, collect_if_small
from sightline.search.blocks import BLOCK_ROWS
from sightline.search.sides import Side, top_k_matches, score_sort_key
from sightline.search.word_batch import (
    MATCH_SCHEMA,
    RANKING_KEYS,
    TIE_TOLERANCE,
    search_batch,
    search_block,
)
from sightline.session import run_concurrently
from sightline.sources.scratch import materialize
from sightline.sources.store import StoredTable

BLOCK_ITEMS = 4096
BLOCK_BYTES = 2**22
# Postings are clustered by word hash group, and items by id bucket, to enable data skipping.
WORD_GROUPS = 2**16
ITEM_BUCKET_BITS = 10


@dataclass(frozen=True, eq=False)
class WordIndex:
    """An inverted index: the stored ``items`` with ids in ``_item``, the ``postings``, and the item ``key`` columns."""

    items: DataFrame
    postings: DataFrame
    key: Sequence[str]

    @classmethod
    def build(
        cls, items: Side, table: StoredTable, block_items: int = BLOCK_ITEMS
    ) -> "WordIndex":
        """Index texts, atomically replace the stored index, and return it reopened. Each text is tokenized once.

        The rows must also have a ``kind``, such as page or caption. Each kind is ranked separately, and the key is
        unique within it. Null texts and texts without words are stored but never match.
        """
        rows = items.rows.select("kind", *items.key, *items.payload, items.column)
        row_count, total_bytes = rows.agg(
            count("*"), F.sum(octet_length(items.column))
        ).first()
        # A block cannot span partitions, so coalesce small partitions until they can fill one.
        coalesced = rows.coalesce(
            1 + row_count // block_items + (total_bytes or 0) // BLOCK_BYTES
        )
        numbered = coalesced.sortWithinPartitions("kind", *items.key).withColumn(
            "_item", monotonically_increasing_id()
        )
        items_name = f"items-{uuid.uuid4().hex}"
        stored_items = StoredTable(table.spark, table.path(items_name)).replace(
            _with_item_bucket(numbered)
        )
        postings = _with_word_group(
            _build_postings(
                stored_items.select("kind", "_item", items.column), block_items
            )
        )
        clustered = postings.hint("rebalance", "word_group").sortWithinPartitions(
            "word_group", "word", "block"
        )
        table.replace(clustered, {"items": items_name, "key": list(items.key)})
        return cls.open(table)

    @classmethod
    def open(cls, table: StoredTable) -> "WordIndex":
        postings, metadata = table.snapshot()
        return cls(
            StoredTable(table.spark, table.path(metadata["items"])).read(),
            postings,
            metadata["key"],
        )

    def of_kind(self, kind: str) -> "WordIndex":
        return WordIndex(
            *(rows.filter(col("kind") == kind) for rows in (self.items, self.postings)),
            self.key,
        )

    def words(self) -> DataFrame:
        """Return ``item_count`` and ``max_weight`` for each ``kind`` and ``word``, without reading posting lists."""
        aggregates = F.sum("item_count").alias("item_count"), F.max("max_weight").alias(
            "max_weight"
        )
        return self.postings.groupBy("kind", "word").agg(*aggregates)

    def entries(self) -> DataFrame:
        """Return one row per item and word, with its ``occurrences``, its ``weight`` and the word's statistics."""
        postings = salted_join(
            self.postings.drop("item_count", "max_weight"),
            self.words(),
            ["kind", "word"],
            "inner",
        )
        exploded = postings.select(
            "*", explode(arrays_zip("slots", "occurrences", "weights")).alias("one")
        ).selectExpr(
            *(
                "block + one.slots AS _item",
                "word",
                "one.occurrences",
                "one.weights AS weight",
            ),
            *("item_count", "max_weight"),
        )
        keyed = lookup_join_computed(
            exploded, self.items.select("_item", "kind", *self.key), ["_item"], "inner"
        )
        return keyed.select(
            "kind",
            "word",
            *self.key,
            "occurrences",
            "weight",
            "item_count",
            "max_weight",
        )

    def search(self, queries: Side, k: int) -> DataFrame:
        """Return the exact top ``k`` items by positive cosine per query and ``kind``, with their stored columns."""
        query_rows = materialize(
            queries.as_block_input("_text").withColumn(
                "_query", monotonically_increasing_id()
            )
        )
        hits = materialize(self.candidates(query_rows, k))
        query_keys = query_rows.drop("_text")
        pruned_items, broadcast_hits = run_concurrently(
            hits.sparkSession,
            lambda: prefilter_by_keys(
                self.items, _with_item_bucket(hits), "_shelf"
            ).drop("kind", "_shelf"),
            lambda: broadcast_if_small(hits.join(query_keys.hint("merge"), "_query")),
        )
        if broadcast_hits is None:
            enriched = lookup_join_computed(
                lookup_join_computed(
                    hits, semi_join(pruned_items, hits, ["_item"]), ["_item"]
                ),
                query_keys,
                ["_query"],
            )
        else:
            enriched = pruned_items.join(broadcast_hits, "_item")
        columns = *queries.key, *self.items.drop("_item", "_shelf").columns, "score"
        return top_k_matches(
            enriched.select(*columns), [*queries.key, "kind"], self.key, k
        )

    def candidates(self, asked: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ``_item`` ids per kind, including ties, for each row of ``_query`` and ``_text``."""
        batch = collect_if_small(_tokenize_queries(asked))
        matches = None if batch is None else self._by_broadcast(batch, k)
        if matches is None:
            matches = self._by_joins(asked, k)
        rank = F.rank().over(
            Window.partitionBy(RANKING_KEYS).orderBy(
                score_sort_key(col("score")).desc()
            )
        )
        return (
            matches.withColumn("standing", rank)
            .filter(col("standing") <= k)
            .drop("standing")
        )

    def _by_broadcast(self, terms: pa.Table, k: int) -> DataFrame | None:
        words = self.postings.sparkSession.createDataFrame(
            pa.table({"word": pc.unique(terms["word"])})
        )
        postings = prefilter_by_keys(
            self.postings, _with_word_group(words), "word_group"
        )
        return search_batch(
            terms, postings.join(broadcast(words), "word", "left_semi"), k
        )

    def _by_joins(self, asked: DataFrame, k: int) -> DataFrame:
        terms, query_count = run_concurrently(
            asked.sparkSession,
            lambda: materialize(_tokenize_queries(asked)),
            asked.count,
        )
        postings = prefilter_by_keys(
            self.postings, _with_word_group(terms), "word_group"
        )
        term_blocks = lookup_join_computed(
            postings.select("word", "kind", "block", "max_weight"),
            terms,
            ["word"],
            "inner",
        )
        bound = F.sum(col("weight") * col("max_weight")).alias("bound")
        bounds = materialize(term_blocks.groupBy(*RANKING_KEYS, "block").agg(bound))

        def search_blocks(visits: DataFrame) -> DataFrame:
            return _best_in_blocks(
                visits.select("_query", "block"),
                terms,
                postings,
                k,
                1 + query_count // BLOCK_ROWS,
            )

        top_blocks = top_k_per_group(bounds, RANKING_KEYS, [desc("bound"), "block"], k)
        matches = materialize(search_blocks(top_blocks))
        kth_best = top_k_per_group(matches, RANKING_KEYS, [desc("score")], k).filter(
            col("rank") == k
        )
        remaining_blocks = bounds.join(
            top_blocks.select("_query", "block"), ["_query", "block"], "left_anti"
        )
        with_thresholds = lookup_join_computed(
            remaining_blocks,
            kth_best.select(*RANKING_KEYS, "score"),
            RANKING_KEYS,
            "inner",
        )
        candidate_blocks = materialize(
            with_thresholds.filter(col("bound") >= col("score") - TIE_TOLERANCE)
        )
        return (
            matches
            if candidate_blocks.isEmpty()
            else matches.union(search_blocks(candidate_blocks))
        )


def _build_postings(texts: DataFrame, block_items: int) -> DataFrame:
    """Build posting lists per block. A block's id is its first item's id, and an item's slot is its offset from it."""

    def invert_block(block: pa.RecordBatch) -> pa.RecordBatch:
        kinds, item_ids, contents = block.columns
        word_counts = count_words(contents)
        weights = _weights(word_counts)
        offsets = np.searchsorted(
            word_counts.words, np.arange(len(word_counts.vocabulary) + 1)
        )
        list_values = {
            "slots": np.int32(word_counts.rows),
            "occurrences": np.int64(word_counts.counts),
            "weights": weights,
        }
        word_stats = {
            "item_count": np.diff(offsets),
            "max_weight": np.maximum.reduceat(weights, offsets[:-1]),
        }
        block_columns = {
            "kind": pa.repeat(kinds[0], len(offsets) - 1),
            "block": pa.repeat(item_ids[0], len(offsets) - 1),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(np.int32(offsets), values)
            for name, values in list_values.items()
        }
        return pa.record_batch(
            {"word": word_counts.vocabulary} | block_columns | word_stats | list_columns
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch[0].dictionary_encode().indices.to_numpy()
            item_ids = batch[1].to_numpy()
            is_boundary = (
                (np.diff(kinds) != 0)
                | (np.diff(item_ids) != 1)
                | (item_ids[1:] % block_items == 0)
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                sizes = pc.binary_length(batch[2][start:stop]).fill_null(0).to_numpy()
                yield from (
                    invert_block(batch[start:stop][rows])
                    for rows in runs(sizes_to_offsets(sizes), BLOCK_BYTES)
                )

    schema = """word string, kind string, block bigint, item_count bigint, max_weight double,
                slots array<int>, occurrences array<bigint>, weights array<double>"""
    return texts.mapInArrow(index_partition, schema)


def _tokenize_queries(asked: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = count_words(batch["_text"])
            columns = [
                batch["_query"].take(word_counts.rows),
                word_counts.vocabulary.take(word_counts.words),
                _weights(word_counts),
            ]
            yield pa.record_batch(columns, ["_query", "word", "weight"])

    return asked.select("_query", "_text").mapInArrow(
        tokenize, "_query bigint, word string, weight double"
    )


def _best_in_blocks(
    visits: DataFrame, terms: DataFrame, postings: DataFrame, k: int, tiles: int
) -> DataFrame:
    """Return the top ``k`` items for each (``_query``, ``block``) in ``visits``. A task scores one tile of queries."""
    tiled = visits.withColumn("tile", pmod(xxhash64("_query"), lit(tiles)))
    tiled_terms = materialize(tiled.join(terms.hint("merge"), "_query"))
    posting_keys = tiled_terms.select("block", "word", "tile").distinct()
    pruned_postings = prefilter_by_keys(postings, tiled_terms, "block").select(
        "block", "word", "kind", "slots", "weights"
    )
    tiled_postings = lookup_join_computed(
        pruned_postings, posting_keys, ["block", "word"], "inner"
    )

    def score_block(asked: pa.Table, block_postings: pa.Table) -> pa.Table:
        return search_block(asked, block_postings, k)

    # Both sides derive from ``visits``, so re-alias their columns to avoid ambiguous self-join references.
    left, right = (
        side.toDF(*side.columns).groupBy("block", "tile")
        for side in (tiled_terms, tiled_postings)
    )
    return left.cogroup(right).applyInArrow(score_block, MATCH_SCHEMA)


def _weights(found: WordCounts) -> np.ndarray:
    """L2-normalize the word counts of each text."""
    return found.counts / np.sqrt(np.bincount(found.rows, found.counts**2))[found.rows]


def _with_word_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("word_group", pmod(F.hash("word"), lit(WORD_GROUPS)))


def _with_item_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_shelf", shiftright("_item", ITEM_BUCKET_BITS))
