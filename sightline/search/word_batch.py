"""Block scoring in a word index, for a query batch whose terms are small enough to broadcast.

The batch is broadcast, so Spark shuffles one row per word and block regardless of how many queries contain the word.
Upper bounds for every query and block are computed inside tasks and never materialized as rows. The data collected to
the driver is bounded by the batch size: each query's top blocks, and its k-th best score within them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, struct

from sightline.functions.ranges import (
    sizes_to_offsets,
    expand_ranges,
    group_indices_by_value,
    runs,
)
from sightline.operators.joins import FILTER_VALUES, semi_join, isin_numbers
from sightline.operators.ranking import top_k_per_group
from sightline.operators.sizing import collect_if_small
from sightline.search.blocks import Matches, iter_query_batches
from sightline.search.matchers import (
    POSTINGS_PER_STEP,
    SCORE_ROUNDING_SCALE,
    TopKSelector,
    joined,
)
from sightline.session import create_local_df
from sightline.sources.scratch import materialize

MATCH_SCHEMA = "_query bigint, kind string, _item bigint, score double"
RANKING_KEYS = ["_query", "kind"]
# A block whose upper bound is this far below the k-th best score may still contain a tie.
TIE_TOLERANCE = 2 / SCORE_ROUNDING_SCALE
# For each kind, a task keeps k blocks per query, and at most this many in total.
MAX_TOP_BLOCKS = 2**18


@dataclass(frozen=True, eq=False)
class QueryBatch:
    """Query ``terms`` (``_query``, ``word``, ``weight``), the distinct ``queries``, and each term's index into them.

    The first pass scans each query's top blocks (``promising``). Once the score thresholds per kind (``floors``) are
    set, the second pass scans the remaining blocks whose upper bound meets them.
    """

    terms: pa.Table
    queries: np.ndarray
    owners: np.ndarray
    promising: dict[int, np.ndarray] = field(default_factory=dict)
    floors: dict[str, np.ndarray] | None = None

    def bounds(self, block_words: pa.Table) -> np.ndarray:
        """Return each query's score upper bound in a block, from the ``max_weight`` of each ``word`` in it."""
        word_indices = (
            pc.index_in(self.terms["word"], block_words["word"])
            .fill_null(len(block_words))
            .to_numpy()
        )
        max_weights = np.append(block_words["max_weight"].to_numpy(), 0)[word_indices]
        return np.bincount(self.owners, self.terms["weight"].to_numpy() * max_weights)

    def visitors(self, kind: str, block: int, block_words: pa.Table) -> np.ndarray:
        first_pass_queries = self.promising.get(block, self.queries[:0])
        if self.floors is None:
            return first_pass_queries
        return np.setdiff1d(
            self.queries[
                self.bounds(block_words)
                >= self.floors.get(kind, np.inf) - TIE_TOLERANCE
            ],
            first_pass_queries,
        )


def search_batch(terms: pa.Table, postings: DataFrame, k: int) -> DataFrame | None:
    """Return the top ``k`` items of each block that may hold a hit, or None if there are too many query-block pairs."""
    batch = QueryBatch(
        terms, *np.unique(terms["_query"].to_numpy(), return_inverse=True)
    )
    if len(batch.queries) * k > MAX_TOP_BLOCKS:
        return None
    summaries = postings.groupBy("kind", "block").agg(
        collect_list(struct("word", "max_weight")).alias("words")
    )
    top_blocks = collect_if_small(_select_top_blocks(batch, summaries, k))
    if top_blocks is None:
        return None
    query_ids = top_blocks["_query"].to_numpy()
    rows_by_block = group_indices_by_value(top_blocks["block"].to_numpy())
    batch = replace(
        batch,
        promising={block: query_ids[rows] for block, rows in rows_by_block.items()},
    )
    first_pass_postings = _filter_postings(
        postings,
        create_local_df(postings.sparkSession, zip(rows_by_block), "block bigint"),
    )
    if first_pass_postings is None:
        return create_local_df(postings.sparkSession, [], MATCH_SCHEMA)
    matches = materialize(_scored(batch, first_pass_postings, k))
    batch = replace(batch, floors=_score_thresholds(batch, matches, k))
    second_pass_postings = _filter_postings(
        postings, _find_candidate_blocks(batch, summaries)
    )
    return (
        matches
        if second_pass_postings is None
        else matches.union(_scored(batch, second_pass_postings, k))
    )


def search_block(asked: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items in one block. Ties are broken by slot, which follows key order."""
    asked = asked.sort_by("_query")
    queries, term_starts = np.unique(asked["_query"].to_numpy(), return_index=True)
    term_offsets = np.append(term_starts, len(asked))
    term_weights = asked["weight"].to_numpy()
    list_indices = (
        pc.index_in(asked["word"], postings["word"]).fill_null(len(postings)).to_numpy()
    )
    list_offsets = sizes_to_offsets(
        np.append(pc.list_value_length(postings["slots"]).to_numpy(), 0)
    )
    slots, weights = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("slots", "weights")
    )
    num_slots = int(slots.max()) + 1
    selector = TopKSelector(len(queries), k)

    def select_top_k(query_batch: np.ndarray) -> Matches:
        query_indices, terms = expand_ranges(
            term_offsets[query_batch], term_offsets[query_batch + 1]
        )
        starts = list_offsets[list_indices[terms]]
        stops = list_offsets[list_indices[terms] + 1]
        scores = np.zeros(len(query_batch) * num_slots)
        for chunk in runs(sizes_to_offsets(stops - starts), POSTINGS_PER_STEP):
            term_indices, posting_indices = expand_ranges(starts[chunk], stops[chunk])
            products = (
                term_weights[terms[chunk]][term_indices] * weights[posting_indices]
            )
            scores += np.bincount(
                (query_indices[chunk] * num_slots)[term_indices]
                + slots[posting_indices],
                products,
                len(scores),
            )
        return selector.pick(
            query_batch, np.where(scores > 0, scores, -np.inf).reshape(-1, num_slots)
        )

    matches = joined(
        [
            select_top_k(query_batch)
            for query_batch in iter_query_batches(np.arange(len(queries)), num_slots)
        ]
    )
    kinds = pa.repeat(postings["kind"][0], len(matches.items))
    items = postings["block"][0].as_py() + matches.items
    return pa.table(
        [queries[matches.queries], kinds, items, matches.scores],
        ["_query", "kind", "_item", "score"],
    )


def _select_top_blocks(batch: QueryBatch, summaries: DataFrame, k: int) -> DataFrame:
    """Select the ``k`` blocks with the highest upper bound for each ``_query`` and kind."""
    broadcast_batch = summaries.sparkSession.sparkContext.broadcast(batch)

    def select_partition_top_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = broadcast_batch.value.queries
        top_by_kind = defaultdict(
            lambda: (np.zeros((len(queries), k)), np.zeros((len(queries), k), np.int64))
        )
        for kind, block, block_words in _iter_block_summaries(batches):
            (top_bounds, blocks), bounds = top_by_kind[
                kind
            ], broadcast_batch.value.bounds(block_words)
            improved = np.flatnonzero(bounds > top_bounds.min(axis=1))
            min_positions = top_bounds[improved].argmin(axis=1)
            top_bounds[improved, min_positions], blocks[improved, min_positions] = (
                bounds[improved],
                block,
            )
        for kind, (top_bounds, blocks) in top_by_kind.items():
            query_ids = queries[np.nonzero(top_bounds)[0]]
            columns = [
                query_ids,
                pa.repeat(pa.scalar(kind, pa.string()), len(query_ids)),
                blocks[top_bounds > 0],
                top_bounds[top_bounds > 0],
            ]
            yield pa.record_batch(columns, [*RANKING_KEYS, "block", "bound"])

    candidates = summaries.mapInArrow(
        select_partition_top_blocks,
        "_query bigint, kind string, block bigint, bound double",
    )
    return top_k_per_group(
        candidates, RANKING_KEYS, [desc("bound"), "block"], k
    ).select("_query", "block")


def _score_thresholds(
    batch: QueryBatch, found: DataFrame, k: int
) -> dict[str, np.ndarray]:
    """Return each query's k-th best score per kind.

    A query with fewer than ``k`` hits has already scanned every block containing its words, so it gets infinity.
    """
    kth_best = top_k_per_group(found, RANKING_KEYS, [desc("score")], k).filter(
        col("rank") == k
    )
    thresholds = defaultdict(lambda: np.full(len(batch.queries), np.inf))
    for query, kind, score in kth_best.select(*RANKING_KEYS, "score").collect():
        thresholds[kind][batch.queries.searchsorted(query)] = score
    return dict(thresholds)


def _find_candidate_blocks(batch: QueryBatch, summaries: DataFrame) -> DataFrame:
    broadcast_batch = summaries.sparkSession.sparkContext.broadcast(batch)

    def prune_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_batch in batches:
            blocks = [
                block
                for kind, block, block_words in _iter_block_summaries([record_batch])
                if broadcast_batch.value.visitors(kind, block, block_words).size
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.int64())})

    return summaries.mapInArrow(prune_blocks, "block bigint")


def _filter_postings(postings: DataFrame, blocks: DataFrame) -> DataFrame | None:
    """Restrict postings to these distinct blocks with a scan filter, or a semi join for many. Return None if empty."""
    block_ids = [block for (block,) in blocks.orderBy("block").take(FILTER_VALUES + 1)]
    if len(block_ids) > FILTER_VALUES:
        return semi_join(postings, materialize(blocks), ["block"])
    return postings.filter(isin_numbers("block", block_ids)) if block_ids else None


def _scored(batch: QueryBatch, lists: DataFrame, k: int) -> DataFrame:
    broadcast_batch = lists.sparkSession.sparkContext.broadcast(batch)

    def score_block(postings: pa.Table) -> pa.Table:
        query_ids = broadcast_batch.value.visitors(
            postings["kind"][0].as_py(), postings["block"][0].as_py(), postings
        )
        terms = broadcast_batch.value.terms
        return search_block(
            terms.filter(np.isin(terms["_query"].to_numpy(), query_ids)), postings, k
        )

    return (
        lists.drop("word_group", "item_count", "occurrences")
        .groupBy("block")
        .applyInArrow(score_block, MATCH_SCHEMA)
    )


def _iter_block_summaries(
    summaries: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Table]]:
    for record_batch in summaries:
        for kind, block, words in zip(*record_batch.columns, strict=True):
            yield kind.as_py(), block.as_py(), pa.Table.from_struct_array(words.values)
