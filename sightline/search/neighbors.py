"""Approximate nearest neighbours by dot product, for query sets as large as the item set.

The items are indexed, and the number of candidates each query scans is calibrated against exact search on this data.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, xxhash64

from sightline.operators.ranking import top_k_per_group
from sightline.search.cell_tree import default_cell_count
from sightline.search.exact import nearest_vectors
from sightline.search.index import VectorIndex
from sightline.search.sides import Side
from sightline.sources.scratch import materialize

MIN_CELL_ROWS = 1024
CALIBRATION_QUERIES = 500
# Vote calibration fetches this multiple of k neighbours, to see which would replace any that the search misses.
CALIBRATION_DEPTH = 5
NUM_CALIBRATION_BUDGETS = 50


def nearest_neighbors(
    queries_df: DataFrame,
    items_df: DataFrame,
    dimension: int,
    k: int,
    recall: float = 0.93,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query, or all items if there are fewer.

    Results contain ``query_id``, ``rank``, ``id``, the payload and the exact ``score``. ``recall`` is the target
    fraction of results that are true nearest neighbours. ``queries_df`` needs a ``query_id`` and ``items_df`` an
    ``id``; both need a valid ``embedding`` and are scanned more than once.
    """
    queries = Side(queries_df, ["query_id"], "embedding")
    index = _build_index(items_df, dimension, k)
    return _search(
        index,
        queries,
        k,
        index.candidates_for_recall(queries, k, recall, CALIBRATION_QUERIES),
        payload,
    )


def predict_knn_labels(
    df: DataFrame, label: str, dimension: int, k: int, agreement: float = 0.98
) -> DataFrame:
    """Return ``predicted_<label>`` for each unlabelled ``id``, by plurality vote of its ``k`` nearest labelled rows.

    ``agreement`` is the target fraction of predictions that match those of an exact search. Ties go to the
    smaller label. The prediction is null only if no row has a label.
    """
    df = materialize(df.select("id", "embedding", label))
    unlabelled_df = df.filter(col(label).isNull()).select(
        col("id").alias("query_id"), "embedding"
    )
    queries = Side(unlabelled_df, ["query_id"], "embedding")
    index = _build_index(df.dropna(subset=label), dimension, k)
    neighbors_df = _search(
        index,
        queries,
        k,
        _calibrate_vote_candidates(index, queries, label, k, agreement),
        [label],
    )
    votes_df = neighbors_df.groupBy("query_id", label).count()
    predictions_df = top_k_per_group(votes_df, ["query_id"], [desc("count"), label], 1)
    return unlabelled_df.join(predictions_df, "query_id", "left").select(
        col("query_id").alias("id"), col(label).alias(f"predicted_{label}")
    )


def _build_index(items_df: DataFrame, dimension: int, k: int) -> VectorIndex:
    # Duplicate vectors tie and are ranked by id, so only the first k copies can appear in any query's top k.
    dedup_key = [xxhash64("embedding"), "embedding"]
    items_df = materialize(
        top_k_per_group(items_df, dedup_key, ["id"], k, "_copy").drop("_copy")
    )
    # A query is shuffled once for each cell it probes, so keep cells large enough to amortise that cost.
    item_count = items_df.count()
    cell_count = min(default_cell_count(item_count), 1 + item_count // MIN_CELL_ROWS)
    return VectorIndex.build(items_df, dimension, cells=cell_count)


def _search(
    index: VectorIndex,
    queries: Side,
    k: int,
    num_candidates: int,
    payload: Sequence[str],
) -> DataFrame:
    routed = index.route(queries, lit(max(num_candidates, k)))
    routed = replace(routed, rows=materialize(routed.rows))
    return nearest_vectors(routed, index.items(payload), k, by_cell=True, in_tiles=True)


def _calibrate_vote_candidates(
    index: VectorIndex, queries: Side, label: str, k: int, agreement: float
) -> int:
    """Estimate how many vectors a query must scan for sampled predictions to reach ``agreement`` with exact search."""
    hits, min_candidates = index.trial(
        queries, CALIBRATION_DEPTH * k, CALIBRATION_QUERIES, [label]
    )
    labels = np.array(hits[label].to_pylist(), object).reshape(min_candidates.shape)

    def predict_label(votes: np.ndarray) -> object:
        return (
            min((-count, value) for value, count in Counter(votes[:k]).items())[1]
            if len(votes) >= k
            else None
        )

    exact = list(map(predict_label, labels))
    best_budget = index.size
    if not exact or None in exact:
        return best_budget
    for budget in np.quantile(
        min_candidates[:, :k],
        np.linspace(1, 0, NUM_CALIBRATION_BUDGETS),
        method="higher",
    ):
        approximate = (
            predict_label(votes[mask])
            for votes, mask in zip(labels, min_candidates <= budget, strict=True)
        )
        if (
            np.mean(
                [
                    predicted == expected
                    for predicted, expected in zip(approximate, exact, strict=True)
                ]
            )
            < agreement
        ):
            break
        best_budget = int(budget)
    return best_budget
