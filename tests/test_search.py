import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from sightline.search import blocks, matchers
from sightline.search.centres import cluster_vectors, fit_centroids
from sightline.search.exact import nearest_texts, nearest_vectors
from sightline.search.index import VectorIndex
from sightline.search.neighbors import nearest_neighbors, predict_knn_labels
from sightline.search.pairs import (
    pairwise_cosine_similarity,
    similar_classes,
    similar_pairs,
)
from sightline.search.sides import Side
from sightline.search.updates import merge_into_index
from sightline.session import create_local_df
from sightline.sources.store import MAX_CHANGE_FOLDERS, StoredTable
from tests.support import (
    peak_megabytes,
    get_executed_plan,
    collect_records,
    capture_map_in_arrow_function,
    tuples,
    word_cosine,
    word_counts,
)

DIMENSION = 16


def make_clustered_vectors(count, seed=0, spread=0.25):
    """Generate unit vectors clustered around 20 fixed centroids."""
    centroids = np.random.default_rng(99).standard_normal((20, DIMENSION))
    rng = np.random.default_rng(seed)
    points = centroids[rng.integers(20, size=count)] + spread * rng.standard_normal(
        (count, DIMENSION)
    )
    return np.float32(points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        float
    )


def table(spark, matrix, id_col="id"):
    return create_local_df(
        spark,
        enumerate(np.asarray(matrix).tolist()),
        f"{id_col} bigint, embedding array<float>",
    )


def side(spark, matrix, id_col="id"):
    return Side(table(spark, matrix, id_col), [id_col], "embedding")


def rank_top_k(scores, k):
    top_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    return [
        (query, rank, int(item))
        for query, items in enumerate(top_indices)
        for rank, item in enumerate(items, 1)
    ]


@pytest.mark.parametrize(
    ("metric", "lowest"), [("dot", False), ("dot", True), ("cosine", False)]
)
def test_exact_search_matches_brute_force(spark, any_size, monkeypatch, metric, lowest):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 64)
    items = make_clustered_vectors(300) * 2.0 ** np.random.default_rng(0).integers(
        -2, 3, (300, 1)
    )
    items[::3] = items[0]
    queries = np.vstack([make_clustered_vectors(9, seed=1), items[0], -items[0]])
    scores = queries @ items.T
    if metric == "cosine":
        scores /= np.outer(
            np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
        )
    result_df = nearest_vectors(
        side(spark, queries, "q"), side(spark, items), 5, metric, lowest=lowest
    )
    rows = tuples(result_df)
    assert [row[:3] for row in rows] == rank_top_k(-scores if lowest else scores, 5)
    assert [row[3] for row in rows] == pytest.approx(
        [scores[query, item] for query, _, item, _ in rows]
    )


def test_tiled_search_avoids_cross_join(spark):
    result_df = nearest_vectors(
        side(spark, make_clustered_vectors(1500), "q"),
        side(spark, make_clustered_vectors(50)),
        1,
        in_tiles=True,
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)
    assert result_df.count() == 1500


def test_search_with_few_or_no_rows(spark, any_size):
    zero_query = side(spark, np.zeros((1, DIMENSION)), "q")
    two_items = side(spark, make_clustered_vectors(2))
    assert tuples(nearest_vectors(zero_query, two_items, 5)) == [
        (0, 1, 0, 0),
        (0, 2, 1, 0),
    ]
    assert nearest_vectors(zero_query, side(spark, []), 5).count() == 0
    assert nearest_vectors(side(spark, [], "q"), two_items, 5).count() == 0


def test_text_search_matches_brute_force(spark, any_size):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["A", "a,", "b", "é", "e", "c", "7"], k=rng.randrange(6)))
        for _ in range(200)
    ]
    texts += [None, "filler " * 20_000 + "needle"]
    queries = ["a b", "É", "needle", "unknown", "?", None, "c c 7"]
    scores = np.array(
        [
            [word_cosine(word_counts(query), word_counts(text)) for text in texts]
            for query in queries
        ]
    )
    result_df = nearest_texts(
        Side(
            create_local_df(spark, enumerate(queries), "q int, asked string"),
            ["q"],
            "asked",
        ),
        Side(
            create_local_df(spark, enumerate(texts), "id int, text string"),
            ["id"],
            "text",
        ),
        4,
    )
    matches = [(q, rank, i) for q, rank, i in rank_top_k(scores, 4) if scores[q, i]]
    assert tuples(result_df) == [
        (q, rank, i, texts[i], pytest.approx(scores[q, i])) for q, rank, i in matches
    ]


@pytest.mark.parametrize("vocabulary", [5, 5000])
def test_word_scores_accumulate_across_posting_batches_for_common_and_rare_words(
    monkeypatch, vocabulary
):
    monkeypatch.setattr(matchers, "POSTINGS_PER_STEP", 7)
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(8)) for _ in range(300)
    ]
    matcher = matchers.WordMatcher(pa.table({matchers.QUERY: texts[:10]}), len(texts))
    (matches,) = matcher.match(np.arange(10), pa.table({matchers.ITEM: texts}))
    scores = np.zeros((10, len(texts)))
    np.add.at(scores, (matches.queries, matches.items), matches.scores)
    expected = [
        [word_cosine(word_counts(query), word_counts(text)) for text in texts]
        for query in texts[:10]
    ]
    assert np.allclose(scores, expected) and (matches.scores > 0).all()


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_reopened_index_is_exact_on_full_scan_and_approximate_on_partial_scan(
    spark, any_size, tmp_path, metric
):
    items = make_clustered_vectors(900)
    queries = make_clustered_vectors(30, seed=2)
    VectorIndex.build(table(spark, items), DIMENSION, metric).save(
        StoredTable(spark, tmp_path)
    )
    index = VectorIndex.open(StoredTable(spark, tmp_path))
    assert (index.size, index.dimension, index.metric, len(index.centres)) == (
        900,
        DIMENSION,
        metric,
        30,
    )
    expected = rank_top_k(queries @ items.T, 10)

    def run_search(num_candidates):
        return [
            row[:3]
            for row in tuples(
                index.search(side(spark, queries, "q"), 10, lit(num_candidates))
            )
        ]

    assert run_search(900) == expected
    assert len(run_search(1)) == len(expected)
    assert len(
        {(q, i) for q, _, i in run_search(90)} & {(q, i) for q, _, i in expected}
    ) >= 0.9 * len(expected)


def make_revisions_df(spark, rows):
    records = [(key, revision, list(vector)) for key, revision, vector in rows]
    return create_local_df(
        spark, records, "id bigint, revision bigint, embedding array<float>"
    )


def test_merge_keeps_latest_revision_and_reassigns_its_cell(spark, tmp_path):
    index_table = StoredTable(spark, tmp_path)
    items = make_clustered_vectors(100)
    merge_into_index(index_table, make_revisions_df(spark, []), DIMENSION)
    assert (
        VectorIndex.open(index_table).search(side(spark, items[:1], "q"), 3).count()
        == 0
    )
    merge_into_index(
        index_table,
        make_revisions_df(
            spark, [(key, 2, vector) for key, vector in enumerate(items)]
        ),
        DIMENSION,
    )
    centroids = VectorIndex.open(index_table).centres
    farthest_id = int((items @ items[0]).argmin())
    updates_df = make_revisions_df(
        spark,
        [
            (0, 4, items[farthest_id]),
            (0, 3, items[5]),
            (1, 1, items[5]),
            *[(500, 1, items[farthest_id])] * 2,
        ],
    )
    for _ in range(2):
        merge_into_index(index_table, updates_df, DIMENSION)
        stored = collect_records(index_table.read())
        by_id = {row["id"]: row for row in stored}
        assert len(stored) == 101 and (by_id[0]["revision"], by_id[1]["revision"]) == (
            4,
            2,
        )
        assert by_id[0]["cell"] == by_id[500]["cell"] == by_id[farthest_id]["cell"]
    assert np.array_equal(VectorIndex.open(index_table).centres, centroids)
    assert np.array_equal(
        VectorIndex.open(index_table).cell_sizes,
        np.bincount([row["cell"] for row in stored]),
    )
    with pytest.raises(ValueError, match="elements"):
        merge_into_index(index_table, updates_df, DIMENSION + 1)


def test_index_refits_centroids_as_it_grows(spark, tmp_path):
    index_table = StoredTable(spark, tmp_path)
    items = make_clustered_vectors(1 + 20 * (MAX_CHANGE_FOLDERS + 1))
    rows = [(key, 1, vector) for key, vector in enumerate(items)]
    for batch in [
        rows[:1],
        *(rows[start : start + 20] for start in range(1, len(rows), 20)),
    ]:
        merge_into_index(index_table, make_revisions_df(spark, batch), DIMENSION)
    index = VectorIndex.open(index_table)
    assert index.size == len(rows) and len(index.centres) > 10


def test_indexed_neighbors_meet_recall_target_with_many_duplicates(spark):
    items = make_clustered_vectors(9000, spread=0.8)
    items[::3] = items[0]
    neighbors_df = nearest_neighbors(
        table(spark, items, "query_id"), table(spark, items), DIMENSION, 5
    )
    query_ids, ranks, item_ids, scores = (
        column.to_numpy()
        for column in neighbors_df.orderBy("query_id", "rank").toArrow().columns
    )
    assert np.array_equal(ranks, np.tile(np.arange(1, 6), len(items)))
    assert np.allclose(scores, np.einsum("ij,ij->i", items[query_ids], items[item_ids]))
    fifth_best = np.array([np.partition(items @ vector, -5)[-5] for vector in items])
    assert (scores >= fifth_best[query_ids] - 1e-9).mean() >= 0.9
    assert item_ids[query_ids == 300].tolist() == [0, 3, 6, 9, 12]


def test_indexed_neighbors_meet_recall_target_on_unclustered_vectors(spark):
    items = (
        np.random.default_rng(0)
        .normal(size=(9000, DIMENSION))
        .astype(np.float32)
        .astype(float)
    )
    neighbors_df = nearest_neighbors(
        table(spark, items, "query_id"), table(spark, items), DIMENSION, 5
    )
    query_ids, scores = (
        column.to_numpy()
        for column in neighbors_df.select("query_id", "score").toArrow().columns
    )
    fifth_best = np.array([np.partition(items @ vector, -5)[-5] for vector in items])
    assert (scores >= fifth_best[query_ids] - 1e-9).sum() >= 0.9 * 5 * len(items)


def test_knn_breaks_ties_by_smallest_label_and_returns_null_without_labels(spark):
    rows = [
        (1, [1.0, 0.0], "b"),
        (2, [0.9, 0.0], "a"),
        (3, [-1.0, 0.0], "b"),
        (4, [1.0, 0.0], None),
    ]
    df = create_local_df(spark, rows, "id bigint, embedding array<float>, kind string")
    assert tuples(predict_knn_labels(df, "kind", 2, k=2)) == [(4, "a")]
    assert tuples(predict_knn_labels(df.filter("kind IS NULL"), "kind", 2, k=2)) == [
        (4, None)
    ]


@pytest.mark.parametrize(("bucket_rows", "least_share"), [(2000, 1), (40, 0.95)])
def test_similar_pairs_are_correct_distinct_and_meet_recall_target(
    spark, any_size, bucket_rows, least_share
):
    items = make_clustered_vectors(900)
    items[:100] = items[0]
    cosines = items @ items.T
    expected = set(map(tuple, np.argwhere(np.triu(cosines >= 0.95, 1)).tolist()))
    results = tuples(
        similar_pairs(table(spark, items), DIMENSION, 0.95, bucket_rows=bucket_rows)
    )
    pairs = {(a, b) for a, b, _ in results}
    assert (
        len(pairs) == len(results)
        and pairs <= expected
        and len(pairs) >= least_share * len(expected)
    )
    assert np.allclose(
        [cosine for _, _, cosine in results],
        [cosines[a, b] for a, b, _ in results],
        atol=1e-6,
    )


def test_duplicate_classes_have_linear_size_and_expand_to_all_similar_pairs(
    spark, any_size
):
    items = make_clustered_vectors(1500)
    items[::3], items[1:40:3] = items[0], items[1]
    members, pairs = map(tuples, similar_classes(table(spark, items), DIMENSION, 0.95))
    class_ids = np.array([min_id for _, min_id in members])
    assert class_ids.tolist() == [
        (items == item).all(axis=1).argmax() for item in items
    ]
    adjacency = np.eye(len(items), dtype=bool)
    for a, b, _ in pairs:
        adjacency[a, b] = adjacency[b, a] = True
    assert np.array_equal(adjacency[class_ids][:, class_ids], items @ items.T >= 0.95)
    assert {key for pair in pairs for key in pair[:2]} <= set(class_ids)


def test_clustering_recovers_separated_groups_and_reports_centroid_distance(spark):
    items = make_clustered_vectors(3000, spread=0.02)
    results = tuples(cluster_vectors(table(spark, items), DIMENSION, 20))
    _, clusters, distances = map(np.array, zip(*results, strict=True))
    assert set(clusters) == set(range(1, 21)) and distances.max() < 0.1
    centroids = np.array(
        [items[clusters == cluster].mean(axis=0) for cluster in range(1, 21)]
    )
    assert np.allclose(
        distances, np.linalg.norm(items - centroids[clusters - 1], axis=1)
    )


def test_centroids_are_independent_of_row_order_and_capture_rare_outliers(spark):
    items = make_clustered_vectors(4000)
    items[:3] *= 1000
    df = table(spark, items)
    centroids = fit_centroids(df, DIMENSION, 8).centres
    assert np.array_equal(
        centroids, fit_centroids(df.repartition(3), DIMENSION, 8).centres
    )
    assert all(
        np.linalg.norm(centroids - outlier, axis=1).min() < 1 for outlier in items[:3]
    )


def test_pairwise_cosine_similarity_is_distributed_across_partitions(spark):
    partition_sizes_df = (
        pairwise_cosine_similarity(
            table(spark, make_clustered_vectors(3000)).coalesce(1), "id"
        )
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_sizes_df.collect()]
    assert sum(counts) == 3000**2 and max(counts) < 0.45 * 3000**2


def test_fewer_distinct_vectors_than_clusters(spark):
    duplicates_df = table(spark, [[1.0, 0.0]] * 5 + [[0.0, 0.0]])
    assert tuples(cluster_vectors(duplicates_df, 2, 24)) == [
        *((key, 2, 0) for key in range(5)),
        (5, 1, 0),
    ]
    assert cluster_vectors(duplicates_df.limit(0), 2, 24).count() == 0


def test_long_texts_are_searched_without_truncation_in_bounded_memory(spark):
    queries_df = create_local_df(
        spark, [(0, "w1 w2"), (1, "needle")], "query bigint, text string"
    )
    items = Side(queries_df.toDF("id", "text"), ["id"], "text")
    scan = capture_map_in_arrow_function(
        lambda: nearest_texts(Side(queries_df, ["query"], "text"), items, 3)
    )
    texts = [" ".join(f"w{i}" for i in range(400))] * 4000 + [
        "haystack " * 80_000 + "needle"
    ]
    batch = pa.record_batch({"id": np.arange(len(texts)), matchers.ITEM: texts})
    assert peak_megabytes(lambda: scan(iter([batch]))) < 10
    hits = pa.Table.from_batches(scan(iter([batch]))).to_pylist()
    assert [
        [hit["id"] for hit in hits if hit["query"] == query][:3] for query in (0, 1)
    ] == [[0, 1, 2], [4000]]
