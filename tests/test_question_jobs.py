"""Validate the approximate question jobs against brute-force results on the same vectors."""

import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from sightline.operators.inference import Model
from sightline.plans import questions
from sightline.sources.store import Store
from tests.support import (
    is_valid_vector,
    collect_records,
    sql,
    word_cosine,
    word_counts,
    write_tables,
)

LATEST_QUESTIONS_SQL = "SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC) = 1 ORDER BY id"


def query_records(data_dir, query):
    return sql(data_dir, query).to_pylist()


def filter_valid_vectors(rows):
    return [row for row in rows if is_valid_vector(row["embedding"])]


def embedding_matrix(rows):
    return np.array([row["embedding"] for row in rows])


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def cluster_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points, k):
    """Return the lowest inertia (sum of squared distances) over a few restarts of standard k-means."""
    inertias = []
    for seed in range(3):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(30):
            labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(cluster_inertia(points, labels))
    return min(inertias)


@pytest.fixture(scope="module")
def current(data_dir):
    return query_records(data_dir, LATEST_QUESTIONS_SQL)


@pytest.fixture(scope="module")
def valid(current):
    return filter_valid_vectors(current)


@pytest.fixture(scope="module")
def searches(data_dir):
    return filter_valid_vectors(
        query_records(data_dir, "SELECT * FROM search_queries ORDER BY query_id")
    )


def check_ranking_and_get_recall(queries, items, hits_by_query, id_col, score_col):
    """Check each query's ranks and scores, and return recall@20, counting ties with the true 20th-best score."""
    vectors = embedding_matrix(items)
    index_by_id = {row["id"]: i for i, row in enumerate(items)}
    in_top_k = []
    for query, hits in zip(queries, hits_by_query.values(), strict=True):
        exact_scores = vectors @ query["embedding"]
        scores = np.array([hit[score_col] for hit in hits])
        assert [hit["rank"] for hit in hits] == list(range(1, 21)) and len(
            {hit[id_col] for hit in hits}
        ) == 20
        assert (
            np.allclose(
                scores, exact_scores[[index_by_id[hit[id_col]] for hit in hits]]
            )
            and (np.diff(scores) < 1e-9).all()
        )
        in_top_k += list(scores >= np.partition(exact_scores, -20)[-20] - 1e-9)
    return np.mean(in_top_k)


def test_search_job_exports_vectors_and_returns_ranked_titles(
    spark, data_dir, tmp_path, current, searches
):
    upvoted = [row for row in current if (row["score"] or 0) > 0]
    indexed = filter_valid_vectors(upvoted)
    results = collect_records(
        questions.question_search_job(spark, data_dir, tmp_path), "query_id", "rank"
    )
    assert (
        check_ranking_and_get_recall(
            searches, indexed, group_by_key(results, "query_id"), "id", "similarity"
        )
        >= 0.95
    )
    titles = {row["id"]: row["title"] for row in indexed}
    assert all(row["title"] == titles[row["id"]] for row in results)
    store = Store(spark, tmp_path)
    files = Path(store["vector_export"].folders[0]).glob("*.json")
    exported = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(exported) == len(indexed) and all(
        list(record) == ["id", "embedding"] for record in exported
    )
    assert store["vectors_not_exported"].read().filter(
        "reason IS NOT NULL"
    ).count() == len(upvoted) - len(indexed)


def test_related_questions_meet_recall_target(spark, data_dir, valid):
    neighbors_by_id = group_by_key(
        collect_records(questions.related_questions(spark, data_dir), "id", "rank"),
        "id",
    )
    assert (
        check_ranking_and_get_recall(
            valid, valid, neighbors_by_id, "neighbor_id", "score"
        )
        >= 0.9
    )


def test_index_build_preserves_vectors_and_clusters_them_into_cells(
    spark, data_dir, valid
):
    stored = collect_records(questions.index_build(spark, data_dir), "id")
    assert [(r["id"], r["revision"], r["embedding"]) for r in stored] == [
        (r["id"], r["revision"], r["embedding"]) for r in valid
    ]
    cells = np.array([row["cell"] for row in stored])
    assert len(set(cells)) == pytest.approx(math.sqrt(len(valid)), rel=0.2)
    assert cluster_inertia(embedding_matrix(valid), cells) <= 1.1 * best_kmeans_inertia(
        embedding_matrix(valid), len(set(cells))
    )


def test_recall_increases_with_probe_percent(spark, data_dir, searches):
    rows = collect_records(
        questions.index_recall(spark, data_dir), "query_id", "probe_percent"
    )
    recall = np.array([row["recall"] for row in rows]).reshape(len(searches), 3)
    assert (np.diff(recall) >= 0).all() and (recall[:, 2] == 1).all()
    assert recall[:, 0].mean() < 1 and recall[:, 1].mean() > 0.7


def test_upsert_keeps_latest_valid_revision_per_id(spark, data_dir, tmp_path):
    revisions = query_records(
        data_dir, "SELECT DISTINCT * FROM questions ORDER BY id, revision"
    )
    expected = []
    for key, rows in group_by_key(filter_valid_vectors(revisions), "id").items():
        change_type = (
            "inserted"
            if rows[0]["revision"] != 1
            else "updated" if len(rows) > 1 else "kept"
        )
        expected.append((key, rows[-1]["revision"], rows[-1]["embedding"], change_type))
    results = collect_records(questions.index_upsert(spark, data_dir, tmp_path), "id")
    assert [tuple(row.values())[:4] for row in results] == expected
    rejected_df = Store(spark, tmp_path)["rejected_revisions"].read()
    assert rejected_df.count() == len(revisions) - len(filter_valid_vectors(revisions))


def test_near_duplicate_questions_are_paired(spark, data_dir, valid):
    nonzero_rows = [row for row in valid if any(row["embedding"])]
    unit_vectors = embedding_matrix(nonzero_rows) / np.linalg.norm(
        embedding_matrix(nonzero_rows), axis=1, keepdims=True
    )
    expected = {
        (row["id"], nonzero_rows[j]["id"])
        for i, row in enumerate(nonzero_rows)
        for j in np.flatnonzero(unit_vectors @ unit_vectors[i] >= 0.95)
        if j > i
    }
    pairs = [
        (row["id_a"], row["id_b"])
        for row in collect_records(questions.similar_question_pairs(spark, data_dir))
    ]
    assert (
        set(pairs) <= expected
        and len(set(pairs)) == len(pairs) >= 0.97 * len(expected) > 0
    )


def test_question_equivalence_classes_expand_to_similar_pairs(spark, data_dir):
    rows_by_kind = group_by_key(
        collect_records(questions.similar_question_classes(spark, data_dir)), "kind"
    )
    duplicates = defaultdict(list)
    for row in rows_by_kind["copy"]:
        duplicates[row["id_a"]].append(row["id_b"])
    class_pairs = [(row["id_a"], row["id_b"]) for row in rows_by_kind["similar"]] + [
        (key, key) for key in duplicates
    ]
    expanded = {
        (min(a, b), max(a, b))
        for x, y in class_pairs
        for a in [x, *duplicates[x]]
        for b in [y, *duplicates[y]]
        if a != b
    }
    assert expanded == {
        row[:2] for row in questions.similar_question_pairs(spark, data_dir).collect()
    }


def test_knn_predictions_match_brute_force(spark, data_dir, valid):
    labelled = [row for row in valid if row["topic"] is not None]
    vectors, expected = embedding_matrix(labelled), {}
    for row in valid:
        if row["topic"] is None:
            neighbor_indices = np.argsort(
                -(vectors @ row["embedding"]).round(9), kind="stable"
            )[:20]
            votes = Counter(labelled[i]["topic"] for i in neighbor_indices)
            expected[row["id"]] = min(
                (-count, topic) for topic, count in votes.items()
            )[1]
    predictions = dict(questions.classify_by_neighbors(spark, data_dir).collect())
    assert predictions.keys() == expected.keys()
    assert (
        np.mean([predictions[key] == topic for key, topic in expected.items()]) >= 0.95
    )


def test_cluster_inertia_is_close_to_kmeans_baseline(spark, data_dir, valid):
    results = collect_records(questions.cluster_questions(spark, data_dir), "id")
    clusters = np.array([row["cluster_id"] for row in results])
    inertia = cluster_inertia(embedding_matrix(valid), clusters)
    assert set(clusters) <= set(range(1, 25))
    assert sum(row["distance"] ** 2 for row in results) == pytest.approx(inertia)
    assert inertia <= 1.05 * best_kmeans_inertia(embedding_matrix(valid), 24)


def test_title_embeddings_approximate_bag_of_words_cosine(spark, data_dir, current):
    results = collect_records(questions.embed_titles(spark, data_dir), "id")
    counts = [word_counts(row["title"]) for row in current]
    assert [row["word_count"] for row in results] == [words.total() for words in counts]
    assert [row["embedding"] is None for row in results] == [
        not words for words in counts
    ]
    embedded = [
        (row["embedding"], words)
        for row, words in zip(results, counts, strict=True)
        if words
    ]
    errors = [
        abs(np.dot(a, b) - word_cosine(x, y))
        for (a, x), (b, y) in zip(embedded, embedded[1:], strict=False)
    ]
    assert np.mean(errors) < 0.04


def test_title_classifier_accuracy_matches_naive_bayes_baseline(
    spark, data_dir, tmp_path, current
):
    results = collect_records(
        questions.classify_titles(spark, data_dir, tmp_path), "id"
    )
    assert [(row["id"], row["topic"]) for row in results] == [
        (row["id"], row["topic"]) for row in current
    ]
    splits = group_by_key(
        [
            row | {"words": word_counts(q["title"])}
            for row, q in zip(results, current, strict=True)
        ],
        "split",
    )
    topic_counts = Counter(row["topic"] for row in splits["train"])
    words_by_topic = defaultdict(Counter)
    for row in splits["train"]:
        words_by_topic[row["topic"]].update(row["words"])
    vocabulary = set().union(*words_by_topic.values())
    smoothed_totals = {
        topic: counts.total() + len(vocabulary)
        for topic, counts in words_by_topic.items()
    }

    def joint_log_likelihood(topic, row):
        known_words = (
            (word, count) for word, count in row["words"].items() if word in vocabulary
        )
        return math.log(topic_counts[topic]) + sum(
            n * math.log((words_by_topic[topic][w] + 1) / smoothed_totals[topic])
            for w, n in known_words
        )

    baseline_accuracy = np.mean(
        [
            max((joint_log_likelihood(t, row), t) for t in topic_counts)[1]
            == row["topic"]
            for row in splits["test"]
        ]
    )
    accuracy = np.mean(
        [row["predicted_topic"] == row["topic"] for row in splits["test"]]
    )
    assert accuracy >= baseline_accuracy - 0.02 and {
        row["predicted_topic"] for row in results
    } <= set(topic_counts)
    assert Store(spark, tmp_path)[
        "title_topic_accuracy"
    ].read().first().accuracy == pytest.approx(accuracy)


def make_topic_vectors(count, num_topics, noise):
    """Return unit vectors generated by adding noise to Gaussian topic centroids, along with their topic IDs."""
    rng = np.random.default_rng(0)
    topic_ids = rng.integers(num_topics, size=count)
    points = rng.standard_normal((num_topics, 64))[
        topic_ids
    ] + noise * rng.standard_normal((count, 64))
    return np.float32(points / np.linalg.norm(points, axis=1, keepdims=True)), topic_ids


def write_forum_tables(output_dir, points, query_vectors=(), **columns):
    rows = [
        {"id": key, "revision": 1, "score": 1, "embedding": point}
        | {name: values[key] for name, values in columns.items()}
        for key, point in enumerate(points)
    ]
    query_rows = [
        {"query_id": key, "embedding": point} for key, point in enumerate(query_vectors)
    ]
    return write_tables(output_dir, questions=rows, search_queries=query_rows)


@pytest.mark.parametrize(
    ("subjects", "noise"), [(100, 0.4), (100, 0.2), (200, 0.4), (200, 0.2)]
)
def test_index_cell_inertia_is_close_to_ground_truth_clusters(
    spark, tmp_path, subjects, noise
):
    points, topic_ids = make_topic_vectors(subjects**2, subjects, noise)
    cells = (
        questions.index_build(spark, write_forum_tables(tmp_path, points))
        .toArrow()
        .sort_by("id")["cell"]
        .to_numpy()
    )
    assert cluster_inertia(points, cells) <= 1.05 * cluster_inertia(points, topic_ids)


def test_search_job_maintains_recall_on_unclustered_vectors(spark, tmp_path):
    queries, points = np.split(make_topic_vectors(12_400, 1, 1000)[0], [400])
    results = questions.question_search_job(
        spark, write_forum_tables(tmp_path, points, queries)
    ).toArrow()
    twentieth_best = np.sort(queries @ points.T)[:, -20]
    assert len(results) == 8000
    assert (
        np.mean(
            results["similarity"].to_numpy()
            >= twentieth_best[results["query_id"].to_numpy()] - 1e-6
        )
        >= 0.93
    )


def test_probing_20_percent_of_large_clustered_index_meets_recall_target(
    spark, tmp_path
):
    queries, points = np.split(make_topic_vectors(6100, 50, 1)[0], [100])
    recall_df = questions.index_recall(
        spark, write_forum_tables(tmp_path, points, queries)
    )
    recall = dict(recall_df.groupBy("probe_percent").avg("recall").collect())
    assert recall[20] >= 0.9 and recall[100] == 1


def test_knn_predictions_are_close_to_exact_with_many_overlapping_topics(
    spark, tmp_path
):
    (points, topic_ids), rng = make_topic_vectors(42_000, 24, 4), np.random.default_rng(
        1
    )
    labels = np.where(
        rng.random(len(points)) < 0.2, rng.integers(24, size=len(points)), topic_ids
    )
    input_dir = write_forum_tables(
        tmp_path,
        points,
        topic=[None] * 2000 + [f"{label:02d}" for label in labels[2000:]],
    )
    results = collect_records(questions.classify_by_neighbors(spark, input_dir), "id")
    expected = [
        np.bincount(
            labels[2000:][np.argpartition(points[2000:] @ p, -20)[-20:]]
        ).argmax()
        for p in points[:2000]
    ]
    assert (
        np.mean(
            [
                int(row["predicted_topic"]) != label
                for row, label in zip(results, expected, strict=True)
            ]
        )
        < 0.08
    )


def test_large_upsert_into_tiny_index_rebuilds_cells(spark, tmp_path):
    input_dir = write_forum_tables(
        tmp_path, make_topic_vectors(20_000, 50, 1)[0], revision=[1] * 3 + [2] * 19_997
    )
    sizes = [
        size
        for _, size in questions.index_upsert(spark, input_dir)
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(sizes) == 20_000 and len(sizes) > 100 and max(sizes) < 1000


def test_title_search_approximates_bag_of_words_ranking(
    spark, data_dir, tmp_path, current
):
    title_words = {
        row["id"]: word_counts(row["title"])
        for row in current
        if (row["score"] or 0) > 0
    }
    query_words = {
        row["query_id"]: word_counts(row["query_text"])
        for row in query_records(data_dir, "FROM search_queries")
    }
    results = collect_records(questions.title_search_job(spark, data_dir, tmp_path))
    assert Counter(row["query_id"] for row in results) == {
        key: 20 for key, words in query_words.items() if words
    }
    exact_scores = np.array(
        [
            word_cosine(query_words[row["query_id"]], title_words[row["id"]])
            for row in results
        ]
    )
    best_total = sum(
        sum(sorted(word_cosine(words, title) for title in title_words.values())[-20:])
        for words in query_words.values()
    )
    assert (
        exact_scores.sum() >= 0.9 * best_total
        and np.abs(exact_scores - [row["similarity"] for row in results]).mean() < 0.05
    )
    store = Store(spark, tmp_path)
    assert (
        store["title_index"].properties["dimension"] == 768
        and store["title_recall"].read().first().recall >= 0.9
    )
    assert store["title_index"].read().columns == ["id", "cell", "code"]
    assert len(store["title_index"].read().first().code) == 768 * 4 / 16


def test_title_index_search_requires_matching_model(spark, tmp_path):
    # Stub model that embeds a text as its counts of "a" and "b".
    model = Model(
        lambda: lambda texts: [[text.count("a"), text.count("b")] for text in texts],
        name="letters",
    )
    rows = [
        {"id": key, "revision": 1, "score": 1, "title": title}
        for key, title in enumerate(["a", "bb", "", "c"])
    ]
    input_dir = write_tables(
        tmp_path, questions=rows, search_queries=[{"query_id": 5, "query_text": "b"}]
    )
    results = collect_records(
        questions.title_search_job(spark, input_dir, tmp_path, model, dimension=2),
        "rank",
    )
    assert [tuple(row.values()) for row in results] == [
        (5, 1, 1, "bb", 2),
        (5, 2, 0, "a", 0),
    ]
    with pytest.raises(ValueError, match="letters"):
        questions.search_title_index(spark, input_dir, tmp_path, dimension=2)
