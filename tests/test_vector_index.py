"""Tests for the vector index's cell tree, quantization and incremental updates, checked against NumPy."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sightline import streaming
from sightline.plans import questions
from sightline.search import cell_tree, updates
from sightline.search.index import VectorIndex
from sightline.search.quantized import QuantizedIndex
from sightline.search.updates import CellDirectory, merge_into_index
from sightline.sources.store import MAX_CHANGE_FOLDERS, Store, StoredTable
from sightline.streaming.sinks import Pace
from tests.support import (
    losing_shuffles,
    get_executed_plan,
    collect_records,
    settings,
    tuples,
    unreadable,
    write_rows,
)
from tests.test_question_jobs import (
    LATEST_QUESTIONS_SQL,
    best_kmeans_inertia,
    write_forum_tables,
    embedding_matrix,
    make_topic_vectors,
    query_records,
    cluster_inertia,
    filter_valid_vectors,
)
from tests.test_search import (
    DIMENSION,
    make_clustered_vectors,
    rank_top_k,
    make_revisions_df,
    side,
    table,
)


def make_initial_revisions_df(spark, vectors, start_id=0):
    return make_revisions_df(
        spark, [(key, 1, vector) for key, vector in enumerate(vectors, start_id)]
    )


def assert_index_consistent(index_table, expected):
    """Assert the index holds exactly the expected vectors with correct cell assignments and sizes, and return it."""
    index = VectorIndex.open(index_table)
    stored = collect_records(index.vectors, "id")
    assert [(row["id"], row["embedding"]) for row in stored] == [
        (key, list(expected[key])) for key in sorted(expected)
    ]
    cells = [row["cell"] for row in stored]
    assert cells == index.tree.place(embedding_matrix(stored)).tolist()
    assert (
        index.cell_sizes.tolist()
        == np.bincount(cells, minlength=len(index.centres)).tolist()
    )
    return index


def test_tree_from_small_sample_ignores_row_order_and_isolates_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(cell_tree, "LEAST_SAMPLE_ROWS", 1500)
    monkeypatch.setattr(cell_tree, "SAMPLE_ROWS_PER_CELL", 1)
    vectors = make_clustered_vectors(12_000)
    vectors[:3] *= 1024
    index = VectorIndex.build(table(spark, vectors), DIMENSION, cells=40)
    cells = index.vectors.toArrow().sort_by("id")["cell"].to_numpy()
    assert index.size == len(vectors) and index.cell_sizes[cells[:3]].tolist() == [
        1,
        1,
        1,
    ]
    assert cluster_inertia(vectors, cells) <= 1.1 * best_kmeans_inertia(
        vectors[3:], len(index.centres) - 3
    )
    nearest_cells = (
        (index.centres**2).sum(axis=1) - 2 * vectors @ index.centres.T
    ).argmin(axis=1)
    assert (cells == nearest_cells).mean() > 0.99
    shuffled_index = VectorIndex.build(
        table(spark, vectors).repartition(3), DIMENSION, cells=40
    )
    assert np.array_equal(index.centres, shuffled_index.centres)


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_build_into_matches_build_without_materializing_vectors(
    spark, tmp_path, monkeypatch, metric
):
    vectors = make_clustered_vectors(1500)
    query_vectors = np.random.default_rng(2).standard_normal((30, DIMENSION))
    query_vectors[0] = 0
    vectors_df = table(spark, vectors)
    queries = side(spark, query_vectors, "q")
    index_table = StoredTable(spark, tmp_path)
    expected = VectorIndex.build(vectors_df, DIMENSION, metric).calibrated(queries, 10)
    monkeypatch.setattr(
        "sightline.search.index.materialize",
        lambda _: pytest.fail("the vectors were copied"),
    )
    actual = VectorIndex.build_into(
        index_table, vectors_df, DIMENSION, metric, calibration=(queries, 10)
    )
    assert tuples(actual.vectors) == tuples(expected.vectors) and np.array_equal(
        actual.centres, expected.centres
    )
    assert (
        np.array_equal(actual.cell_sizes, expected.cell_sizes)
        and tuple(actual.budget) == expected.budget
    )


@pytest.mark.parametrize(("dimension", "metric"), [(64, "dot"), (70, "cosine")])
def test_quantized_scores_match_decoded_vectors_and_hits_are_rescored(
    spark, any_size, tmp_path, dimension, metric
):
    rng = np.random.default_rng(dimension)
    vectors = np.float32(
        rng.standard_normal((3000, dimension)) * rng.uniform(0.5, 1.5, (3000, 1))
    ).astype(float)
    vectors[:1000] = vectors[0]
    query_vectors = np.float32(rng.standard_normal((40, dimension))).astype(float)
    index_table = StoredTable(spark, tmp_path)
    queries = side(spark, query_vectors, "q")
    query_norms = np.linalg.norm(query_vectors, axis=1, keepdims=True)
    stored = QuantizedIndex.store(
        VectorIndex.build(table(spark, vectors), dimension, metric),
        index_table,
        sample_rows=2000,
    )
    with unreadable(Path(stored.originals.location).rglob("*.parquet")):
        index = QuantizedIndex.open(index_table)
        rows = collect_records(index.decoded(), "id")
        candidates = tuples(index.shortlist(queries, 30, 1))
    assert {len(row["code"]) for row in rows} == {dimension // 4} and len(
        {row["code"] for row in rows[:1000]}
    ) == 1
    approx_scores = (
        query_vectors / query_norms @ np.array([row["decoded"] for row in rows]).T
    )
    assert np.allclose(
        [row[-1] for row in candidates],
        -np.sort(-approx_scores)[:, :30].ravel(),
        atol=1e-4,
    )

    scores = (
        query_vectors
        @ vectors.T
        / (query_norms * np.linalg.norm(vectors, axis=1) if metric == "cosine" else 1)
    )
    hits_df = index.search(queries, 10)
    hits = tuples(hits_df)
    assert [score for *_, score in hits] == pytest.approx(
        [scores[query, item] for query, _, item, _ in hits]
    )
    recall = np.mean(
        [score >= np.sort(scores[query])[-10] - 1e-9 for query, *_, score in hits]
    )
    assert (
        len(hits) == 400
        and recall >= 0.9
        and index.recall(queries, hits_df, 10).first() == (40, recall)
    )


def test_quantized_index_job_has_low_reconstruction_error_and_high_recall(
    spark, data_dir, tmp_path
):
    latest = query_records(data_dir, LATEST_QUESTIONS_SQL)
    valid = filter_valid_vectors(latest)
    rows = collect_records(
        questions.quantized_index_job(spark, data_dir, tmp_path), "id"
    )
    vectors = embedding_matrix(valid)
    decoded = np.array([row["decoded"] for row in rows])
    assert [row["id"] for row in rows] == [row["id"] for row in valid]
    assert ((vectors - decoded) ** 2).sum() <= 0.1 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    tree_edges = {(row["leaf"], row["branch"]) for row in rows}
    assert (
        len(tree_edges) == len(dict(tree_edges))
        and 2 <= len(set(dict(tree_edges).values())) <= len(tree_edges) / 2
    )
    store = Store(spark, tmp_path)
    assert store["quantized_recall"].read().first().recall >= 0.9
    assert store["vectors_not_quantized"].read().filter(
        "reason IS NOT NULL"
    ).count() == len(latest) - len(valid)
    assert tuples(
        questions.search_quantized_index(spark, data_dir, tmp_path)
    ) == tuples(store["quantized_hits"].read())


def test_quantized_index_job_handles_empty_input(spark, empty_dir):
    assert questions.quantized_index_job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("items", "searches"), [(0, 3), (3, 0), (3, 3)])
def test_calibration_handles_no_queries_or_fewer_than_k_vectors(
    spark, tmp_path, items, searches
):
    vectors_df = table(spark, make_clustered_vectors(3)).limit(items)
    all_queries = side(spark, make_clustered_vectors(3), "q")
    queries = replace(all_queries, rows=all_queries.rows.limit(searches))
    index = VectorIndex.build_into(
        StoredTable(spark, tmp_path), vectors_df, DIMENSION, calibration=(queries, 10)
    )
    assert index.size == items and index.search(queries, 10).count() == items * searches


def test_small_merge_reads_only_affected_buckets_and_cells(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "IDS_PER_BUCKET", 100)
    index_table = StoredTable(spark, tmp_path)
    vectors = make_clustered_vectors(900)
    merge_into_index(index_table, make_initial_revisions_df(spark, vectors), DIMENSION)
    directory = CellDirectory(index_table).table
    index_before = VectorIndex.open(index_table)
    target_partition = (
        f"id_bucket={directory.read().filter('id = 7').first().id_bucket}"
    )
    other_files = [
        file
        for file in Path(directory.folders[0]).rglob("*.parquet")
        if file.parent.name != target_partition
    ]
    assert len(other_files) == 15
    plans = []
    monkeypatch.setattr(
        updates,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or df.checkpoint(),
    )
    with unreadable(other_files):
        merge_into_index(
            index_table, make_revisions_df(spark, [(7, 2, -vectors[7])]), DIMENSION
        )
    assert f"EqualTo(cell,{index_before.tree.place(vectors[7:8])[0]})" in "".join(plans)
    assert spark.read.parquet(index_table.folders[-1]).count() == 2
    assert_index_consistent(index_table, dict(enumerate(vectors)) | {7: -vectors[7]})


def test_merge_recovers_from_failure_between_directory_and_row_writes(
    spark, tmp_path, monkeypatch
):
    index_table = StoredTable(spark, tmp_path)
    vectors = make_clustered_vectors(200)
    merge_into_index(index_table, make_initial_revisions_df(spark, vectors), DIMENSION)

    def announce_then_fail(*args, original=CellDirectory.announce):
        original(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(CellDirectory, "announce", announce_then_fail)
        merge_into_index(
            index_table,
            make_revisions_df(spark, [(0, 2, -vectors[0]), (900, 1, vectors[1])]),
            DIMENSION,
        )
    assert_index_consistent(index_table, dict(enumerate(vectors)))
    merge_into_index(
        index_table,
        make_revisions_df(spark, [(0, 3, vectors[50]), (900, 1, vectors[1])]),
        DIMENSION,
    )
    assert_index_consistent(
        index_table, dict(enumerate(vectors)) | {0: vectors[50], 900: vectors[1]}
    )


def test_repeated_upserts_leave_no_duplicates_after_compaction(spark, tmp_path):
    index_table = StoredTable(spark, tmp_path)
    expected = dict(enumerate(make_clustered_vectors(4000)))
    merge_into_index(
        index_table, make_initial_revisions_df(spark, expected.values()), DIMENSION
    )
    for revision in range(2, MAX_CHANGE_FOLDERS + 4):
        updated = dict(
            enumerate(make_clustered_vectors(2, seed=revision % 3), revision % 2)
        )
        merge_into_index(
            index_table,
            make_revisions_df(
                spark, [(key, revision, updated[key]) for key in updated]
            ),
            DIMENSION,
        )
        expected |= updated
    assert_index_consistent(index_table, expected)
    assert len(index_table.folders) < MAX_CHANGE_FOLDERS


def test_oversized_cell_is_split_from_samples_and_duplicates_share_a_cell(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "VALUES_PER_FIT", 300 * DIMENSION)
    index_table = StoredTable(spark, tmp_path)
    vectors = make_clustered_vectors(400)
    merge_into_index(
        index_table, make_initial_revisions_df(spark, vectors), DIMENSION, growth=3
    )
    index_before = VectorIndex.open(index_table)
    max_cell_size = 3 * index_table.properties["built_cell_size"]
    dense_cluster = np.float32(
        vectors[0] + 0.01 * np.random.default_rng(1).standard_normal((900, DIMENSION))
    ).astype(float)
    dense_cluster[:300], dense_cluster[300] = dense_cluster[0], np.nextafter(
        np.float32(dense_cluster[0]), 2
    )
    merge_into_index(
        index_table,
        make_initial_revisions_df(spark, dense_cluster, 400),
        DIMENSION,
        growth=3,
    )
    index_after = assert_index_consistent(
        index_table, dict(enumerate([*vectors, *dense_cluster]))
    )
    assert [size for size in index_after.cell_sizes if size > max_cell_size] == [300]
    old_cells = index_before.tree.place(vectors)
    unaffected_mask = ~np.isin(old_cells, index_before.tree.place(dense_cluster))
    assert (
        unaffected_mask.sum() > 300
        and (index_after.tree.place(vectors) == old_cells)[unaffected_mask].all()
    )

    monkeypatch.setattr(
        updates,
        "_different_vectors",
        lambda *_: pytest.fail("the copies were read again"),
    )
    merge_into_index(
        index_table,
        make_initial_revisions_df(spark, dense_cluster[:5], 2000),
        DIMENSION,
        growth=3,
    )
    assert VectorIndex.open(index_table).cell_sizes.max() == 305
    queries = side(spark, dense_cluster[-5:], "q")
    assert [
        row[:3] for row in tuples(index_after.search(queries, 3, lit(1300)))
    ] == rank_top_k(dense_cluster[-5:] @ np.vstack([vectors, dense_cluster]).T, 3)


@pytest.mark.parametrize("rows_per_task, parts", [(10_000, 1), (100, 4)])
def test_merge_partition_count_scales_with_batch_size(
    spark, tmp_path, monkeypatch, rows_per_task, parts
):
    index_table = StoredTable(spark, tmp_path)
    vectors = make_clustered_vectors(400)
    partition_counts = []
    merge_into_index(
        index_table, make_initial_revisions_df(spark, vectors), DIMENSION, growth=3
    )
    dense_cluster = np.float32(
        vectors[0] + 0.01 * np.random.default_rng(1).standard_normal((300, DIMENSION))
    ).astype(float)
    batch_df = make_revisions_df(
        spark, [(key, 2, vector) for key, vector in enumerate(dense_cluster, 350)]
    )

    def publish_moves_spy(
        table, directory, index, moves, properties, original=updates._publish_moves
    ):
        partition_counts.append(moves.rdd.getNumPartitions())
        original(table, directory, index, moves, properties)

    monkeypatch.setattr(updates, "_publish_moves", publish_moves_spy)
    monkeypatch.setattr(updates, "VALUES_PER_TASK", rows_per_task * DIMENSION)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merge_into_index(index_table, batch_df, DIMENSION, growth=3)
    assert partition_counts == [parts, parts]
    assert_index_consistent(
        index_table, dict(enumerate([*vectors[:350], *dense_cluster]))
    )


def test_merge_with_cell_splits_tolerates_shuffle_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "VALUES_PER_TASK", 100 * DIMENSION)
    index_table = StoredTable(spark, tmp_path)
    vectors = make_clustered_vectors(400)
    merge_into_index(
        index_table, make_initial_revisions_df(spark, vectors), DIMENSION, growth=3
    )
    dense_cluster = np.float32(
        vectors[0] + 0.01 * np.random.default_rng(1).standard_normal((300, DIMENSION))
    ).astype(float)
    batch_df = make_revisions_df(
        spark, [(key, 2, vector) for key, vector in enumerate(dense_cluster, 350)]
    )
    with losing_shuffles(spark):
        merge_into_index(index_table, batch_df, DIMENSION, growth=3)
    index_after = assert_index_consistent(
        index_table, dict(enumerate([*vectors[:350], *dense_cluster]))
    )
    assert index_after.cell_sizes.max() <= 3 * index_table.properties["built_cell_size"]


def test_streaming_skewed_topic_keeps_cells_bounded_across_restart(spark, tmp_path):
    vectors, topics = make_topic_vectors(4000, 5, 1)
    questions.index_build(
        spark, write_forum_tables(tmp_path / "first", vectors[topics > 0]), tmp_path
    )
    index_table = Store(spark, tmp_path)["question_index"]
    initial_cells = dict(tuples(index_table.read().select("id", "cell")))
    max_cell_size = 2 * len(initial_cells) / len(set(initial_cells.values()))
    new_records = list(enumerate(vectors[topics == 0], len(initial_cells)))
    for batch_id in range(2):
        rows = (
            {"id": key, "revision": 1, "embedding": vector}
            for key, vector in new_records[batch_id::2]
        )
        write_rows(tmp_path / f"landing/{batch_id}.parquet", "questions", rows)
        assignments = tuples(
            streaming.index_growth_job(
                spark, tmp_path / "landing", tmp_path, Pace(files_per_batch=1)
            )
        )
        assert max(Counter(cell for *_, cell in assignments).values()) <= max_cell_size
    assert [key for key, *_ in assignments] == list(range(len(vectors)))
    root_sizes = Counter(root for _, root, _ in assignments)
    assert all(
        root == initial_cells.get(key, root)
        and (cell == root) == (root_sizes[root] <= max_cell_size)
        for key, root, cell in assignments
    )
    cells = np.array([cell for *_, cell in assignments])
    ordered_vectors = vectors[np.argsort(topics == 0, kind="stable")]
    assert len(set(cells)) < 2 * math.sqrt(len(vectors))
    assert cluster_inertia(ordered_vectors, cells) <= 1.25 * best_kmeans_inertia(
        ordered_vectors, len(set(cells))
    )
