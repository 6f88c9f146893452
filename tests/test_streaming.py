"""Verify that streaming jobs match batch results across restarts, late files and replayed micro-batches."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sightline import streaming
from sightline.plans import equivalent_sql, questions, web
from sightline.plans.web.traffic import product_totals
from sightline.plans.web.visitor_labels import combined, merge_session_batch
from sightline.search.index import VectorIndex
from sightline.sources.store import Store, StoredTable
from sightline.sources.tables import read_table, table_path
from sightline.streaming.sinks import Pace
from tests.support import (
    assert_same_rows,
    is_valid_vector,
    get_executed_plan,
    collect_records,
    sql,
    tuples,
    write_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def run_with_a_crash(spark, data_dir, tmp_path, monkeypatch):
    """Stream a shuffled table as three files, failing the second batch after its write but before Spark commits it."""

    def run(job, table_name):
        source_table = pq.read_table(table_path(data_dir, table_name))
        landing_dir = tmp_path / "landing"
        splits = np.array_split(
            np.random.default_rng(0).permutation(source_table.num_rows), 3
        )
        landing_dir.mkdir()
        assert job(spark, landing_dir, tmp_path, ONE_FILE_PER_BATCH).count() == 0
        pq.write_table(source_table.take(splits[0]), landing_dir / "0.parquet")
        assert job(spark, landing_dir, tmp_path, ONE_FILE_PER_BATCH).count() > 0

        def upsert_then_fail(*args, upsert=StoredTable.upsert):
            upsert(*args)
            raise OSError("lost")

        pq.write_table(source_table.take(splits[1]), landing_dir / "1.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "upsert", upsert_then_fail)
            job(spark, landing_dir, tmp_path, ONE_FILE_PER_BATCH)
        pq.write_table(source_table.take(splits[2]), landing_dir / "2.parquet")
        return job(spark, landing_dir, tmp_path, ONE_FILE_PER_BATCH)

    return run


def test_product_sales(spark, data_dir, run_with_a_crash):
    streamed_df = run_with_a_crash(streaming.product_sales_job, "web_sessions")
    assert tuples(streamed_df) == tuples(
        product_totals(read_table(spark, data_dir, "web_sessions"))
    )


def test_index_updates(spark, data_dir, tmp_path, run_with_a_crash):
    streamed_rows = collect_records(
        run_with_a_crash(streaming.index_updates_job, "questions").drop("cell"), "id"
    )
    revisions = sql(
        data_dir, "SELECT DISTINCT id, revision, embedding FROM questions ORDER BY 1, 2"
    ).to_pylist()
    valid_revisions = [row for row in revisions if is_valid_vector(row["embedding"])]
    assert streamed_rows == list({row["id"]: row for row in valid_revisions}.values())
    store = Store(spark, tmp_path)
    assert VectorIndex.open(store["question_index"]).size == len(streamed_rows)
    result_df = questions.search_stored_index(spark, data_dir, tmp_path, k=3)
    assert {
        row["count"] for row in result_df.groupBy("query_id").count().collect()
    } == {3}
    assert store["rejected_revisions"].read().count() == len(revisions) - len(
        valid_revisions
    )


def test_late_and_duplicate_warnings_are_counted_once(spark, tmp_path):
    def make_log_entry(entry_id, minute, pod="a", severity="WARNING"):
        resource = {"type": "k8s_pod", "name": pod}
        logged_at = datetime(2024, 3, 10, 2, minute)
        return {
            "entry_id": entry_id,
            "logged_at": logged_at,
            "resource": resource,
            "severity": severity,
        }

    batches = [
        [
            make_log_entry(1, 9),
            make_log_entry(1, 9),
            make_log_entry(2, 10),
            make_log_entry(3, 59, None),
        ],
        [
            make_log_entry(1, 9),
            make_log_entry(4, 0),
            make_log_entry(5, 55, None),
            make_log_entry(6, 0, severity="warning"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_rows(tmp_path / f"landing/{batch_id}.parquet", "service_logs", rows)
        counts_df = streaming.warning_counts_job(spark, tmp_path / "landing", tmp_path)
    assert [
        (f"{start:%H:%M}", pod, count) for start, pod, count in tuples(counts_df)
    ] == [
        ("02:00", "a", 2),
        ("02:10", "a", 1),
        ("02:50", None, 2),
    ]


def test_label_merge_resumes_after_last_merged_batch(spark, data_dir, tmp_path):
    labels_table = Store(spark, tmp_path)["visitor_labels"]
    first_batch_df = read_table(spark, data_dir, "web_sessions").filter(
        "table_suffix <= '20170430'"
    )
    assert merge_session_batch(
        labels_table, "20170430", first_batch_df
    ) and not merge_session_batch(labels_table, "20170430", first_batch_df)
    expected = sql(data_dir, equivalent_sql(web.visitor_labels_merge))
    for _ in range(2):
        assert_same_rows(web.visitor_labels_merge(spark, data_dir, tmp_path), expected)
        assert len(labels_table.properties["deliveries"]) == 3


def test_late_file_for_merged_shard_is_merged_once(spark, tmp_path):
    def write_and_merge(file_name, *visitor_ids):
        session_fields = {
            "visitid": 1,
            "visit_date": "20170801",
            "table_suffix": "20170801",
        }
        rows = [
            {"fullvisitorid": visitor_id, **session_fields}
            for visitor_id in visitor_ids
        ]
        write_rows(tmp_path / "web_sessions.parquet" / file_name, "web_sessions", rows)
        return tuples(
            web.visitor_labels_merge(spark, tmp_path, tmp_path).select(
                "fullvisitorid", "sessions"
            )
        )

    assert write_and_merge("first.parquet", "a") == [("a", 1)]
    for _ in range(2):
        assert write_and_merge("late [1].parquet", "a", "b") == [("a", 2), ("b", 1)]


def test_stored_labels_join_without_shuffle_and_files_are_ingested_in_bounded_batches(
    spark, tmp_path
):
    for i in range(5):
        rows = [
            {"fullvisitorid": visitor_id, "table_suffix": "20170801"}
            for visitor_id in ("all", str(i))
        ]
        write_rows(tmp_path / f"web_sessions.parquet/{i}.parquet", "web_sessions", rows)
    stored_df = web.visitor_labels_merge(
        spark, tmp_path, tmp_path / "it's out", [], buckets=3, files_per_intake=2
    )
    assert dict(tuples(stored_df.select("fullvisitorid", "sessions"))) == dict.fromkeys(
        "01234", 1
    ) | {"all": 5}
    store = Store(spark, tmp_path / "it's out")
    assert store["visitor_label_intakes"].properties["number"] == 3
    batch_df = spark.createDataFrame(stored_df.toArrow()).repartition(
        3, "fullvisitorid"
    )
    assert (
        get_executed_plan(combined(batch_df, store["visitor_labels"].layers())).count(
            "Exchange"
        )
        == 1
    )
    assert not spark.catalog.listTables()
