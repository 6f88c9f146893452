"""Tests that building and searching high-dimensional vectors uses bounded memory, regardless of input batch size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sightline.functions.batches import chunk_by_bytes
from sightline.functions.text import hashed_word_vector
from sightline.functions.vectors import concat_normalized, from_matrix
from sightline.search.exact import nearest_vectors
from sightline.search.matchers import ITEM, TopKSelector
from sightline.search.sides import Side
from sightline.session import ARROW_BATCH_BYTES, create_local_df, small_batches
from tests.support import peak_megabytes, settings, capture_map_in_arrow_function


def test_chunk_by_bytes_preserves_all_rows_including_oversized_ones():
    texts = pa.array(["a", None, "b" * 500, *"cdefgh" * 20])
    chunks = list(chunk_by_bytes(texts, 100))
    assert pa.concat_arrays(chunks) == texts and all(
        chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks
    )


def test_vector_udfs_use_bounded_memory_on_full_batch(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: lambda *_: func)
    hash_fn = hashed_word_vector(col("text"))
    concat_fn = concat_normalized(col("a"), col("b"))
    texts = pa.array([f"w{i % 50} fox" if i % 7 else None for i in range(10_000)])
    assert peak_megabytes(lambda: hash_fn(iter([texts]))) < 16
    vectors = pa.concat_arrays(list(hash_fn(iter([texts]))))
    assert (
        vectors.is_valid() == texts.is_valid() and vectors[:350] == vectors[9450:9800]
    )
    assert peak_megabytes(lambda: concat_fn(iter([(vectors, vectors)]))) < 16
    assert (
        pa.concat_arrays(list(concat_fn(iter([(vectors, vectors)])))).is_valid()
        == texts.is_valid()
    )


def test_nearest_vectors_uses_bounded_memory_on_full_batch(spark):
    matrix = np.random.default_rng(0).standard_normal((10_000, 832), np.float32)
    matrix[::1000] = matrix[0]
    queries_df = create_local_df(
        spark, [(0, matrix[0].tolist())], "query bigint, vector array<float>"
    )
    items = Side(queries_df.toDF("id", "vector"), ["id"], "vector")
    scan_fn = capture_map_in_arrow_function(
        lambda: nearest_vectors(
            Side(queries_df, ["query"], "vector"), items, 3, "cosine"
        )
    )
    batch = pa.record_batch({"id": 9999 - np.arange(10_000), ITEM: from_matrix(matrix)})
    assert peak_megabytes(lambda: scan_fn(iter([batch]))) < 16
    hits = pa.Table.from_batches(scan_fn(iter([batch]))).to_pylist()
    assert sorted(hit["id"] for hit in hits if hit["score"] > 0.99)[:3] == [
        999,
        1999,
        2999,
    ]


def test_top_k_selector_prunes_small_blocks_without_dropping_top_matches():
    scores = np.random.default_rng(0).random((4, 2000))
    selector = TopKSelector(4, 5)
    block_matches = [
        selector.pick(np.arange(4), block) for block in np.split(scores, 500, axis=1)
    ]
    selected_scores = np.concatenate([matches.scores for matches in block_matches])
    assert (
        len(selected_scores) < 400
        and np.isin(np.sort(scores)[:, -5:], selected_scores).all()
    )


def test_small_batches_restores_config_on_exit_and_respects_session_override(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    vectors_df = spark.range(0, 4000, 1, 1).selectExpr(
        "array_repeat(float(id), 1000) AS vector"
    )
    with pytest.raises(ZeroDivisionError), small_batches(spark):
        assert (
            vectors_df.mapInArrow(get_batch_sizes, "size bigint")
            .agg(F.max("size"))
            .first()[0]
            < 5e6
        )
        raise ZeroDivisionError
    assert spark.conf.get(ARROW_BATCH_BYTES, None) is None
    with settings(spark, {ARROW_BATCH_BYTES: "1000"}), small_batches(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES) == "1000"
