import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from sightline.llm.inner_products import top_inner_products
from sightline.llm.norm_buckets import BlockSearch
from sightline.llm.queries import nearest_embeddings
from sightline.plans import equivalent_sql
from sightline.session import create_local_df
from tests.support import assert_same_rows, get_executed_plan, sql, tuples


def brute_force_top_k(queries, items, k):
    for query_id, query_vector in queries:
        scores = (
            (sum(a * b for a, b in zip(query_vector, v, strict=False)), item_id)
            for item_id, v in items
            if item_id != query_id
        )
        top_k = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        yield from (
            (query_id, rank, item_id, score)
            for rank, (score, item_id) in enumerate(top_k, 1)
        )


def make_varied_norm_vectors(count, dimension, spread):
    """Generate integer vectors with log-normally distributed norms, a third of them identical."""
    rng = np.random.default_rng(dimension)
    directions = rng.standard_normal((count, dimension))
    scales = (
        200
        * rng.lognormal(0, spread, (count, 1))
        / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    vectors = np.int64(directions * scales)
    vectors[::3], vectors[10] = vectors[0], 0
    return list(enumerate(vectors.tolist()))


def block(rows):
    ids, vectors = zip(*rows, strict=True)
    return pa.table(
        {
            "id": ids,
            "vector": vectors,
            "norm": [math.hypot(*vector) for vector in vectors],
        }
    )


@pytest.mark.parametrize(
    ("dimension", "spread"), [(1, 1), (2, 0), (3, 0.05), (12, 1.5)]
)
def test_pruning_skips_most_products_without_losing_results(dimension, spread):
    items = make_varied_norm_vectors(6000, dimension, spread)
    with patch.object(
        BlockSearch, "_scores", autospec=True, side_effect=BlockSearch._scores
    ) as scores_spy:
        result = (
            BlockSearch(block(items[:40]), block(items), 5, skip_own_id=True)
            .run()
            .leaders()
        )
    expected = [
        (query_id, item_id, score)
        for query_id, _, item_id, score in brute_force_top_k(items[:40], items, 5)
    ]
    assert [tuple(row.values()) for row in result.to_pylist()] == expected
    assert (
        sum(call.args[1].size for call in scores_spy.call_args_list) < 0.5 * 40 * 6000
    )


def test_search_with_small_blocks_matches_brute_force(spark, any_size):
    items = make_varied_norm_vectors(900, 4, 1)
    vectors_df = create_local_df(spark, items, "vec_id bigint, embedding array<bigint>")
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, values_per_block=400
    )
    assert tuples(result_df) == list(brute_force_top_k(items[::5], items, 7))
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_large_integer_scores_are_exact(spark):
    items = [
        (1, [2**31 - 1, 1]),
        (2, [2**31 - 1, 2]),
        (3, [2**31 - 1, 3]),
        (4, [-(2**31), 0]),
    ]
    vectors_df = create_local_df(spark, items, "vec_id int, embedding array<int>")
    assert tuples(top_inner_products(vectors_df, vectors_df)) == list(
        brute_force_top_k(items, items, 10)
    )


def test_bigint_score_overflow_raises(spark):
    vectors_df = create_local_df(
        spark, [(1, [2**40]), (2, [2**41])], "vec_id int, embedding array<bigint>"
    )
    with pytest.raises(PySparkException, match="fit a bigint"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_queries_with_duplicate_ids_are_ranked_independently(spark):
    queries = [(1, [1, 0]), (1, [0, 1])]
    items = [(2, [5, 1]), (3, [2, 7])]
    input_dfs = (
        create_local_df(spark, rows, "vec_id int, embedding array<int>")
        for rows in (queries, items)
    )
    assert tuples(top_inner_products(*input_dfs)) == sorted(
        brute_force_top_k(queries, items, 10)
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [
        ("a", [1.0, 2.0]),
        ("b", []),
        ("c", [-3.0]),
        ("d", [0.5, 0.25, 8.0]),
        ("d", [0.5, 0.25, 8.0]),
    ]
    invalid_rows = [
        ("e", None),
        ("f", [1.0, None]),
        ("g", [math.nan, 1.0]),
        ("h", [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id string, embedding array<float>"
    )
    vectors_df = vectors_df.selectExpr(
        "*", "0 AS norm", "0 AS id", "0 AS rank", "0 AS score"
    )
    assert tuples(top_inner_products(vectors_df, vectors_df)) == list(
        brute_force_top_k(valid_rows[:-1], valid_rows, 10)
    )
    assert (
        top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
        and top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_sample_neighbours_match_sql(spark, data_dir):
    assert_same_rows(
        nearest_embeddings(spark, data_dir),
        sql(data_dir, equivalent_sql(nearest_embeddings)),
    )
