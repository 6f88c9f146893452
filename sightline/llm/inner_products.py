"""Exact top-k inner product search, with vectors bucketed by norm (Teflioudi et al., 2015).

Spark groups the items into blocks of similar norm. The highest-norm items give each query an initial k-th best
score, and the query is routed only to blocks whose norms are large enough to beat it. Each task searches one item
block for one query block using ``norm_buckets``, and Spark merges the per-task top-k results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from sightline.functions.vectors import norm
from sightline.llm.frames import get_shuffle_partitions
from sightline.llm.norm_buckets import NORM_RATIO, EPSILON, BlockSearch
from sightline.operators.joins import lookup_join_computed
from sightline.operators.ranking import top_k_per_group
from sightline.session import create_local_df, run_concurrently
from sightline.sources.scratch import materialize

VALUES_PER_BLOCK = 2**20
SEED_BLOCK_FRACTION = 1 / 16


def is_finite_vector(vector: Column) -> Column:
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    key: str = "vec_id",
    vector: str = "embedding",
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank`` (1-based), ``item_id`` and ``score``.

    Ties are broken by the smaller id. If both inputs have integer vectors, scores are exact ``bigint`` values and
    overflow raises an error; otherwise they are doubles. Rows with a null id, a null vector, or a null or non-finite
    component are ignored. Shorter vectors are zero-padded, so an empty vector scores 0. Every item row is a
    candidate, including duplicates. Queries are deduplicated, and different vectors with the same id are ranked
    separately.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = items.sparkSession
    input_dfs = [df.select(key, vector).toDF("id", "vector") for df in (queries, items)]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    score_type = "bigint" if is_integral else "double"
    queries, items = run_concurrently(
        spark,
        lambda: _prepare_vectors(input_dfs[0].distinct(), score_type),
        lambda: _prepare_vectors(input_dfs[1], score_type),
    )

    # A shell is a log-scale norm bucket, so the range of a double bounds the number of shells.
    items = items.withColumn(
        "shell", floor(log(1 / NORM_RATIO, col("norm") + math.ulp(0)))
    )
    bucket_stats_df = items.groupBy("shell").agg(
        F.count("*"), F.max("norm"), F.max(size("vector"))
    )
    bucket_stats, query_count = run_concurrently(
        spark, bucket_stats_df.collect, queries.count
    )
    rows_per_block = max(
        1, values_per_block // max([1, *(dimension for *_, dimension in bucket_stats)])
    )
    layout, max_norms = _plan_blocks(sorted(bucket_stats, reverse=True), rows_per_block)
    num_query_blocks = max(
        1 + query_count // rows_per_block,
        spark.sparkContext.defaultParallelism // max(1, len(max_norms)),
    )

    seed_items = items.orderBy(desc("norm"), "id").limit(
        k + 1 + int(SEED_BLOCK_FRACTION * rows_per_block)
    )
    seed_broadcast = spark.sparkContext.broadcast((seed_items.toArrow(), max_norms))

    @arrow_udf(f"struct<floor: {score_type}, blocks: bigint>")
    def search_seed_items(rows: pa.Array) -> pa.Array:
        seed_rows, block_norms = seed_broadcast.value
        search = BlockSearch(
            pa.Table.from_struct_array(rows), seed_rows, k, skip_own_id
        ).run()
        num_candidate_blocks = np.searchsorted(
            -block_norms * (1 + EPSILON), -search.lengths_needed(), "right"
        )
        return pa.StructArray.from_arrays(
            [search.thresholds, num_candidate_blocks], ["floor", "blocks"]
        )

    def search_block(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return (
            BlockSearch(query_rows, item_rows, k, skip_own_id).run().leaders("origin")
        )

    seeded_queries = queries.withColumn(
        "first", search_seed_items(struct("id", "vector", "norm"))
    ).select(
        *queries.columns,
        "first.*",
        pmod(xxhash64("id"), lit(num_query_blocks)).alias("query_block"),
    )
    seeded_queries = materialize(seeded_queries)
    routed_queries = seeded_queries.withColumn(
        "item_block", _explode_range(col("blocks"))
    ).drop("blocks")
    # Replicate each item block only to the query blocks that need to search it.
    search_depths = seeded_queries.groupBy("query_block").agg(
        F.max("blocks").alias("blocks")
    )
    block_pairs = search_depths.select(
        "query_block", _explode_range(col("blocks")).alias("item_block")
    )
    layout_df = create_local_df(
        spark, layout, "shell bigint, first_block bigint, blocks bigint"
    )
    assigned_items = items.join(broadcast(layout_df), "shell").select(
        *queries.columns,
        (col("first_block") + pmod(xxhash64("id", "origin"), "blocks")).alias(
            "item_block"
        ),
    )
    routed_items = lookup_join_computed(
        assigned_items, block_pairs.toDF(*block_pairs.columns), ["item_block"], "inner"
    )
    group_keys = ["query_block", "item_block"]
    grouped_queries, grouped_items = (
        df.repartition(get_shuffle_partitions(df), *group_keys).groupBy(*group_keys)
        for df in (routed_queries, routed_items)
    )
    query_id_type, item_id_type = (
        df.schema["id"].dataType.simpleString() for df in input_dfs
    )
    schema = f"origin bigint, query_id {query_id_type}, item_id {item_id_type}, score {score_type}"
    candidates = grouped_queries.cogroup(grouped_items).applyInArrow(
        search_block, schema
    )
    ranked = top_k_per_group(candidates, ["origin"], [desc("score"), "item_id"], k)
    return ranked.select("query_id", "rank", "item_id", "score")


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Return the valid rows with their ``norm`` and a unique ``origin`` id that spreads duplicates across blocks."""
    valid_df = df.filter(col("id").isNotNull() & is_finite_vector(col("vector")))
    typed_df = valid_df.withColumn(
        "vector", col("vector").cast(f"array<{element_type}>")
    )
    return materialize(
        typed_df.withColumns(
            {"norm": norm(col("vector")), "origin": monotonically_increasing_id()}
        )
    )


def _plan_blocks(
    bucket_stats: list, rows_per_block: int
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Return each norm bucket's first block and block count, and each block's maximum norm in descending order.

    Small buckets are packed into one block, and a large bucket is split across several.
    """
    groups, group_size = [], rows_per_block
    for bucket, row_counts, max_norm, _ in bucket_stats:
        if group_size + row_counts > rows_per_block:
            groups.append([])
            group_size = 0
        groups[-1].append((bucket, row_counts, max_norm))
        group_size += row_counts
    layout, max_norms = [], []
    for group in groups:
        bucket_ids, row_counts, norms = zip(*group, strict=True)
        num_blocks = math.ceil(sum(row_counts) / rows_per_block)
        layout += [(bucket_id, len(max_norms), num_blocks) for bucket_id in bucket_ids]
        max_norms += [max(norms)] * num_blocks
    return layout, np.array(max_norms, float)


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0).cast("bigint"), count - 1)))
