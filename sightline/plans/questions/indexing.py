"""Build, query, evaluate and update the persisted index of question vectors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, try_divide, when

from sightline.operators.joins import lookup_join_computed
from sightline.operators.ranking import latest
from sightline.plans.questions.collection import (
    read_latest_questions,
    export_vectors,
    read_question_vectors,
    read_positive_score_questions,
)
from sightline.plans.questions.similarity import NEIGHBORS, read_vector_queries
from sightline.search.exact import nearest_vectors
from sightline.search.index import VectorIndex, validate_vectors
from sightline.search.quantized import QuantizedIndex
from sightline.search.updates import merge_into_index
from sightline.session import cached, run_concurrently
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table

INDEX = "question_index"
QUANTIZED_INDEX = "quantized_question_index"
REJECTED_TABLE = "rejected_revisions"
INDEXED_COLUMNS = ["id", "revision", "embedding"]
PROBE_PERCENTS = (5, 20, 100)


def store_index(vectors: DataFrame, store: Store, dimension: int) -> VectorIndex:
    """Build an index from valid ``vectors``, overwrite the stored one, and return the reloaded index."""
    return VectorIndex.build_into(store[INDEX], vectors, dimension)


def merge_revisions(
    revisions: DataFrame,
    store: Store,
    dimension: int = EMBEDDING_DIMENSION,
    growth: float | None = None,
) -> None:
    """Merge revisions into the stored index. Those with invalid vectors are deduplicated and quarantined."""
    valid, rejected = validate_vectors(revisions.select(INDEXED_COLUMNS), dimension)
    key = ["id", "revision"]
    run_concurrently(
        store.spark,
        lambda: merge_into_index(store[INDEX], valid, dimension, growth=growth),
        lambda: store[REJECTED_TABLE].upsert(rejected.dropDuplicates(key), key),
    )


def with_titles(hits: DataFrame, data_dir: str) -> DataFrame:
    """Add the latest question title to each hit. Joins first, so only matching revisions are deduplicated."""
    revisions = read_table(hits.sparkSession, data_dir, "questions").select(
        "id", "revision", "title"
    )
    joined = latest(
        lookup_join_computed(revisions, materialize(hits), ["id"], "inner"),
        ["query_id", "id"],
        "revision",
    )
    return joined.select(
        "query_id", "rank", "id", "title", col("score").alias("similarity")
    )


def index_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Index each question's latest revision, quarantine invalid vectors, and return the index contents."""
    store = Store(spark, output_dir)
    questions = materialize(
        read_latest_questions(spark, data_dir, "revision", "embedding")
    )
    valid, rejected = validate_vectors(questions, dimension)
    index, _ = run_concurrently(
        spark,
        lambda: store_index(valid, store, dimension),
        lambda: store[REJECTED_TABLE].replace(rejected),
    )
    return index.vectors.select("id", "revision", "cell", "embedding")


def question_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Export and index the vectors of positive-score questions, then return each query's hits with titles."""
    store = Store(spark, output_dir)
    exported = export_vectors(
        read_positive_score_questions(spark, data_dir, "embedding"), store, dimension
    )
    queries = read_vector_queries(spark, data_dir, dimension)
    with cached(exported):
        index = VectorIndex.build_into(
            store[INDEX], exported, dimension, calibration=(queries, NEIGHBORS)
        )
    return store["search_results"].replace(
        with_titles(index.search(queries, NEIGHBORS), data_dir)
    )


def search_stored_index(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Run the queries against the index written to ``output_dir`` by an earlier job or a running stream."""
    index = VectorIndex.open(Store(spark, output_dir)[INDEX])
    return index.search(read_vector_queries(spark, data_dir, index.dimension), k)


def quantized_index_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = EMBEDDING_DIMENSION,
    metric: str = "dot",
) -> DataFrame:
    """Build, save and query a quantized tree index of the question vectors (16x compression).

    Writes the query hits, their recall against exact search, and the invalid vectors. Returns each question's
    ``branch``, ``leaf`` and ``code`` in the reloaded index, and the ``decoded`` vector reconstructed from them.
    """
    store = Store(spark, output_dir)
    queries = read_vector_queries(spark, data_dir, dimension)
    valid, rejected = validate_vectors(
        materialize(read_latest_questions(spark, data_dir, "embedding")), dimension
    )
    uncompressed = VectorIndex.build(valid, dimension, metric).calibrated(
        queries, NEIGHBORS
    )
    index = QuantizedIndex.store(uncompressed, store[QUANTIZED_INDEX])
    hits, _ = store.save_tables(
        quantized_hits=index.search(queries, NEIGHBORS), vectors_not_quantized=rejected
    )
    store.save_json(quantized_recall=index.recall(queries, hits, NEIGHBORS))
    assignments = index.decoded().join(index.coded.tree.lineage(spark), "cell")
    return assignments.select(
        "id", "branch", col("cell").alias("leaf"), "code", "decoded"
    )


def search_quantized_index(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Run the queries against the quantized index in ``output_dir``."""
    index = QuantizedIndex.open(Store(spark, output_dir)[QUANTIZED_INDEX])
    return index.search(read_vector_queries(spark, data_dir, index.coded.dimension), k)


def index_recall(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PROBE_PERCENTS
) -> DataFrame:
    """Compute each query's recall@20 against exact search, for each percentage of vectors probed."""
    index = VectorIndex.build(
        materialize(read_question_vectors(spark, data_dir)), EMBEDDING_DIMENSION
    )
    queries = read_vector_queries(spark, data_dir)
    key = ["query_id", "probe_percent"]
    percent = explode(lit(list(percents)))
    trials = replace(
        queries, rows=queries.rows.withColumn("probe_percent", percent), key=key
    )
    exact, approximate = run_concurrently(
        spark,
        lambda: nearest_vectors(queries, index.items(), NEIGHBORS, index.metric),
        lambda: index.search(
            trials, NEIGHBORS, col("probe_percent") / 100 * index.size
        ),
    )
    hit_counts = (
        approximate.join(exact, ["query_id", "id"], "left_semi").groupBy(key).count()
    )
    expected = lit(min(NEIGHBORS, index.size))
    found = coalesce("count", lit(0)).cast("int")
    return trials.rows.join(hit_counts, key, "left").select(
        *key,
        expected.alias("expected"),
        found.alias("found"),
        try_divide(found, expected).alias("recall")
    )


def index_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = EMBEDDING_DIMENSION,
) -> DataFrame:
    """Index each question's first revision, upsert the remaining revisions, and return the change type per id."""
    store = Store(spark, output_dir)
    revisions = read_table(spark, data_dir, "questions")
    is_first = col("revision") == 1
    merge_revisions(revisions.filter(is_first), store, dimension)
    before = store[INDEX].read().select("id", col("revision").alias("earlier"))
    merge_revisions(revisions.filter(~is_first), store, dimension)
    previous = col("earlier")
    change = (
        when(previous.isNull(), "inserted")
        .when(col("revision") > previous, "updated")
        .otherwise("kept")
    )
    merged = VectorIndex.open(store[INDEX]).vectors.join(before, "id", "left")
    return merged.select(*INDEXED_COLUMNS, change.alias("change"), "cell")
