"""Similarity search and near-duplicate detection for questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.functions.vectors import is_nonzero_vector, is_valid
from sightline.plans.questions.collection import (
    read_latest_questions,
    read_question_vectors,
)
from sightline.search.exact import nearest_texts, nearest_vectors
from sightline.search.neighbors import nearest_neighbors
from sightline.search.pairs import (
    pairwise_cosine_similarity,
    similar_classes,
    similar_pairs,
)
from sightline.search.sides import Side
from sightline.sources.scratch import materialize
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table

NEIGHBORS = 20
HIGH_SIMILARITY_THRESHOLD = 0.95


def read_vector_queries(
    spark: SparkSession, data_dir: str, dimension: int = EMBEDDING_DIMENSION
) -> Side:
    """Read the search queries that have a valid embedding."""
    queries = read_table(spark, data_dir, "search_queries")
    return Side(
        queries.filter(is_valid(col("embedding"), dimension)), ["query_id"], "embedding"
    )


def exact_neighbors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return the exact top ``k`` questions by dot product for each query."""
    return nearest_vectors(
        read_vector_queries(spark, data_dir),
        _read_vectors_with_titles(spark, data_dir),
        k,
    )


def least_related_questions(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return the ``k`` questions with the lowest dot product for each query."""
    return nearest_vectors(
        read_vector_queries(spark, data_dir),
        _read_vectors_with_titles(spark, data_dir),
        k,
        lowest=True,
    )


def search_titles_by_text(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return the top ``k`` titles for each query by bag-of-words cosine similarity."""
    queries = Side(
        read_table(spark, data_dir, "search_queries"), ["query_id"], "query_text"
    )
    return nearest_texts(
        queries,
        Side(read_latest_questions(spark, data_dir, "title"), ["id"], "title"),
        k,
    )


def cosine_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every ordered pair of queries, e.g. for a heat map."""
    queries = read_table(spark, data_dir, "search_queries").withColumnRenamed(
        "query_id", "query"
    )
    return pairwise_cosine_similarity(
        queries.filter(is_nonzero_vector(col("embedding"), EMBEDDING_DIMENSION)),
        "query",
    )


def similar_question_pairs(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of likely duplicate questions by cosine similarity."""
    return similar_pairs(
        _read_nonzero_vectors(spark, data_dir), EMBEDDING_DIMENSION, threshold
    )


def similar_question_classes(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find likely duplicate questions, grouping identical vectors to avoid a quadratic number of pairs.

    In a ``copy`` row, ``id_b`` has the same vector as ``id_a``, the group's canonical (smallest) id. A
    ``similar`` row pairs two canonical ids and represents all pairs between their groups.
    """
    members, pairs = similar_classes(
        _read_nonzero_vectors(spark, data_dir), EMBEDDING_DIMENSION, threshold
    )
    duplicates = members.filter("id != class_id").select(
        lit("copy"), "class_id", "id", lit(1.0)
    )
    return pairs.select(lit("similar").alias("kind"), "*").union(duplicates)


def related_questions(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return each question's approximate nearest neighbors. Self-matches are not excluded."""
    vectors = materialize(read_question_vectors(spark, data_dir))
    neighbors = nearest_neighbors(
        vectors.withColumnRenamed("id", "query_id"), vectors, EMBEDDING_DIMENSION, k
    )
    return neighbors.toDF("id", "rank", "neighbor_id", "score")


def _read_nonzero_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = read_latest_questions(spark, data_dir, "embedding")
    return questions.filter(is_nonzero_vector(col("embedding"), EMBEDDING_DIMENSION))


def _read_vectors_with_titles(spark: SparkSession, data_dir: str) -> Side:
    return Side(
        read_question_vectors(spark, data_dir, "title"), ["id"], "embedding", ["title"]
    )
