"""The questions dataset: latest revisions, popular titles, and embedding generation and export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, size

from sightline.functions.text import hashed_word_vector, words
from sightline.functions.vectors import is_valid
from sightline.operators.ranking import latest, top_k
from sightline.search.index import validate_vectors
from sightline.session import cached, run_concurrently
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table
from sightline.sources.vectors import read_vectors, write_vectors


def read_latest_questions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``id`` and ``columns`` from the latest revision of each question."""
    return latest(read_table(spark, data_dir, "questions"), ["id"], "revision").select(
        "id", *columns
    )


def read_question_vectors(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read questions whose latest revision has a valid ``embedding``, with no fallback to older revisions."""
    questions = read_latest_questions(spark, data_dir, *columns, "embedding")
    return questions.filter(is_valid(col("embedding"), EMBEDDING_DIMENSION))


def read_positive_score_questions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        read_latest_questions(spark, data_dir, "score", *columns)
        .filter(col("score") > 0)
        .drop("score")
    )


def export_vectors(
    questions: DataFrame,
    store: Store,
    dimension: int = EMBEDDING_DIMENSION,
    name: str = "vector",
) -> DataFrame:
    """Write ``id`` and ``embedding`` as JSON Lines, quarantine invalid vectors, and read the export back."""
    with cached(questions.select("id", "embedding")) as vectors:
        valid, rejected = validate_vectors(vectors, dimension)
        export_dir, _ = run_concurrently(
            store.spark,
            partial(write_vectors, valid, store[f"{name}_export"]),
            partial(store[f"{name}s_not_exported"].replace, rejected),
        )
    return read_vectors(store.spark, export_dir)


def popular_questions(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Return the most viewed titles among positive-score revisions. A retitled question may appear once per title."""
    positive_revisions = read_table(spark, data_dir, "questions").filter(
        col("score") > 0
    )
    titles = positive_revisions.groupBy("id", "title").agg(
        F.max("view_count").alias("view_count")
    )
    return top_k(titles, [desc("view_count"), "id", asc_nulls_last("title")], k)


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed titles by feature hashing, with no external model. The vectors capture word overlap, not semantics."""
    title = col("title")
    return read_latest_questions(spark, data_dir, "title").select(
        "id",
        size(words(title)).alias("word_count"),
        hashed_word_vector(title).alias("embedding"),
    )


def vectors_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all valid question vectors as JSON Lines for indexing, and return the reloaded export."""
    return export_vectors(
        read_latest_questions(spark, data_dir, "embedding"), Store(spark, output_dir)
    )
