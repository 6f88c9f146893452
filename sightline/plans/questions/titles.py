"""Free-text search over question titles, using embeddings and a persisted quantized index."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.text import TEXT_DIMENSION
from sightline.operators.inference import Model
from sightline.operators.ledger import ReplyLedger
from sightline.plans.questions.collection import (
    export_vectors,
    read_positive_score_questions,
)
from sightline.plans.questions.indexing import with_titles
from sightline.plans.questions.similarity import NEIGHBORS
from sightline.search.embedders import Embedder
from sightline.search.index import VectorIndex
from sightline.search.quantized import QuantizedIndex
from sightline.search.sides import Side
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import read_table

INDEX = "title_index"


def title_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    dimension: int = TEXT_DIMENSION,
) -> DataFrame:
    """Embed the titles of positive-score questions, export and index the vectors, and run the text queries.

    Without an embedding ``model``, the vectors capture word overlap. Titles that fail to embed are quarantined.
    Search runs on the quantized codes, and recall against exact search is written alongside the results.
    """
    store = Store(spark, output_dir)
    embedder = Embedder(model, dimension, ReplyLedger.within(store))
    titles = embedder.add(
        read_positive_score_questions(spark, data_dir, "title"), "title", "embedding"
    )
    exported = materialize(export_vectors(titles, store, dimension, "title_vector"))
    queries = _embed_queries(spark, data_dir, embedder)
    uncompressed = VectorIndex.build(exported, dimension).calibrated(queries, NEIGHBORS)
    index = QuantizedIndex.store(uncompressed, store[INDEX], embedder.properties)
    results = store["title_search_results"].replace(
        with_titles(index.search(queries, NEIGHBORS), data_dir)
    )
    store.save_json(
        title_recall=index.recall(
            queries, results.withColumnRenamed("similarity", "score"), NEIGHBORS
        )
    )
    return results


def search_title_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model: Model | None = None,
    dimension: int = TEXT_DIMENSION,
    k: int = NEIGHBORS,
) -> DataFrame:
    """Run the text queries against the title index in ``output_dir``. ``model`` must match the one that built it."""
    store = Store(spark, output_dir)
    index = QuantizedIndex.open(store[INDEX])
    embedder = Embedder(model, dimension, ReplyLedger.within(store))
    embedder.check(store[INDEX].properties)
    return with_titles(
        index.search(_embed_queries(spark, data_dir, embedder), k), data_dir
    )


def _embed_queries(spark: SparkSession, data_dir: str, embedder: Embedder) -> Side:
    texts = read_table(spark, data_dir, "search_queries").select(
        "query_id", "query_text"
    )
    queries = materialize(embedder.add(texts, "query_text", "embedding")).dropna(
        subset="embedding"
    )
    return Side(queries, ["query_id"], "embedding")
