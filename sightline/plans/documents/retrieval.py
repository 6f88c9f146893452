"""Retrieve the top chunks, pages and images for each query. Ties are broken by file, page and position.

Keyword search scans the pages once. If ``index_dir`` points to an index written by ``word_index_job``, it returns
the same rows from that index without reading the source pages.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit

from sightline.functions.text import TEXT_DIMENSION, words
from sightline.functions.vectors import concat_normalized, is_nonzero_vector
from sightline.operators.chunks import chunk_text
from sightline.operators.inference import Model
from sightline.operators.joins import lookup_join
from sightline.operators.ranking import top_k_per_group
from sightline.operators.sizing import broadcast_if_small
from sightline.plans.documents.ingest import (
    CHUNK_KEY,
    IMAGE_KEY,
    PAGE_KEY,
    document_ingest_job,
    read_page_images,
    read_page_texts,
    valid_image_vector,
)
from sightline.plans.documents.word_search import (
    TOP_N,
    read_indexed_pages,
    search_word_index,
    read_text_queries,
)
from sightline.prompts.grounding import citations
from sightline.search.embedders import Embedder
from sightline.search.exact import nearest_texts, nearest_vectors
from sightline.search.sides import Side
from sightline.session import small_batches
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table


class StoredVector(NamedTuple):
    """Search spec for a vector column: its table, key, matching query vector column and payload columns."""

    table: str
    key: list[str]
    asked_by: str
    payload: list[str]


STORED_VECTORS = {
    "chunk_vector": StoredVector("chunks", CHUNK_KEY, "text_vector", ["chunk_text"]),
    "page_vector": StoredVector("pages", PAGE_KEY, "text_vector", []),
    "description_vector": StoredVector(
        "images", IMAGE_KEY, "text_vector", ["img_path", "img_desc"]
    ),
    "image_vector": StoredVector(
        "images", IMAGE_KEY, "image_vector", ["img_path", "img_desc"]
    ),
    "combined_vector": StoredVector(
        "images", IMAGE_KEY, "combined_vector", ["img_path", "img_desc"]
    ),
}


def search_chunks(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N, index_dir: str | None = None
) -> DataFrame:
    """Return the top chunks per query by keyword similarity, with file, page and chunk number for citations."""
    if index_dir:
        return _search_from_index(
            spark,
            data_dir,
            index_dir,
            top_n,
            "chunk",
            chunk_number="item_no",
            chunk_text="text",
        )
    chunks = chunk_text(read_page_texts(spark, data_dir), "page_text")
    return _search_by_words(data_dir, Side(chunks, CHUNK_KEY, "chunk_text"), top_n)


def search_pages(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N, index_dir: str | None = None
) -> DataFrame:
    """Return the top pages per query by keyword similarity."""
    if index_dir:
        return _search_from_index(spark, data_dir, index_dir, top_n, "page")
    return _search_by_words(
        data_dir, Side(read_page_texts(spark, data_dir), PAGE_KEY, "page_text"), top_n
    ).drop("page_text")


def search_images_by_text(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N, index_dir: str | None = None
) -> DataFrame:
    """Return the images whose captions best match each query, joined with their page text."""
    hits = search_captions(spark, data_dir, top_n, index_dir)
    source = (
        read_indexed_pages(spark, index_dir)
        if index_dir
        else read_table(spark, data_dir, "doc_pages")
    )
    pages = source.select(*PAGE_KEY, "page_text")
    broadcast_hits = broadcast_if_small(hits)
    joined = (
        lookup_join(hits, pages.distinct(), PAGE_KEY)
        if broadcast_hits is None
        else pages.join(broadcast_hits, PAGE_KEY).distinct()
    )
    return joined.select(
        "query_id",
        "rank",
        *IMAGE_KEY,
        "img_path",
        "img_desc",
        "page_text",
        "cosine_score",
    )


def search_captions(
    spark: SparkSession, data_dir: str, top_n: int, index_dir: str | None = None
) -> DataFrame:
    """Return the images whose captions best match each query."""
    if index_dir:
        column_mapping = {
            "img_num": "item_no",
            "img_path": "img_path",
            "img_desc": "text",
        }
        return _search_from_index(
            spark, data_dir, index_dir, top_n, "caption", **column_mapping
        )
    images = read_page_images(spark, data_dir, "img_path", "img_desc")
    return _search_by_words(
        data_dir, Side(images, IMAGE_KEY, "img_desc", ["img_path"]), top_n
    )


def search_images_by_image(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Return the page images nearest to each query image by cosine similarity of their embeddings."""

    def filter_valid_vectors(df: DataFrame, vector: str) -> DataFrame:
        return df.filter(is_nonzero_vector(col(vector), EMBEDDING_DIMENSION))

    queries = filter_valid_vectors(
        read_table(spark, data_dir, "search_queries"), "image_embedding"
    )
    images = filter_valid_vectors(
        read_page_images(spark, data_dir, "img_path", "img_desc", "embedding"),
        "embedding",
    )
    hits = nearest_vectors(
        Side(queries, ["query_id"], "image_embedding"),
        Side(images, IMAGE_KEY, "embedding", ["img_path", "img_desc"]),
        top_n,
        "cosine",
    )
    return hits.withColumnRenamed("score", "cosine_score")


def search_citations(
    spark: SparkSession,
    data_dir: str,
    top_n: int = TOP_N,
    best_only: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Return citations (file, page and score) for each query's top chunks and images in a single DataFrame."""
    chunks = citations(
        search_chunks(spark, data_dir, top_n, index_dir), best_only
    ).withColumn("kind", lit("text"))
    images = citations(
        search_captions(spark, data_dir, top_n, index_dir), best_only
    ).withColumn("kind", lit("image"))
    all_citations = chunks.unionByName(images, allowMissingColumns=True)
    return all_citations.select(
        "query_id", "kind", "rank", *CHUNK_KEY, "img_path", "cosine_score"
    )


def search_stored_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vector: str = "chunk_vector",
    top_n: int = TOP_N,
    min_score: float = 0.1,
    model: Model | None = None,
    dimension: int = TEXT_DIMENSION,
) -> DataFrame:
    """Search the ingested tables by cosine similarity on the chunk, page, caption, image or combined vector.

    Only hits scoring above ``min_score`` are returned. ``model`` and ``dimension`` must match those used to build
    the tables. If the tables don't exist in the output directory yet, the pages are ingested first.

    Without a model, scores approximate the cosine similarity of word counts to within about 0.05, so hits with
    close scores may be reordered. Chunks and captions that share no word with the query are filtered out.
    """
    if vector not in STORED_VECTORS:
        raise ValueError(
            f"the vector must be one of {list(STORED_VECTORS)}, not {vector!r}"
        )
    store = Store(spark, output_dir)
    embedder = Embedder(model, dimension)
    spec = STORED_VECTORS[vector]
    if not store[spec.table].exists():
        document_ingest_job(spark, data_dir, store.folder, model, dimension)
    with small_batches(spark):
        queries = embed_search_queries(spark, data_dir, embedder)
        nearest = materialize(search_by_vector(store, queries, vector, top_n, embedder))
    hits = nearest.filter(col("cosine_score") > min_score)
    if model or spec.asked_by != "text_vector" or not spec.payload:
        return hits
    has_word_overlap = arrays_overlap(
        words(col("query_text")), words(col(spec.payload[-1]))
    )
    overlapping_hits = hits.join(
        queries.select("query_id", "query_text"), "query_id"
    ).filter(has_word_overlap)
    return top_k_per_group(
        overlapping_hits.drop("query_text"), ["query_id"], ["rank"], top_n
    )


def embed_search_queries(
    spark: SparkSession, data_dir: str, embedder: Embedder
) -> DataFrame:
    """Return the queries with text, image and combined embeddings, each null when unavailable."""
    queries = read_table(spark, data_dir, "search_queries")
    query_vectors = queries.select(
        "query_id",
        "query_text",
        valid_image_vector("image_embedding").alias("image_vector"),
    )
    combined_vector = concat_normalized(col("image_vector"), col("text_vector"))
    return materialize(
        embedder.add(query_vectors, "query_text", "text_vector").withColumn(
            "combined_vector", combined_vector
        )
    )


def search_by_vector(
    store: Store, queries: DataFrame, vector: str, top_n: int, embedder: Embedder
) -> DataFrame:
    """Search a table snapshot on ``vector`` for the nearest rows to each query from ``embed_search_queries``."""
    spec = STORED_VECTORS[vector]
    df, properties = store[spec.table].snapshot()
    embedder.check(properties)
    query_side = Side(queries.dropna(subset=spec.asked_by), ["query_id"], spec.asked_by)
    item_side = Side(df.filter(col(vector).isNotNull()), spec.key, vector, spec.payload)
    return nearest_vectors(query_side, item_side, top_n, "cosine").withColumnRenamed(
        "score", "cosine_score"
    )


def _search_by_words(data_dir: str, corpus: Side, top_n: int) -> DataFrame:
    queries = read_text_queries(corpus.rows.sparkSession, data_dir)
    return nearest_texts(queries, corpus, top_n).withColumnRenamed(
        "score", "cosine_score"
    )


def _search_from_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    top_n: int,
    kind: str,
    **column_mapping: str,
) -> DataFrame:
    columns = (
        col(source_col).alias(alias)
        for alias, source_col in (column_mapping | {"cosine_score": "score"}).items()
    )
    return search_word_index(spark, data_dir, index_dir, top_n, kind).select(
        "query_id", "rank", *PAGE_KEY, *columns
    )
