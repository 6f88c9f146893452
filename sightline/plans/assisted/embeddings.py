"""Embedding and retrieval jobs that use pretrained embedding models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from sightline.functions.text import render_template
from sightline.operators.chunks import chunk_text
from sightline.operators.inference import Model
from sightline.operators.ledger import ReplyLedger
from sightline.plans.documents.ingest import (
    build_chunk_table,
    build_image_table,
    read_page_images,
    read_page_texts,
    store_embedding_tables,
)
from sightline.plans.documents.retrieval import embed_search_queries, search_by_vector
from sightline.plans.questions.collection import read_latest_questions
from sightline.search.embedders import Embedder, embed
from sightline.session import run_concurrently, small_batches
from sightline.sources.store import Store


def model_retrieval_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    dimension: int,
    top_n: int = 10,
) -> DataFrame:
    """Embed and store chunks and captions, then retrieve the top matches of each kind for every search query.

    Only hits with positive cosine similarity are kept. Chunks, captions and queries are embedded sequentially,
    so the model's rate limit holds across the whole job.
    """
    store = Store(spark, output_dir)
    embedder = Embedder(model, dimension, ReplyLedger.within(store))

    def retrieve_hits(
        kind: str, vector_col: str, item_no_col: str, text_col: str
    ) -> DataFrame:
        hits = search_by_vector(store, queries, vector_col, top_n, embedder).filter(
            col("cosine_score") > 0
        )
        labeled_hits = hits.withColumn("kind", lit(kind)).withColumnsRenamed(
            {item_no_col: "item_no", text_col: "text"}
        )
        return labeled_hits.select(
            "query_id",
            "kind",
            "rank",
            "file_name",
            "page_num",
            "item_no",
            "text",
            "cosine_score",
        )

    with small_batches(spark):
        chunks = build_chunk_table(read_page_texts(spark, data_dir), embedder)
        store_embedding_tables(
            store,
            embedder,
            chunks=chunks,
            images=build_image_table(spark, data_dir, embedder),
        )
        queries = embed_search_queries(spark, data_dir, embedder)
        chunk_hits, image_hits = run_concurrently(
            spark,
            lambda: retrieve_hits(
                "chunk", "chunk_vector", "chunk_number", "chunk_text"
            ),
            lambda: retrieve_hits("image", "description_vector", "img_num", "img_desc"),
        )
        return store["model_search_results"].replace(chunk_hits.union(image_hits))


def embedding_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_model: Model,
    picture_model: Model,
    dimension: int,
) -> DataFrame:
    """Store an embedding for every question title, page chunk and image. Empty inputs are skipped."""

    def prepare_inputs(
        df: DataFrame, kind: str, subject_template: str, content: Column
    ) -> DataFrame:
        non_empty_content = when(length(content) > 0, content)
        return df.select(
            lit(kind).alias("kind"),
            render_template(subject_template).alias("subject"),
            non_empty_content.alias("content"),
        )

    titles = prepare_inputs(
        read_latest_questions(spark, data_dir, "title"),
        "title",
        "question {id}",
        col("title"),
    )
    chunks = prepare_inputs(
        chunk_text(read_page_texts(spark, data_dir), "page_text"),
        "chunk",
        "{file_name}, page {page_num}, chunk {chunk_number}",
        col("chunk_text"),
    )
    images = prepare_inputs(
        read_page_images(spark, data_dir, "content"),
        "picture",
        "{file_name}, page {page_num}, image {img_num}",
        col("content"),
    )
    text_embeddings, image_embeddings = run_concurrently(
        spark,
        lambda: embed(titles.union(chunks), "content", text_model, dimension).drop(
            "content"
        ),
        lambda: embed(images, "content", picture_model, dimension).drop("content"),
    )
    return Store(spark, output_dir)["model_embeddings"].replace(
        text_embeddings.union(image_embeddings)
    )
