"""Build RAG prompts from the stored images most similar to each query image."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from sightline.operators.inference import Model, call_model
from sightline.operators.ranking import ordered_list
from sightline.plans.documents.ingest import IMAGE_KEY, image_catalog, with_image_bytes
from sightline.plans.documents.retrieval import (
    TOP_N,
    embed_search_queries,
    search_by_vector,
)
from sightline.prompts.grounding import citations, collect_image_parts, typed_text_part
from sightline.search.embedders import Embedder
from sightline.session import run_concurrently, small_batches
from sightline.sources.scratch import materialize
from sightline.sources.store import Store

# Vector column to search for each similarity basis.
VECTOR_COLUMN_BY_BASIS = {"picture": "image_vector", "combined": "combined_vector"}


def picture_rag_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    top_n: int = TOP_N,
) -> DataFrame:
    """Build two prompts per query that has an image: one by image similarity, one by image and text similarity.

    A prompt's ``parts`` hold each retrieved image's bytes and caption, followed by the question. Writes the image
    table with its embeddings, the prompts, the replies if a multimodal ``model`` is given, and a citation per hit.
    """
    store = Store(spark, output_dir)
    embedder = Embedder()
    key_cols = ["query_id", "basis"]

    def search(basis: str) -> DataFrame:
        return search_by_vector(
            store, queries, VECTOR_COLUMN_BY_BASIS[basis], top_n, embedder
        ).withColumn("basis", lit(basis))

    with small_batches(spark):
        _, queries = run_concurrently(
            spark,
            lambda: store["images"].replace(
                image_catalog(spark, data_dir), embedder.properties
            ),
            lambda: embed_search_queries(spark, data_dir, embedder).dropna(
                subset="image_vector"
            ),
        )
        hits = materialize(
            reduce(
                DataFrame.union,
                run_concurrently(
                    spark, *(partial(search, basis) for basis in VECTOR_COLUMN_BY_BASIS)
                ),
            )
        )
    image_context = (
        with_image_bytes(hits, data_dir)
        .groupBy(key_cols)
        .agg(
            ordered_list(struct(*IMAGE_KEY), "rank").alias("hits"),
            collect_image_parts().alias("pictures"),
        )
    )
    queries_by_basis = queries.select(
        "query_id",
        explode(lit(list(VECTOR_COLUMN_BY_BASIS))).alias("basis"),
        "query_text",
    )
    prompts = queries_by_basis.join(image_context, key_cols, "left").select(
        *key_cols,
        coalesce("hits", array()).alias("hits"),
        array_append(
            coalesce("pictures", array()), typed_text_part(col("query_text"))
        ).alias("parts"),
    )
    saved_prompts, _ = store.save_tables(
        picture_prompts=(
            prompts if model is None else call_model(prompts, "parts", model)
        ),
        picture_prompt_citations=citations(hits, by=key_cols),
    )
    return saved_prompts
