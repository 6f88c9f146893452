"""Ingest extracted pages into the chunk, page and image tables used for retrieval."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode, when

from sightline.functions.text import TEXT_DIMENSION
from sightline.functions.vectors import concat_normalized, is_nonzero_vector
from sightline.operators.chunks import chunk_text
from sightline.operators.inference import Model
from sightline.operators.joins import semi_join, lookup_join
from sightline.operators.ledger import ReplyLedger
from sightline.search.embedders import Embedder
from sightline.session import run_concurrently, small_batches
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import EMBEDDING_DIMENSION, read_table

PAGE_KEY = ["file_name", "page_num"]
CHUNK_KEY = [*PAGE_KEY, "chunk_number"]
IMAGE_KEY = [*PAGE_KEY, "img_num"]


def read_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each page's key and text, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "doc_pages")
        .select(*PAGE_KEY, "page_text")
        .distinct()
    )


def read_raw_page_images(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the key and ``columns`` of every page image, without deduplicating.

    ``img_num`` is the 1-based position in the page's image list. Image bytes are read only if requested.
    """
    pages = read_table(spark, data_dir, "doc_pages", images=columns)
    exploded = pages.select(
        *PAGE_KEY, posexplode("images").alias("place", "image")
    ).filter("image IS NOT NULL")
    return exploded.selectExpr(
        *PAGE_KEY, "place + 1 AS img_num", *(f"image.{name}" for name in columns)
    )


def read_page_images(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the key and ``columns`` of every page image, deduplicated by image key."""
    return read_raw_page_images(spark, data_dir, *columns).dropDuplicates(IMAGE_KEY)


def with_image_bytes(hits: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``content`` column to image hits. Note that ``hits`` is evaluated more than once."""
    matched_images = semi_join(
        read_raw_page_images(hits.sparkSession, data_dir, "content"), hits, IMAGE_KEY
    )
    return lookup_join(hits, matched_images.dropDuplicates(IMAGE_KEY), IMAGE_KEY)


def build_chunk_table(pages: DataFrame, embedder: Embedder) -> DataFrame:
    """Split pages into chunks, each with its embedding and the length of its source page."""
    pages_with_length = pages.withColumn("page_length", length("page_text"))
    return embedder.add(
        chunk_text(pages_with_length, "page_text"), "chunk_text", "chunk_vector"
    )


def build_page_table(pages: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed each full page. A separate table avoids repeating the page embedding in every chunk."""
    return embedder.add(pages, "page_text", "page_vector").drop("page_text")


def valid_image_vector(vector_col: str) -> Column:
    return when(
        is_nonzero_vector(col(vector_col), EMBEDDING_DIMENSION), col(vector_col)
    )


def store_embedding_tables(
    store: Store, embedder: Embedder, **tables: DataFrame
) -> list[DataFrame]:
    """Overwrite the embedding tables, recording the embedder's properties with each."""
    writes = (
        partial(store[name].replace, df, embedder.properties)
        for name, df in tables.items()
    )
    with small_batches(store.spark):
        return run_concurrently(store.spark, *writes)


def image_catalog(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    dimension: int = TEXT_DIMENSION,
) -> DataFrame:
    """Return every page image with its path, caption and three embeddings: image, caption and combined."""
    return build_image_table(spark, data_dir, Embedder(model, dimension))


def build_image_table(
    spark: SparkSession, data_dir: str, embedder: Embedder
) -> DataFrame:
    images = read_page_images(spark, data_dir, "img_path", "img_desc", "embedding")
    image_vectors = images.select(
        *IMAGE_KEY,
        "img_path",
        "img_desc",
        valid_image_vector("embedding").alias("image_vector"),
    )
    catalog = embedder.add(image_vectors, "img_desc", "description_vector")
    combined_vector = concat_normalized(col("image_vector"), col("description_vector"))
    return catalog.withColumn("combined_vector", combined_vector)


def document_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    dimension: int = TEXT_DIMENSION,
) -> DataFrame:
    """Overwrite the ``chunks``, ``pages`` and ``images`` tables, and return the stored chunks.

    Text is embedded with ``model``, or as bag-of-words vectors if none is given. Model replies are cached in the
    output directory, so later runs only call the model for new text.
    """
    store = Store(spark, output_dir)
    pages = materialize(read_page_texts(spark, data_dir))
    embedder = Embedder(model, dimension, ReplyLedger.within(store))
    chunks, _, _ = store_embedding_tables(
        store,
        embedder,
        chunks=build_chunk_table(pages, embedder),
        pages=build_page_table(pages, embedder),
        images=build_image_table(spark, data_dir, embedder),
    )
    return chunks.select(*CHUNK_KEY, "chunk_text", "page_length")
