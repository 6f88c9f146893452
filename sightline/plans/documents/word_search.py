"""Persistent word index over pages, chunks and captions, built once and reused across query batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightline.operators.chunks import chunk_text
from sightline.plans.documents.ingest import PAGE_KEY, read_page_images, read_page_texts
from sightline.search.sides import Side
from sightline.search.word_index import WordIndex
from sightline.sources.store import Store
from sightline.sources.tables import read_table

INDEX = "word_index"
ITEM_KEY = [*PAGE_KEY, "item_no"]
TOP_N = 3


def word_index_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = TOP_N,
) -> DataFrame:
    """Build the word index over all pages, chunks and captions, and write each query's top hits per item kind.

    ``item_no`` is the chunk number, the image's position on its page, or 0 for a page. Returns the stored index
    entries: one row per item and word, with the word's count and weight in that item and its totals for the kind.
    """
    store = Store(spark, output_dir)
    pages = read_page_texts(spark, data_dir)
    items_by_kind = {
        "page": pages.select(*PAGE_KEY, lit(0), lit(None), "page_text"),
        "chunk": chunk_text(pages, "page_text").select(
            *PAGE_KEY, "chunk_number", lit(None), "chunk_text"
        ),
        "caption": read_page_images(spark, data_dir, "img_path", "img_desc"),
    }
    item_dfs = (
        df.toDF(*ITEM_KEY, "img_path", "text").withColumn("kind", lit(kind))
        for kind, df in items_by_kind.items()
    )
    index = WordIndex.build(
        Side(reduce(DataFrame.union, item_dfs), ITEM_KEY, "text", ["img_path"]),
        store[INDEX],
    )
    store["word_search_results"].replace(
        index.search(read_text_queries(spark, data_dir), top_n)
    )
    return index.entries()


def search_word_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    top_n: int = TOP_N,
    kind: str | None = None,
) -> DataFrame:
    """Run the queries against the word index in ``output_dir``, optionally restricted to one item ``kind``.

    ``data_dir`` only needs to contain the search queries.
    """
    index = WordIndex.open(Store(spark, output_dir)[INDEX])
    return (index.of_kind(kind) if kind else index).search(
        read_text_queries(spark, data_dir), top_n
    )


def read_indexed_pages(spark: SparkSession, index_dir: str) -> DataFrame:
    return (
        WordIndex.open(Store(spark, index_dir)[INDEX])
        .of_kind("page")
        .items.withColumnRenamed("text", "page_text")
    )


def read_text_queries(spark: SparkSession, data_dir: str) -> Side:
    return Side(
        read_table(spark, data_dir, "search_queries"), ["query_id"], "query_text"
    )
