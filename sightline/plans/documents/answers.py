"""Build prompts grounded in the documents and optionally send them to a language model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    contains,
    get,
    is_valid_utf8,
    lit,
    split,
    substring_index,
    when,
)

from sightline.operators.inference import Model, call_model
from sightline.plans.documents.ingest import with_image_bytes
from sightline.plans.documents.retrieval import search_captions, search_chunks
from sightline.prompts.bundles import bundle_files, bundle_prompts
from sightline.prompts.grounding import (
    TEXT_AND_IMAGE_PROMPT,
    TEXT_PROMPT,
    assemble_context,
    citations,
    with_grounded_prompts,
    with_typed_prompts,
)
from sightline.session import run_concurrently
from sightline.sources.files import read_files
from sightline.sources.scratch import materialize
from sightline.sources.store import Store
from sightline.sources.tables import read_table

MIXED_CONTEXT_HITS = 10
CODEBASE_QUESTION = "What does this code do, and where should a new developer start?"


def text_rag_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build one prompt per query, using its top three chunks as context.

    Writes the prompts, the replies if ``model`` is given, and a citation for every hit. If ``index_dir`` is set,
    chunks are retrieved from the word index stored there.
    """
    hits = materialize(search_chunks(spark, data_dir, index_dir=index_dir))
    context = assemble_context(_read_search_queries(spark, data_dir), hits)
    prompts = with_grounded_prompts(context, TEXT_PROMPT).withColumnRenamed(
        "context_text", "context"
    )
    saved_prompts, _ = Store(spark, output_dir).save_tables(
        text_prompts=_answer_prompts(prompts.drop("query_text"), model),
        text_prompt_citations=citations(hits),
    )
    return saved_prompts


def multimodal_rag_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    best_citation_only: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Build one prompt per query, using its top ten chunks and top ten captioned images as context.

    Writes the prompts, the replies if ``model`` is given, and the text and image citations. The model receives
    each prompt as a list of typed parts, with image bytes in place of image paths.
    """
    chunk_hits, image_hits = run_concurrently(
        spark,
        lambda: materialize(
            search_chunks(spark, data_dir, MIXED_CONTEXT_HITS, index_dir)
        ),
        lambda: materialize(
            search_captions(spark, data_dir, MIXED_CONTEXT_HITS, index_dir)
        ),
    )
    context = assemble_context(
        _read_search_queries(spark, data_dir), chunk_hits, image_hits
    )
    prompts = with_grounded_prompts(context, TEXT_AND_IMAGE_PROMPT)
    if model is not None:
        typed_prompts = with_typed_prompts(
            prompts, with_image_bytes(image_hits, data_dir), TEXT_AND_IMAGE_PROMPT
        )
        prompts = call_model(typed_prompts, "parts", model).drop("parts")
    build_citations = partial(citations, best_only=best_citation_only)
    saved_prompts, _, _ = Store(spark, output_dir).save_tables(
        mixed_prompts=prompts.drop("query_text", "hit_count"),
        mixed_prompt_text_citations=build_citations(chunk_hits),
        mixed_prompt_image_citations=build_citations(image_hits),
    )
    return saved_prompts


def codebase_bundle_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    question: str = CODEBASE_QUESTION,
    cut_files: bool = False,
) -> DataFrame:
    """Pack each repository's files into bundles sized for a model's context window.

    Writes the bundles, one prompt per bundle asking ``question``, and the replies if ``model`` is given. If
    ``cut_files`` is set, oversized files and long path lists are split across bundles.
    """
    bundles = bundle_files(
        read_table(spark, data_dir, "doc_pages"), cut_files=cut_files
    ).drop("binary_files")
    return _publish_bundles(bundles, Store(spark, output_dir), question, model)


def source_tree_job(
    spark: SparkSession,
    root_dir: str,
    output_dir: str | None = None,
    model: Model | None = None,
    question: str = CODEBASE_QUESTION,
    cut_files: bool = False,
) -> DataFrame:
    """Bundle checked-out repositories, one per top-level directory in ``root_dir``.

    Paths are relative to the repository. Binary files are listed without content, and files directly in
    ``root_dir`` are ignored. Writes the bundles, one prompt per bundle asking ``question``, and the replies if
    ``model`` is given.
    """
    is_text = is_valid_utf8("content") & ~contains("content", lit(b"\0"))
    pages = (
        read_files(spark, root_dir)
        .filter(col("path").contains("/"))
        .select(
            substring_index("path", "/", 1).alias("repo"),
            get(split("path", "/", 2), 1).alias("file_name"),
            lit(1).alias("page_num"),
            when(is_text, col("content").cast("string")).alias("page_text"),
        )
    )
    bundles = bundle_files(materialize(pages), cut_files=cut_files)
    return _publish_bundles(bundles, Store(spark, output_dir), question, model)


def _publish_bundles(
    bundles: DataFrame, store: Store, question: str, model: Model | None
) -> DataFrame:
    bundles = store["code_bundles"].replace(bundles)
    prompts = bundle_prompts(bundles, question).select("repo", "bundle_no", "prompt")
    store["code_prompts"].replace(_answer_prompts(prompts, model))
    return bundles


def _read_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries").select(
        "query_id", "query_text"
    )


def _answer_prompts(prompts: DataFrame, model: Model | None) -> DataFrame:
    return prompts if model is None else call_model(prompts, "prompt", model)
