"""Build context, citations and grounded prompts from ranked search hits. Rows are keyed by ``query_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    struct,
    transform,
)

from sightline.functions.text import render_template
from sightline.operators.ranking import ordered_list

TEXT_PROMPT = (
    "Answer the question with the given context.\n"
    'If the information is not available in the context, just return "not available in the context".\n'
    "Question: {query_text}\n"
    "Context: {context_text}\n"
    "Answer:\n"
)

TEXT_AND_IMAGE_PROMPT = (
    "Use the passages and the captioned images below to answer the question, and list the steps that lead "
    'to the answer.\nIf they don\'t settle it, reply "Not enough context to answer".\n\n'
    "Passages:\n{context_text}\n\n"
    "Images:\n{image_lines}\n\n"
    "Question: {query_text}\n"
    "Answer:\n"
)
IMAGE_LINE = "Image: {path}\nCaption: {caption}"
TYPED_PART_SCHEMA = (
    "struct<kind: string, text: string, img_path: string, content: binary>"
)


def assemble_context(
    queries: DataFrame, chunk_hits: DataFrame, image_hits: DataFrame | None = None
) -> DataFrame:
    """Add ``hit_count`` and ``context_text`` (chunks in rank order) to every query, including those without hits.

    If ``image_hits`` is given, also add ``context_images``, which lists each image's path and caption.
    """
    passages = chunk_hits.groupBy("query_id").agg(
        count("*").cast("int").alias("hit_count"),
        array_join(ordered_list(col("chunk_text"), "rank"), "\n").alias("context_text"),
    )
    context = queries.join(passages, "query_id", "left").fillna(
        {"hit_count": 0, "context_text": ""}
    )
    if image_hits is None:
        return context
    images = image_hits.groupBy("query_id").agg(
        ordered_list(struct("img_path", "img_desc"), "rank").alias("context_images")
    )
    return context.join(images, "query_id", "left").withColumn(
        "context_images", coalesce("context_images", array())
    )


def with_grounded_prompts(context: DataFrame, template: str) -> DataFrame:
    """Add a ``prompt`` column. The template can reference context columns, or ``image_lines`` for the images."""
    lines = transform(
        "context_images",
        lambda image: render_template(
            IMAGE_LINE, path=image["img_path"], caption=image["img_desc"]
        ),
    )
    return context.withColumn(
        "prompt", render_template(template, image_lines=array_join(lines, "\n"))
    )


def typed_text_part(text: Column | str) -> Column:
    """Build a text part for a multimodal prompt, replacing null with an empty string."""
    return struct(lit("text"), coalesce(lit(text), lit("")), lit(None), lit(None)).cast(
        TYPED_PART_SCHEMA
    )


def collect_image_parts() -> Column:
    """Aggregate image hits into prompt parts in rank order, pairing each image with its caption."""
    image = struct(lit("image"), lit(None), "img_path", "content").cast(
        TYPED_PART_SCHEMA
    )
    parts = array(
        typed_text_part("Image: "),
        image,
        typed_text_part("Caption: "),
        typed_text_part(col("img_desc")),
    )
    return flatten(ordered_list(parts, "rank"))


def with_typed_prompts(
    context: DataFrame, image_hits: DataFrame, template: str
) -> DataFrame:
    """Add a ``parts`` column holding the rendered template, with ``image_lines`` replaced by inline image parts."""
    prefix, suffix = (
        array(typed_text_part(render_template(text)))
        for text in template.split("{image_lines}")
    )
    joined = context.join(
        image_hits.groupBy("query_id").agg(collect_image_parts().alias("parts")),
        "query_id",
        "left",
    )
    return joined.withColumn(
        "parts", concat(prefix, coalesce("parts", array()), suffix)
    )


def citations(
    hits: DataFrame, best_only: bool = False, by: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Return each hit's source file, page, chunk number or image path, and score."""
    location_col = "img_path" if "img_path" in hits.columns else "chunk_number"
    sources = hits.select(
        *by, "rank", "file_name", "page_num", location_col, "cosine_score"
    )
    return sources.filter(col("rank") == 1) if best_only else sources
