"""Pack repository files into bundles that fit a model's context window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from sightline.functions.text import render_template
from sightline.operators.chunks import chunk_text
from sightline.operators.joins import lookup_join
from sightline.operators.running import with_running_sums

BUNDLE_LENGTH = 100_000
PIECES_PER_BUNDLE = 10

# Delimiter lines that wrap each file's text.
FILE_HEADER = "----- File: {file_name} -----\n"
FILE_FOOTER = "-------------------------\n"

BUNDLE_PROMPT = (
    "Answer the question about repository {repo} from the part of it shown below.\n\n"
    "Question: {question}\n\n"
    "Files in this part:\n{file_list}\n\n"
    "Their contents:\n{code_text}\n"
    "Answer:\n"
)


def bundle_files(
    pages: DataFrame, bundle_length: int = BUNDLE_LENGTH, cut_files: bool = False
) -> DataFrame:
    """Return one row per ``repo`` and ``bundle_no``, with paths in ``file_index`` and contents in ``code_text``.

    Files are ordered by name and assigned whole to the bundle containing their start offset, so a bundle has
    fewer than ``bundle_length`` code points before its last file. Files without text appear only in
    ``file_index`` and ``binary_files``. Pages are deduplicated.

    With ``cut_files``, files can span bundles and listed paths count towards the size. A row's text and paths
    then exceed ``bundle_length`` by at most 10% plus one path.

    Bundles are assigned from page lengths alone, so a large repository is distributed across many tasks and
    text is only aggregated per bundle.
    """
    pages = pages.select("repo", "file_name", "page_num", "page_text")
    assigned_pages = lookup_join(
        pages,
        _assign_files_to_bundles(pages, bundle_length),
        ["repo", "file_name"],
        "inner",
    )
    page_num = col("page_num")
    text = concat(
        when(page_num == col("first_page"), render_template(FILE_HEADER)).otherwise(""),
        "page_text",
        when(page_num == col("last_page"), "\n" + FILE_FOOTER).otherwise("\n"),
    )
    formatted = assigned_pages.withColumn("text", text).drop("page_text")
    chunks = (
        _split_pages_into_bundles(formatted, bundle_length)
        if cut_files
        else formatted.withColumn("chunk_number", lit(1))
    )
    entries = chunks.select(
        "repo",
        "bundle_no",
        struct("file_name", page_num, "chunk_number", "text").alias("piece"),
    )
    bundles = entries.groupBy("repo", "bundle_no").agg(
        sort_array(collect_set("piece")).alias("pieces")
    )
    text_chunks = F.filter("pieces", lambda chunk: chunk["text"].isNotNull())
    return bundles.select(
        "repo",
        "bundle_no",
        array_distinct("pieces.file_name").alias("file_index"),
        array_except("pieces.file_name", text_chunks["file_name"]).alias(
            "binary_files"
        ),
        array_join("pieces.text", "").alias("code_text"),
    )


def bundle_prompts(
    bundles: DataFrame, question: str, template: str = BUNDLE_PROMPT
) -> DataFrame:
    """Add a ``prompt`` column combining the question with the bundle's file list and text."""
    prompt = render_template(
        template, question=lit(question), file_list=array_join("file_index", "\n")
    )
    return bundles.withColumn("prompt", prompt)


def _split_pages_into_bundles(pages: DataFrame, bundle_length: int) -> DataFrame:
    """Chunk pages and assign each chunk to a bundle by start offset. Files without text get one row each."""
    file_key = ["repo", "file_name"]
    distinct_pages = pages.select(*file_key, "page_num", "text").distinct()
    chunks = chunk_text(
        distinct_pages, "text", max(1, bundle_length // PIECES_PER_BUNDLE), overlap=0
    )
    binary_files = pages.filter(col("first_page").isNull()).select(file_key).distinct()
    entries = chunks.withColumnRenamed("chunk_text", "text").unionByName(
        binary_files, allowMissingColumns=True
    )
    length = F.length("file_name") + coalesce(F.length("text"), lit(0))
    with_offsets = with_running_sums(
        entries, ["repo"], ["file_name", "page_num", "chunk_number"], {"length": length}
    )
    return with_offsets.withColumn(
        "bundle_no", 1 + floor(col("length_before") / bundle_length)
    )


def _assign_files_to_bundles(pages: DataFrame, bundle_length: int) -> DataFrame:
    """Return each file's bundle number and its first and last pages with non-null text."""
    page_lengths = pages.select(
        "repo", "file_name", "page_num", F.length("page_text").alias("length")
    ).distinct()
    text_page_num = when(col("length").isNotNull(), col("page_num"))
    delimiter_length = F.length(render_template(FILE_HEADER)) + len(FILE_FOOTER)
    files = page_lengths.groupBy("repo", "file_name").agg(
        (F.sum(col("length") + 1) + delimiter_length).alias("length"),
        F.min(text_page_num).alias("first_page"),
        F.max(text_page_num).alias("last_page"),
    )
    with_offsets = with_running_sums(
        files, ["repo"], ["file_name"], {"length": col("length")}
    )
    bundle_no = 1 + floor(col("length_before") / bundle_length)
    return with_offsets.select(
        "repo", "file_name", "first_page", "last_page", bundle_no.alias("bundle_no")
    )
