"""Batch text generation over tables of prompts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from sightline.functions.text import render_template
from sightline.operators.inference import Model
from sightline.operators.ledger import ReplyLedger, call_model_once_per_input
from sightline.plans.documents.ingest import read_page_texts
from sightline.plans.documents.retrieval import search_chunks
from sightline.plans.questions.collection import read_latest_questions
from sightline.prompts.chat_blocks import call_chat_model, turn_blocks
from sightline.prompts.grounding import (
    TEXT_PROMPT,
    assemble_context,
    with_grounded_prompts,
)
from sightline.sources.store import Store
from sightline.sources.tables import read_table

PAGE_TASKS = {
    "summary": "Summarise this page in one sentence.\nPage: {page_text}\nSummary:\n"
}
SEARCH_TASKS = {"answer": TEXT_PROMPT}


def generation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    search_tasks: Mapping[str, str] = SEARCH_TASKS,
    page_tasks: Mapping[str, str] = PAGE_TASKS,
) -> DataFrame:
    """Generate and store text for each task on every search query and page (answers and summaries by default).

    Tasks map a name to a prompt template, so generating code or campaign text only takes another entry. Search
    templates can use ``query_text`` and the retrieved ``context_text``; page templates can use ``page_text``. If the
    model has a name, its replies are cached in the output directory, so an interrupted run can resume.
    """
    queries = read_table(spark, data_dir, "search_queries")
    context = assemble_context(queries, search_chunks(spark, data_dir))
    pages = read_page_texts(spark, data_dir).filter(col("page_text").rlike(r"\S"))
    prompt_dfs = [
        _tag_prompts(
            with_grounded_prompts(context, template),
            task,
            render_template("search {query_id}"),
        )
        for task, template in search_tasks.items()
    ] + [
        _tag_prompts(
            pages.withColumn("prompt", render_template(template)),
            task,
            render_template("{file_name}, page {page_num}"),
        )
        for task, template in page_tasks.items()
    ]
    store = Store(spark, output_dir)
    generate_replies = (
        ReplyLedger.within(store).answer if model.name else call_model_once_per_input
    )
    return store["generated_texts"].replace(
        generate_replies(reduce(DataFrame.union, prompt_dfs), "prompt", model)
    )


def resumable_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    reply_type: str = "string",
) -> DataFrame:
    """Run a named model on the latest title of every question, reusing cached replies.

    Rerun with the same output directory to resume after an interruption or to process edited titles. For an
    embedding model, set ``reply_type`` to ``array<float>``.
    """
    questions = read_latest_questions(spark, data_dir, "revision", "title")
    return answer_titles(questions, Store(spark, output_dir), model, reply_type)


def answer_titles(
    questions: DataFrame, store: Store, model: Model, reply_type: str = "string"
) -> DataFrame:
    """Store the questions with the model's ``reply`` to each ``title``. Null and empty titles are skipped."""
    input_df = questions.withColumn("_asked", nullif("title", lit("")))
    result_df = ReplyLedger.within(store).answer(input_df, "_asked", model, reply_type)
    return store["title_replies"].replace(result_df.drop("_asked"))


def chat_reply_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    examples: Sequence[tuple[str, str]] = (),
    max_turns: int | None = None,
) -> DataFrame:
    """Store a chat model's reply to every user turn in the logged conversations.

    Each request is a mapping of ``context`` (the preceding system messages), ``examples`` and ``history`` (turns
    with a role and text), and the ``message``. Generated replies are never included in later requests.
    """
    blocks = turn_blocks(read_table(spark, data_dir, "conversations"))
    return Store(spark, output_dir)["chat_replies"].replace(
        call_chat_model(blocks, model, examples, max_turns)
    )


def _tag_prompts(prompts: DataFrame, task: str, subject: Column) -> DataFrame:
    return prompts.select(lit(task).alias("task"), subject.alias("subject"), "prompt")
