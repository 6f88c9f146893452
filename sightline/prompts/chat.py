"""Build a chat model request for each user turn."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from sightline.operators.running import with_running_sums

ROLES = ["system", "user", "assistant"]
TURNS_PER_BLOCK = 128


def build_histories(
    turns: DataFrame,
    examples: Sequence[tuple[str, str]] = (),
    max_turns: int | None = None,
) -> DataFrame:
    """Build one request per user turn for models that take a single context string and a list of turns.

    Like ``chat_requests``, but joins the context into one string (null if there is none) and prepends the
    few-shot ``examples``, given as (message, reply) pairs, to each history.
    """
    context = when(size("context") > 0, array_join("context", "\n"))
    history = concat(example_turns(examples), "history")
    return chat_requests(turns, max_turns).withColumns(
        {"context": context, "history": history}
    )


def example_turns(examples: Sequence[tuple[str, str]]) -> Column:
    """Convert (message, reply) pairs to an array of alternating user and assistant turns."""
    messages = (
        turn
        for pair in examples
        for turn in zip(("user", "assistant"), pair, strict=True)
    )
    turns = (struct(lit(role), lit(text)) for role, text in messages)
    return array(*turns).cast("array<struct<role: string, text: string>>")


def chat_requests(turns: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Return one row per user turn: ``conv_id``, ``position``, ``turn``, ``message``, ``context`` and ``history``.

    ``context`` lists the preceding system messages. ``history`` lists the preceding user and assistant turns,
    limited to the last ``max_turns`` if set. Duplicates and rows with an unknown role or a null turn or text
    are dropped.

    Long conversations are split into blocks, and each turn is replicated to the later blocks that may need it.
    With unlimited history, blocks are sized by user turns, so only data that appears in the output is shuffled.
    """
    counter_name = "asked" if max_turns is None else "spoken"
    trimmed_turns = trim_to_last_user_turn(turns)
    assigned_turns = trimmed_turns.withColumn(
        "block", floor(col(f"{counter_name}_before") / TURNS_PER_BLOCK)
    )
    is_system = col("role") == "system"
    last_block = floor((col(f"{counter_name}_total") - 1) / TURNS_PER_BLOCK)
    if max_turns is not None:
        window_end_block = col("block") + math.ceil(max_turns / TURNS_PER_BLOCK)
        last_block = when(is_system, last_block).otherwise(
            least(window_end_block, last_block)
        )
    replicated_turns = assigned_turns.withColumn(
        "target", explode(sequence("block", last_block))
    )

    entry = struct("position", struct("role", "text").alias("said"))
    is_request = (col("role") == "user") & (col("block") == col("target"))
    blocks = replicated_turns.groupBy("conv_id", "target").agg(
        sort_array(collect_list(when(is_system, entry)))["said"]["text"].alias(
            "instructions"
        ),
        sort_array(collect_list(when(~is_system, entry)))["said"].alias("dialogue"),
        F.min(when(~is_system, col("spoken_before"))).alias("dialogue_start"),
        collect_list(
            when(is_request, struct("position", "turn", "text", "spoken_before"))
        ).alias("asked"),
    )

    instruction_count = (col("position") - 1 - col("spoken_before")).cast("int")
    context = F.slice("instructions", 1, instruction_count)
    history_end = (col("spoken_before") - col("dialogue_start")).cast("int")
    history_length = (
        history_end if max_turns is None else least(history_end, lit(max_turns))
    )
    history = F.slice("dialogue", history_end - history_length + 1, history_length)
    return blocks.select("*", inline("asked")).select(
        "conv_id",
        col("position").cast("int"),
        "turn",
        col("text").alias("message"),
        context.alias("context"),
        history.alias("history"),
    )


def trim_to_last_user_turn(turns: DataFrame) -> DataFrame:
    """Return valid, distinct turns through each conversation's last user turn, with ``position`` and running counts."""
    known_role_turns = turns.select("conv_id", "turn", "role", "text").filter(
        col("role").isin(ROLES)
    )
    distinct_turns = known_role_turns.dropna(subset=["turn", "text"]).distinct()
    role = col("role")
    counters = {
        "rows": lit(1),
        "spoken": (role != "system").cast("int"),
        "asked": (role == "user").cast("int"),
    }
    with_counts = with_running_sums(
        distinct_turns, ["conv_id"], ["turn", "role", "text"], counters
    )
    return with_counts.withColumn("position", col("rows_before") + 1).filter(
        "asked_before < asked_total"
    )
