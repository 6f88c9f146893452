"""Chat requests with shared prefixes: each turn is stored once, and requests reference ranges of turns.

Materializing every request's history takes space quadratic in the conversation length. Instead, histories are built
inside a task and held only for the model call.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.operators.inference import ModelClient, Model, status_from_error
from sightline.prompts.chat import TURNS_PER_BLOCK, trim_to_last_user_turn

REQUESTS_PER_BATCH = 64
SPEAKERS = ("user", "assistant")


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Group the turns used by ``chat_requests`` into bounded-size blocks, storing each turn once.

    ``kind`` is "context" for system turns and "dialogue" otherwise. Each kind is split per conversation into blocks
    of ``TURNS_PER_BLOCK``, with a zero-based ``block`` index. ``dialogue_blocks`` bounds the dialogue block count.
    """
    is_system = col("role") == "system"
    dialogue_index = col("spoken_before")
    index_in_kind = when(is_system, col("rows_before") - dialogue_index).otherwise(
        dialogue_index
    )
    blocks = trim_to_last_user_turn(turns).groupBy(
        "conv_id",
        when(is_system, "context").otherwise("dialogue").alias("kind"),
        floor(index_in_kind / TURNS_PER_BLOCK).alias("block"),
        ceil(col("spoken_total") / TURNS_PER_BLOCK).alias("dialogue_blocks"),
    )
    entry = struct(
        col("position").cast("int").alias("position"), "turn", "role", "text"
    )
    return blocks.agg(sort_array(collect_list(entry)).alias("turns"))


def request_ranges(blocks: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Return ``conv_id``, ``position``, ``turn``, ``message`` and two ranges per user turn in ``turn_blocks`` output.

    The context is the first ``context_turns`` system turns. The history is the zero-based, half-open dialogue range
    [``history_start``, ``history_end``), covering all preceding turns or the last ``max_turns``.
    """
    dialogue = blocks.where("kind = 'dialogue'").select(
        "conv_id", "block", posexplode("turns").alias("place", "said")
    )
    end = (col("block") * TURNS_PER_BLOCK + col("place")).cast("int")
    start = lit(0) if max_turns is None else greatest(end - max_turns, lit(0))
    return dialogue.where("said.role = 'user'").select(
        *("conv_id", "said.position", "said.turn"),
        col("said.text").alias("message"),
        (col("said.position") - 1 - end).alias("context_turns"),
        start.alias("history_start"),
        end.alias("history_end"),
    )


def call_chat_model(
    blocks: DataFrame,
    model: Model,
    examples: Sequence[tuple[str, str]] = (),
    max_turns: int | None = None,
) -> DataFrame:
    """Run inference per user turn in ``turn_blocks`` output, adding ``history_turns`` to ``call_model``-style results.

    The model receives a mapping of ``context``, ``examples``, ``history`` and ``message``. Long conversations are
    split into up to ``model.workers`` shards (``lane``), and each block is replicated once per shard that may need it.
    """
    few_shot_turns = [
        {"role": role, "text": text}
        for pair in examples
        for role, text in zip(SPEAKERS, pair, strict=True)
    ]
    request_schema = (
        request_ranges(blocks)
        .selectExpr("conv_id", "position", "turn", "history_end AS history_turns")
        .schema
    )
    arrow_schema = to_arrow_schema(request_schema)

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict]]:
        block_rows = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        for (conv_id, _), lane_blocks in groupby(
            block_rows, itemgetter("conv_id", "lane")
        ):
            context, history = [], deque(maxlen=max_turns)
            for block in lane_blocks:
                for index, turn in enumerate(
                    block["turns"], block["block"] * TURNS_PER_BLOCK
                ):
                    if block["kind"] == "context":
                        context.append(turn["text"])
                        continue
                    if turn["role"] == "user" and block["is_own"]:
                        prefix = {
                            "context": context[: turn["position"] - 1 - index],
                            "history": list(history),
                        }
                        payload = prefix | {
                            "examples": list(few_shot_turns),
                            "message": turn["text"],
                        }
                        yield turn | {
                            "conv_id": conv_id,
                            "history_turns": len(history),
                        }, payload
                    history.append({"role": turn["role"], "text": turn["text"]})

    def run_inference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, client = iter_requests(batches), None
        while requests := list(
            islice(
                pending,
                model.batch_size * math.ceil(REQUESTS_PER_BATCH / model.batch_size),
            )
        ):
            client, (rows, payloads) = client or ModelClient(model, pa.string()), zip(
                *requests, strict=True
            )
            yield client.answered(
                pa.RecordBatch.from_pylist(rows, arrow_schema), list(payloads)
            )

    num_partitions = (
        model.workers
        if model.calls_per_minute
        else blocks.sparkSession.sparkContext.defaultParallelism
    )
    lanes = _assign_lanes(blocks, model.workers, max_turns).repartition(
        num_partitions, "conv_id", "lane"
    )
    output_schema = (
        StructType(list(request_schema)).add("reply", "string").add("error", "string")
    )
    responses = lanes.sortWithinPartitions(
        "conv_id", "lane", "kind", "block"
    ).mapInArrow(run_inference, output_schema)
    return responses.select(
        *request_schema.names,
        status_from_error(col("error")).alias("status"),
        "reply",
        "error",
    )


def _assign_lanes(
    blocks: DataFrame, max_lanes: int, max_turns: int | None
) -> DataFrame:
    """Replicate each block to every ``lane`` that needs it. ``is_own`` marks the lane that answers its user turns."""
    block_count = col("dialogue_blocks")
    is_context = col("kind") == "context"

    def get_lane(block: Column) -> Column:
        return floor(
            least(block, block_count - 1)
            * least(block_count, lit(max_lanes))
            / block_count
        )

    window_end_block = (
        block_count
        if max_turns is None
        else col("block") + math.ceil(max_turns / TURNS_PER_BLOCK)
    )
    first_lane = get_lane(when(is_context, 0).otherwise(col("block")))
    last_block = when(is_context, block_count).otherwise(window_end_block)
    replicated_blocks = blocks.withColumn(
        "lane", explode(sequence(first_lane, get_lane(last_block)))
    )
    return replicated_blocks.withColumn("is_own", col("lane") == first_lane)
