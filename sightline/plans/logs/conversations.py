"""Convert logged conversations into chat model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sightline.prompts.chat import build_histories
from sightline.prompts.chat_blocks import request_ranges, turn_blocks
from sightline.sources.store import Store
from sightline.sources.tables import read_table


def chat_histories(
    spark: SparkSession,
    data_dir: str,
    examples: Sequence[tuple[str, str]] = (),
    max_turns: int | None = None,
) -> DataFrame:
    """Return each user turn with its system context and prior turns, preceded by any few-shot example pairs."""
    return build_histories(
        read_table(spark, data_dir, "conversations"), examples, max_turns
    )


def chat_prefix_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_turns: int | None = None,
) -> DataFrame:
    """Write each conversation's turns once, along with the turn ranges that form each user turn's history.

    Holds the same information as ``chat_histories``, but grows linearly rather than quadratically with
    conversation length.
    """
    store = Store(spark, output_dir)
    blocks = store["chat_turn_blocks"].replace(
        turn_blocks(read_table(spark, data_dir, "conversations"))
    )
    return store["chat_requests"].replace(request_ranges(blocks, max_turns))
