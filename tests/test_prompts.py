import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sightline.operators.inference import Model
from sightline.prompts.bundles import bundle_files, bundle_prompts
from sightline.prompts.chat import TURNS_PER_BLOCK, build_histories
from sightline.prompts.chat_blocks import call_chat_model, request_ranges, turn_blocks
from sightline.prompts.examples import ExampleTemplate, with_example_prompts
from sightline.prompts.requests import entity_request, translation_request
from sightline.session import create_local_df
from tests.support import collect_records, settings, tuples


def test_bundles_keep_files_intact_and_list_binary_files(spark):
    pages = [
        ("r", "r/a", 2, "two"),
        ("r", "r/a", 1, None),
        ("r", "r/a", 10, "x" * 200),
        ("r", "r/a", 2, "two"),
        ("r", "r/a", 11, None),
        ("r", "r/b", 1, None),
        ("r", "r/c", 1, ""),
        ("s", "s/only", 1, None),
    ]
    pages_df = create_local_df(
        spark, pages, "repo string, file_name string, page_num bigint, page_text string"
    )
    bundles_df = bundle_files(pages_df, bundle_length=100)
    separator = "-" * 25
    assert tuples(bundles_df) == [
        (
            "r",
            1,
            ["r/a"],
            [],
            f"----- File: r/a -----\ntwo\n{'x' * 200}\n{separator}\n",
        ),
        ("r", 3, ["r/b", "r/c"], ["r/b"], f"----- File: r/c -----\n\n{separator}\n"),
        ("s", 1, ["s/only"], ["s/only"], ""),
    ]
    for row in bundle_prompts(bundles_df, "Why {x}?").collect():
        assert all(
            part in row.prompt for part in ["Why {x}?", row.code_text, *row.file_index]
        )


def test_splitting_files_bounds_bundle_size_and_preserves_content(spark, any_size):
    pages = [
        ("r", "r/huge", 1, "é" * 9000),
        ("r", "r/huge", 2, None),
        *[("r", "r/small", 1, "ok")] * 2,
    ]
    pages += [("r", f"r/pictures/{i}.png", 1, None) for i in range(300)]
    pages_df = create_local_df(
        spark, pages, "repo string, file_name string, page_num bigint, page_text string"
    )
    unsplit, split = (
        collect_records(bundle_files(pages_df, 1000, split_files), "bundle_no")
        for split_files in (False, True)
    )
    assert (
        max(len(row["code_text"] + "".join(row["file_index"])) for row in split) <= 1120
    )
    assert "".join(row["code_text"] for row in split) == "".join(
        row["code_text"] for row in unsplit
    )
    assert sum((row["binary_files"] for row in split), []) == sum(
        (row["binary_files"] for row in unsplit), []
    )


@pytest.mark.parametrize("max_turns", [None, 0, 3, TURNS_PER_BLOCK + 5])
def test_long_conversation_histories_match_reference_loop(spark, max_turns):
    # Synthetic data: chat turns with numbers as their text.
    rng = random.Random(0)
    roles = ["user", "assistant"] * 10 + ["system", "tool", None]
    turns = [
        (1, rng.randrange(300), rng.choice(roles), str(rng.randrange(3)))
        for _ in range(500)
    ]
    turns += [
        (1, None, "user", "no turn"),
        (1, 5, "user", None),
        (2, 0, "system", "another conversation"),
    ]
    example = [{"role": "user", "text": "ping"}, {"role": "assistant", "text": "pong"}]
    valid_turns = sorted(
        {
            turn[1:]
            for turn in turns
            if turn[0] == 1 and None not in turn and turn[2] != "tool"
        }
    )
    expected, instructions, dialogue = [], [], []
    for position, (turn, role, text) in enumerate(valid_turns, 1):
        if role == "user":
            history = (
                dialogue
                if max_turns is None
                else dialogue[max(0, len(dialogue) - max_turns) :]
            )
            expected.append(
                (
                    1,
                    position,
                    turn,
                    text,
                    "\n".join(instructions) or None,
                    example + history,
                )
            )
        if role == "system":
            instructions.append(text)
        else:
            dialogue.append({"role": role, "text": text})
    turns_df = create_local_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    assert tuples(build_histories(turns_df, [("ping", "pong")], max_turns)) == expected

    blocks = turn_blocks(turns_df)
    echo_model = Model(lambda: lambda chats: list(map(json.dumps, chats)), workers=3)
    replies = tuples(call_chat_model(blocks, echo_model, [("ping", "pong")], max_turns))
    sent_requests = [(*row[:3], json.loads(row[5])) for row in replies]
    assert expected == [
        (
            *key,
            chat["message"],
            "\n".join(chat["context"]) or None,
            chat["examples"] + chat["history"],
        )
        for *key, chat in sent_requests
    ]
    assert expected == [
        (
            *key,
            "\n".join(instructions[:instruction_count]) or None,
            example + dialogue[start:end],
        )
        for *key, instruction_count, start, end in tuples(
            request_ranges(blocks, max_turns)
        )
    ]


def test_shared_prefix_shuffle_size_scales_linearly_with_conversation_length(spark):
    def sum_shuffle_bytes(node):
        metric = node.metrics().get("dataSize")
        children = node.children()
        child_bytes = (
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return sum([metric.get().value() if metric.isDefined() else 0, *child_bytes])

    def measure_shuffle(num_turns, transform):
        # Synthetic data: one long conversation in which every third turn is a system message.
        role_expr = "elt(int(id % 3) + 1, 'system', 'user', 'assistant') AS role"
        turns_df = spark.range(num_turns).selectExpr(
            "1 AS conv_id", "id AS turn", role_expr, "'x' AS text"
        )
        result_df = transform(turn_blocks(turns_df))
        assert len(result_df.collect()) == num_turns // 3
        return sum_shuffle_bytes(result_df._jdf.queryExecution().executedPlan())

    model = Model(lambda: lambda chats: [str(len(chat["history"])) for chat in chats])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for transform in (
            request_ranges,
            lambda blocks: call_chat_model(blocks, model),
        ):
            assert (
                0
                < measure_shuffle(40_000, transform)
                < 11 * measure_shuffle(4000, transform)
            )


def test_history_is_not_replicated_to_blocks_without_user_turns(spark):
    def get_max_output_rows(node):
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_row_counts = (
            get_max_output_rows(children.apply(i)) for i in range(children.size())
        )
        return max(
            [metric.get().value() if metric.isDefined() else 0, *child_row_counts]
        )

    # Synthetic data: a conversation in which only the first and last turns are user messages.
    role_expr = "if(id IN (0, 39999), 'user', 'assistant') AS role"
    turns_df = spark.range(40_000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        history_sizes_df = build_histories(turns_df).select(F.size("history"))
        assert sorted(size for size, in history_sizes_df.collect()) == [0, 39_999]
    assert (
        get_max_output_rows(history_sizes_df._jdf.queryExecution().executedPlan())
        == 40_000
    )


def test_few_shot_count_is_capped_at_available_examples(spark):
    template = ExampleTemplate("Go.", "[{text}={label}]", "[{text}=]")
    examples_df = create_local_df(spark, [("b", 2), ("a", 1)], "text string, label int")
    inputs_df = create_local_df(spark, [("{0}",)], "text string")

    def build_prompts(few_shot_df):
        return [
            row["prompt"]
            for row in collect_records(
                with_example_prompts(
                    inputs_df, few_shot_df, ["text"], [0, 1, 5], template
                )
            )
        ]

    assert build_prompts(examples_df) == [
        "Go.[{0}=]",
        "Go.[a=1][{0}=]",
        "Go.[a=1][b=2][{0}=]",
    ]
    assert build_prompts(examples_df.limit(0)) == ["Go.[{0}=]"] * 3


def test_request_json_escapes_special_characters(spark):
    text = 'a "quoted" \\ line\nbreak'
    null_text = lit(None).cast("string")
    translation_json, entity_json, *null_requests = (
        spark.range(1)
        .select(
            translation_request(lit(text)),
            entity_request(lit(text)),
            translation_request(null_text),
        )
        .first()
    )
    assert json.loads(translation_json) == {"q": text, "target": "en"}
    assert json.loads(entity_json) == {
        "document": {"type": "PLAIN_TEXT", "content": text},
        "encodingType": "UTF8",
    }
    assert null_requests == [None]
