"""All chat turns in these tests are synthetic."""

import random
from itertools import product
from operator import add

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace

from sightline.llm import derivations
from sightline.llm.conversation_repair import repair_conversations
from sightline.llm.derivations import DONE, END, START, EditCosts
from sightline.llm.queries import compute_repair_digests
from sightline.llm.tables import SCHEMAS
from sightline.session import create_local_df
from tests.llm.conversations import min_cost_repair, reference_digest
from tests.support import (
    LARGE_INPUT_SETTINGS,
    get_executed_plan,
    collect_records,
    settings,
    tuples,
)

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "User", "", None]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return create_local_df(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMAS["conversations"]
    )


def make_dirty_conversation(seed, num_turns):
    rng = random.Random(seed)
    text_options = (
        [
            f"Thing {n}.",
            f"Why {n}? \n",
            f"Cut off {n}",
            f"{n}.\xa0",
            "Again!",
            " \t",
            None,
        ]
        for n in range(num_turns)
    )
    turn_numbers = [None, *range(-2, 2 * num_turns)]
    return [
        (
            rng.choice(turn_numbers),
            rng.choice(ROLES),
            *rng.choices(options, [6, 3, 3, 1, 2, 1, 1]),
        )
        for options in text_options
    ]


def merge_repair_parts(repairs_df):
    merged = {}
    for part in collect_records(repairs_df.drop("parts"), "conv_id", "part"):
        conv_id, _, *values = part.values()
        merged[conv_id] = (
            list(map(add, merged[conv_id], values)) if conv_id in merged else values
        )
    return merged


def test_agenda_search_matches_brute_force():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "other", "x": "user"}
    for symbols in (
        symbols for size in range(4) for symbols in product("suaoSUAx", repeat=size)
    ):
        rows = [
            (n, roles[s.lower()], "" if s == "x" else f"{n}" + "." * s.islower())
            for n, s in enumerate(symbols)
        ]
        result = derivations.repair("".join(symbols) + END, START, DONE, EditCosts())
        assert (result["cost"], result["audit"]) == min_cost_repair(rows, merge=False)[
            :2
        ]


def test_repair_returns_report_and_turns_with_one_shuffle(spark):
    input_turns = [
        (0, "system", "Be kind."),
        (1, "assistant", "Hi."),
        (2, "user", " "),
        (5, "user", "So"),
        (6, "user", "Ok."),
    ]
    repairs_df = repair_conversations(make_turns_df(spark, {7: input_turns}))
    ((*report, repaired_turns),) = tuples(repairs_df)
    assert report == [7, 0, 1, 2, 1, 0, 1, 3, 13, "KIKDKR"]
    assert [tuple(turn.values()) for turn in repaired_turns] == [
        *(input_turns[0], (None, "user", ""), input_turns[1], input_turns[3]),
        (6, "assistant", "Ok."),
    ]
    assert (
        get_executed_plan(
            repair_conversations(make_turns_df(spark, {7: input_turns}))
        ).count("Exchange")
        == 1
    )


def test_edit_costs_determine_chosen_repair(spark):
    single_turn_df = make_turns_df(spark, {1: [(0, "user", "Hello?")]})
    assert repair_conversations(single_turn_df).first().audit == "KI"
    assert (
        repair_conversations(single_turn_df, EditCosts(insert=4)).first().audit == "D"
    )
    with pytest.raises(ValueError, match="can't repair"):
        repair_conversations(single_turn_df, EditCosts(insert=0))


def test_dirty_conversation_repairs_match_reference(spark):
    conversations = {
        conv_id: make_dirty_conversation(conv_id, conv_id % 9) for conv_id in range(300)
    }
    conversations |= {
        300: make_dirty_conversation(0, 700),
        301: [(0, "user", "")] * 600,
        None: make_dirty_conversation(1, 6),
    }
    expected_ids_df = create_local_df(spark, zip(conversations), "conv_id bigint")
    turns_df = make_turns_df(spark, conversations).selectExpr(
        "*", "1 AS part", "2 AS cost", "3 AS position", "4 AS count"
    )
    assert tuples(compute_repair_digests(turns_df, expected_ids_df)) == [
        reference_digest(*entry) for entry in conversations.items()
    ]


def test_chunked_repair_matches_unchunked_repair(spark):
    turns_df = make_turns_df(
        spark,
        {
            conv_id or None: make_dirty_conversation(conv_id, 1 + conv_id % 25)
            for conv_id in range(-3, 120)
        },
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        chunked_df = repair_conversations(turns_df, part_turns=3)
        assert merge_repair_parts(chunked_df) == merge_repair_parts(
            repair_conversations(turns_df)
        )
        assert chunked_df.agg(F.max(length(replace("audit", lit("I"))))).first()[0] == 3


def test_handles_extreme_turn_numbers_long_texts_and_empty_input(spark):
    input_turns = [
        (-(2**63), "user", "word " * 500_000 + "?"),
        (2**63 - 1, "assistant", "Yes."),
    ]
    turns_df = make_turns_df(spark, {1: input_turns})
    assert repair_conversations(turns_df).select("gaps", "audit").first()[:] == (
        2**64 - 2,
        "KK",
    )
    assert tuples(compute_repair_digests(turns_df, turns_df)) == [
        (1, None, *reference_digest(1, input_turns)[2:])
    ]
    assert compute_repair_digests(turns_df.limit(0), turns_df.limit(0)).isEmpty()
