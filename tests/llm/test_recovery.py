"""Test that multi-stage operators return the same rows after repeated loss of shuffle output."""

import random

from sightline.llm.conversation_repair import repair_conversations
from sightline.llm.lexical_search import rank_documents
from sightline.session import create_local_df
from tests.llm.corpus import documents
from tests.llm.test_substrings import (
    assert_dedup_matches_reference,
    make_overlapping_texts,
)
from tests.support import losing_shuffles, tuples


def test_substring_dedup_recovers_from_shuffle_loss(spark):
    rows = make_overlapping_texts(1)
    with losing_shuffles(spark):
        assert_dedup_matches_reference(
            documents(spark, rows).repartition(3), rows, 5, block_bytes=2000
        )


def test_lexical_search_recovers_from_shuffle_loss(spark):
    docs = documents(spark, make_overlapping_texts(2)).repartition(3)
    items = create_local_df(
        spark, enumerate(["a b", "ab é", "A"]), "item_id int, text string"
    )
    expected = tuples(rank_documents(items, docs))
    with losing_shuffles(spark):
        assert tuples(rank_documents(items, docs)) == expected and len(expected) == 30


def test_chunked_conversation_repair_recovers_from_shuffle_loss(spark):
    # These turns are synthetic test data.
    rng = random.Random(3)
    roles = ["system", "user", "assistant", None]
    texts = ["Yes.", "and then", " ", None]
    rows = [
        (n % 9 * (n % 2), n // 2, rng.choice(roles), rng.choice([*texts, f"Step {n}."]))
        for n in range(90)
    ]
    turns = create_local_df(
        spark, rows, "conv_id int, turn int, role string, text string"
    ).repartition(3)
    expected = tuples(repair_conversations(turns, part_turns=8))
    with losing_shuffles(spark):
        assert (
            tuples(repair_conversations(turns, part_turns=8)) == expected
            and len(expected) == 15
        )
