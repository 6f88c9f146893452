"""Tests for the persisted word index: agreement with brute-force search, and block pruning."""

import random
import shutil

import numpy as np
import pytest

from sightline.plans import documents
from sightline.search import word_batch, word_index
from sightline.search.sides import Side
from sightline.search.word_index import WordIndex
from sightline.session import create_local_df
from sightline.sources.store import StoredTable
from tests.support import sql, tuples, word_cosine, word_counts
from tests.test_search import rank_top_k


def build_word_index(spark, index_dir, texts_by_kind, block_items):
    rows = [
        (kind, key, text)
        for kind, texts in texts_by_kind.items()
        for key, text in enumerate(texts)
    ]
    items_df = create_local_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "kind string, id int, text string",
    )
    return WordIndex.build(
        Side(items_df.coalesce(2), ["id"], "text"),
        StoredTable(spark, index_dir),
        block_items,
    )


def make_query_side(spark, queries):
    return Side(
        create_local_df(spark, enumerate(queries), "q int, asked string"),
        ["q"],
        "asked",
    )


def assert_equal_to_brute_force(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = ["The", "the,", "é", "e", *(f"w{n}" for n in range(60))]

    def make_text(max_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / rank for rank in range(1, 65)],
                k=rng.randrange(max_words),
            )
        )

    texts_by_kind = {
        "long": [make_text(30) if n % 3 else "the w1" for n in range(400)],
        "short": [None, "?", *map(make_text, [5] * 90)],
    }
    queries = [*map(make_text, [8] * 30), "the w1", "unknown", None]
    build_word_index(spark, tmp_path, texts_by_kind, block_items=16)
    expected = []
    for kind, texts in texts_by_kind.items():
        scores = np.array(
            [
                [word_cosine(word_counts(query), word_counts(text)) for text in texts]
                for query in queries
            ]
        )
        hits = (hit for hit in rank_top_k(scores, 4) if scores[hit[0], hit[2]])
        expected += [
            (q, kind, rank, key, texts[key], pytest.approx(scores[q, key]))
            for q, rank, key in hits
        ]
    assert tuples(
        WordIndex.open(StoredTable(spark, tmp_path)).search(
            make_query_side(spark, queries), 4
        )
    ) == sorted(expected)


def test_search_matches_brute_force_with_many_blocks_and_ties(
    spark, any_size, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_index, "BLOCK_ROWS", 8)
    assert_equal_to_brute_force(spark, tmp_path)


def test_broadcast_search_handles_more_blocks_than_filter_value_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_batch, "FILTER_VALUES", 1)
    monkeypatch.setattr(
        WordIndex, "_by_joins", lambda *_: pytest.fail("the batch was shuffled")
    )
    assert_equal_to_brute_force(spark, tmp_path)


def test_search_handles_no_matches_and_very_large_k(spark, tmp_path):
    index = build_word_index(
        spark, tmp_path, {"text": ["a b", "b", None]}, block_items=2
    )
    for queries in ([], [None, "?"], ["unknown"]):
        assert index.search(make_query_side(spark, queries), 3).isEmpty()
    assert [
        row[2:4] for row in tuples(index.search(make_query_side(spark, ["b"]), 10**9))
    ] == [(1, 1), (2, 0)]


def test_common_word_postings_are_split_into_blocks_and_mostly_pruned(
    spark, any_size, tmp_path, monkeypatch
):
    texts = [f"the w{n} w{n + 1}" + " needle" * (n % 500 == 0) for n in range(2000)]
    index = build_word_index(spark, tmp_path, {"text": texts}, block_items=16)
    scored_block_counts = []
    assert index.postings.filter("word = 'the'").count() >= 125
    assert tuples(index.words().filter("word = 'the'")) == [
        ("text", "the", 2000, pytest.approx(3**-0.5))
    ]

    def block_scoring_spy(visits, *args, original=word_index._best_in_blocks):
        scored_block_counts.append(visits.count())
        return original(visits, *args)

    def batch_scoring_spy(batch, postings_df, k, original=word_batch._scored):
        scored_block_counts.append(postings_df.select("block").distinct().count())
        return original(batch, postings_df, k)

    monkeypatch.setattr(word_index, "_best_in_blocks", block_scoring_spy)
    monkeypatch.setattr(word_batch, "_scored", batch_scoring_spy)
    assert [
        row[3]
        for row in tuples(index.search(make_query_side(spark, ["the needle"]), 3))
    ] == [0, 500, 1000]
    assert sum(scored_block_counts) == 4
