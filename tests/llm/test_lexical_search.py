import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from sightline.llm.lexical_search import Bm25, rank_documents
from sightline.llm.presence_masks import ScoredShard
from sightline.llm.queries import benchmark_matches
from sightline.plans import equivalent_sql
from sightline.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, get_executed_plan, settings, sql, tuples


def term_counts(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force_bm25(items, rows, k=10, k1=8, b=90):
    docs = [
        (doc_id, terms) for doc_id, text, *_ in rows if (terms := term_counts(text))
    ]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_length = sum(terms.total() for _, terms in docs)

    def score_term(term, terms):
        idf = math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * terms.total() * len(docs) // total_length
        return idf * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))

    for item_id, text in items:
        query_terms = term_counts(text).keys()
        scores = [
            (doc_id, sum(score_term(term, terms) for term in query_terms & terms))
            for doc_id, terms in docs
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:k]
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(top_k, 1)
            if score
        )


def make_items_df(spark, items):
    return create_local_df(spark, items, "item_id int, text string")


@pytest.mark.parametrize(("k", "k1", "b"), [(10, 8, 90), (3, 0, 0), (40, 20, 100)])
def test_ranking_across_shards_and_batches_matches_brute_force(spark, k, k1, b):
    rng = random.Random(k)
    words = [f"w{n}" for n in range(300)] + ["É", "é", "W1", "a_b", "x—y"]
    weights = [1 / (1 + index % 300) for index in range(len(words))]

    def generate_text(word_limit):
        return "".join(
            word + rng.choice(" .\n-")
            for word in rng.choices(words, weights, k=rng.randrange(word_limit))
        )

    duplicate_text = generate_text(30) + " w0"
    rows = [
        (doc_id, generate_text(40) if doc_id % 3 else duplicate_text)
        for doc_id in rng.sample(range(900), 600)
    ]
    items = list(
        enumerate(
            [
                *(generate_text(12) for _ in range(25)),
                duplicate_text,
                " ".join(words),
                "w0",
                "unheard",
            ]
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        ranked_df = rank_documents(
            make_items_df(spark, items),
            documents(spark, rows),
            k,
            Bm25(k1, b),
            batch_bytes=2500,
        )
        assert tuples(ranked_df) == list(brute_force_bm25(items, rows, k, k1, b))
    assert "Join" not in get_executed_plan(
        ranked_df
    ) and "Cartesian" not in get_executed_plan(ranked_df)


def test_prunes_masks_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    term_probs = np.geomspace(0.002, 0.9, 70)
    impacts = np.int64(
        -1000 * np.log(term_probs)[:, None] * rng.uniform(0.7, 1, (70, 5000))
    )
    impacts *= rng.random(impacts.shape) < term_probs[:, None]
    term_ids, doc_ids = np.nonzero(impacts)
    shard = ScoredShard(
        5000, np.bincount(term_ids), doc_ids, impacts[term_ids, doc_ids]
    )
    with patch.object(
        ScoredShard, "_scores", autospec=True, side_effect=ScoredShard._scores
    ) as scores_spy:
        top_doc_ids, scores = shard.best(np.arange(70), 10, 1)
    totals = impacts.sum(axis=0)
    assert (
        top_doc_ids.tolist() == np.argsort(-totals, kind="stable")[:10].tolist()
        and (scores == totals[top_doc_ids]).all()
    )
    assert sum(len(call.args[1]) for call in scores_spy.call_args_list) < 250


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, any_size):
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, prose(3)),
        (None, prose(1)),
        (5, "🙂🙂 Ünïcödé"),
        (6, "x" * 20_000),
    ]
    items_df = make_items_df(spark, items + items[2:4]).selectExpr(
        "*", "0 AS batch", "0 AS doc_id", "0 AS rank"
    )
    assert Counter(tuples(rank_documents(items_df, odd_docs))) == Counter(
        brute_force_bm25(items, EDGE_CASE_ROWS)
    )
    assert (
        rank_documents(items_df, no_docs).isEmpty()
        and rank_documents(items_df.limit(0), odd_docs).isEmpty()
    )


def test_sample_search_results_match_sql(spark, data_dir):
    assert_same_rows(
        benchmark_matches(spark, data_dir),
        sql(data_dir, equivalent_sql(benchmark_matches)),
    )
