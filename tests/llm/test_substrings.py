import random
import re

import pyarrow as pa
import pytest

from sightline.llm import de_bruijn
from sightline.llm.queries import kept_word_digests
from sightline.llm.substrings import drop_repeated_spans, find_repeated_spans
from sightline.plans import equivalent_sql
from sightline.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, sql, tuples

WORD_AND_SPACE = re.compile(r"([^ \t-\r]+)[ \t-\r]*")


def reference_substring_dedup(rows, window):
    """Yield each row's ID, deduplicated text, word count and removed word count, using a dict of all n-grams."""

    def get_ngrams(text):
        words = WORD_AND_SPACE.findall(text or "")
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        matches = list(WORD_AND_SPACE.finditer(text or ""))
        kept_words = (
            match[0]
            for position, match in enumerate(matches)
            if position not in removed
        )
        yield doc_id, (
            text[: matches[0].start()] + "".join(kept_words) if matches else text
        ), len(matches), len(removed)


def assert_dedup_matches_reference(docs, rows, window, **options):
    actual_df = drop_repeated_spans(docs, window, **options).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert sorted(tuples(actual_df), key=repr) == sorted(
        reference_substring_dedup(rows, window), key=repr
    )


def make_overlapping_texts(seed, count=150):
    """Generate texts with a small vocabulary and shared substrings so the de Bruijn graph has branches and cycles."""
    rng, texts = random.Random(seed), [["a"] * 30]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(25)]
            words += rng.choices(
                ["a", "b", "A", "é", "a\xa0b", "ab", prose(rng.random(), 1)],
                k=rng.randrange(8),
            )
        texts.append(words)
    joined = [
        "".join(
            rng.choice([" ", " ", "\n", "\t\r", "\x0b \x0c"]) + word for word in words
        )
        for words in texts
    ]
    return list(zip(rng.sample(range(-50, 900), len(texts)), joined, strict=True))


@pytest.mark.parametrize("window", [2, 5, 13])
def test_overlapping_texts_match_reference_with_small_blocks(spark, window):
    rows = make_overlapping_texts(window)
    assert_dedup_matches_reference(
        documents(spark, rows), rows, window, block_bytes=500
    )


def test_matches_reference_when_one_third_of_rows_are_near_duplicates(spark, any_size):
    words = prose(0, 80).split()
    rows = [
        (
            n,
            (
                prose(n)
                if n % 3
                else " ".join([*words[: n % 70], str(n), *words[n % 70 :]])
            ),
        )
        for n in range(1, 600)
    ]
    assert_dedup_matches_reference(documents(spark, rows), rows, 13)


def test_long_repeated_passage_is_reported_as_one_span_with_its_source(spark):
    passage = prose(0, 5000)
    rows = [
        ("c", f"{prose(1, 7)} {passage}"),
        ("a", f"{prose(2, 20)} {passage} {prose(3)}"),
        ("b", passage),
    ]
    docs = create_local_df(spark, rows, "name string, body string")
    assert tuples(find_repeated_spans(docs, key="name", text="body")) == [
        ("b", 0, 5000, "a", 20),
        ("c", 7, 5007, "a", 20),
    ]


@pytest.mark.parametrize("seen_side", [0, 1])
def test_junctions_hidden_by_context_collisions_do_not_change_results(
    spark, monkeypatch, seen_side
):
    monkeypatch.setattr(de_bruijn, "_contexts", lambda *sides: sides[seen_side] >> 32)
    rows = make_overlapping_texts(seen_side)
    assert_dedup_matches_reference(documents(spark, rows), rows, 4)


def test_node_is_emitted_at_most_twice_per_block():
    walks = de_bruijn.Walks(pa.array([f"{n} hot spot" for n in range(1000)]), 3, 1)
    assert (
        len(walks.sightings()["sightings"][0].as_py())
        == (1000 + 2) * de_bruijn.OCCURRENCE_DTYPE.itemsize
    )


def test_handles_edge_case_rows_and_rejects_invalid_window(odd_docs, no_docs):
    assert_dedup_matches_reference(odd_docs, [row[:2] for row in EDGE_CASE_ROWS], 13)
    deduped_df = drop_repeated_spans(odd_docs.filter("doc_id BETWEEN 1 AND 4"))
    assert deduped_df.columns == [*odd_docs.columns, "n_words", "n_removed"]
    assert [row[:-2] for row in tuples(deduped_df)] == tuples(
        odd_docs.filter("doc_id BETWEEN 1 AND 4")
    )
    assert drop_repeated_spans(no_docs).isEmpty()
    with pytest.raises(ValueError, match="at least 2"):
        find_repeated_spans(no_docs, 1)


def test_sample_digests_match_sql(spark, data_dir):
    assert_same_rows(
        kept_word_digests(spark, data_dir),
        sql(data_dir, equivalent_sql(kept_word_digests)),
    )
