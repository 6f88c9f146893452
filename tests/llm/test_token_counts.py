import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sightline.llm.queries import section_token_counts
from sightline.llm.token_counts import (
    ALLOCATION_RULES,
    SECTIONS_SCHEMA,
    count_section_tokens,
    concat_fields_with_sections,
    split_prose_sections,
)
from sightline.llm.vocabularies import JsonVocabulary, vocabulary_path
from sightline.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ids_with_end,
    prose,
    sample_texts,
    tokenizer,
)
from tests.support import get_executed_plan, tuples


def reference_token_allocation(text, sections, rule, vocabulary_name):
    section_by_char = [
        index
        for index, (_, start, end) in enumerate(sections)
        for _ in range(start, end)
    ]
    token_counts = Counter()
    boundary_counts = Counter()
    for start, end in (
        tokenizer(vocabulary_name).encode(text, add_special_tokens=False).offsets
    ):
        overlaps = Counter(section_by_char[start:end])
        boundary_counts.update(list(overlaps) if len(overlaps) > 1 else [])
        section_by_rule = {
            "first": min(overlaps),
            "last": max(overlaps),
            "majority": overlaps.most_common(1)[0][0],
        }
        fractions = {index: count / (end - start) for index, count in overlaps.items()}
        token_counts.update(
            {section_by_rule[rule]: 1} if rule in section_by_rule else fractions
        )
    return [
        (pytest.approx(token_counts[index]), boundary_counts[index])
        for index in range(len(sections))
    ]


@pytest.mark.parametrize(
    ("rule", "name"),
    [
        *((rule, "byte_bpe_50k.json") for rule in ALLOCATION_RULES),
        ("last", "word_bpe_49k.json"),
    ],
)
def test_allocation_matches_character_level_reference(spark, rule, name):
    rng, rows = random.Random(0), []
    for doc_id in range(20):
        text = f"{prose(doc_id, 15)} naïve 日本語 🙂 international"
        bounds = [0, *sorted(rng.choices(range(len(text)), k=25)), len(text)]
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", start, end)
                    for start, end in zip(bounds, bounds[1:], strict=False)
                ],
            )
        )
    docs = create_local_df(
        spark, rows, f"doc_id int, text string, sections {SECTIONS_SCHEMA}"
    ).coalesce(2)
    counts = count_section_tokens(
        docs, col("sections"), JsonVocabulary(spark, vocabulary_path(name)), rule
    )
    expected = [
        entry
        for _, text, sections in rows
        for entry in reference_token_allocation(text, sections, rule, name)
    ]
    assert [row[5:7] for row in tuples(counts)] == expected
    assert "Exchange" not in get_executed_plan(counts)


def test_handles_gaps_overlaps_and_missing_bounds(spark, vocabulary):
    sections = [
        ("late", 14, 99),
        None,
        ("early", None, 3),
        ("inside", 1, 2),
        ("overlapping", 2, 7),
    ]
    rows = [(1, "one two three four", sections), (2, "one", None), (3, None, [])]
    docs = create_local_df(
        spark, rows, f"doc_id int, text string, sections {SECTIONS_SCHEMA}"
    )
    assert tuples(count_section_tokens(docs, col("sections"), vocabulary)) == [
        (1, 1, "early", 0, 3, 1, 0, 4),
        (1, 2, "inside", 3, 3, 0, 0, 4),
        (1, 3, "overlapping", 3, 7, 1, 0, 4),
        (1, 4, None, 7, 14, 1, 1, 4),
        (1, 5, "late", 14, 18, 1, 1, 4),
        (2, 1, None, 0, 3, 1, 0, 1),
        (3, 1, None, 0, 0, 0, 0, 0),
    ]


def test_token_spanning_fields_is_counted_once(spark, vocabulary):
    text, sections = concat_fields_with_sections(
        ["prompt", "note", "reply"], separator=""
    )
    docs = create_local_df(
        spark,
        [("a", "hel", None, "lo world")],
        "name string, prompt string, note string, reply string",
    )
    counts = count_section_tokens(
        docs.withColumn("text", text), sections, vocabulary, key="name"
    )
    actual = tuples(counts.select("section_no", "section", "tokens"))
    assert actual == [(1, "prompt", 1), (2, "note", 0), (3, "reply", 1)]


def test_edge_case_rows_preserve_total_token_count(odd_docs, no_docs, vocabulary):
    counts = count_section_tokens(odd_docs, split_prose_sections(), vocabulary)
    expected_total = sum(len(ids_with_end(text)) - 1 for _, text, *_ in EDGE_CASE_ROWS)
    assert tuple(counts.agg(F.count("*"), F.sum("tokens")).first()) == (
        3 * len(EDGE_CASE_ROWS),
        expected_total,
    )
    assert count_section_tokens(no_docs, split_prose_sections(), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(odd_docs, split_prose_sections(), vocabulary, "nearest")


def test_sample_section_counts_sum_to_document_totals(spark, data_dir):
    totals = section_token_counts(spark, data_dir).groupBy("doc_id").sum("tokens")
    assert dict(tuples(totals)) == {
        doc_id: len(ids_with_end(text)) - 1
        for doc_id, text in sample_texts(data_dir).items()
    }
