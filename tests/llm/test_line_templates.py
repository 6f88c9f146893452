import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from sightline.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from sightline.llm.queries import documents_without_boilerplate
from tests.llm.corpus import documents, prose, sample_texts
from tests.support import get_executed_plan, tuples

NAMES = "Ann Bo Cy Di Ed Flo Gus Hal".split()


def reference_line_shape(line):
    """Return the line's template-tree leaf key and its positional fields."""
    tokens = line.split()
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    tokens = masked if any(map(str.isalpha, "".join(masked))) else tokens
    leaf_key = (len(tokens), *tokens[:2])
    remaining_tokens = tokens[2:]
    return leaf_key, tuple(
        (leaf_key, n, (token,)) for n, token in enumerate(remaining_tokens)
    )


@cache
def sketch(text):
    fingerprints = set()
    for sentence in text.replace(". ", ".\n").encode().split(b"\n"):
        size = 2 ** len(sentence).bit_length() // 4
        fingerprints |= {
            (size, zlib.crc32(chunk))
            for chunk in (sentence[:size], sentence[len(sentence) - size :])
        }
    return set(sorted(fingerprints)[-32:])


def are_related(*texts):
    left, right = map(sketch, texts)
    overlap, *totals = (
        sum(size for size, _ in fingerprints)
        for fingerprints in (left & right, left, right)
    )
    return overlap >= 0.6 * max(totals)


def reference_clean_texts(texts, min_documents):
    texts_by_shape = defaultdict(set)
    support = Counter()
    texts_by_template = defaultdict(set)
    for text in texts:
        for line in filter(str.split, text.split("\n")):
            texts_by_shape[reference_line_shape(line)].add(text)
    for (_, fields), matching_texts in texts_by_shape.items():
        support.update(dict.fromkeys(fields, len(matching_texts)))

    def get_template(shape):
        (size, *_), fields = shape
        for level in sorted(
            {support[field] for field in fields if support[field] >= min_documents},
            reverse=True,
        ):
            if (
                size - sum(len(field[2]) for field in fields if support[field] < level)
            ) / size >= 0.7:
                return tuple(
                    field
                    for field in fields
                    if support[field] >= max(min_documents, level / 2)
                )
        return shape

    for shape, matching_texts in texts_by_shape.items():
        texts_by_template[get_template(shape)] |= matching_texts

    text_indices = {text: index for index, text in reversed(list(enumerate(texts)))}
    first_texts = {}
    passage_lengths = Counter()
    for shape in texts_by_shape:
        (size, *_), matching_texts = shape[0], texts_by_template[get_template(shape)]
        first_text = min(matching_texts, key=text_indices.get)
        unrelated_count = sum(
            not are_related(first_text, text) for text in matching_texts
        )
        if get_template(shape) not in first_texts and 1 + unrelated_count >= (
            2 if size > 50 else min_documents
        ):
            first_texts[get_template(shape)] = first_text
            passage_lengths[first_text] += size

    def should_keep(line, text):
        first_text = first_texts.get(get_template(reference_line_shape(line)))
        return first_text is None or (
            passage_lengths[first_text] > 50 and are_related(first_text, text)
        )

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def test_masks_variable_fields_and_preserves_prose(spark, any_size):
    # The names and email addresses are synthetic.
    bylines = [
        f"Posted by {name} in our travel section\nPage {n} of 12"
        for n, name in enumerate(NAMES)
    ]
    bodies = [
        f"{prose(n)}\n\nPosted by hand {prose(n, 4)}\n{n} {n + 1} {n + 2}"
        for n in range(8)
    ]
    texts = [
        f"{bylines[n]}\n{bodies[n]}\n  Write to\t{name}@example.org today\r"
        for n, name in enumerate(NAMES)
    ]
    docs = documents(spark, enumerate(texts))
    cleaned_df = drop_template_lines(docs).select("doc_id", "text", "dropped_lines")
    assert tuples(cleaned_df) == [(n, body, 3) for n, body in enumerate(bodies)]
    templates = [
        "Page <*> of <*>",
        "Posted by <*> in our travel section",
        "Write to <*> today",
    ]
    assert tuples(find_recurring_templates(docs)) == [
        (template, 8) for template in templates
    ]


def test_long_templates_are_compared_token_by_token(spark, any_size):
    # The credit lines are synthetic.
    credit = "This article was written by {} and first published in {} by our own desk in {} today"
    at_threshold, below_threshold = (
        " ".join([prose(7, 5), *["{} and so"] * 30, tail])
        for tail in ("a b c d e", "{} b c d")
    )

    def fill_template(template, seed):
        return template.format(
            *(f"{word}{NAMES[seed]}" for word in prose(seed).split())
        )

    texts = [
        "\n".join(
            fill_template(template, n)
            for template in (credit, at_threshold, below_threshold)
        )
        for n in range(8)
    ]
    docs = documents(spark, enumerate(texts))
    cleaned_texts = [
        text for _, text in tuples(drop_template_lines(docs).select("doc_id", "text"))
    ]
    assert cleaned_texts == [
        texts[0],
        *(fill_template(below_threshold, n) for n in range(1, 8)),
    ]
    assert set(tuples(find_recurring_templates(docs))) == {
        (line.replace("{}", "<*>"), 8) for line in (credit, at_threshold)
    }


def test_duplicates_count_once_and_keep_first_preserves_first_text(spark):
    rows = [(n, f"All rights reserved.\n{prose(n)}") for n in range(1, 6)] + [
        (n, prose(99)) for n in range(10, 40)
    ]
    rows += [(50, rows[0][1]), (51, "All rights reserved.")]
    cleaned_df = drop_template_lines(documents(spark, rows), keep_first=True).where(
        "dropped_lines > 0"
    )
    assert tuples(cleaned_df.select("doc_id", "text")) == [
        *((n, prose(n)) for n in range(2, 6)),
        (51, ""),
    ]


def test_quoted_passage_is_kept_only_in_first_document(spark, any_size):
    passage = prose(90, 51)
    short_passage = prose(91, 50)
    article = prose(92, 200)
    bodies = [f"{short_passage}\n{prose(n, 200)}" for n in range(2)]
    duplicates = [
        (2, f"{article}\n{prose(2, 9)}"),
        (3, f"{article}\n{prose(3, 9)}"),
        (4, prose(4)),
        (5, prose(4)),
    ]
    docs = documents(
        spark, [*((n, f"{bodies[n]}\n{passage}") for n in range(2)), *duplicates]
    )
    expected = [(0, f"{bodies[0]}\n{passage}"), (1, bodies[1]), *duplicates]
    assert tuples(drop_template_lines(docs).select("doc_id", "text")) == expected


def test_near_duplicates_keep_article_text_and_drop_timestamps(spark):
    article = "\n".join(prose(seed, 40) for seed in range(100, 110))
    bodies = [f"{article}\n{prose(n, 3)}" if n < 5 else prose(n) for n in range(50)]
    timestamped_texts = (
        f"Updated 2024-01-{1 + n % 28:02d} 10:{n:02d}\n{body}"
        for n, body in enumerate(bodies)
    )
    cleaned_df = drop_template_lines(documents(spark, enumerate(timestamped_texts)))
    assert tuples(cleaned_df.select("doc_id", "text")) == list(enumerate(bodies))


def test_cleaning_random_lines_matches_reference(spark):
    rng = random.Random(0)

    def generate_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "x1"],
                [20, 4, 2, 1, 2, 1],
                k=rng.randrange(24),
            )
        )

    texts = ["\n".join(generate_line() for _ in range(5)) for _ in range(300)]
    cleaned_df = drop_template_lines(
        documents(spark, enumerate(texts)), TemplateTree(min_documents=3)
    )
    assert (
        [text for _, text in tuples(cleaned_df.select("doc_id", "text"))]
        == reference_clean_texts(texts, 3)
        != texts
    )


def test_cleaning_sample_matches_reference_without_python_operators(
    spark, data_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    cleaned_df = documents_without_boilerplate(spark, data_dir)
    expected = reference_clean_texts(list(sample_texts(data_dir).values()), 5)
    assert [
        row[1:] for row in tuples(cleaned_df.select("doc_id", "text", "n_chars"))
    ] == [(t, len(t)) for t in expected]
    assert plans and not re.search(
        "Python|Pandas|Arrow|RDD", "".join([*plans, get_executed_plan(cleaned_df)])
    )


def test_document_with_many_lines_is_cleaned_in_linear_time(spark):
    rows = [(1, "Buy now"), (9, "Buy now\nown words\n" * 100_000)]
    cleaned_df = drop_template_lines(
        documents(spark, rows), TemplateTree(min_documents=2)
    ).where("text != ''")
    assert tuples(cleaned_df.select("doc_id", "text", "dropped_lines")) == [
        (9, "own words\n" * 100_000, 100_000)
    ]


def test_document_hash_collisions_do_not_drop_unrelated_lines(spark, monkeypatch):
    monkeypatch.setattr(
        "sightline.llm.line_templates.identity_of", lambda key, text: lit(7)
    )
    rows = [(1, f"Buy now\n{prose(1)}"), (None, f"{prose(2)}\nBuy now"), (3, prose(3))]
    cleaned_df = drop_template_lines(
        documents(spark, rows), TemplateTree(min_documents=2)
    )
    assert dict(tuples(cleaned_df.select("doc_id", "text"))) == {
        1: prose(1),
        None: prose(2),
        3: prose(3),
    }


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    cleaned_df = drop_template_lines(odd_docs, TemplateTree(min_documents=2))
    assert cleaned_df.columns == odd_docs.columns
    assert tuples(cleaned_df.drop("dropped_lines")) == tuples(
        odd_docs.drop("dropped_lines")
    )
    assert drop_template_lines(no_docs).isEmpty()
