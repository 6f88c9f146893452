"""Token counts per document field or section, computed from token offsets.

Encoding each section separately counts tokens that the model never sees, because a token can cross a boundary.
Instead, each document is encoded once and its token spans are interval-joined to its sections. The join runs
within the task that holds the document, so tokens are never exploded into rows or shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_instr,
    struct,
    substring_index,
)

from sightline.functions.ranges import sizes_to_offsets, expand_ranges
from sightline.llm.frames import repartition_small_input, text_or_empty
from sightline.llm.vocabularies import JsonVocabulary, TokenSpans

ALLOCATION_RULES = ("majority", "first", "last", "proportional")
SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
COUNTS_SCHEMA = "section_no int, section string, start bigint, end bigint, tokens double, crossing_tokens bigint"


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: JsonVocabulary,
    rule: str = "majority",
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document section, with ``tokens`` counts that sum to the document's ``doc_tokens``.

    ``sections`` is an array of (name, start, end) structs, using zero-based, end-exclusive code point offsets. A
    token that overlaps several sections is included in the ``crossing_tokens`` of each, and ``rule`` allocates it:

    - ``majority``: to the section that contains most of its characters, the earlier one on a tie;
    - ``first`` or ``last``: to the section of its first or last character;
    - ``proportional``: to each section by its share of the characters, which gives fractional counts.

    Sections are clipped to the text, and any overlap belongs to the section that starts first. A null start or end
    defaults to that of the text. Characters outside all sections get rows with a null ``section``, as does an empty
    text without sections. ``section_no`` numbers a document's rows from 1. Input rows are not deduplicated.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {ALLOCATION_RULES}, not {rule!r}")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, spans in vocabulary.spans(batch["text"]):
                yield _build_section_rows(batch[row_slice], spans, rule)

    input_df = docs.select(
        key, text_or_empty(text), sections.cast(SECTIONS_SCHEMA)
    ).toDF("doc_id", "text", "sections")
    id_type = input_df.schema["doc_id"].dataType.simpleString()
    return repartition_small_input(input_df).mapInArrow(
        count_tokens, f"doc_id {id_type}, {COUNTS_SCHEMA}, doc_tokens bigint"
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the fields concatenated with ``separator`` and an array with the section span of each field."""
    sections, start = [], lit(0)
    for name in fields:
        end = start + F.length(text_or_empty(name))
        sections.append(_section(name, start, end))
        start = end + len(separator)
    return concat_ws(separator, *map(text_or_empty, fields)), array(*sections)


def split_prose_sections(text: str = "text") -> Column:
    """Split text into ``opening`` (first sentence and trailing whitespace), ``lead`` (rest of paragraph) and ``body``."""
    content = text_or_empty(text)
    first_line = substring_index(content, "\n", 1)
    sentence_end = nullif(regexp_instr(first_line, lit(r"[.!?]\s")), lit(0))
    opening_end = coalesce(sentence_end, F.length(first_line)) + 1
    lead_end = F.length(first_line) + 1
    return array(
        _section("opening", lit(0), opening_end),
        _section("lead", opening_end, lead_end),
        _section("body", lead_end, F.length(content)),
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _normalize_sections(
    sections: list[dict | None] | None, length: int
) -> list[tuple[str | None, int, int]]:
    """Sort and clip the sections and fill any gaps, so that each character belongs to exactly one section."""
    intervals = (
        (s["name"], s["start"] or 0, length if s["end"] is None else s["end"])
        for s in sections or []
        if s
    )
    normalized, last_end = [], 0
    for name, start, end in sorted(intervals, key=lambda section: section[1]):
        start = min(max(start, last_end), length)
        if start > last_end:
            normalized.append((None, last_end, start))
        last_end = min(max(end, start), length)
        normalized.append((name, start, last_end))
    return (
        [*normalized, (None, last_end, length)]
        if last_end < length or not normalized
        else normalized
    )


def _build_section_rows(
    docs: pa.RecordBatch, spans: TokenSpans, rule: str
) -> pa.RecordBatch:
    lengths = pc.utf8_length(docs["text"]).to_numpy()
    sections_by_doc = list(
        map(_normalize_sections, docs["sections"].to_pylist(), lengths.tolist())
    )
    doc_indices, section_numbers = expand_ranges(
        np.ones(len(sections_by_doc), int),
        1 + np.array(list(map(len, sections_by_doc))),
    )
    names, starts, ends = zip(
        *(section for doc_sections in sections_by_doc for section in doc_sections),
        strict=True,
    )
    boundaries = np.append(
        sizes_to_offsets(lengths)[doc_indices] + starts, lengths.sum()
    )
    token_counts, crossing_counts = _allocate_tokens(spans, boundaries, rule)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "section_no": section_numbers.astype(np.int32),
            "section": pa.array(names, pa.string()),
            "start": np.int64(starts),
            "end": np.int64(ends),
            "tokens": token_counts,
            "crossing_tokens": crossing_counts,
            "doc_tokens": spans.counts[doc_indices],
        }
    )


def _allocate_tokens(
    spans: TokenSpans, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and crossing token counts for each interval between ``boundaries``."""
    num_intervals = len(boundaries) - 1
    first, last = (
        np.searchsorted(boundaries, positions, "right") - 1
        for positions in (spans.starts, spans.ends - 1)
    )
    token_counts = np.bincount(first[first == last], minlength=num_intervals).astype(
        float
    )

    crossing = np.flatnonzero(first != last)
    token_idx, interval_idx = expand_ranges(first[crossing], last[crossing] + 1)
    starts = spans.starts[crossing][token_idx]
    ends = spans.ends[crossing][token_idx]
    overlap = np.minimum(ends, boundaries[interval_idx + 1]) - np.maximum(
        starts, boundaries[interval_idx]
    )
    if rule == "proportional":
        np.add.at(token_counts, interval_idx, overlap / (ends - starts))
    elif rule == "majority":
        overlap_order = np.lexsort((-overlap, token_idx))
        np.add.at(
            token_counts,
            interval_idx[
                overlap_order[np.searchsorted(token_idx, np.arange(len(crossing)))]
            ],
            1,
        )
    else:
        np.add.at(token_counts, (first if rule == "first" else last)[crossing], 1)
    return token_counts, np.bincount(interval_idx[overlap > 0], minlength=num_intervals)
