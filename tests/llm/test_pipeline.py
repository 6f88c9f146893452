from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sightline.llm.__main__ import main
from sightline.llm.frames import materialize_to_parquet
from sightline.llm.mixing import mix_sources, temperature_weights
from sightline.llm.queries import MIX_EXPONENT
from sightline.llm.tables import SCHEMAS
from sightline.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, ids_with_end, prose
from tests.support import collect_records, tuples


def with_labels(spark, input_dir, toxicity_by_doc):
    labels = [
        (doc_id, 1, int(is_toxic)) for doc_id, is_toxic in toxicity_by_doc.items()
    ]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(input_dir / "labels.parquet")
    )
    return str(input_dir)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    bodies = {n: prose(n, 120) for n in range(200)}
    # The insult is made up for this test.
    texts = (
        f"{body}{' You zorblat.' * (n % 10 == 9)}\nPage {n} of 200"
        for n, body in bodies.items()
    )
    rows = [(n, text, "en", "ab"[n < 20]) for n, text in enumerate(texts)]
    rows += [(500 + n, bodies[n].upper(), "en", "a") for n in range(1, 6)]
    input_dir = with_labels(spark, tmp_path, {n: n % 10 == 9 for n in range(150)})
    docs, results = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize_to_parquet(stage(spark, docs, input_dir))
        results.append(collect_records(docs))
    non_toxic, cleaned, deduplicated, mixed, pieces = results

    non_toxic_ids = [n for n in bodies if n % 10 != 9]
    assert sorted(row["doc_id"] for row in non_toxic) == [
        *non_toxic_ids,
        *range(501, 506),
    ]
    assert [row["doc_id"] for row in cleaned if "Page" in row["text"]] == [0] and len(
        cleaned
    ) == len(non_toxic)
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned)
    assert sorted(row["doc_id"] for row in deduplicated) == non_toxic_ids
    assert sum(row["source"] == "b" for row in mixed) / len(mixed) == pytest.approx(
        0.25, abs=0.08
    )
    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for piece in pieces:
        packed_token_counts[piece["doc_id"]] += piece["length"]
    for row in mixed:
        expected_token_counts[row["doc_id"]] += len(ids_with_end(row["text"]))
    assert packed_token_counts == expected_token_counts


def test_near_duplicates_are_still_detected_after_boilerplate_removal(spark, tmp_path):
    def make_near_duplicate(index):
        paragraphs = [prose(seed, 700) for seed in range(100, 104)]
        paragraphs[index % 4] += f" {prose(index, 1)}"
        return "\n".join(paragraphs)

    texts = [*map(prose, range(8)), *map(make_near_duplicate, range(12))]
    docs = documents(
        spark, enumerate(f"{text}\nAll rights reserved." for text in texts)
    )
    cleaned_df = materialize_to_parquet(
        corpus_pipeline.remove_boilerplate(spark, docs, tmp_path)
    )
    assert tuples(cleaned_df.select("doc_id", "text"))[1:] == list(enumerate(texts))[1:]
    assert [
        row[0]
        for row in tuples(
            corpus_pipeline.remove_near_duplicates(spark, cleaned_df, tmp_path)
        )
    ] == [*range(9)]


def test_first_decile_of_sequences_has_representative_document_lengths(spark, tmp_path):
    docs = documents(
        spark,
        [(n, prose(n, 1500 if n % 10 == 0 else 40 + n % 200)) for n in range(500)],
    )
    pieces = collect_records(corpus_pipeline.pack(spark, docs, tmp_path))
    sequence_ids = {piece["sequence_id"] for piece in pieces}

    def get_short_doc_token_fraction(subset):
        return np.average(
            [piece["doc_tokens"] < 1024 for piece in subset],
            weights=[piece["length"] for piece in subset],
        )

    first_decile = [
        piece for piece in pieces if piece["sequence_id"] < len(sequence_ids) / 10
    ]
    assert sequence_ids == set(
        range(len(sequence_ids))
    ) and get_short_doc_token_fraction(first_decile) == pytest.approx(
        get_short_doc_token_fraction(pieces), abs=0.1
    )


def test_each_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    input_dir = with_labels(spark, tmp_path, {1: 1, 2: 0, 4: 0, None: 1})
    rows = tuples(odd_docs.select(corpus_pipeline.DOCUMENT_COLUMNS))
    results = (
        tuples(stage(spark, odd_docs, input_dir)) for _, stage in corpus_pipeline.STAGES
    )
    non_toxic, cleaned, deduplicated, mixed, pieces = results
    assert non_toxic == cleaned == rows
    assert deduplicated == [
        row for row in rows if row[0] not in (2, 3) and row[:2] != (8, prose(1))
    ]
    expected_mixed_df = mix_sources(
        documents(spark, EDGE_CASE_ROWS), temperature_weights(MIX_EXPONENT)
    ).select(corpus_pipeline.DOCUMENT_COLUMNS)
    assert mixed and set(mixed) <= set(rows) and mixed == tuples(expected_mixed_df)
    first_piece_counts = Counter(
        (doc_id, doc_tokens)
        for doc_id, start, _, _, doc_tokens, *_ in pieces
        if start == 0
    )
    assert first_piece_counts == Counter(
        (doc_id, len(ids_with_end(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert sum(piece[2] for piece in pieces) == sum(
        doc_tokens for _, doc_tokens in first_piece_counts.elements()
    )


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, with_labels(spark, tmp_path, {})).isEmpty()


def test_pipeline_cli_writes_sequences_as_bytes(spark, tmp_path):
    documents(spark, [(n, prose(n)) for n in range(20)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main(
        [
            "--input",
            with_labels(spark, tmp_path, {}),
            "--output",
            str(tmp_path / "out"),
            "--as-bytes",
        ]
    )
    sequence = spark.read.parquet(str(tmp_path / "out")).first()
    piece = sequence.pieces[0]
    expected_ids = ids_with_end(prose(piece.doc_id))[piece.start :][: piece.length]
    assert (
        np.frombuffer(sequence.input_ids, "<u2")[: piece.length].tolist()
        == expected_ids
    )


def test_cli_writes_query_result_and_token_files(spark, tmp_path):
    documents(spark, [(7, "hello")]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "stored_token_digests",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out/stored_token_digests")).first()[
        :3
    ] == (7, 0, 2)
    assert spark.read.orc(
        str(tmp_path / "out/token_files")
    ).first().ids == ids_with_end("hello")
