"""Tests for document and log jobs that have no SQL equivalent, and for the jobs' side outputs."""

import hashlib
import json
import math
from datetime import datetime
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from sightline.operators.inference import Model
from sightline.plans import assisted, documents, logs, shop
from sightline.session import ARROW_BATCH_BYTES
from sightline.sources.store import Store, StoredTable
from tests.support import (
    is_valid_vector,
    get_executed_plan,
    collect_records,
    settings,
    sql,
    tuples,
    word_cosine,
    word_counts,
    write_tables,
)

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def page(page_num, text, *images):
    return {
        "repo": "r",
        "file_name": "r/f",
        "page_num": page_num,
        "page_text": text,
        "images": list(images),
    }


def entry(entry_id, service, body, request=1, **fields):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    ts = datetime(2024, 6, 1, 0, entry_id)
    return {
        "entry_id": entry_id,
        "logged_at": ts,
        "service": service,
        "request_id": request,
        "body": text,
        **fields,
    }


def make_stub_model(reply_fn):
    return Model(
        lambda: lambda inputs: [reply_fn(value) for value in inputs], name="made up"
    )


@pytest.fixture
def library(tmp_path):
    fox = {
        "img_path": "gs://b/fox.gif",
        "img_desc": "a red fox",
        "embedding": [2.0] * 64,
        "content": PNG_SIGNATURE + b"1",
    }
    hen = {
        "img_path": None,
        "img_desc": "red hen",
        "embedding": [0.0] * 64,
        "content": b"",
    }
    pages = [
        page(1, "the red fox", None, fox),
        page(2, "red, red {0}", hen),
        page(3, None),
    ]
    return write_tables(
        tmp_path / "input",
        doc_pages=[*pages, pages[0]],
        search_queries=[{"query_id": 1, "query_text": "Red fox?"}, {"query_id": 2}],
        questions=[
            {"id": 1, "revision": 1, "title": "fox"},
            {"id": 2, "revision": 1, "title": ""},
        ],
        service_logs=[
            entry(1, None, None, media=["talk.MP3", "gs://b/fox.gif", "notes", None])
        ],
    )


def test_ingest_writes_tables_and_overwrites_on_rerun(spark, library, tmp_path):
    documents.document_ingest_job(spark, library, tmp_path)
    documents.document_ingest_job(
        spark, library, tmp_path, make_stub_model(lambda text: [len(text)]), dimension=1
    )
    store = Store(spark, tmp_path)
    assert tuples(store["chunks"].read().select("page_num", "chunk_vector")) == [
        (1, [11]),
        (2, [12]),
    ]
    assert tuples(store["pages"].read().select("page_num", "page_vector")) == [
        (1, [11]),
        (2, [12]),
        (3, None),
    ]
    assert tuples(
        store["images"].read().select("page_num", "img_num", size("combined_vector"))
    ) == [
        (1, 2, 65),
        (2, 1, None),
    ]


@pytest.mark.parametrize(
    "vector", ["chunk_vector", "page_vector", "description_vector"]
)
def test_vector_search_matches_word_count_ranking(spark, library, vector):
    hits_df = documents.search_stored_vectors(spark, library, vector=vector)
    top_hit, second_hit = tuples(
        hits_df.select("query_id", "rank", "page_num", "cosine_score")
    )
    assert top_hit == (
        1,
        1,
        1,
        pytest.approx(2 / math.sqrt(6), abs=0.05),
    ) and second_hit[:3] == (1, 2, 2)


def test_vector_search_rejects_mismatched_embedding_model(spark, library, tmp_path):
    documents.document_ingest_job(
        spark, library, tmp_path, make_stub_model(lambda text: [1] * 768)
    )
    with pytest.raises(ValueError, match="not of hashed words"):
        documents.search_stored_vectors(spark, library, tmp_path)


def test_vector_search_approximates_exact_word_search(spark, data_dir):
    queries = sql(data_dir, "FROM search_queries").to_pylist()
    query_words = {row["query_id"]: word_counts(row["query_text"]) for row in queries}
    hits = collect_records(documents.search_stored_vectors(spark, data_dir))
    exact_scores = np.array(
        [
            word_cosine(query_words[hit["query_id"]], word_counts(hit["chunk_text"]))
            for hit in hits
        ]
    )
    assert (
        exact_scores.min() > 0
        and np.abs(exact_scores - [hit["cosine_score"] for hit in hits]).mean() < 0.05
    )
    assert (
        exact_scores.sum()
        > 0.95
        * documents.search_chunks(spark, data_dir).agg(F.sum("cosine_score")).first()[0]
    )


def test_picture_rag_prompts_include_nearest_images(spark, data_dir):
    def normalize(vector):
        return (
            np.divide(vector, np.linalg.norm(vector))
            if is_valid_vector(vector) and any(vector)
            else None
        )

    def make_text_part(text):
        return {"kind": "text", "text": text or "", "img_path": None, "content": None}

    images = {
        (row["file_name"], row["page_num"], img_num): (
            image,
            img_vec,
            word_counts(image["img_desc"]),
        )
        for row in sql(data_dir, "FROM doc_pages").to_pylist()
        for img_num, image in enumerate(row["images"] or [], 1)
        if image and (img_vec := normalize(image["embedding"])) is not None
    }
    queries = {
        row["query_id"]: row for row in sql(data_dir, "FROM search_queries").to_pylist()
    }
    results = collect_records(
        documents.picture_rag_job(
            spark, data_dir, model=make_stub_model(lambda parts: str(len(parts)))
        )
    )
    assert len(results) == 2 * sum(
        normalize(row["image_embedding"]) is not None for row in queries.values()
    )
    score_errors = {"picture": [], "combined": []}
    for row in results:
        query, hits = queries[row["query_id"]], [
            tuple(hit.values()) for hit in row["hits"]
        ]
        query_vec, words = normalize(query["image_embedding"]), word_counts(
            query["query_text"]
        )
        scores = {
            key: (
                query_vec @ img_vec
                if row["basis"] == "picture"
                else (query_vec @ img_vec + word_cosine(words, caption)) / 2
            )
            for key, (_, img_vec, caption) in images.items()
            if row["basis"] == "picture" or (words and caption)
        }
        top_scores = sorted(scores.values(), reverse=True)[:3]
        score_errors[row["basis"]] += [
            abs(score - scores[hit])
            for score, hit in zip(top_scores, hits, strict=True)
        ]
        parts = []
        for image, _, _ in map(images.get, hits):
            image_part = {
                "kind": "image",
                "text": None,
                "img_path": image["img_path"],
                "content": image["content"],
            }
            parts += [
                make_text_part("Image: "),
                image_part,
                make_text_part("Caption: "),
                make_text_part(image["img_desc"]),
            ]
        assert row["parts"] == [*parts, make_text_part(query["query_text"])] and row[
            "reply"
        ] == str(len(parts) + 1)
    assert (
        max(score_errors["picture"]) < 1e-6 and np.mean(score_errors["combined"]) < 0.01
    )


def test_multimodal_model_receives_image_bytes_not_uris(spark, library):
    model = make_stub_model(
        lambda parts: str(
            [part["content"] for part in parts if part["kind"] == "image"]
        )
    )
    matched, unmatched = collect_records(
        documents.multimodal_rag_job(spark, library, model=model), "query_id"
    )
    assert (matched["reply"], unmatched["reply"]) == (
        str([PNG_SIGNATURE + b"1", b""]),
        "[]",
    )


def test_reply_files_are_validated_independently(spark, tmp_path):
    # Synthetic model replies, several of them deliberately corrupted.
    entities = [
        {"name": "Zoë", "type": "PERSON", "salience": 1},
        None,
        {"name": 5, "salience": "high"},
    ]
    files = {
        "entities/1.json": json.dumps(
            {"entities": entities, "error": None}, indent=2
        ).encode(),
        "ocr/2.json": b'{"responses": [{"textAnnotations": [{"description": "a\\nb"}]}, {"textAnnotations": [{}]}]}',
        "ocr/3.json": b"",
        "ocr/4.json": b"[{}]",
        "ocr/5.json": b'{"a": "\xff"}',
        "translate/6.json": b'{"error": 0, "data": {"translations": [{"translatedText": "x"}]}}',
        "translate/7.json": b'{"entities": [{"name": "x"}]}',
    }
    for name, content in files.items():
        (tmp_path / "replies" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "replies" / name).write_bytes(content)
    null_fields = (None, None, None)
    assert tuples(logs.reply_folder_job(spark, tmp_path / "replies", tmp_path)) == [
        ("entities/1.json", 1, "ok", "Zoë", "PERSON", 1),
        *(("entities/1.json", position, "ok", *null_fields) for position in (2, 3)),
        ("ocr/2.json", 1, "ok", "a\nb", None, None),
        *(
            (f"ocr/{file_num}.json", 0, "corrupt", *null_fields)
            for file_num in (3, 4, 5)
        ),
        ("translate/6.json", 0, "error", *null_fields),
        ("translate/7.json", 0, "ok", *null_fields),
    ]
    quarantined_rows = tuples(Store(spark, tmp_path)["corrupt_reply_files"].read())
    assert [text for _, text in quarantined_rows] == ["", "[{}]", '{"a": "\ufffd"}']


def test_citations_include_chunks_and_images(spark, library):
    assert documents.search_citations(spark, library).count() == 4
    assert tuples(
        documents.search_citations(spark, library, best_only=True).drop("cosine_score")
    ) == [
        (1, "image", 1, "r/f", 1, None, "gs://b/fox.gif"),
        (1, "text", 1, "r/f", 1, 1, None),
    ]


def test_source_tree_bundle_lists_binary_files_without_content(spark, tmp_path):
    (tmp_path / "tree/app/src").mkdir(parents=True)
    for name, content in {
        "app/src/main.py": "é = 1".encode(),
        "app/logo.png": PNG_SIGNATURE,
        "app/blob": b"a\0b",
    }.items():
        (tmp_path / "tree" / name).write_bytes(content)
    assert tuples(documents.source_tree_job(spark, tmp_path / "tree")) == [
        (
            "app",
            1,
            ["blob", "logo.png", "src/main.py"],
            ["blob", "logo.png"],
            f"----- File: src/main.py -----\né = 1\n{'-' * 25}\n",
        )
    ]


def test_image_catalog_weights_image_and_caption_vectors_equally(spark, data_dir):
    images = sql(
        data_dir,
        """SELECT DISTINCT * FROM (SELECT file_name, page_num, generate_subscripts(images, 1), unnest(images) AS image
                                   FROM doc_pages) WHERE image IS NOT NULL ORDER BY 1, 2, 3""",
    )["image"].to_pylist()
    catalog = collect_records(
        documents.image_catalog(spark, data_dir), "file_name", "page_num", "img_num"
    )
    for row, image in zip(catalog, images, strict=True):
        image_vector = image["embedding"]
        caption_vector = row["description_vector"]
        is_usable = is_valid_vector(image_vector) and any(image_vector)
        assert row["image_vector"] == (image_vector if is_usable else None)
        if is_usable and caption_vector:
            expected = np.append(
                image_vector / np.linalg.norm(image_vector), caption_vector
            ) / math.sqrt(2)
            assert np.allclose(row["combined_vector"], expected, atol=1e-6)
        else:
            assert row["combined_vector"] is None


@pytest.mark.parametrize(
    "query",
    [documents.image_catalog, documents.search_images_by_image, logs.rank_candidates],
)
def test_unused_image_bytes_are_pruned_from_scan(spark, library, query):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, library))
    assert "embedding:array<float>" in plan and "content:binary" not in plan


def test_text_rag_prompts_model_and_writes_citations(spark, library, tmp_path):
    matched, unmatched = collect_records(
        documents.text_rag_job(spark, library, tmp_path, make_stub_model(str.upper)),
        "query_id",
    )
    assert (
        matched["context"] == "the red fox\nred, red {0}"
        and matched["reply"] == matched["prompt"].upper()
    )
    assert (unmatched["hit_count"], unmatched["context"]) == (0, "")
    citations_df = Store(spark, tmp_path)["text_prompt_citations"].read()
    assert tuples(citations_df.drop("cosine_score")) == [
        (1, 1, "r/f", 1, 1),
        (1, 2, "r/f", 2, 1),
    ]


def test_multimodal_prompts_pair_images_with_captions(spark, library, tmp_path):
    prompts_df = documents.multimodal_rag_job(
        spark, library, tmp_path, best_citation_only=True
    )
    matched, unmatched = collect_records(prompts_df, "query_id")
    assert matched["context_images"] == [
        {"img_path": "gs://b/fox.gif", "img_desc": "a red fox"},
        {"img_path": None, "img_desc": "red hen"},
    ]
    for part in (
        matched["context_text"],
        "gs://b/fox.gif",
        "red hen",
        "Red fox?",
        "Not enough context to answer",
    ):
        assert part in matched["prompt"]
    assert (unmatched["context_text"], unmatched["context_images"]) == ("", [])
    citations_df = Store(spark, tmp_path)["mixed_prompt_image_citations"].read()
    assert tuples(citations_df.drop("cosine_score")) == [
        (1, 1, "r/f", 1, "gs://b/fox.gif")
    ]


def test_annotation_requests_batch_each_file_in_reading_order(
    spark, data_dir, any_size
):
    image_rows = sql(
        data_dir,
        """SELECT DISTINCT file_name, page_num, generate_subscripts(images, 1), unnest(images).img_path AS path
           FROM doc_pages ORDER BY 1, 2, 3""",
    ).to_pylist()
    expected = []
    for name, rows in groupby(image_rows, lambda row: row["file_name"]):
        paths = [row["path"] for row in rows if row["path"] is not None]
        expected += [
            (name, start // 16 + 1, paths[start : start + 16])
            for start in range(0, len(paths), 16)
        ]
    actual = tuples(documents.annotation_requests(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    feature_types = [
        "TEXT_DETECTION",
        "LABEL_DETECTION",
        "WEB_DETECTION",
        "LANDMARK_DETECTION",
        "OBJECT_LOCALIZATION",
    ]
    features = [
        {"type": feature_type, "maxResults": 10} for feature_type in feature_types
    ]
    features.insert(3, {"type": "FACE_DETECTION"})
    for _, _, batch, request in actual:
        sources = [
            {"gcsImageUri" if path.startswith("gs://") else "imageUri": path}
            for path in batch
        ]
        assert json.loads(request) == {
            "requests": [
                {"image": {"source": s}, "features": features} for s in sources
            ]
        }


def test_inspection_quarantines_empty_images_and_stores_replies(
    spark, library, tmp_path
):
    assert (
        documents.inspection_request_job(
            spark, library, tmp_path, make_stub_model(lambda _: "sound")
        ).count()
        == 1
    )
    store = Store(spark, tmp_path)
    assert tuples(store["pictures_without_bytes"].read()) == [("r/f", 2, 1, None)]
    assert store["inspection_replies"].read().first().reply == "sound"


def test_image_files_are_validated_by_magic_bytes(spark, tmp_path):
    (tmp_path / "tree/deep").mkdir(parents=True)
    for name, content in {
        "deep/a.txt": PNG_SIGNATURE,
        "b.png": b"GIF89a",
        "c.jpg": b"GIF87a",
    }.items():
        (tmp_path / "tree" / name).write_bytes(content)
    result_df = documents.image_files_job(spark, tmp_path / "tree", tmp_path)
    assert tuples(result_df) == [
        ("deep/a.txt", "image/png", 8, hashlib.sha256(PNG_SIGNATURE).hexdigest())
    ]
    assert tuples(Store(spark, tmp_path)["refused_files"].read()) == [("image/gif", 2)]


def test_text_chain_uses_latest_non_null_value_per_field(spark, tmp_path):
    def make_ocr_reply(text):
        return {
            "responses": [
                {"textAnnotations": [{"description": text}, {"description": "word"}]}
            ]
        }

    # Synthetic model replies, one of them deliberately truncated.
    truncated_body = json.dumps(make_ocr_reply("newer"))[:-1]
    entries = [
        entry(1, "ocr", make_ocr_reply("old")),
        entry(2, "ocr", make_ocr_reply('say "hi"\n')),
        *[entry(3, "ocr", truncated_body)] * 2,
        entry(4, "ocr", make_ocr_reply(7)),
        entry(5, "translate", {"data": {"translations": [{"translatedText": ""}]}}),
        entry(6, "entities", {"entities": [{}, None]}),
        entry(7, "entities", {"error": {"code": 500}}),
        entry(8, "ocr", {"responses": []}, request=2),
        entry(9, "entities", {"entities": []}, request=3),
        entry(10, "ocr", make_ocr_reply("no request"), request=None),
    ]
    input_dir = write_tables(tmp_path, service_logs=entries)
    complete, empty = collect_records(
        logs.text_chain_job(spark, input_dir, tmp_path), "request_id"
    )
    assert (
        complete["ocr_text"],
        complete["translated_text"],
        complete["entity_count"],
    ) == ('say "hi"\n', "", 2)
    assert json.loads(complete["translation_request"])["q"] == 'say "hi"\n'
    assert json.loads(complete["entity_request"])["document"]["content"] == ""
    assert list(empty.values()) == [2, *[None] * 5]
    store = Store(spark, tmp_path)
    assert tuples(store["unreadable_chain_replies"].read()) == [
        (3, "ocr", truncated_body)
    ]
    assert (
        store["translation_requests"].read().count()
        == store["entity_requests"].read().count()
        == 1
    )


def test_recommendation_keeps_first_verdict_per_candidate(spark, tmp_path):
    # Synthetic replies: out-of-order and duplicate verdicts, a verdict for a non-candidate item, and an error page.
    verdicts = [
        {"item": 9, "fits": True},
        {"item": 2, "fits": False, "explanation": "no"},
        {"item": 2, "fits": True},
    ]
    entries = [
        entry(1, "recommend", verdicts, media=["room", None, "sofa"]),
        entry(2, "recommend", "<html>", media=["room", "lamp"]),
        entry(3, "recommend", verdicts, media=["room"]),
    ]
    assert tuples(
        logs.recommendation_job(
            spark, write_tables(tmp_path, service_logs=entries), tmp_path
        )
    ) == [
        (1, 1, "room", None, None, None),
        (1, 2, "room", "sofa", False, "no"),
        (2, 1, "room", "lamp", None, None),
    ]
    assert tuples(Store(spark, tmp_path)["unreadable_verdicts"].read()) == [
        (2, "<html>")
    ]


def test_latency_parsing_requires_number_and_unit(spark, tmp_path):
    latencies = ["1s", "2.0s", "3m", "107", "n/a", "1e3s", "-1s", ".5s", "s", 4.5, None]
    entries = [
        entry(entry_id, "inspect", {"predictionLatency": value})
        for entry_id, value in enumerate(latencies)
    ]
    input_dir = write_tables(tmp_path, service_logs=entries * 2)
    for _, server, *stats in tuples(
        logs.latency_report_job(spark, input_dir, tmp_path)
    ):
        assert server is None and stats == pytest.approx([4, 4.75, 7.9, 8.95, 9.79])
    assert tuples(Store(spark, tmp_path)["latency_coverage"].read()) == [(11, 7)]
    assert tuples(logs.latency_percentiles_approx(spark, input_dir))[0][1:] == (
        4,
        3,
        10,
        10,
        10,
    )


def test_user_details_job_records_build_time(spark, data_dir, tmp_path):
    first_run_rows = tuples(shop.user_details_job(spark, data_dir, tmp_path))
    first_built_at = Store(spark, tmp_path)["user_details"].properties["built_at"]
    assert tuples(shop.user_details_job(spark, data_dir, tmp_path)) == first_run_rows
    assert (
        Store(spark, tmp_path)["user_details"].properties["built_at"] > first_built_at
    )


def test_generation_returns_reply_per_query_and_page(spark, library):
    tasks = {
        "search_tasks": {"ask": "{query_text}|{context_text}"},
        "page_tasks": {"echo": "{page_text}"},
    }
    result_df = assisted.generation_job(
        spark, library, model=make_stub_model(str.upper), **tasks
    )
    assert tuples(result_df.select("task", "subject", "reply")) == [
        ("ask", "search 1", "RED FOX?|THE RED FOX\nRED, RED {0}"),
        ("ask", "search 2", "|"),
        ("echo", "r/f, page 1", "THE RED FOX"),
        ("echo", "r/f, page 2", "RED, RED {0}"),
    ]


def test_chat_model_receives_context_history_and_message(spark, tmp_path):
    # A short synthetic conversation.
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "Bye"),
    ]
    turns = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, (role, text) in enumerate(messages)
    ]
    model = make_stub_model(
        lambda c: f"{c['context']} {len(c['examples'])} {len(c['history'])} {c['message']}"
    )
    input_dir = write_tables(tmp_path, conversations=turns)
    result_df = assisted.chat_reply_job(
        spark, input_dir, model=model, examples=[("a", "b")]
    )
    assert tuples(result_df.select("position", "reply")) == [
        (2, "['Be brief.'] 2 0 Hi"),
        (4, "['Be brief.'] 2 2 Bye"),
    ]


def test_embedding_job_rejects_invalid_vectors(spark, library):
    model = make_stub_model(lambda value: [len(value)] * (1 if value == "fox" else 2))
    result_df = assisted.embedding_job(
        spark, library, text_model=model, picture_model=model, dimension=2
    )
    assert [row[2:] for row in tuples(result_df)] == [
        ("ok", [11, 11], None),
        ("ok", [12, 12], None),
        ("ok", [9, 9], None),
        ("skipped", None, None),
        ("failed", None, "wrong dimension"),
        ("skipped", None, None),
    ]


def test_media_description_selects_prompt_by_mime_type(spark, library):
    model = make_stub_model(lambda parts: f"{parts[1]['text']} {parts[0]['url']}")
    result_df = assisted.media_description_job(spark, library, model=model)
    assert tuples(result_df.select("address", "mime_type", "reply")) == [
        (
            "gs://b/fox.gif",
            "image/png",
            "Describe this picture. https://storage.example/b/fox.gif",
        ),
        ("notes", "application/octet-stream", None),
        ("talk.MP3", "audio/mpeg", "Transcribe this recording. talk.MP3"),
    ]


def test_image_annotation_translates_text_and_records_errors(spark, library):
    # Synthetic replies for the three stub models.
    annotations = {
        "textAnnotations": [{"description": "renard"}],
        "faceAnnotations": [{}],
        "labelAnnotations": [],
    }

    def translate(request):
        return json.dumps(
            {
                "data": {
                    "translations": [
                        {"translatedText": json.loads(request)["q"].upper()}
                    ]
                }
            }
        )

    result_df = assisted.image_annotation_job(
        spark,
        library,
        annotation_model=make_stub_model(
            lambda _: json.dumps({"responses": [annotations]})
        ),
        translation_model=make_stub_model(translate),
        inspection_model=make_stub_model(lambda _: '{"error": {"code": 503}}'),
    )
    assert tuples(
        result_df.select(
            "page_num", "text", "translated_text", "labels", "faces", "errors"
        )
    ) == [
        (1, "renard", "RENARD", [], 1, ['inspection: {"code":503}']),
        (2, None, None, None, None, []),
    ]


def test_stored_vectors_are_written_and_searched_in_small_batches(
    spark, library, monkeypatch
):
    batch_limits = []
    original_replace = StoredTable.replace

    def replace_spy(*args):
        batch_limits.append(spark.conf.get(ARROW_BATCH_BYTES, None))
        return original_replace(*args)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    hits_df = documents.search_stored_vectors(spark, library)
    assert (
        batch_limits == [str(4 * 2**20)] * 3
        and spark.conf.get(ARROW_BATCH_BYTES, None) is None
    )
    assert "MapInArrow" not in get_executed_plan(hits_df) and hits_df.count() == 2
