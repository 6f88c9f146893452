"""Tests for model reply caching, counting calls to a fake model across interrupted runs and input changes."""

import json
import time
import uuid
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sightline.operators.inference import Model, call_model
from sightline.operators.ledger import ReplyLedger
from sightline.plans import assisted, documents
from sightline.search.embedders import Embedder
from sightline.session import create_local_df
from tests.support import collect_records, tuples, write_tables


class ModelCallTracker:
    """Build fake models that log each call to a file, and report the inputs sent since the last check."""

    def __init__(self, folder):
        self.folder, self.seen = folder, set()
        folder.mkdir()

    def model(self, reply_fn, down_after=float("inf"), **model_kwargs):
        folder = self.folder

        def predict(inputs, **options):
            if len(list(folder.iterdir())) >= down_after:
                raise ConnectionError("down")
            (folder / uuid.uuid4().hex).write_text(json.dumps(inputs))
            return [reply_fn(value, **options) for value in inputs]

        return Model(
            lambda: predict, **({"name": "metered", "patience": 1} | model_kwargs)
        )

    def sent(self):
        calls = [
            json.loads(file.read_text())
            for file in set(self.folder.iterdir()) - self.seen
        ]
        self.seen = set(self.folder.iterdir())
        assert all(len(call) <= 5 for call in calls)
        return Counter(value for call in calls for value in call)


@pytest.fixture
def meter(tmp_path):
    return ModelCallTracker(tmp_path / "calls")


@pytest.fixture
def ledger(spark, tmp_path):
    return ReplyLedger(spark, tmp_path / "ledger")


def make_texts_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id int, text string")


def test_interrupted_job_resumes_with_only_uncached_inputs(spark, tmp_path, meter):
    titles = [f"title {n}" for n in range(400)]

    def run_job(name, texts, **model_kwargs):
        rows = [
            {"id": key, "revision": 1, "title": text}
            for key, text in enumerate([*texts, *texts[:50], "", None])
        ]
        model = meter.model(
            str.upper, slice_size=80, workers=1, calls_per_minute=10**6, **model_kwargs
        )
        input_dir = write_tables(tmp_path / name, questions=rows)
        replies_df = assisted.resumable_model_job(
            spark, input_dir, tmp_path, model=model
        )
        assert [row["reply"] for row in collect_records(replies_df, "id")] == [
            *map(str.upper, texts + texts[:50]),
            None,
            None,
        ]

    with pytest.raises((PySparkException, Py4JJavaError), match="down"):
        run_job("old", titles, down_after=45)
    sent_before_failure = meter.sent()
    run_job("old", titles)
    sent_on_resume = meter.sent()
    assert set(sent_before_failure + sent_on_resume) == set(titles) and set(
        sent_on_resume.values()
    ) == {1}
    assert (
        len(sent_before_failure) > 200
        and len(sent_before_failure & sent_on_resume) < 100
    )
    run_job("old", titles)
    assert not meter.sent()
    run_job("edited", ["Title 0", "title 1 ", *titles[2:]])
    assert meter.sent() == {"Title 0": 1, "title 1 ": 1}


def test_cache_key_includes_model_name_and_options(spark, ledger, meter):
    df = make_texts_df(spark, ["a"])
    model = meter.model(lambda text, mark="", end="": text + mark + end)
    variants = [
        model,
        replace(model, name="other"),
        replace(model, options={"mark": "!", "end": "?"}),
    ]
    for variant, expected in zip(variants, ["a", "a", "a!?"], strict=True):
        assert ledger.answer(
            df, "text", variant
        ).first().reply == expected and meter.sent() == {"a": 1}
    assert (
        ledger.answer(df, "text", replace(model, options={"end": "?", "mark": "!"}))
        .first()
        .reply
        == "a!?"
    )
    assert not meter.sent()


def test_failed_call_is_retried_on_next_run(spark, ledger, meter):
    df = make_texts_df(spark, ["1", "x"])
    first_run = tuples(
        ledger.answer(df, "text", meter.model(int), "int").select(
            "status", "reply", "error"
        )
    )
    assert first_run == [
        ("failed", None, "ValueError: invalid literal for int() with base 10: 'x'"),
        ("ok", 1, None),
    ]
    meter.sent()
    retry_df = ledger.answer(df, "text", meter.model(lambda text: 7), "int")
    assert tuples(retry_df) == [
        (0, "1", "ok", 1, None),
        (1, "x", "ok", 7, None),
    ] and meter.sent() == {"x": 1}


def test_rate_limit_is_enforced_across_slices(spark, ledger, meter):
    model = meter.model(
        lambda _: time.time(),
        batch_size=1,
        calls_per_minute=1200,
        workers=2,
        slice_size=20,
    )
    replies_df = ledger.answer(
        make_texts_df(spark, map(str, range(40))), "text", model, "double"
    )
    call_times = np.sort([row["reply"] for row in collect_records(replies_df)])
    assert (call_times[12:] - call_times[:-12]).min() > 0.5


def test_reingesting_unchanged_pages_makes_no_model_calls(spark, tmp_path, meter):
    def write_inputs(name, *texts):
        base_page = {"repo": "r", "file_name": "r/f", "images": [{"img_desc": "b"}]}
        pages = [
            base_page | {"page_num": page_num, "page_text": text}
            for page_num, text in enumerate(texts, 1)
        ]
        return write_tables(
            tmp_path / name,
            doc_pages=pages,
            search_queries=[{"query_id": 1, "query_text": "a"}],
        )

    embedding_kwargs = {
        "model": meter.model(lambda text: [text.count("a"), text.count("b")]),
        "dimension": 2,
    }
    documents.document_ingest_job(
        spark, write_inputs("old", "aaabbbb", "bb"), tmp_path, **embedding_kwargs
    )
    assert meter.sent() == {"aaabbbb": 1, "bb": 1, "b": 1}
    documents.document_ingest_job(
        spark, write_inputs("same", "aaabbbb", "bb"), tmp_path, **embedding_kwargs
    )
    assert not meter.sent()
    hits_df = assisted.model_retrieval_job(
        spark, write_inputs("new", "aaabbbb", "aa"), tmp_path, **embedding_kwargs
    )
    assert tuples(hits_df.select("rank", "kind", "text", "cosine_score")) == [
        (1, "chunk", "aa", 1),
        (2, "chunk", "aaabbbb", pytest.approx(0.6)),
    ]
    assert meter.sent() == {"aa": 1, "a": 1}


def test_persisting_results_requires_model_name(spark, ledger):
    unnamed_model = Model(lambda: list)
    with pytest.raises(ValueError, match="name"):
        Embedder(unnamed_model).check({})
    with pytest.raises(ValueError, match="name"):
        ledger.answer(make_texts_df(spark, ["a"]), "text", unnamed_model)


@pytest.mark.parametrize("name", ["error", "Status", "reply"])
def test_rejects_output_column_name_collision(spark, ledger, meter, name):
    df = make_texts_df(spark, ["a"]).withColumnRenamed("id", name)
    for inference_fn in (call_model, ledger.answer):
        with pytest.raises(ValueError, match="overwrite"):
            inference_fn(df, "text", meter.model(str.upper))
