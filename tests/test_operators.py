import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, repeat, spark_partition_id, when

from sightline.operators.chunks import chunk_text
from sightline.operators.inference import Model, call_model
from sightline.operators.joins import find_hot_keys, join_null_safe, lookup_join
from sightline.operators.ledger import call_model_once_per_input
from sightline.operators.measures import Fields, Measure, total, yes_no
from sightline.operators.percentiles import estimated_percentiles, exact_percentiles
from sightline.operators.persisted import get_or_rebuild
from sightline.operators.phrases import count_phrases
from sightline.operators.ranking import top_k_per_group
from sightline.operators.running import with_row_numbers, with_running_sums
from sightline.operators.sizing import BROADCAST_BYTES, BROADCAST_ROWS, collect_if_small
from sightline.session import create_local_df
from sightline.sources.store import StoredTable
from tests.support import (
    LARGE_INPUT_SETTINGS,
    peak_megabytes,
    get_executed_plan,
    collect_records,
    settings,
    capture_map_in_arrow_function,
    tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_mitigates_skew_and_matches_plain_join(spark, how):
    join_key = when(col("id") < 3000, 7).when(col("id") >= 5000, col("id") % 400)
    facts_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(300).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, LARGE_INPUT_SETTINGS | NO_COALESCE_SETTINGS):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], how, hot_rows=50)
        assert tuples(joined_df) == tuples(facts_df.join(lookup_df, "key", how))
        assert largest_partition_fraction(joined_df) < 0.3


def test_every_hot_key_is_split(spark):
    facts_df = spark.range(61_000).withColumn(
        "key", expr("if(id < 60000, id % 200, id)")
    )
    assert (
        tuples(find_hot_keys(facts_df, ["key"], hot_rows=100).select("pieces"))
        == [(3,)] * 200
    )


def test_small_file_with_large_values_is_not_broadcast(spark, tmp_path):
    spark.range(2000).withColumn("text", repeat(lit("x"), 50_000)).write.parquet(
        str(tmp_path / "table")
    )
    lookup_df = spark.read.parquet(str(tmp_path / "table"))
    assert "Broadcast" not in get_executed_plan(
        lookup_join(spark.range(10**7), lookup_df, ["id"])
    )
    assert "Broadcast" in get_executed_plan(
        lookup_join(spark.range(10**7), lookup_df.drop("text"), ["id"])
    )


def test_table_with_too_many_files_to_estimate_size_is_not_broadcast(spark, tmp_path):
    spark.range(40, numPartitions=40).selectExpr(
        "id", "repeat('x', 100000) AS text"
    ).write.parquet(f"{tmp_path}/t")
    assert "Broadcast" not in get_executed_plan(
        lookup_join(
            spark.range(5), spark.read.parquet(f"{tmp_path}/t"), ["id"], "inner"
        )
    )


def test_null_safe_join_matches_null_with_null(spark):
    left_df = create_local_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_local_df(spark, [(None, 3)], "key string, y int")
    assert tuples(join_null_safe(left_df, right_df, ["key"], "left")) == [
        ("a", 2, None),
        (None, 1, 3),
    ]


def test_running_sums_are_exact_and_split_hot_key_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["b", None]), position, rng.choice([None, 1, 5]))
        for position in range(2000)
    ]
    df = create_local_df(spark, rows, "key string, place int, amount int")
    with settings(spark, NO_COALESCE_SETTINGS):
        sums_df = with_running_sums(df, ["key"], ["place"], {"amount": col("amount")})
        actual = collect_records(
            sums_df.withColumn("task", spark_partition_id()), "place"
        )
    running_totals = Counter()
    for row in actual:
        assert row["amount_before"] == running_totals[row["key"]]
        running_totals[row["key"]] += row["amount"] or 0
    assert len(actual) == len(rows) and all(
        row["amount_total"] == running_totals[row["key"]] for row in actual
    )
    assert len({row["task"] for row in actual if row["key"] == "hot"}) >= 3


def test_row_numbers_without_partition_keys(spark):
    numbered_df = with_row_numbers(spark.range(1000), [], [desc("id")])
    assert tuples(numbered_df) == [(i, 1000 - i) for i in range(1000)]
    assert with_row_numbers(spark.range(0), [], ["id"]).count() == 0


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 2
    )
    assert tuples(top_k_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "few": [1.0, 2.0, 3.0, 10.0],
        "one": [4.0],
        None: rng.lognormal(size=3000).round(2).tolist(),
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    df = create_local_df(spark, rows, "key string, value double")
    percentiles = [0, 75, 99, 100]
    exact = {
        key: stats
        for key, *stats in exact_percentiles(
            df, ["key"], "value", percentiles
        ).collect()
    }
    approx = {
        key: stats
        for key, *stats in estimated_percentiles(
            df, ["key"], "value", percentiles
        ).collect()
    }
    assert exact.keys() == approx.keys() == groups.keys()
    for key, values in groups.items():
        assert exact[key] == pytest.approx(
            [len(values), *np.percentile(values, percentiles)]
        )
    assert (
        np.percentile(groups[None], 74.8)
        <= approx[None][2]
        <= np.percentile(groups[None], 75.2)
    )


def test_collect_if_small_returns_none_above_broadcast_limits(spark):
    with settings(spark, {BROADCAST_ROWS: "10"}):
        assert collect_if_small(spark.range(10)).num_rows == 10
        assert collect_if_small(spark.range(11)) is None
    with settings(spark, {BROADCAST_BYTES: "16"}):
        assert collect_if_small(spark.range(10)) is None


def test_chunks_reassemble_to_original_text(spark):
    lengths = [1, 2, 10, 11, 18, 19, 513, 514, 515, 1500]
    texts = {
        length: "".join(random.Random(length).choices("aé𠮷 \n", k=length))
        for length in lengths
    }
    df = create_local_df(
        spark, [*texts.items(), (0, ""), (-1, None)], "key int, text string"
    )
    chunks_by_key = defaultdict(list)
    for key, chunk_number, chunk in (
        chunk_text(df, "text", size=10, overlap=2).orderBy("chunk_number").collect()
    ):
        assert (
            chunk_number == len(chunks_by_key[key]) + 1
            and chunk == texts[key][8 * (chunk_number - 1) :][:10]
        )
        chunks_by_key[key].append(chunk)
    assert {
        key: chunks[0] + "".join(chunk[2:] for chunk in chunks[1:])
        for key, chunks in chunks_by_key.items()
    } == texts
    assert all(
        len(chunk) > 2 for chunks in chunks_by_key.values() for chunk in chunks[1:]
    )


def test_phrase_counts_match_brute_force_for_any_phrase_length(spark, any_size):
    rng = random.Random(1)
    tokens_by_key = {
        key: rng.choices("ab", k=length)
        for key, length in enumerate([0, 1, 2, 7, 300, 300])
    }
    phrases = {
        tuple(rng.choices("ab", k=length)) for length in range(1, 10) for _ in range(4)
    }
    phrases |= {tuple(tokens_by_key[4][100:140]), ("a",) * 7}
    expected = Counter(
        (key, " ".join(phrase), "T")
        for key, tokens in tokens_by_key.items()
        for phrase in phrases
        for start in range(len(tokens))
        if tuple(tokens[start : start + len(phrase)]) == phrase
    )
    pages = [
        (key, ", ".join(tokens).upper()) for key, tokens in tokens_by_key.items()
    ] + [(9, None)]
    phrase_rows = [(sep.join(phrase), "T") for phrase in phrases for sep in " -"] + [
        ("?", "T"),
        (None, "T"),
    ]
    counts_df = count_phrases(
        create_local_df(spark, pages, "key int, text string"),
        ["key"],
        "text",
        create_local_df(spark, phrase_rows, "phrase string, kind string"),
    )
    assert tuples(counts_df) == sorted((*key, count) for key, count in expected.items())


def test_filtered_measure_does_not_drop_rows(spark):
    sales_df = create_local_df(
        spark,
        [("x", "Search", 2), ("x", None, 3), ("y", "search", 5)],
        "k string, via string, v int",
    )
    fields = Fields(
        {"source": col("via"), "searched": yes_no(col("source") == "Search")}
    ) | Fields(
        measures={
            "all": Measure(total, col("v")),
            "found": Measure(total, col("v"), {"searched": "Yes"}),
        }
    )
    assert tuples(fields.summarize(sales_df, ["k"], ["all", "found"])) == [
        ("x", 5, 2),
        ("y", 5, 0),
    ]
    assert tuples(fields.summarize(sales_df, ["searched"], ["all"])) == [
        ("No", 8),
        ("Yes", 2),
    ]


def test_persisted_table_is_rebuilt_only_when_stale(spark, tmp_path):
    def request_table(num_rows, hours):
        source_df = spark.range(num_rows)
        now = datetime(2024, 1, 1) + timedelta(hours=hours)
        result = get_or_rebuild(
            StoredTable(spark, tmp_path),
            lambda: source_df,
            timedelta(hours=24),
            source_df.agg(F.count("*")),
            now,
        )
        return result.rebuilt, result.rows.count()

    actual = [
        request_table(*args) for args in [(2, 0), (2, 1), (3, 2), (3, 26), (3, 26.1)]
    ]
    assert actual == [(True, 2), (False, 2), (True, 3), (False, 3), (True, 3)]


def test_invalid_input_fails_only_its_own_row(spark):
    def to_uppercase(texts, mark):
        if len(texts) > 3 or "" in texts:
            raise ValueError("refused")
        return [text.upper() + mark for text in texts]

    texts = ["a", "", "b", None, "c", "", "d", "e"]
    df = create_local_df(spark, enumerate(texts), "id int, text string").coalesce(1)
    actual = collect_records(
        call_model(
            df, "text", Model(lambda: to_uppercase, {"mark": "!"}, batch_size=3)
        ),
        "id",
    )
    assert [row["reply"] for row in actual] == [
        text.upper() + "!" if text else None for text in texts
    ]
    assert [row["status"] for row in actual][:4] == ["ok", "failed", "ok", "skipped"]
    assert [row["error"] for row in actual][:4] == [
        None,
        "ValueError: refused",
        None,
        None,
    ]


def test_reply_type_mismatch_fails_only_its_own_row(spark):
    model = Model(
        lambda: lambda numbers: ["oops" if number == 1 else 0.5 for number in numbers]
    )
    replies_df = call_model(spark.range(3, numPartitions=1), "id", model, "double")
    assert [row.status for row in replies_df.collect()] == ["ok", "failed", "ok"]


def test_rate_limit_is_enforced_across_tasks(spark):
    model = Model(
        lambda: lambda inputs: [time.time()] * len(inputs),
        batch_size=1,
        calls_per_minute=1200,
        workers=4,
    )
    call_times = sorted(
        row.reply
        for row in call_model(spark.range(24), "id", model, "double").collect()
    )
    assert call_times[-1] - call_times[0] >= 0.95 * (24 - model.workers) * 60 / 1200


def test_transient_failure_is_retried(spark):
    def load_model():
        failures = iter([True, True])
        return lambda inputs: [] if next(failures, False) else ["fine"]

    def get_status(max_attempts):
        return (
            call_model(
                spark.range(1),
                "id",
                Model(load_model, attempts=max_attempts, retry_seconds=0),
            )
            .first()
            .status
        )

    assert (get_status(2), get_status(3)) == ("failed", "ok")


def test_outage_retries_full_batch_and_fails_job_when_retries_are_exhausted(spark):
    def load_model():
        batch_sizes = []

        def predict(inputs):
            batch_sizes.append(len(inputs))
            if len(batch_sizes) < 3:
                raise ConnectionError("over quota")
            return [str(batch_sizes)] * len(inputs)

        return predict

    def run_inference(max_attempts):
        return call_model(
            spark.range(5, numPartitions=1),
            "id",
            Model(load_model, retry_seconds=0, patience=max_attempts),
        )

    assert {row.reply for row in run_inference(3).collect()} == {"[5, 5, 5]"}
    with pytest.raises(PythonException, match="over quota"):
        run_inference(2).collect()


def test_inputs_are_deduplicated_before_model_call(spark):
    model = Model(lambda: lambda texts: [f"{text} {random.random()}" for text in texts])
    df = create_local_df(spark, [("a",)] * 20 + [("b",), (None,)], "text string")
    replies_df = call_model_once_per_input(df, "text", model)
    assert replies_df.count() == 22
    assert [(text, status) for text, status, _, _ in tuples(replies_df.distinct())] == [
        ("a", "ok"),
        ("b", "ok"),
        (None, "skipped"),
    ]


def test_large_replies_are_yielded_in_small_batches_without_extra_calls(spark):
    batch_sizes = []

    def embed(numbers):
        batch_sizes.append(len(numbers))
        return [np.full(1408, number, np.float32) for number in numbers]

    map_fn = capture_map_in_arrow_function(
        lambda: call_model(spark.range(1), "id", Model(lambda: embed), "array<float>")
    )
    numbers = [number if number % 3 else None for number in range(6000)]
    batch = pa.record_batch({"id": numbers})
    assert (
        peak_megabytes(lambda: map_fn(iter([batch]))) < 5 and batch_sizes == [5] * 800
    )
    replies = pa.Table.from_batches(map_fn(iter([batch])))["reply"]
    assert [
        reply[0].as_py() if reply.is_valid else None for reply in replies
    ] == numbers
