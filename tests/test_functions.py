import base64
import json
import math
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit, when

from sightline.functions import dates, media, money, splits, text, vectors
from sightline.functions.pitch import Pitch
from sightline.functions.replies import cast_to_schema, with_parsed_json
from sightline.session import create_local_df
from tests.support import collect_records, word_cosine, word_counts


def apply_to_values(spark, column_fn, values, value_type="string"):
    df = create_local_df(spark, enumerate(values), f"place int, value {value_type}")
    return [
        row["result"]
        for row in collect_records(
            df.withColumn("result", column_fn(col("value"))), "place"
        )
    ]


def to_timestamp_ntz(column):
    return column.cast("timestamp_ntz")


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_times = ["2015-03-08 02:30:00.25"]
    assert apply_to_values(
        spark, lambda v: dates.format_timestamp(to_timestamp_ntz(v)), gap_times
    ) == ["2015-03-08 02:30:00"]
    assert apply_to_values(
        spark, lambda v: dates.month_start(to_timestamp_ntz(v)), gap_times
    ) == [date(2015, 3, 1)]
    start = to_timestamp_ntz(lit("2015-03-08 01:30:00"))
    assert apply_to_values(
        spark, lambda v: dates.seconds_between(start, to_timestamp_ntz(v)), gap_times
    ) == [3600]


def test_seconds_between_truncates_fractional_seconds(spark):
    start = to_timestamp_ntz(lit("2015-01-01 00:00:00.9"))
    ends = [
        "2015-01-01 00:00:01.1",
        "2015-01-01 00:00:01.9",
        "2015-01-01 00:00:02.89",
        None,
    ]
    assert apply_to_values(
        spark, lambda v: dates.seconds_between(start, to_timestamp_ntz(v)), ends
    ) == [0, 1, 1, None]


def test_weekday_names_start_on_sunday(spark):
    week = [f"2015-03-{day:02d} 23:59:59" for day in range(1, 8)]
    assert (
        apply_to_values(spark, lambda v: dates.weekday_name(to_timestamp_ntz(v)), week)
        == dates.WEEKDAY_NAMES
    )


def test_money_rounds_half_away_from_zero(spark):
    formatted = apply_to_values(
        spark,
        lambda v: money.dollars(money.round_to_cents(v)),
        [2.5, -11.5, -0.49, 12345.0],
        "double",
    )
    assert formatted == ["$3", "-$12", "$0", "$12,345"]
    amounts = apply_to_values(
        spark, money.from_micros, [1_005_000, -1_005_000, 4_999, 2**62], "bigint"
    )
    assert list(map(str, amounts)) == ["1.01", "-1.01", "0.00", "4611686018427.39"]


def test_train_test_split_depends_only_on_key_and_seed(spark):
    def get_test_keys(df, seed=42):
        return {
            row.id
            for row in df.filter(
                splits.train_test_split(col("id"), seed=seed) == "test"
            ).collect()
        }

    test_keys = get_test_keys(spark.range(10_000))
    assert abs(len(test_keys) / 10_000 - 0.2) <= 0.016
    assert get_test_keys(spark.range(500).repartition(7)) == {
        key for key in test_keys if key < 500
    }
    assert get_test_keys(spark.range(10_000), seed=1) != test_keys


def test_shot_functions_match_in_sql_and_dataframe_api(spark):
    pitch = Pitch()
    pitch.register(spark)
    positions_df = create_local_df(
        spark, [(100, 45), (90, 45), (70, 10), (None, 5)], "x bigint, y bigint"
    )
    sql_rows = positions_df.selectExpr(
        "shot_distance(x, y)", "shot_angle(x, y)"
    ).collect()
    assert (
        sql_rows
        == positions_df.select(
            pitch.shot_distance("x", "y"), pitch.shot_angle("x", "y")
        ).collect()
    )
    assert sql_rows[0] == (0, 180)
    assert sql_rows[1] == pytest.approx(
        (10.9, math.degrees(2 * math.atan(3.66 / 10.9)))
    )
    assert sql_rows[3] == (None, None)


def test_vector_validation_reports_failure_reason(spark):
    cases = [
        [1, 2],
        [0, 0],
        None,
        [1],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    assert apply_to_values(
        spark, lambda v: vectors.vector_defect(v, 2), cases, "array<float>"
    ) == [
        None,
        None,
        "missing vector",
        "wrong dimension",
        "null element",
        *["not finite"] * 3,
    ]
    is_nonzero = apply_to_values(
        spark,
        lambda v: vectors.is_nonzero_vector(v, 2),
        [*cases, [-0.0, 0], [0, -1]],
        "array<float>",
    )
    assert is_nonzero == [True, *[False] * 8, True]


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.none() | strategies.text(), min_size=1),
    strategies.integers(0, 2),
)
def test_batch_word_counts_match_per_text_counts(texts, padding):
    result = text.count_words(
        pa.array(["ignored"] * padding + texts, pa.string()).slice(padding)
    )
    for row_index, value in enumerate(texts):
        mask = result.rows == row_index
        actual = dict(
            zip(
                result.vocabulary.take(result.words[mask]).to_pylist(),
                result.counts[mask],
                strict=True,
            )
        )
        assert actual == word_counts(value)


def test_tokenizer_preserves_accents_and_non_latin_scripts(spark):
    texts = ["Réva,x86_ÉA 森川語 🙂𠮷", None, "?!", ""]
    assert apply_to_values(spark, text.words, texts) == [
        ["réva", "x86", "éa", "森川語", "𠮷"],
        [],
        [],
        [],
    ]


def test_hashed_vectors_approximate_word_count_cosine_similarity(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{word}" for word in rng.zipf(1.3, 12)) for _ in range(60)]
    *hashed_vectors, base_vector, reordered_vector, no_words_vector, null_vector = (
        apply_to_values(
            spark, text.hashed_word_vector, [*texts, "a b b", "B, a: b!", "...", None]
        )
    )
    assert (
        base_vector == reordered_vector
        and no_words_vector is None
        and null_vector is None
    )
    assert (
        np.allclose(np.linalg.norm(hashed_vectors, axis=1), 1, atol=1e-5)
        and len(base_vector) == 768
    )
    errors = [
        abs(
            np.dot(hashed_vectors[a], hashed_vectors[b])
            - word_cosine(word_counts(texts[a]), word_counts(texts[b]))
        )
        for a, b in combinations(range(len(texts)), 2)
    ]
    assert np.mean(errors) < 0.04


def test_templates_insert_values_literally(spark):
    rendered = apply_to_values(
        spark,
        lambda v: text.render_template("{{{value}}} {other}", other=lit(1)),
        ["%s {other}", None],
    )
    assert rendered == ["{%s {other}} 1", "{} 1"]


def test_base64_has_no_line_breaks(spark):
    content = bytes(range(256))
    assert apply_to_values(spark, media.base64_text, [content], "binary") == [
        base64.b64encode(content).decode()
    ]


def test_detects_mime_type_from_extension_and_magic_bytes(spark):
    paths = ["a.b/c.JPeG", "png", "a.png\n", "a.png/b", None]
    assert apply_to_values(spark, media.media_type_of_address, paths) == [
        "image/jpeg",
        *[media.DEFAULT_MIME_TYPE] * 4,
    ]
    contents = [b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff\x00", b"\x89PNG", b""]
    mime_types = apply_to_values(spark, media.media_type_of_bytes, contents, "binary")
    assert mime_types == ["image/png", "image/jpeg", *[media.DEFAULT_MIME_TYPE] * 2]


def parse_bodies(spark, bodies, schema):
    parsed_df = with_parsed_json(
        create_local_df(spark, enumerate(bodies), "place int, body string")
    )
    reply = when(col("json").isNotNull(), cast_to_schema(col("json"), schema))
    return [
        row["reply"]
        for row in collect_records(
            parsed_df.select("place", reply.alias("reply")), "place"
        )
    ]


def test_reply_must_be_single_complete_json_object_or_array(spark):
    # Synthetic replies that are deliberately malformed.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += ['{"a":1},"end of reply 5f0c1d"', '{"a":1},"end of reply 5f0c1d"]']
    assert (
        parse_bodies(spark, [*malformed, "7", '"a"', "", None], "struct<a: int>")
        == [None] * 13
    )
    assert (
        parse_bodies(spark, ['\n{"a":\n 1} ', '{"a": 0, "a": 1}'], "struct<a: int>")
        == [{"a": 1}] * 2
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = json.dumps(
        [
            {"n": "1", "s": 2, "b": True},
            5,
            {"n": 1.5, "s": 'say "x"\n', "b": "true"},
            {"n": 3},
        ]
    )
    assert parse_bodies(
        spark, [body], "array<struct<n: int, s: string, b: boolean>>"
    ) == [
        [
            {"n": None, "s": None, "b": True},
            {"n": None, "s": None, "b": None},
            {"n": None, "s": 'say "x"\n', "b": None},
            {"n": 3, "s": None, "b": None},
        ]
    ]
