import math
from collections import Counter, defaultdict
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sightline.llm.quality import evaluate_quality, fit_bands, measure_quality
from sightline.llm.queries import FERTILITY_VOCABULARIES, quality_verdicts
from sightline.llm.text_measures import COUNT_COLUMNS, FERTILITY_COLUMNS, measure_texts
from sightline.llm.vocabularies import load_vocabulary, vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, sql_to_pandas, collect_records, sql, tuples

BASE_COUNTS_SQL = files("sightline.llm").joinpath("base_quality_counts.sql").read_text()
TO_ETHIOPIC = {
    letter: 0x1200 + letter - ord("a") for letter in range(ord("a"), ord("z") + 1)
}


def make_corrupted_text(seed, num_words):
    """Generate synthetic corrupted text by appending symbols to every word."""
    return " ".join(
        f"{word}{'*$#|'[n % 4]}{'%&~'[n % 3]}^"
        for n, word in enumerate(prose(seed, num_words).split())
    )


def entropy(ids):
    return -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )


def reference_keep_flags(rows):
    """Yield the expected keep flag for each row, using band arrays indexed by metric and vocabulary."""

    def get_metrics(row):
        return np.array(
            [row["chars_per_token"], row["fallback_share"], row["window_entropy"]]
        )

    metrics_by_group, bands = defaultdict(dict), {}
    for row in (
        row for row in rows if not row["base_failed"] and row["script"] != "NONE"
    ):
        for group in ("NONE", row["script"], (row["script"], row["lang"])):
            metrics_by_group[group][repr(row | {"doc_id": None})] = (
                np.floor(1000 * get_metrics(row) + 0.5) / 1000
            )
    for group, group_metrics in metrics_by_group.items():
        q1, median, q3 = np.percentile(
            list(group_metrics.values()), [25, 50, 75], axis=0
        )
        half_width = np.maximum(
            3 * (q3 - q1) / 1.349, [0.15 * median[0], [0.1] * 2, [0.2] * 2]
        )
        bands[group] = len(group_metrics), np.array(
            [median - half_width, median + half_width]
        )
    for row in rows:
        chars, fallback, window_entropy = get_metrics(row)
        limits = np.array(
            [
                np.zeros((3, 2)),
                [[12, 12], np.where(fallback == min(fallback), 0.5, 1), [0, 0]],
            ]
        )
        for group, half_life in ((row["script"], 1), ((row["script"], row["lang"]), 8)):
            count, band = bands.get(group, (1, limits))
            limits = band + 0.5 ** ((count - 1) / half_life) * (limits - band)
        low, high = limits
        in_band = [
            low[0] <= chars,
            chars <= np.minimum(high[0], 12),
            fallback <= high[1],
            window_entropy >= low[2],
        ]
        yield not row["base_failed"] and np.all(in_band) and min(
            row["token_entropy"]
        ) >= 3


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [
        load_vocabulary(spark, vocabulary_path(name)) for name in FERTILITY_VOCABULARIES
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaé#<   \n\n\t\x0b\x0c\r\x1c\xa0", max_size=40),
        min_size=1,
        max_size=12,
    )
)
def test_counts_match_sql_on_random_texts(vocabularies, texts):
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    expected = (
        connection.sql(BASE_COUNTS_SQL)
        .to_arrow_table()
        .sort_by("doc_id")
        .select(COUNT_COLUMNS)
        .to_pydict()
    )
    metrics = measure_texts(pa.array(texts), vocabularies)
    assert {name: metrics[name].tolist() for name in COUNT_COLUMNS} == expected


def test_fertility_metrics_match_reference(odd_docs, vocabularies):
    model = SentencePieceProcessor(
        model_file=vocabulary_path(FERTILITY_VOCABULARIES[0])
    )
    metrics_by_id = {
        row["doc_id"]: row
        for row in collect_records(measure_quality(odd_docs, vocabularies))
    }
    for doc_id, text, *_ in EDGE_CASE_ROWS[2:7]:
        ids = model.encode(text)
        window_entropies = [
            entropy(ids[: start + 48][-48:])
            for start in range(0, len(ids), 48)
            if len(ids) >= 48
        ]
        expected = (
            len(text) / len(ids),
            np.mean(model.is_byte(ids)),
            entropy(ids),
            np.mean(window_entropies or 0),
        )
        assert [
            metrics_by_id[doc_id][name][0] for name in FERTILITY_COLUMNS
        ] == pytest.approx(expected)
    assert [metrics_by_id[doc_id]["script"] for doc_id in (1, 3, 4)] == [
        "NONE",
        "NONE",
        "LATIN",
    ]


def test_bands_are_fitted_per_language_and_script(spark, vocabularies, any_size):
    def make_fragmented_text(seed):
        return "_".join(prose(seed, 40)).replace("e", " ")

    inliers = [(n, prose(n, 70), "aa") for n in range(60)] + [
        (100 + n, make_fragmented_text(n), "bb") for n in range(60)
    ]
    inliers += [
        (200 + n, prose(n, 70).translate(TO_ETHIOPIC), f"rare{n}") for n in range(40)
    ]
    mixed_script = f"{prose(1, 45)} {prose(2, 25).translate(TO_ETHIOPIC)}"
    outliers = [
        (900, make_fragmented_text(900), "aa"),
        (901, mixed_script, "aa"),
        (902, " | ".join(prose(3, 55).split()), "aa"),
    ]
    verdicts = evaluate_quality(documents(spark, inliers + outliers), vocabularies)
    rejected = dict(
        verdicts.where("NOT kept AND NOT base_failed")
        .select("doc_id", "out_of_band")
        .collect()
    )
    assert rejected.keys() == {900, 901, 902}
    assert (
        "chars_per_token" in rejected[900]
        and "fallback_share" in rejected[901]
        and "token_entropy" in rejected[902]
    )

    baseline_bands = fit_bands(measure_quality(documents(spark, inliers), vocabularies))
    assert (
        evaluate_quality(documents(spark, outliers), vocabularies, bands=baseline_bands)
        .where("kept")
        .isEmpty()
    )


def test_bands_apply_to_rare_lengths_and_scripts(spark, vocabularies, any_size):
    clean = [(n, prose(n, 300), "aa") for n in range(40)] + [
        (50, prose(50, 8000), "aa"),
        (51, prose(51, 55), "aa"),
    ]
    clean += [(60 + n, prose(n, 70).translate(TO_ETHIOPIC), "bb") for n in range(8)]
    outliers = [
        (900, make_corrupted_text(900, 8000), "aa"),
        (901, make_corrupted_text(901, 55), "aa"),
        (902, make_corrupted_text(902, 2000), "cc"),
    ]
    outliers += [(903, make_corrupted_text(903, 70).translate(TO_ETHIOPIC), "bb")]
    outliers += [(904, " ".join(chr(0xA000 + n) * 3 for n in range(80)), "aa")]
    outliers += [(905, " ".join(f"{n * 7919}{'*$#|'[n % 4]}" for n in range(80)), None)]
    verdicts = evaluate_quality(documents(spark, clean + outliers), vocabularies)
    assert tuples(verdicts.where("NOT kept").select("doc_id", "base_failed")) == [
        (row[0], False) for row in outliers
    ]
    rows = collect_records(verdicts)
    assert [row["kept"] for row in rows] == list(reference_keep_flags(rows))


@pytest.mark.parametrize("flood", [29, 30, 100])
def test_bands_are_robust_to_frequent_and_isolated_outliers(spark, vocabularies, flood):
    rows = [(n, prose(n, 100)) for n in range(500)] + [
        (1000 + n, make_corrupted_text(n, 1500)) for n in range(flood)
    ]
    rows += [(2000, " ".join(chr(0xA000 + n) * 3 for n in range(80)), "alone")]
    kept_ids = {
        row.doc_id
        for row in evaluate_quality(documents(spark, rows), vocabularies)
        .where("kept")
        .collect()
    }
    assert kept_ids <= set(range(500)) and len(kept_ids) >= 495


def test_rejects_low_entropy_text_among_few_short_documents(spark, vocabularies):
    clean = [(n, prose(n, 150)) for n in range(40)] + [
        (n, prose(n, 60)) for n in range(40, 46)
    ]
    # The corrupted text is synthetic test data.
    verdicts = evaluate_quality(
        documents(spark, [*clean, (900, " | ".join(prose(3, 55).split()))]),
        vocabularies,
    )
    rejected = dict(
        verdicts.where("NOT kept").select("doc_id", "out_of_band").collect()
    )
    assert rejected.keys() == {900} and "token_entropy" in rejected[900]


def test_edge_case_rows_use_fixed_thresholds(odd_docs, no_docs, vocabularies):
    verdicts = tuples(evaluate_quality(odd_docs, vocabularies).select("doc_id", "kept"))
    assert Counter(verdicts) == Counter(
        (doc_id, len((text or "").split()) >= 50) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert evaluate_quality(no_docs, vocabularies).isEmpty()


def test_sample_counts_match_sql_and_verdicts_agree_with_labels(spark, data_dir):
    verdicts = quality_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        sql(data_dir, BASE_COUNTS_SQL),
    )
    rows = collect_records(verdicts)
    assert [row["kept"] for row in rows] == list(reference_keep_flags(rows))
    labelled_pdf = (
        verdicts.toArrow().to_pandas().merge(sql_to_pandas(data_dir, "FROM labels"))
    )
    keep_rate = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] > 0.98
        and keep_rate[0] < 0.4
        and not labelled_pdf.kept[labelled_pdf.base_failed].any()
    )
