import numpy as np
import pytest
from pyspark.sql.functions import col, lpad

from sightline.ml.encoding import MAX_INLINE_CATEGORIES, fit_encoding, fit_slot_table
from sightline.ml.linear import NARROW_MODEL_WIDTH, train_classifier, train_regressor
from sightline.ml.metrics import (
    classification_metrics,
    estimated_roc_auc,
    grade_auc,
    regression_metrics,
)
from sightline.ml.text_classifier import train_text_classifier
from sightline.session import create_local_df
from tests.support import pairwise_auc, get_executed_plan, collect_records, tuples


def test_encoding_imputes_numeric_nulls_and_indexes_categories(spark):
    schema = "x int, empty double, flag boolean, name string"
    train_df = create_local_df(
        spark,
        [(1, None, True, "b"), (3, None, False, "B"), (None, None, True, None)],
        schema,
    )
    encoding = fit_encoding(train_df, ["x", "empty", "flag", "name"])
    assert tuples(encoding.slots(spark)) == [
        (0, "flag", "false"),
        (1, "flag", "true"),
        (2, "name", "B"),
        (3, "name", "b"),
        (4, "name", None),
    ]
    test_df = create_local_df(
        spark, [(None, None, None, "unseen"), (9, 1.0, True, None)], schema
    )
    assert tuples(encoding.apply(test_df).select("x", "empty", "active_slots")) == [
        (2, 0, []),
        (9, 1, [1, 4]),
    ]
    slot_table = fit_slot_table(train_df, ["x", "empty", "flag", "name"])
    assert tuples(slot_table.slots) == tuples(encoding.slots(spark))
    assert tuples(slot_table.apply(test_df)) == tuples(encoding.apply(test_df))


def test_encoding_handles_vocabulary_above_inline_limit(spark):
    names = [f"{i:04d}" for i in range(2 * MAX_INLINE_CATEGORIES)] + [None]
    df = create_local_df(spark, zip(names), "name string")
    assert tuples(fit_encoding(df, ["name"]).apply(df)) == [
        (name, [slot]) for slot, name in enumerate(names)
    ]


def test_encoding_rejects_cardinality_above_max_categories(spark):
    df = create_local_df(spark, zip("cccaab"), "name string")
    assert fit_encoding(df, ["name"], max_categories=3).categories == {
        "name": ["a", "b", "c"]
    }
    with pytest.raises(ValueError, match="over 2 categories"):
        fit_encoding(df, ["name"], max_categories=2)


def test_slot_table_indexes_over_a_million_categories(spark):
    df = spark.range(1_100_000).withColumn("name", lpad("id", 7, "0"))
    slot_table = fit_slot_table(df, ["name"])
    assert slot_table.slot_count == 1_100_000
    assert (
        slot_table.apply(df.filter("id % 1000 = 999"))
        .filter("active_slots = array(int(id))")
        .count()
        == 1100
    )


def test_predict_does_not_overwrite_input_columns(spark):
    df = spark.range(40).selectExpr(
        "id / 40 AS probability", "id % 4 = 0 OR id > 30 AS label"
    )
    model = train_classifier(df, "label", ["probability"])
    with pytest.raises(ValueError, match="overwrite"):
        model.predict(df)
    assert tuples(model.predict(df, probability="chance").select(df.columns)) == tuples(
        df
    )
    assert model.evaluate(df).first().scored_rows == 40


def test_log_loss_is_not_clipped_for_extreme_errors(spark):
    model = train_classifier(
        spark.range(40).selectExpr("id AS x", "id % 4 = 0 OR id > 30 AS label"),
        "label",
        ["x"],
    )
    outlier_df = create_local_df(
        spark, [(100_000, False), (1, None)], "x bigint, label boolean"
    )
    log_odds = model.weights.intercept + 100_000 * model.weights.numeric["x"]
    assert tuples(model.log_loss(outlier_df)) == [(1, pytest.approx(log_odds))]


def test_non_convergence_is_flagged_and_logged(spark, caplog):
    df = spark.range(3000).selectExpr(
        "string(id % 300) AS name", "hash(id) % 300 > id % 300 AS label"
    )
    assert not train_classifier(df, "label", ["name"], max_iterations=2).weights.settled
    assert "not settled" in caplog.text


@pytest.mark.parametrize("categories", [3, NARROW_MODEL_WIDTH + 1])
def test_one_categorical_feature_predicts_each_category_rate(spark, categories):
    rates = {f"c{i}" if i else None: (1 + i % 4) / 5 for i in range(categories)}
    rows = [
        (name, "win" if i < 50 * rate else "loss")
        for name, rate in rates.items()
        for i in range(50)
    ]
    df = create_local_df(spark, [*rows, ("c1", None)], "name string, result string")
    model = train_classifier(df, "result", ["name"])
    assert (model.classes, model.training_rows) == (["loss", "win"], len(rows))
    for row in collect_records(model.predict(df.select("name").distinct())):
        assert row["probability"] == pytest.approx(rates[row["name"]], abs=0.005)
        assert row["predicted_result"] == (
            "win" if rates[row["name"]] > 0.5 else "loss"
        )
        assert row["predicted_result_probs"][0] == {
            "label": "win",
            "prob": row["probability"],
        }


def test_classifier_handles_separable_classes_and_extreme_outliers(spark):
    rows = [(float(x), x > 0) for x in range(-200, 200)] + [(1e7, True), (-1e9, False)]
    df = create_local_df(spark, rows, "x double, label boolean")
    assert train_classifier(df, "label", ["x"]).evaluate(df).first().roc_auc == 1


@pytest.mark.parametrize("labels", [[], [1, 1, None], [0, 1, 2]])
def test_training_requires_exactly_two_classes(spark, labels):
    with pytest.raises(ValueError, match="must hold both"):
        train_classifier(
            create_local_df(spark, enumerate(labels), "x int, label int"),
            "label",
            ["x"],
        )


def test_linear_regression_recovers_exact_linear_relationship(spark):
    rows = [
        (x, day, 5, 2.0 * x + {"a": 1, "b": 4}[day]) for x in range(20) for day in "ab"
    ]
    df = create_local_df(spark, rows, "x int, day string, constant int, y double")
    model = train_regressor(df, "y", ["x", "day", "constant"])
    assert model.weights.numeric["x"] == pytest.approx(2, abs=1e-4)
    assert model.evaluate(df).first().rmse < 1e-3


def test_classification_metrics_match_reference_formulas(spark):
    rng = np.random.default_rng(0)
    scores = np.append(rng.random(1500).round(2), [0.5] * 700)
    labels = rng.random(len(scores)) < 0.2 + 0.6 * scores
    rows = [
        *zip(labels.tolist(), scores.tolist(), strict=True),
        (None, 0.3),
        (True, None),
    ]
    actual = classification_metrics(
        create_local_df(spark, rows, "y boolean, p double"), col("y"), col("p")
    ).first()
    predicted = scores > 0.5
    true_positives = (predicted & labels).sum()
    assert actual.asDict() == pytest.approx(
        {
            "scored_rows": len(scores),
            "positives": labels.sum(),
            "precision": true_positives / predicted.sum(),
            "recall": true_positives / labels.sum(),
            "accuracy": (predicted == labels).mean(),
            "f1_score": 2 * true_positives / (predicted.sum() + labels.sum()),
            "log_loss": -np.log(
                np.maximum(np.where(labels, scores, 1 - scores), 1e-15)
            ).mean(),
            "roc_auc": pairwise_auc(scores, labels),
        }
    )


def test_undefined_metrics_are_null_for_empty_or_single_class_input(spark):
    negative_df = create_local_df(spark, [(False, 0.0)], "y boolean, p double")
    y, p = col("y"), col("p")
    assert tuples(classification_metrics(negative_df, y, p)) == [
        (1, 0, None, None, 1, None, 0, None)
    ]
    assert tuples(classification_metrics(negative_df.limit(0), y, p)) == [
        (0, 0, *[None] * 6)
    ]
    assert tuples(regression_metrics(negative_df, p, p + 2)) == [(1, 2, 4, 2, None)]
    assert tuples(regression_metrics(negative_df.limit(0), p, p)) == [(0, *[None] * 4)]


def test_estimated_auc_is_within_tolerance_when_scores_fall_in_one_bin(spark):
    rng = np.random.default_rng(1)
    uniform_scores = rng.random(800)
    labels = (rng.random(800) < uniform_scores).tolist()
    groups = {"spread": uniform_scores, None: 0.3 + uniform_scores * 1e-9}
    rows = [
        (name, *row)
        for name, scores in groups.items()
        for row in zip(labels, scores.tolist(), strict=True)
    ]
    df = create_local_df(
        spark, [*rows, ("lone", True, 0.5)], "name string, y boolean, p double"
    )
    actual = {
        row.name: row.roc_auc
        for row in estimated_roc_auc(df, ["name"], col("y"), col("p")).collect()
    }
    expected_auc = pytest.approx(pairwise_auc(uniform_scores, labels), abs=0.005)
    assert actual == {"spread": expected_auc, None: expected_auc, "lone": None}


def test_auc_grade_lower_bounds_are_exclusive(spark):
    auc_df = create_local_df(spark, zip([0.6, 0.7, 0.8, 0.9, 0.91, None]), "auc double")
    grades = [
        grade for _, grade in tuples(auc_df.withColumn("grade", grade_auc(col("auc"))))
    ]
    assert grades == ["poor", "not great", "decent", "fair", "good", "poor"]


def test_out_of_vocabulary_text_falls_back_to_majority_class(spark):
    examples = [
        ("red apple", "fruit"),
        ("green apple", "fruit"),
        ("red car", "vehicle"),
        ("bus", None),
    ]
    model = train_text_classifier(
        create_local_df(spark, examples, "text string, kind string"), "text", "kind"
    )
    predictions_df = model.predict(
        create_local_df(spark, zip(["A CAR, a car!", "zebra", None]), "text string")
    )
    assert tuples(predictions_df) == [
        ("A CAR, a car!", "vehicle"),
        ("zebra", "fruit"),
        (None, "fruit"),
    ]


def test_rare_word_in_large_vocabulary_determines_label(spark):
    common_df = spark.range(300).selectExpr(
        "array_join(transform(sequence(1, 1000), n -> repeat('w' || (1000 * id + n) || ' ', 2)), '') AS text",
        "string(id % 2) AS kind",
    )
    rare_df = create_local_df(
        spark, [("aardvark", "0"), ("zebra", "1")], "text string, kind string"
    )
    predictions_df = train_text_classifier(
        common_df.union(rare_df), "text", "kind"
    ).predict(rare_df)
    assert tuples(predictions_df) == [("aardvark", "0", "0"), ("zebra", "1", "1")]


def test_common_word_scoring_avoids_shuffle_and_matches_join(spark, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{word}" for word in rng.zipf(1.3, 6)) for _ in range(400)] + [
        None,
        "",
        "?",
        "w1 " * 90_000,
    ]
    rows = [(i, text, f"k{i % 7}" if i < 280 else None) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "id int, text string, kind string")
    model = train_text_classifier(df, "text", "kind")
    predictions_df = model.predict(df)
    assert "Exchange" not in get_executed_plan(predictions_df)
    monkeypatch.setattr("sightline.ml.text_classifier.MOST_COMMON_WORDS", 10)
    assert tuples(model.predict(df)) == tuples(predictions_df)
    monkeypatch.setattr("sightline.ml.text_classifier.collect_if_small", lambda _: None)
    assert tuples(model.predict(df)) == tuples(predictions_df)
