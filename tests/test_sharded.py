"""Tests for logistic regression with weights sharded across executors."""

import numpy as np
from pyspark.ml.classification import LogisticRegression

from sightline.ml.linear import train_classifier
from tests.support import settings, tuples


def test_high_cardinality_training_converges_without_collecting_weights(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError(
            "this solver collects a slope for every category in every pass"
        )

    monkeypatch.setattr(LogisticRegression, "fit", fail_if_called)
    monkeypatch.setattr("sightline.ml.encoding.MAX_CATEGORIES", 10)
    monkeypatch.setattr("sightline.ml.sharded.MOST_SHARD_WEIGHTS", 64)
    feature_exprs = (
        "nullif(string(id % 100), '0') AS home",
        "string(pmod(hash(id, 1), 50)) AS away",
        "id % 7 AS x",
    )
    train_df = spark.range(3000).selectExpr(
        *feature_exprs, "pmod(hash(id), 300) < id % 100 + 5 * (id % 7) AS label"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        model = train_classifier(train_df, "label", ["home", "away", "x"], penalty=2)
    predictions = (
        model.predict(train_df)
        .select(*train_df.columns, "probability")
        .toArrow()
        .to_pandas()
        .fillna("none")
    )
    residuals = predictions["label"] - predictions["probability"]
    assert model.weights.settled and abs(residuals.mean()) < 1e-4
    for feature in ("home", "away"):
        weights = {
            row[1] or "none": row[2]
            for row in tuples(model.weights.joined)
            if row[0] == feature
        }
        residual_sums = residuals.groupby(predictions[feature]).sum()
        assert len(weights) == len(residual_sums) and np.allclose(
            residual_sums / 2, residual_sums.index.map(weights), atol=0.005
        )
