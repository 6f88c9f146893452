"""Tests that compare per-category weights, fitted as a DataFrame, with reference loss minimisers."""

import numpy as np
import pandas as pd
import pytest

from sightline.ml import effects
from sightline.ml.effects import with_category_effects
from sightline.ml.encoding import Encoding
from sightline.ml.linear import Classifier, Weights
from sightline.session import create_local_df
from sightline.sources.tables import read_table
from tests.support import losing_shuffles, sigmoid, tuples

# Base classifier whose log-odds equal column x.
BASE_CLASSIFIER = Classifier(
    "label",
    "int",
    [0, 1],
    Weights(Encoding({"x": 0.0}, {"x": 1.0}, {}, 0), 0.0, {"x": 1.0}, {}),
)
SCHEMA = "name string, x double, label int"


def grid_search_weight(log_odds, labels, penalty):
    """Find the weight that minimises the penalised loss by coarse-to-fine grid search on the unbinned rows."""
    signs = np.where(np.asarray(labels, bool), -1, 1)
    best_weight = 0.0
    for step in 10.0 ** np.arange(1, -7, -1):
        grid = best_weight + step * np.arange(-10, 11)
        losses = (
            np.logaddexp(0, signs * (np.asarray(log_odds) + grid[:, None])).sum(axis=1)
            + penalty * grid**2 / 2
        )
        best_weight = grid[losses.argmin()]
    return best_weight


def grid_search_effects(pdf, category_col, log_odds_col, penalty=1.0):
    groups = pdf.groupby(pdf[category_col].fillna("<null>"))
    return {
        category: grid_search_weight(group[log_odds_col], group.label, penalty)
        for category, group in groups
    }


def dense_newton_effects(pdf, category_cols, log_odds_col, penalty=1.0):
    """Fit category effects with Newton's method on a dense one-hot encoding of all ``category_cols``."""
    one_hot = pd.concat(
        {name: pd.get_dummies(pdf[name].fillna("<null>")) for name in category_cols},
        axis=1,
    )
    features = one_hot.to_numpy(float)
    weights = np.zeros(one_hot.shape[1])
    for _ in range(8):
        probs = sigmoid(pdf[log_odds_col].to_numpy() + features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (pdf.label.to_numpy() - probs) - penalty * weights
        )
    return dict(zip(one_hot, weights, strict=True))


def collect_weights_by_input(weights):
    return {
        (name, category): weight
        for name, category, weight in tuples(weights.joined.fillna("<null>"))
    }


def collect_effects(model):
    return dict(
        tuples(
            model.weights.joined.selectExpr("coalesce(category, '<null>')", "weight")
        )
    )


@pytest.mark.parametrize("penalty", [0.01, 5])
def test_weights_minimise_loss_and_skewed_category_has_bounded_bins(spark, penalty):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', nullif(string(int(sqrt(id))), '7')) AS name",
        "pmod(hash(id), 60000) / 10000 - 3 AS x",
        "int(pmod(hash(id, 1), 180) < sqrt(id)) AS label",
    )
    expected = grid_search_effects(df.toArrow().to_pandas(), "name", "x", penalty)
    assert collect_effects(
        with_category_effects(BASE_CLASSIFIER, df, "name", penalty)
    ) == pytest.approx(expected, abs=1e-4)
    aggregated_df = effects._aggregate_by_categories(
        BASE_CLASSIFIER, df, {"name": "name"}
    )
    assert (
        aggregated_df.where("name.category = 'hot'").count()
        <= 6 * effects.BINS_PER_UNIT
    )


def test_correlated_features_converge_to_dense_fit_weights(spark):
    df = spark.range(0, 900, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS weight",
        "if(id % 4 = 0, pmod(hash(id), 5), nullif(id % 5, 1)) AS pattern",
        "id % 7 < 2 AS bin",
        "pmod(hash(id, 1), 3) - 2D AS x",
        "int(pmod(hash(id, 2), 60) < id % 50) AS label",
    )
    columns = ["weight", "pattern", "bin"]
    pdf = (
        df.withColumns({name: df[name].cast("string") for name in columns})
        .toArrow()
        .to_pandas()
    )
    expected = dense_newton_effects(pdf, columns, "x", penalty=60)
    one_sweep, converged = (
        with_category_effects(BASE_CLASSIFIER, df, columns, 60, max_sweeps=n).weights
        for n in (1, 30)
    )
    assert converged.settled and collect_weights_by_input(converged) == pytest.approx(
        expected, abs=0.002
    )
    assert not one_sweep.settled and collect_weights_by_input(
        one_sweep
    ) != pytest.approx(expected, abs=0.05)


def test_empty_input_yields_no_weights_and_invalid_arguments_raise(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    model = with_category_effects(BASE_CLASSIFIER, empty_df, "name")
    assert collect_effects(model) == {}
    with pytest.raises(ValueError, match="already has"):
        with_category_effects(model, empty_df, "name")
    with pytest.raises(ValueError, match="positive penalty"):
        with_category_effects(BASE_CLASSIFIER, empty_df, "name", 0)
    with pytest.raises(ValueError, match="at least one input"):
        with_category_effects(BASE_CLASSIFIER, empty_df, [])
    joint_model = with_category_effects(
        BASE_CLASSIFIER, empty_df.selectExpr("*", "1 AS other"), ["name", "other"]
    )
    assert joint_model.weights.settled and collect_effects(joint_model) == {}


def test_fit_recovers_from_lost_shuffle_output(spark):
    df = spark.range(2000).selectExpr(
        "string(id % 40) AS name", "id % 7 - 3D AS x", "int(id % 3 = 0) AS label"
    )
    with losing_shuffles(spark):
        actual = collect_effects(with_category_effects(BASE_CLASSIFIER, df, "name"))
    assert actual == pytest.approx(
        grid_search_effects(df.toArrow().to_pandas(), "name", "x"), abs=1e-5
    )
