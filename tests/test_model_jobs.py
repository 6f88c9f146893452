"""Tests that compare model training jobs with NumPy reference models fitted on the same rows."""

import numpy as np
import pandas as pd
import pytest
from sightline.plans import equivalent_sql, soccer, tournament, trips, web
from sightline.plans.tournament.models import SEED_CATEGORIES, STATISTICS_FEATURES
from sightline.plans.web.return_buyers import LABEL, return_buyers
from sightline.sources.store import Store
from sightline.sources.tables import read_table
from tests.support import (
    design_matrices,
    sql_to_pandas,
    fit_logistic_regression,
    log_loss,
    pairwise_auc,
    get_executed_plan,
    sigmoid,
    tuples,
    write_tables,
)

PURCHASES_SQL = """
    SELECT fullvisitorid, table_suffix, coalesce(device.operatingsystem, '') AS os, device.ismobile AS is_mobile,
           coalesce(geonetwork.country, '') AS country, coalesce(totals.pageviews, 0) AS pageviews,
           totals.transactions IS NOT NULL AS label
    FROM web_sessions WHERE table_suffix BETWEEN '{}' AND '{}'"""
PURCHASE_FEATURES = {
    "numeric": ["pageviews"],
    "categorical": ["os", "is_mobile", "country"],
}
RETURN_FEATURES = {
    "basic": {"numeric": ["bounces", "time_on_site"]},
    "extended": {
        "numeric": [
            "bounces",
            "time_on_site",
            "pageviews",
            "latest_ecommerce_progress",
        ],
        "categorical": [
            "source",
            "medium",
            "channelgrouping",
            "devicecategory",
            "country",
        ],
    },
}
FARE_NUMERIC_FEATURES = {
    "basic": [
        "hourofday",
        "passengers",
        "pickuplon",
        "pickuplat",
        "dropofflon",
        "dropofflat",
    ],
    "geo": ["hourofday", "passengers", "dist", "longitude", "latitude"],
}


def result(df):
    return df.toArrow().to_pandas()


def run_equivalent_sql(data_dir, query):
    return sql_to_pandas(data_dir, equivalent_sql(query))


def reference_probabilities(training, labels, scoring_df, **feature_cols):
    x_train, x_test = design_matrices(training, scoring_df, **feature_cols)
    return sigmoid(x_test @ fit_logistic_regression(x_train, labels))


def min_log_loss(training, labels, **feature_cols):
    (x_train,) = design_matrices(training, **feature_cols)
    return log_loss(x_train @ fit_logistic_regression(x_train, labels), labels)


@pytest.fixture(scope="module")
def purchases(data_dir):
    train_df = sql_to_pandas(data_dir, PURCHASES_SQL.format("20160801", "20170631"))
    eval_df = sql_to_pandas(data_dir, PURCHASES_SQL.format("20170701", "20170801"))
    return train_df, eval_df.assign(
        chance=reference_probabilities(
            train_df, train_df.label, eval_df, **PURCHASE_FEATURES
        )
    )


def test_purchase_job_rejects_training_shards_without_purchases(spark, tmp_path):
    input_dir = write_tables(tmp_path, web_sessions=[{"table_suffix": "20170101"}])
    with pytest.raises(ValueError, match="must hold both"):
        web.purchase_propensity_job(spark, input_dir)


def test_purchase_metrics_match_reference_model(spark, data_dir, purchases):
    train_df, eval_df = purchases
    metrics = web.purchase_model_metrics(spark, data_dir).first()
    assert metrics[:3] == (len(train_df), len(eval_df), eval_df.label.sum())
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(eval_df.chance, eval_df.label), abs=0.01
    )
    assert metrics.accuracy == pytest.approx(
        ((eval_df.chance > 0.5) == eval_df.label).mean(), abs=0.005
    )


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (web.predicted_purchases_by_country, "country"),
        (web.predicted_purchases_by_visitor, "fullvisitorid"),
    ],
)
def test_predicted_purchases_per_group(spark, data_dir, purchases, report, key):
    groups = purchases[1].groupby(key).chance
    rows = tuples(report(spark, data_dir))
    assert rows == sorted(rows, key=lambda row: (-row[3], row[1])) and len(rows) == 10
    for _, name, session_count, predicted_purchases in rows:
        assert session_count == len(groups.get_group(name))
        assert predicted_purchases == pytest.approx(
            (groups.get_group(name) > 0.5).sum(), abs=2
        )


def test_training_row_limit_caps_row_count(spark, data_dir, purchases):
    assert web.training_row_limit(spark, data_dir).count() == min(
        100_000, len(purchases[0])
    )
    assert web.training_row_limit(spark, data_dir, rows=17).count() == 17


def test_approx_conversion_is_within_tolerance_with_exact_session_counts(
    spark, data_dir
):
    exact_df = sql_to_pandas(
        data_dir,
        """SELECT coalesce(visit_date[:6], 'all') AS month, count(*), count(DISTINCT fullvisitorid),
                  count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL)
           FROM web_sessions GROUP BY ROLLUP (visit_date[:6]) ORDER BY 1""",
    )
    for actual, expected in zip(
        tuples(web.conversion_rate_approx(spark, data_dir)),
        exact_df.values,
        strict=True,
    ):
        assert actual[:2] == tuple(expected[:2]) and actual[4] == actual[3] / actual[2]
        assert actual[2:4] == pytest.approx(tuple(expected[2:]), rel=0.03)


def test_session_reports_prune_unused_nested_fields(spark, data_dir):
    plan = get_executed_plan(web.conversion_rate(spark, data_dir))
    assert "struct<fullvisitorid:string,totals:struct<transactions:bigint>>" in plan
    assert "ecommerceaction" not in get_executed_plan(web.top_products(spark, data_dir))


def test_return_buyer_predictions_match_reference_model(spark, data_dir, tmp_path):
    features_df = run_equivalent_sql(data_dir, web.session_features)
    train_df = features_df[features_df.period == "train"]
    scored_df = result(web.return_buyer_job(spark, data_dir, tmp_path))
    assert sorted(scored_df.unique_session_id) == sorted(
        features_df[features_df.period == "predict"].unique_session_id
    )
    expected = reference_probabilities(
        train_df, train_df[LABEL], scored_df, **RETURN_FEATURES["extended"]
    )
    assert np.abs(scored_df.probability - expected).mean() < 0.003
    assert scored_df.probability.is_monotonic_decreasing
    assert (
        Store(spark, tmp_path)["return_buyer_grade"].read().first().eval_rows
        == (features_df.period == "eval").sum()
    )


def test_return_buyer_models_reach_reference_auc(spark, data_dir):
    feature_queries = {
        "basic": web.first_visit_features,
        "extended": web.session_features,
    }
    rows = tuples(web.return_buyer_model_comparison(spark, data_dir))
    assert [row[0] for row in rows] == list(feature_queries)
    for name, train_rows, eval_rows, roc_auc, _ in rows:
        features_df = run_equivalent_sql(data_dir, feature_queries[name])
        train_df = features_df[features_df.period == "train"]
        eval_df = features_df[features_df.period == "eval"]
        probabilities = reference_probabilities(
            train_df, train_df[LABEL], eval_df, **RETURN_FEATURES[name]
        )
        assert (train_rows, eval_rows) == (len(train_df), len(eval_df))
        assert roc_auc >= pairwise_auc(probabilities, eval_df[LABEL]) - 0.01


def test_label_end_excludes_later_purchases(spark, tmp_path):
    days = ["20170101", "20170701"]
    visits = [
        {"fullvisitorid": day, "visit_date": day, "totals": {"transactions": 1}}
        for day in days
    ]
    sessions_df = read_table(
        spark, write_tables(tmp_path, web_sessions=visits), "web_sessions"
    )
    assert tuples(return_buyers(sessions_df, label_end="20170430")) == [("20170101", 1)]


def least_squares_fares(data_dir, model_name):
    query = {"basic": trips.trip_features, "geo": trips.trip_geo_features}[model_name]
    features_df = (
        run_equivalent_sql(data_dir, query)
        .merge(run_equivalent_sql(data_dir, trips.trip_hash_split))
        .sort_values("trip_id")
    )
    is_train = features_df.bucket % 2 == 1
    train_df = features_df[is_train].dropna(subset="total_fare")
    eval_df = features_df[~is_train]
    x_train, x_test = design_matrices(
        train_df,
        eval_df,
        numeric=FARE_NUMERIC_FEATURES[model_name],
        categorical=["dayofweek"],
    )
    return train_df, eval_df.assign(
        expected=x_test @ np.linalg.lstsq(x_train, train_df.total_fare)[0]
    )


def test_fare_predictions_match_least_squares(spark, data_dir, tmp_path):
    _, eval_df = least_squares_fares(data_dir, "geo")
    predictions_df = result(trips.taxi_fare_job(spark, data_dir, tmp_path)).sort_values(
        "trip_id"
    )
    assert list(predictions_df.trip_id) == list(eval_df.trip_id)
    assert np.allclose(predictions_df.predicted_total_fare, eval_df.expected, atol=0.01)
    assert (
        Store(spark, tmp_path)["fare_metrics"].read().first().scored_rows
        == eval_df.total_fare.count()
    )


def test_fare_model_rmse_matches_least_squares(spark, data_dir):
    rows = tuples(trips.fare_model_comparison(spark, data_dir))
    assert [row[0] for row in rows] == ["basic", "geo"]
    for name, train_rows, eval_rows, rmse in rows:
        train_df, eval_df = least_squares_fares(data_dir, name)
        assert (train_rows, eval_rows) == (len(train_df), eval_df.total_fare.count())
        assert rmse == pytest.approx(
            ((eval_df.expected - eval_df.total_fare) ** 2).mean() ** 0.5, rel=0.001
        )


def test_seed_weights_cover_all_categories_and_reach_baseline_log_loss(spark, data_dir):
    train_df = run_equivalent_sql(data_dir, tournament.mirror_outcomes).query(
        "season <= 2017"
    )
    weight_rows = tuples(tournament.seed_model_weights(spark, data_dir))
    weights = {(name, category): weight for name, category, weight, _ in weight_rows}
    assert len(weight_rows) == 2 + sum(
        train_df[name].nunique(dropna=False) for name in SEED_CATEGORIES
    )
    log_odds = weights["intercept", None] + weights["season", None] * train_df.season
    for name in SEED_CATEGORIES:
        log_odds += [weights[name, value] for value in train_df[name]]
    is_win = train_df.label == "win"
    assert log_loss(log_odds, is_win) <= min_log_loss(
        train_df, is_win, categorical=["seed", "opponent_seed"]
    )
    ranked_seeds = sorted(
        (rank, -weight) for name, _, weight, rank in weight_rows if name == "seed"
    )
    assert ranked_seeds == list(
        enumerate(sorted(weight for _, weight in ranked_seeds), 1)
    )


def test_seed_model_trains_to_convergence(spark, data_dir, monkeypatch):
    def fit_seed_weights():
        weight_rows = tuples(tournament.seed_model_weights(spark, data_dir))
        return [weight for name, _, weight, _ in weight_rows if name == "seed"]

    baseline_weights = fit_seed_weights()
    monkeypatch.setattr("sightline.ml.linear.LBFGS_TOLERANCE", 1e-12)
    assert baseline_weights == pytest.approx(fit_seed_weights(), abs=0.005)


def test_each_saved_version_reports_its_own_metrics(spark, data_dir):
    outcomes_df = run_equivalent_sql(data_dir, tournament.mirror_outcomes)
    for row, season in zip(
        tournament.stored_model_metrics(spark, data_dir).collect(),
        (2016, 2017),
        strict=True,
    ):
        train_df = outcomes_df[outcomes_df.season <= season]
        assert row[:4] == (season - 2015, "training", "win", len(train_df))
        assert row.log_loss <= min_log_loss(
            train_df, train_df.label == "win", categorical=["seed", "opponent_seed"]
        )


def test_statistics_job_and_weights_match_reference_model(spark, data_dir, tmp_path):
    train_df = run_equivalent_sql(data_dir, tournament.matchup_features).query(
        "season <= 2017"
    )
    is_win = train_df.label == "win"
    result_df = tournament.tournament_stats_job(spark, data_dir, tmp_path)
    stored_df = result(Store(spark, tmp_path)["statistics_predictions"].read())
    assert set(stored_df.season) == {2018} and result_df.count() == len(stored_df)
    expected = reference_probabilities(
        train_df, is_win, stored_df, numeric=STATISTICS_FEATURES
    )
    assert np.abs(stored_df.win_probability - expected).mean() < 0.01

    ranked_df = result(tournament.stats_model_weights(spark, data_dir)).sort_values(
        "rank"
    )
    weights = ranked_df.set_index("processed_input").weight
    features_df = train_df[STATISTICS_FEATURES].astype(float)
    log_odds = (
        weights["intercept"]
        + features_df.fillna(features_df.mean()) @ weights[STATISTICS_FEATURES]
    )
    assert len(weights) == 20 and weights.abs().is_monotonic_decreasing
    assert log_loss(log_odds, is_win) <= 1.005 * min_log_loss(
        train_df, is_win, numeric=STATISTICS_FEATURES
    )


def test_extra_results_are_enriched_with_team_statistics(spark, tmp_path):
    seasons = [
        {"team": team, "season": 2019, "pace_rank": rank}
        for team, rank in {"a": 1, "b": 5}.items()
    ]
    input_dir = write_tables(tmp_path, tournament_games=[], team_seasons=seasons)
    extra_df = spark.sql(
        "SELECT 2019 AS season, 'win' AS label, 'a' AS school_ncaa, 'b' AS opponent_school_ncaa"
    )
    assert tuples(
        tournament.matchup_features(spark, input_dir, extra_df).select(
            "label", "pace_rank_diff"
        )
    ) == [("win", 4)]


def test_expected_goals_match_reference_model(spark, data_dir):
    shots_df = run_equivalent_sql(data_dir, soccer.shot_features)
    train_df = shots_df[shots_df.split == "train"]
    scored_df = result(soccer.expected_goals_job(spark, data_dir))
    feature_cols = {
        "numeric": ["shot_distance", "shot_angle"],
        "categorical": ["shot_type"],
    }
    assert sorted(scored_df.id) == sorted(shots_df[shots_df.split == "predict"].id)
    expected = reference_probabilities(
        train_df, train_df.is_goal, scored_df, **feature_cols
    )
    assert np.abs(scored_df.goal_probability - expected).mean() < 0.003


def squared_distances(points, centres):
    return ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
