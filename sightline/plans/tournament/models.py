"""Game outcome classifiers: one based on seeds and schools, the other on season statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from sightline.ml.linear import Classifier, train_classifier, with_metrics
from sightline.ml.registry import load_model, save_model
from sightline.operators.ranking import top_k
from sightline.operators.running import with_row_numbers
from sightline.plans.tournament.features import (
    DIFFERENCES,
    OPPONENT_STATISTICS,
    OWN_STATISTICS,
    matchup_features,
    seed_outcomes,
)
from sightline.session import create_local_df, run_concurrently
from sightline.sources.store import Store
from sightline.sources.tables import read_table

PREDICTED_SEASON = 2018
LAST_TRAINING_SEASON = PREDICTED_SEASON - 1

OUTCOMES = ("loss", "win")
SEED_CATEGORIES = ["seed", "school_ncaa", "opponent_seed", "opponent_school_ncaa"]
SEED_FEATURES = ["season", *SEED_CATEGORIES]
STATISTICS_FEATURES = [
    "season",
    *OWN_STATISTICS,
    *OPPONENT_STATISTICS,
    *DIFFERENCES.values(),
]

# Most schools play only a few games, so use stronger regularization than the default.
SCHOOL_PENALTY = 0.5


def train_seed_model(outcomes: DataFrame) -> Classifier:
    return train_classifier(outcomes, "label", SEED_FEATURES, OUTCOMES, SCHOOL_PENALTY)


def train_statistics_model(matchups: DataFrame) -> Classifier:
    return train_classifier(matchups, "label", STATISTICS_FEATURES, OUTCOMES)


def weights_by_magnitude(spark: SparkSession, model: Classifier) -> DataFrame:
    """Rank the intercept and weights of a model with numeric features by absolute value."""
    weights = model.weights.table(spark).select("processed_input", "weight")
    ranked = top_k(
        weights,
        [F.abs("weight").desc(), "processed_input"],
        1 + len(model.weights.numeric),
    )
    return ranked.select(*weights.columns, "rank")


def tournament_seed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTED_SEASON,
) -> DataFrame:
    """Train the seed model on earlier seasons and score both teams in each game of ``season``.

    Writes the model with its training metrics, the weight of each seed and the predictions.
    """
    train_df = _read_outcomes_until(spark, data_dir, season - 1)
    model = train_seed_model(train_df)
    games = read_table(spark, data_dir, "tournament_games").filter(
        col("season") == season
    )
    seed_weights = (
        model.weights.table(spark)
        .coalesce(1)
        .filter("processed_input = 'seed'")
        .orderBy(desc("weight"))
    )
    return _publish(
        Store(spark, output_dir),
        "seed",
        model,
        train_df,
        seed_weights,
        seed_outcomes(games),
    )


def tournament_stats_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTED_SEASON,
) -> DataFrame:
    """Train the statistics model on earlier seasons and score the held-out ``season``.

    Writes the matchup features, the model with its training metrics, its ranked weights and the predictions with
    all features.
    """
    store = Store(spark, output_dir)
    matchups = store["matchup_features"].replace(matchup_features(spark, data_dir))
    train_df = matchups.filter(col("season") < season)
    model = train_statistics_model(train_df)
    games = matchups.filter(col("season") == season)
    return _publish(
        store, "statistics", model, train_df, weights_by_magnitude(spark, model), games
    ).select(
        "game_id",
        "label",
        "school_ncaa",
        "opponent_school_ncaa",
        "eff_rating_diff",
        "win_probability",
        "predicted_label",
    )


def seed_model_weights(
    spark: SparkSession, data_dir: str, last_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Return each seed's and school's contribution to the log-odds of winning, ranked within each feature."""
    weights = train_seed_model(
        _read_outcomes_until(spark, data_dir, last_season)
    ).weights.table(spark)
    ranked = with_row_numbers(
        weights, ["processed_input"], [desc("weight"), asc_nulls_last("category")]
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def stats_model_weights(
    spark: SparkSession, data_dir: str, last_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """Return the statistics model's weights on the original feature scale, ranked by absolute value."""
    train_df = matchup_features(spark, data_dir).filter(col("season") <= last_season)
    return weights_by_magnitude(spark, train_statistics_model(train_df))


def stored_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload two versions of the seed model, and return the metrics of each.

    The second version is trained on one more season and overwrites the first.
    """
    model_table = Store(spark, output_dir)["seed_model"]

    def fit(last_season: int) -> Classifier:
        train_df = _read_outcomes_until(spark, data_dir, last_season)
        return with_metrics(train_seed_model(train_df), train_df)

    models = run_concurrently(
        spark,
        partial(fit, LAST_TRAINING_SEASON - 1),
        partial(fit, LAST_TRAINING_SEASON),
    )
    rows = []
    for version, model in enumerate(models, 1):
        save_model(model, model_table)
        reloaded = load_model(model_table)
        metric_values = (
            reloaded.metrics[name]
            for name in ("scored_rows", "accuracy", "log_loss", "roc_auc")
        )
        rows.append(
            (
                version,
                reloaded.metrics["evaluated_on"],
                reloaded.classes[1],
                *metric_values,
            )
        )
    schema = """version int, evaluated_on string, positive_label string, eval_rows bigint,
                accuracy double, log_loss double, roc_auc double"""
    return create_local_df(spark, rows, schema)


def _read_outcomes_until(
    spark: SparkSession, data_dir: str, last_season: int
) -> DataFrame:
    return seed_outcomes(
        read_table(spark, data_dir, "tournament_games").filter(
            col("season") <= last_season
        )
    )


def _publish(
    store: Store,
    name: str,
    model: Classifier,
    train_df: DataFrame,
    weights: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Write ``<name>_model``, ``<name>_weights`` and ``<name>_predictions``, and return the predictions."""
    scored = model.predict(games).withColumnRenamed("probability", "win_probability")
    predictions, _, _ = run_concurrently(
        store.spark,
        lambda: store[f"{name}_predictions"].replace(
            scored.drop("predicted_label_probs")
        ),
        lambda: store[f"{name}_weights"].replace(weights, file_format="json"),
        lambda: save_model(with_metrics(model, train_df), store[f"{name}_model"]),
    )
    return predictions
