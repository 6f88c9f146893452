"""Purchase propensity model with per-traffic-source and per-visitor effects."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sightline.functions.dates import Span
from sightline.ml.effects import DEFAULT_PENALTY, with_category_effects
from sightline.ml.metrics import classification_metrics
from sightline.ml.registry import publish_model
from sightline.plans.web.purchases import purchase_features, train_purchase_model
from sightline.plans.web.traffic import SCORED_SHARDS, TRAINING_SHARDS
from sightline.sources.shards import SUFFIX, filter_shard_range
from sightline.sources.store import Store
from sightline.sources.tables import read_table

MODEL_NAME = "visitor_purchase_model"
WIDE_INPUTS = ["source", "fullvisitorid"]
PROBABILITIES = {"shared": "shared_probability", "personal": "probability"}


def visitor_propensity_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Span = TRAINING_SHARDS,
    scoring: Span = SCORED_SHARDS,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Extend the purchase model with per-source and per-visitor weights, save it, and score later sessions.

    The number of weights grows with the number of visitors, so they are fitted, stored and applied as a table.
    Source and visitor effects are fitted jointly so that a visitor's high propensity is not attributed to their
    source. Each scored session has the base model's ``shared_probability`` and a personalized ``probability``.
    Writes the model, the scored sessions, and metrics for both probabilities to measure the gain from personalization.
    """
    store = Store(spark, output_dir)
    sessions = read_table(spark, data_dir, "web_sessions")
    train_df, scoring_df = (
        purchase_features(filter_shard_range(sessions, *shards), "trafficsource.source")
        for shards in (training, scoring)
    )
    base_model = train_purchase_model(spark, data_dir, training)
    personalized_model = with_category_effects(
        base_model, train_df, WIDE_INPUTS, penalty
    )
    base_predictions = base_model.predict(
        scoring_df, probability="shared_probability"
    ).select(*scoring_df.columns, "shared_probability")
    predictions = publish_model(personalized_model, store[MODEL_NAME]).predict(
        base_predictions
    )
    output_cols = (
        "fullvisitorid",
        "visitid",
        SUFFIX,
        "source",
        "label",
        *PROBABILITIES.values(),
        "predicted_label",
    )
    scored = store["visitor_purchase_predictions"].replace(
        predictions.select(*output_cols)
    )
    metrics = (
        classification_metrics(scored, col("label") == 1, col(probability_col)).select(
            lit(name).alias("model"), "*"
        )
        for name, probability_col in PROBABILITIES.items()
    )
    store.save_json(visitor_purchase_metrics=reduce(DataFrame.union, metrics))
    return scored
