"""Session-level purchase propensity model based on device, country and page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from sightline.functions.dates import Span
from sightline.ml.encoding import fit_slot_table
from sightline.ml.linear import Classifier, train_classifier
from sightline.ml.metrics import classification_metrics
from sightline.ml.registry import publish_model
from sightline.operators.ranking import top_k
from sightline.plans.web.traffic import SCORED_SHARDS, TRAINING_SHARDS, has_purchase
from sightline.sources.shards import SUFFIX, filter_shard_range
from sightline.sources.store import Store
from sightline.sources.tables import read_table

MODEL_NAME = "purchase_model"
FEATURES = ["os", "is_mobile", "country", "pageviews"]


def purchase_features(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the IDs, dates, model features, ``label`` and any ``extra_cols`` for each session row."""
    return sessions.select(
        "fullvisitorid",
        "visitid",
        "visit_date",
        SUFFIX,
        coalesce("device.operatingsystem", lit("")).alias("os"),
        col("device.ismobile").alias("is_mobile"),
        coalesce("geonetwork.country", lit("")).alias("country"),
        coalesce("totals.pageviews", lit(0)).alias("pageviews"),
        has_purchase().cast("int").alias("label"),
        *extra_cols,
    )


def train_purchase_model(
    spark: SparkSession, data_dir: str, training: Span = TRAINING_SHARDS
) -> Classifier:
    """Train the purchase classifier on all rows of the training shards."""
    return train_classifier(
        _read_features(spark, data_dir, training), "label", FEATURES, classes=(0, 1)
    )


def top_groups_by_predicted_purchases(
    scored: DataFrame, group_col: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` groups with the most sessions predicted to end in a purchase."""
    totals = scored.groupBy(group_col).agg(
        count("*").alias("sessions"),
        F.sum("predicted_label").alias("total_predicted_purchases"),
    )
    return top_k(totals, [desc("total_predicted_purchases"), group_col], k)


def purchase_propensity_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Span = TRAINING_SHARDS,
    scoring: Span = SCORED_SHARDS,
) -> DataFrame:
    """Train the purchase model on the ``training`` shards, save it, and score the ``scoring`` shards.

    Writes the model, the scored sessions, their metrics, and the top countries and visitors.
    """
    store = Store(spark, output_dir)
    model = publish_model(
        train_purchase_model(spark, data_dir, training), store[MODEL_NAME]
    )
    predictions = model.predict(_read_features(spark, data_dir, scoring))
    scored = store["purchase_predictions"].replace(
        predictions.drop("visit_date", "predicted_label_probs")
    )
    store.save_json(
        purchase_metrics=classification_metrics(
            scored, col("label") == 1, col("probability")
        ),
        purchases_by_country=top_groups_by_predicted_purchases(scored, "country"),
        purchases_by_visitor=top_groups_by_predicted_purchases(scored, "fullvisitorid"),
    )
    return scored


def purchase_model_metrics(
    spark: SparkSession,
    data_dir: str,
    training: Span = TRAINING_SHARDS,
    scoring: Span = SCORED_SHARDS,
) -> DataFrame:
    """Evaluate the purchase model on shards after its training range."""
    model = train_purchase_model(spark, data_dir, training)
    metrics = model.evaluate(_read_features(spark, data_dir, scoring))
    renamed = metrics.withColumnsRenamed(
        {"scored_rows": "eval_rows", "positives": "eval_positives"}
    )
    return renamed.select(
        lit(model.training_rows).cast("bigint").alias("train_rows"), "*"
    )


def predicted_purchases_by_country(
    spark: SparkSession,
    data_dir: str,
    training: Span = TRAINING_SHARDS,
    scoring: Span = SCORED_SHARDS,
) -> DataFrame:
    """Return the ten countries with the most predicted purchases in the scored shards."""
    return top_groups_by_predicted_purchases(
        _scored(spark, data_dir, training, scoring), "country"
    )


def predicted_purchases_by_visitor(
    spark: SparkSession,
    data_dir: str,
    training: Span = TRAINING_SHARDS,
    scoring: Span = SCORED_SHARDS,
) -> DataFrame:
    """Return the ten visitors with the most predicted purchases in the scored shards."""
    return top_groups_by_predicted_purchases(
        _scored(spark, data_dir, training, scoring), "fullvisitorid"
    )


def training_row_limit(
    spark: SparkSession,
    data_dir: str,
    rows: int = 100_000,
    training: Span = TRAINING_SHARDS,
) -> DataFrame:
    """Return up to ``rows`` arbitrary training rows, for a quick initial fit."""
    return (
        _read_features(spark, data_dir, training)
        .select("fullvisitorid", "visitid", "label", *FEATURES)
        .limit(rows)
    )


def encode_session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: str = TRAINING_SHARDS.last,
) -> DataFrame:
    """Fit a feature encoding on all shards through ``training_end`` and apply it to later sessions.

    Writes the slot table, which maps the indices in ``active_slots`` back to features.
    """
    features = read_table(spark, data_dir, "web_sessions").select(
        "fullvisitorid",
        "visitid",
        SUFFIX,
        "totals.pageviews",
        col("totals.timeonsite").alias("time_on_site"),
        "device.ismobile",
        "device.operatingsystem",
        "geonetwork.country",
    )
    numeric_cols = ["pageviews", "time_on_site"]
    categorical_cols = ["ismobile", "operatingsystem", "country"]
    is_training = col(SUFFIX) <= training_end
    encoding = fit_slot_table(
        features.filter(is_training), [*numeric_cols, *categorical_cols]
    )
    Store(spark, output_dir).save_json(feature_slots=encoding.slots)
    return encoding.apply(features.filter(~is_training)).select(
        "fullvisitorid",
        "visitid",
        *numeric_cols,
        "active_slots",
        lit(encoding.slot_count).alias("slot_count"),
    )


def _read_features(spark: SparkSession, data_dir: str, shards: Span) -> DataFrame:
    return purchase_features(
        filter_shard_range(read_table(spark, data_dir, "web_sessions"), *shards)
    )


def _scored(
    spark: SparkSession, data_dir: str, training: Span, scoring: Span
) -> DataFrame:
    return train_purchase_model(spark, data_dir, training).predict(
        _read_features(spark, data_dir, scoring)
    )
