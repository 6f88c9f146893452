"""Return buyers: predict from a visitor's first visit whether they will purchase on a return visit."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    transform,
    when,
)

from sightline.functions.dates import Span
from sightline.functions.splits import holdout_split
from sightline.ml.linear import Classifier, train_classifier
from sightline.ml.metrics import grade_auc
from sightline.ml.registry import publish_model
from sightline.operators.joins import lookup_join
from sightline.operators.ranking import top_k
from sightline.session import run_concurrently
from sightline.sources.store import Store
from sightline.sources.tables import read_table

LABEL = "will_buy_on_return_visit"

# Inclusive visit date range of each period.
PERIODS = {
    "train": Span("20160801", "20170430"),
    "eval": Span("20170501", "20170630"),
    "predict": Span("20170701", "20170801"),
}

BASIC_FEATURES = ["bounces", "time_on_site"]
EXTENDED_FEATURES = [
    *BASIC_FEATURES,
    "pageviews",
    "source",
    "medium",
    "channelgrouping",
    "devicecategory",
    "country",
    "latest_ecommerce_progress",
]


def is_return_purchase() -> Column:
    """Check whether a session row has a purchase and is not flagged as a first visit."""
    return (col("totals.transactions") > 0) & col("totals.newvisits").isNull()


def visitor_label() -> Column:
    """Return an aggregate expression that computes the label from a visitor's session rows."""
    return F.max(when(is_return_purchase(), 1).otherwise(0)).alias(LABEL)


def return_buyers(sessions: DataFrame, label_end: str | None = None) -> DataFrame:
    """Select the visitors with label 1. Visits after ``label_end`` are ignored to prevent leakage into training."""
    observed = (
        sessions
        if label_end is None
        else sessions.filter(col("visit_date") <= label_end)
    )
    return (
        observed.filter(is_return_purchase())
        .select("fullvisitorid")
        .distinct()
        .withColumn(LABEL, lit(1))
    )


def basic_features(
    sessions: DataFrame, buyers: DataFrame, periods: Mapping[str, Span] = PERIODS
) -> DataFrame:
    """Return each first-visit row with its bounce flag, time on site, label and period."""
    visits = _filter_first_visits(sessions).select(
        "fullvisitorid", "visitid", *_engagement_features(), _assign_period(periods)
    )
    return _with_label(visits, buyers).select(
        "fullvisitorid", "visitid", *BASIC_FEATURES, LABEL, "period"
    )


def extended_features(
    sessions: DataFrame, buyers: DataFrame, periods: Mapping[str, Span] = PERIODS
) -> DataFrame:
    """Build the label and engagement, traffic source, device and checkout features for first visits with hits.

    The furthest checkout step is computed within each row's hits array, which avoids an explode and regroup.
    Rows that match on all other columns, such as redelivered sessions, are deduplicated.
    """
    steps = transform(
        array_distinct("hits.ecommerceaction.action_type"),
        lambda action: when(action.rlike(r"\A[0-9]{1,18}\z"), action.cast("bigint")),
    )
    visits_with_hits = _filter_first_visits(sessions).filter(
        array_size("hits.ecommerceaction") > 0
    )
    visits = visits_with_hits.select(
        "fullvisitorid",
        concat_ws("-", "fullvisitorid", "visitid").alias("unique_session_id"),
        _assign_period(periods),
        *_engagement_features(),
        coalesce("totals.pageviews", lit(0)).alias("pageviews"),
        "trafficsource.source",
        "trafficsource.medium",
        "channelgrouping",
        "device.devicecategory",
        coalesce("geonetwork.country", lit("")).alias("country"),
        array_max(steps).alias("step"),
    )
    grouped = _with_label(visits, buyers).groupBy(
        visits.drop("fullvisitorid", "step").columns
    )
    return grouped.agg(
        F.max("step").alias("latest_ecommerce_progress"), F.max(LABEL).alias(LABEL)
    )


def graded_auc(model: Classifier, features: DataFrame) -> DataFrame:
    """Evaluate the model on ``features`` and return its ROC AUC and quality grade."""
    return model.evaluate(features).select(
        lit(model.training_rows).cast("bigint").alias("train_rows"),
        col("scored_rows").alias("eval_rows"),
        "roc_auc",
        grade_auc(col("roc_auc")).alias("model_quality"),
    )


def return_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by whether they purchased on a return visit."""
    sessions = read_table(spark, data_dir, "web_sessions")
    labels = sessions.groupBy("fullvisitorid").agg(visitor_label())
    return labels.groupBy(LABEL).agg(count("*").alias("total_visitors"))


def first_visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with the basic features."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return basic_features(sessions, return_buyers(sessions))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with the extended features."""
    sessions = read_table(spark, data_dir, "web_sessions")
    return extended_features(sessions, return_buyers(sessions))


def longest_first_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` longest first visits with their return-buyer label. Only the top ``k`` rows are joined."""
    sessions = read_table(spark, data_dir, "web_sessions")
    visits = _filter_first_visits(sessions).select(
        "fullvisitorid", "visitid", *_engagement_features()
    )
    longest_visits = top_k(
        visits, [desc("time_on_site"), "fullvisitorid", "visitid", "bounces"], k
    )
    labelled = longest_visits.join(
        return_buyers(sessions), "fullvisitorid", "left"
    ).fillna({LABEL: 0})
    return labelled.select(*longest_visits.columns, LABEL)


def return_buyer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Span = PERIODS["train"],
    evaluation: Span = PERIODS["eval"],
    scoring: Span = PERIODS["predict"],
    label_end: str | None = None,
) -> DataFrame:
    """Train, save and evaluate the extended model, then score new visitors, using a separate date range per stage.

    Purchases after ``label_end`` are ignored. Writes the known return buyers, the model, its grade and the
    predictions. Returns the predictions sorted by descending probability.
    """
    store = Store(spark, output_dir)
    sessions = read_table(spark, data_dir, "web_sessions")
    buyers = store["return_buyers"].replace(return_buyers(sessions, label_end))
    periods = zip(PERIODS, (training, evaluation, scoring), strict=True)
    features = {
        name: extended_features(
            _filter_by_date_range(sessions, date_range), buyers, {name: date_range}
        )
        for name, date_range in periods
    }
    fitted = train_classifier(
        features["train"], LABEL, EXTENDED_FEATURES, classes=(0, 1)
    )
    model = publish_model(fitted, store["return_buyer_model"])
    predictions = model.predict(features["predict"]).select(
        "unique_session_id",
        *EXTENDED_FEATURES,
        LABEL,
        "probability",
        col(f"predicted_{LABEL}").alias("predicted_label"),
    )
    stored_predictions, _ = run_concurrently(
        spark,
        partial(store["return_buyer_predictions"].replace, predictions),
        partial(
            store.save_json, return_buyer_grade=graded_auc(model, features["eval"])
        ),
    )
    return stored_predictions.orderBy(desc("probability"), "unique_session_id")


def return_buyer_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC and grade of the basic and extended models to measure the gain from the extra features."""
    sessions = read_table(spark, data_dir, "web_sessions")
    buyers = return_buyers(sessions)

    def train_and_evaluate(
        name: str,
        build_features: Callable[[DataFrame, DataFrame], DataFrame],
        feature_cols: list[str],
    ) -> DataFrame:
        train_df, eval_df = (
            build_features(_filter_by_date_range(sessions, PERIODS[period]), buyers)
            for period in ("train", "eval")
        )
        model = train_classifier(train_df, LABEL, feature_cols, classes=(0, 1))
        return graded_auc(model, eval_df).select(lit(name).alias("model"), "*")

    basic_metrics, extended_metrics = run_concurrently(
        spark,
        lambda: train_and_evaluate("basic", basic_features, BASIC_FEATURES),
        lambda: train_and_evaluate("extended", extended_features, EXTENDED_FEATURES),
    )
    return basic_metrics.unionByName(extended_metrics)


def _filter_first_visits(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("totals.newvisits") == 1)


def _engagement_features() -> list[Column]:
    return [
        coalesce("totals.bounces", lit(0)).alias("bounces"),
        coalesce("totals.timeonsite", lit(0)).alias("time_on_site"),
    ]


def _assign_period(periods: Mapping[str, Span]) -> Column:
    split_conditions = {
        name: col("visit_date").between(*date_range)
        for name, date_range in periods.items()
    }
    return holdout_split(split_conditions).alias("period")


def _filter_by_date_range(sessions: DataFrame, date_range: Span) -> DataFrame:
    return sessions.filter(col("visit_date").between(*date_range))


def _with_label(visits: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add the label, defaulting to 0. Only buyers are joined because they are a small fraction of visitors."""
    return lookup_join(visits, buyers, ["fullvisitorid"]).fillna({LABEL: 0})
