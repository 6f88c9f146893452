"""Lifecycle commands for named models, run against user-supplied Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from sightline.ml.linear import with_metrics
from sightline.ml.registry import load_model, save_model, train_model
from sightline.ml.segments import Segmentation
from sightline.sources.store import Store

MODEL_NAME = "model"


def train_model_job(
    spark: SparkSession,
    table: str,
    output_dir: str,
    *,
    model_type: str,
    name: str = MODEL_NAME,
    label: str = "label",
    exclude: str = "",
    clusters: int = 5,
) -> DataFrame:
    """Train a ``logistic_reg``, ``linear_reg`` or ``kmeans`` model, overwriting any model with the same name.

    Every column is a feature except the label and those in the comma-separated ``exclude`` list. Regression
    models are saved with their training metrics. Returns the model's weights or centroids.
    """
    train_df = spark.read.parquet(table)
    model = train_model(train_df.drop(*exclude.split(",")), model_type, label, clusters)
    save_model(
        model if isinstance(model, Segmentation) else with_metrics(model, train_df),
        Store(spark, output_dir)[name],
    )
    return explain_model(spark, output_dir, name)


def evaluate_model(
    spark: SparkSession, table: str, output_dir: str, name: str = MODEL_NAME
) -> DataFrame:
    """Evaluate a saved model on a table and return one row of metrics."""
    return load_model(Store(spark, output_dir)[name]).evaluate(
        spark.read.parquet(table)
    )


def apply_model(
    spark: SparkSession, table: str, output_dir: str, name: str = MODEL_NAME
) -> DataFrame:
    """Add a saved model's predictions to a table. Features are matched by name; other columns pass through."""
    return load_model(Store(spark, output_dir)[name]).predict(spark.read.parquet(table))


def explain_model(
    spark: SparkSession, model_dir: str, name: str = MODEL_NAME
) -> DataFrame:
    """Return a saved model's weights or centroids on the original feature scale."""
    model = load_model(Store(spark, model_dir)[name])
    return (
        model.centroids(spark)
        if isinstance(model, Segmentation)
        else model.weights.table(spark)
    )
