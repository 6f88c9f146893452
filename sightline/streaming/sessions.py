"""Streaming jobs that compute product sales and purchase scores from incoming session shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sightline.ml.registry import load_model
from sightline.plans.web.purchases import MODEL_NAME, purchase_features
from sightline.plans.web.traffic import product_totals
from sightline.sources.store import Store
from sightline.streaming.sinks import (
    Pace,
    await_all,
    upsert_aggregates,
    read_sink_table,
    start,
)


def product_sales_job(
    spark: SparkSession, landing_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain running totals of units and revenue per product as session files arrive. Late data is never dropped."""
    table = Store(spark, output_dir)["product_sales"]
    totals_df = product_totals(pace.read(spark, landing_dir, "web_sessions"))
    await_all(
        upsert_aggregates(
            totals_df, ["v2productname", "v2productcategory"], table, pace
        )
    )
    return read_sink_table(table, totals_df.schema)


def session_scoring_job(
    spark: SparkSession, landing_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Score incoming sessions with the purchase model saved in ``output_dir``.

    Each scored session is appended exactly once to the ``scored_sessions`` Parquet directory. Returns the
    ``predicted_purchases`` table, which holds running totals per day and country.
    """
    store = Store(spark, output_dir)
    features_df = purchase_features(pace.read(spark, landing_dir, "web_sessions"))
    scored_df = (
        load_model(store[MODEL_NAME]).predict(features_df).drop("predicted_label_probs")
    )
    key_cols = ["visit_date", "country"]
    totals_df = scored_df.groupBy(key_cols).agg(
        count("*").alias("sessions"),
        F.sum("probability").alias("expected_purchases"),
        F.sum("predicted_label").alias("predicted_purchases"),
    )
    archive_path = store["scored_sessions"].location
    table = store["predicted_purchases"]
    await_all(
        start(
            scored_df.writeStream.format("parquet").option("path", archive_path),
            archive_path,
            pace,
        ),
        upsert_aggregates(totals_df, key_cols, table, pace),
    )
    return read_sink_table(table, totals_df.schema)
