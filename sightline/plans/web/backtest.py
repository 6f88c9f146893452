"""Walk-forward backtest of the purchase model, retrained before each evaluation month."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from sightline.functions.dates import get_previous_months
from sightline.ml.linear import train_classifier
from sightline.ml.registry import publish_model
from sightline.plans.web.purchases import FEATURES, MODEL_NAME, purchase_features
from sightline.session import run_concurrently
from sightline.sources.shards import SUFFIX
from sightline.sources.store import Store
from sightline.sources.tables import read_table


def purchase_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: str = "201705,201706,201707",
    training_months: int = 11,
) -> DataFrame:
    """Train a purchase model on the months before each of ``months``, and report its log loss on that month.

    Months are written yyyyMM and separated by commas. Each model is saved as ``purchase_model_<month>``, and is
    evaluated and explained as reloaded. The stored report lists each model's weights, with categories nested.
    """
    store = Store(spark, output_dir)
    sessions = purchase_features(read_table(spark, data_dir, "web_sessions"))

    def filter_by_months(*selected_months: str) -> DataFrame:
        return sessions.filter(
            reduce(or_, map(col(SUFFIX).startswith, selected_months), lit(False))
        )

    def backtest_month(month: str) -> DataFrame:
        train_df = filter_by_months(*get_previous_months(month, training_months))
        try:
            fitted = train_classifier(train_df, "label", FEATURES, classes=(0, 1))
        except ValueError as exc:
            raise ValueError(
                f"in the {training_months} months before {month}, {exc}"
            ) from exc
        model = publish_model(fitted, store[f"{MODEL_NAME}_{month}"])
        weights = (
            model.weights.nested_table(spark)
            .coalesce(1)
            .agg(sort_array(collect_list(struct("*"))))
        )
        return model.log_loss(filter_by_months(month)).select(
            lit(month).alias("month"),
            lit(model.training_rows).cast("bigint").alias("train_rows"),
            col("scored_rows").alias("eval_rows"),
            "log_loss",
            weights.scalar().alias("weights"),
        )

    reports = run_concurrently(
        spark,
        *(partial(backtest_month, month) for month in sorted(set(months.split(",")))),
    )
    return store["purchase_backtest"].replace(reduce(DataFrame.union, reports))
