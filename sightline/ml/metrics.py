"""Evaluation metrics for a DataFrame of labels and predictions. Rows where either is null are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from sightline.operators.joins import join_null_safe
from sightline.operators.running import RANGE_COLUMN, sum_before, with_range_ids
from sightline.sources.scratch import materialize

THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

# Maps each exclusive lower bound on ROC AUC to its grade.
AUC_GRADES = {0.9: "good", 0.8: "fair", 0.7: "decent", 0.6: "not great"}
LOWEST_GRADE = "poor"

# The fraction of positive-negative pairs in which the positive scores higher. Ties count as half.
ROC_AUC_EXPR = "try_divide(wins, double(positives) * negatives) AS roc_auc"


def grade_auc(roc_auc: Column) -> Column:
    grades = (when(roc_auc > bound, grade) for bound, grade in AUC_GRADES.items())
    return coalesce(*grades, lit(LOWEST_GRADE))


def regression_metrics(df: DataFrame, label: Column, prediction: Column) -> DataFrame:
    """Return one row of regression metrics; ``r2_score`` is null if the label is constant."""
    errors_df = df.select(
        label.alias("label"), (prediction - label).cast("double").alias("error")
    )
    return errors_df.filter("error IS NOT NULL").selectExpr(
        "count(*) AS scored_rows",
        "avg(abs(error)) AS mean_absolute_error",
        "avg(error * error) AS mean_squared_error",
        "sqrt(avg(error * error)) AS rmse",
        "1 - try_divide(avg(error * error), var_pop(label)) AS r2_score",
    )


def classification_metrics(
    df: DataFrame, is_positive: Column, score: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row of exact metrics, null where a denominator is 0. Scores above ``threshold`` predict positive."""
    counts_df = _class_counts(
        _outcomes(df, [], is_positive, score), ["score"]
    ).selectExpr(
        "*",
        f"if(score > {threshold}D, positives, 0) AS hits",
        f"if(score > {threshold}D, negatives, 0) AS false_alarms",
        f"""- positives * ln(greatest(score, {MIN_PROBABILITY}D))
            - negatives * ln(greatest(1 - score, {MIN_PROBABILITY}D)) AS loss""",
    )
    return _exact_pair_counts(
        counts_df, [], ["hits", "false_alarms", "loss"]
    ).selectExpr(
        "positives + negatives AS scored_rows",
        "positives",
        "try_divide(hits, hits + false_alarms) AS precision",
        "try_divide(hits, positives) AS recall",
        "try_divide(hits + negatives - false_alarms, positives + negatives) AS accuracy",
        "try_divide(2 * hits, hits + false_alarms + positives) AS f1_score",
        "try_divide(loss, positives + negatives) AS log_loss",
        ROC_AUC_EXPR,
    )


def estimated_roc_auc(
    df: DataFrame,
    by: Sequence[str],
    is_positive: Column,
    score: Column,
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Return ``scored_rows``, ``positives`` and a ``roc_auc`` accurate to within ``tolerance`` for each group.

    One pass builds a histogram of the scores over [0, 1]. Only pairs in the same bin can be misranked,
    which bounds the error; the rare groups whose bound exceeds the tolerance are computed exactly.
    """
    outcomes_df = _outcomes(df, by, is_positive, score)
    binned_df = outcomes_df.withColumn(
        "score", F.expr(f"floor(least(greatest(score, 0), 1) * {bins})")
    )
    histogram_df = _class_counts(binned_df, [*by, "score"]).selectExpr(
        "*", "wins AS doubtful"
    )
    approx_df = materialize(_merge_pair_counts(histogram_df, by, "score", ["doubtful"]))
    output_exprs = [
        *by,
        "positives + negatives AS scored_rows",
        "positives",
        ROC_AUC_EXPR,
    ]
    exceeds_tolerance = F.expr(f"doubtful > {tolerance}D * positives * negatives")
    if approx_df.filter(exceeds_tolerance).isEmpty():
        return approx_df.selectExpr(*output_exprs)
    fallback_df = (
        join_null_safe(
            outcomes_df, approx_df.filter(exceeds_tolerance), by, "left_semi"
        )
        if by
        else outcomes_df
    )
    exact_df = _exact_pair_counts(_class_counts(fallback_df, [*by, "score"]), by, [])
    return (
        approx_df.filter(~exceeds_tolerance)
        .selectExpr(*output_exprs)
        .union(exact_df.selectExpr(*output_exprs))
    )


def _outcomes(
    df: DataFrame, by: Sequence[str], is_positive: Column, score: Column
) -> DataFrame:
    outcomes_df = df.select(
        *by, is_positive.alias("is_positive"), score.cast("double").alias("score")
    )
    return outcomes_df.filter("is_positive IS NOT NULL AND score IS NOT NULL")


def _class_counts(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per score, and set ``wins`` to half the number of tied pairs."""
    counts_df = outcomes_df.groupBy(*by).agg(
        F.expr("count_if(is_positive) AS positives"),
        F.expr("count_if(NOT is_positive) AS negatives"),
    )
    return counts_df.selectExpr("*", "positives / 2 * negatives AS wins")


def _exact_pair_counts(
    counts_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate within score ranges, then across ranges, so that no single task sorts all distinct scores."""
    ranges_df = _merge_pair_counts(
        with_range_ids(counts_df, [*by, "score"]),
        [*by, RANGE_COLUMN],
        "score",
        sum_cols,
    )
    return _merge_pair_counts(ranges_df, by, RANGE_COLUMN, sum_cols)


def _merge_pair_counts(
    counts_df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge partial counts in ascending score order; each positive also outranks all negatives in preceding rows."""
    exprs = {name: name for name in ["positives", "negatives", *sum_cols]}
    exprs["wins"] = "wins + double(positives) * lower_negatives"
    sums = (
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in exprs.items()
    )
    return (
        counts_df.withColumn(
            "lower_negatives", sum_before("negatives", by, [order_col])
        )
        .groupBy(*by)
        .agg(*sums)
    )
