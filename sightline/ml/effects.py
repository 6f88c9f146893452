"""Per-category weights for high-cardinality features, such as visitor id, that don't fit on a single machine.

A general solver keeps all weights in one vector. But each row has only one category per feature, so with the rest of
the model fixed, each category's weight is an independent subproblem (Zhang et al., 2016). Spark groups the rows by
category and solves these in parallel. The weights stay in a DataFrame from fit to prediction and are never collected.

A category's weight depends only on its rows' labels and current log-odds. Rows are pre-aggregated into narrow
log-odds bins before the shuffle, so even a hot category with a third of all rows reduces to one short list.

Multiple features are fitted by block coordinate descent until convergence. The loss is convex, so the minimum doesn't
depend on feature order. The input is scanned once; each iteration reads only the pre-aggregated rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from sightline.functions.names import quoted, get_unused_column_name
from sightline.ml.linear import Classifier
from sightline.operators.joins import salted_join
from sightline.sources.scratch import materialize

DEFAULT_PENALTY = 1.0
# Each bin uses its rows' mean log-odds, which approximates their mean probability to within 0.000003.
BINS_PER_UNIT = 64
# Log-odds beyond this saturate the probability in double precision, so they share the outermost bins.
MAX_LOG_ODDS = 40
BISECTION_STEPS = 72
TOLERANCE = 0.001
MAX_SWEEPS = 30

log = logging.getLogger(__name__)


def with_category_effects(
    model: Classifier,
    df: DataFrame,
    features: str | Sequence[str],
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> Classifier:
    """Return the model extended with per-category weights that capture the residual effects of one or more columns.

    The weights minimise the log loss plus an L2 term of half ``penalty`` times their squares, so rare categories
    shrink towards 0. The model's other weights stay fixed. Fitting stops when no feature's update changes a weight by
    more than ``tolerance``, or after ``max_sweeps`` sweeps, in which case the weights are marked as not ``settled``.

    Values are cast to strings, and null is its own category. Rows whose label is neither of the model's classes are
    skipped. Unseen categories get no weight, so their predictions are unchanged.
    """
    weights = model.weights
    names = [features] if isinstance(features, str) else list(dict.fromkeys(features))
    if penalty <= 0:
        raise ValueError(
            f"a category of one class has no best weight without a positive penalty, not {penalty}"
        )
    if not names or max_sweeps < 1:
        raise ValueError("the fit needs at least one input and one sweep")
    if already_fitted := [
        name
        for name in names
        if name in weights.joined_inputs or name in weights.categorical
    ]:
        raise ValueError(
            f"the model already has weights for the categories of {already_fitted}"
        )
    features_by_key = {f"category_{i}": name for i, name in enumerate(names)}
    effects, converged = _run_coordinate_descent(
        _aggregate_by_categories(model, df, features_by_key),
        list(features_by_key),
        penalty,
        tolerance,
        max_sweeps,
    )
    if not converged:
        log.warning(
            "the weights of %s were still moving after %d sweeps", names, max_sweeps
        )
    weight_dfs = [weights.joined] if weights.joined_inputs else []
    weight_dfs += [
        effects[key].select(lit(name).alias("input"), f"{key}.*", "weight")
        for key, name in features_by_key.items()
    ]
    extended_weights = replace(
        weights,
        settled=weights.settled and converged,
        joined_inputs=[*weights.joined_inputs, *names],
        joined=reduce(DataFrame.union, weight_dfs),
    )
    return replace(model, weights=extended_weights, metrics=None)


def _aggregate_by_categories(
    model: Classifier, df: DataFrame, features_by_key: dict[str, str]
) -> DataFrame:
    """Aggregate rows by their categories and log-odds bin. Categories are wrapped in structs for null-safe joins."""
    label = col(quoted(model.label))
    log_odds_col = get_unused_column_name(df, "log_odds")
    scored_df = model.weights.with_sum(
        df.filter(label.isin(model.classes)), log_odds_col
    )
    categories = (
        struct(col(quoted(name)).cast("string").alias("category"))
        for name in features_by_key.values()
    )
    projected_df = scored_df.select(
        *categories, log_odds_col, lit(1), (label == model.classes[1]).cast("int")
    )
    return _bin_log_odds(
        projected_df.toDF(*features_by_key, "log_odds", "size", "positives"),
        *features_by_key,
    )


def _bin_log_odds(df: DataFrame, *keys: str) -> DataFrame:
    """Return the mean ``log_odds``, row count (``size``) and number of ``positives`` for each key and bin."""
    clipped = least(greatest("log_odds", lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS))
    return df.groupBy(*keys, floor(clipped * BINS_PER_UNIT).alias("bin")).agg(
        (F.sum(col("log_odds") * col("size")) / F.sum("size")).alias("log_odds"),
        F.sum("size").alias("size"),
        F.sum("positives").alias("positives"),
    )


def _run_coordinate_descent(
    bins_df: DataFrame,
    keys: list[str],
    penalty: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[dict[str, DataFrame], bool]:
    """Return a DataFrame of weights for each feature, and whether the fit converged."""
    if len(keys) == 1:
        return {
            keys[0]: materialize(_fit_category_weights(bins_df, keys[0], penalty))
        }, True
    # The salted join uses this hash to spread a hot category's rows across partitions.
    bins_df = materialize(bins_df.withColumn("pattern", xxhash64(*keys)))
    effects = {}
    num_converged = 0
    for key in keys * max_sweeps:
        previous_df = effects.pop(key, None)
        adjusted_df = bins_df
        for other_key, weights_df in effects.items():
            joined_df = salted_join(
                adjusted_df, weights_df, [other_key], "inner", skewed_like=bins_df
            )
            adjusted_df = joined_df.withColumn(
                "log_odds", col("log_odds") + col("weight")
            ).drop("weight")
        effects[key] = materialize(
            _fit_category_weights(_bin_log_odds(adjusted_df, key), key, penalty)
        )
        has_changed = (
            previous_df is None
            or _max_weight_change(previous_df, effects[key], key) > tolerance
        )
        num_converged = 1 if has_changed else num_converged + 1
        if num_converged == len(keys):
            return effects, True
    return effects, False


def _fit_category_weights(bins_df: DataFrame, key: str, penalty: float) -> DataFrame:
    categories_df = bins_df.groupBy(key).agg(
        F.sum("positives").alias("positives"),
        sort_array(collect_list(struct("log_odds", "size"))).alias("bins"),
    )
    return categories_df.select(
        key, _bisect_weight(col("bins"), col("positives"), penalty).alias("weight")
    )


def _max_weight_change(
    previous_df: DataFrame, current_df: DataFrame, key: str
) -> float:
    deltas_df = (
        previous_df.union(current_df)
        .groupBy(key)
        .agg((F.max("weight") - F.min("weight")).alias("move"))
    )
    return deltas_df.agg(F.max("move")).first()[0] or 0.0


def _bisect_weight(bins: Column, positives: Column, penalty: float) -> Column:
    """Solve for the weight by bisection, which is robust to extreme data. The convex loss's gradient has one root."""

    @arrow_udf("double")
    def solve_weights(bin_lists: pa.Array, positive_counts: pa.Array) -> pa.Array:
        category_indices = np.repeat(
            np.arange(len(bin_lists)), pc.list_value_length(bin_lists).to_numpy()
        )
        log_odds, sizes = (field.to_numpy() for field in bin_lists.flatten().flatten())
        observed = positive_counts.to_numpy()
        low = (observed - np.bincount(category_indices, sizes)) / penalty
        high = observed / penalty
        for _ in range(BISECTION_STEPS):
            mid = (low + high) / 2
            expected = np.bincount(
                category_indices,
                sizes * (1 + np.tanh((log_odds + mid[category_indices]) / 2)) / 2,
            )
            is_above_root = expected - observed + penalty * mid > 0
            low = np.where(is_above_root, low, mid)
            high = np.where(is_above_root, mid, high)
        return pa.array((low + high) / 2)

    return solve_weights(bins, positives)
