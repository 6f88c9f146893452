"""Logistic and linear regression on raw columns.

Models are fitted with MLlib, and the weights are stored as plain numbers on the original feature scale. Prediction
is a column expression: it resolves features by name, passes other columns through and supports streaming DataFrames.
Weights of high-cardinality features stay in a DataFrame and are joined in; classifiers fit them with a sharded solver.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
)

from sightline.functions.names import (
    quoted,
    check_column_conflicts,
    get_unused_column_name,
)
from sightline.ml.encoding import (
    Encoding,
    DistributedEncoding,
    fit_model_inputs,
    join_category_values,
    look_up_categories,
)
from sightline.ml.metrics import THRESHOLD, classification_metrics, regression_metrics
from sightline.ml.sharded import fit_sharded
from sightline.session import cached, create_local_df, run_concurrently
from sightline.sources.scratch import materialize, new_scratch_path

DEFAULT_PENALTY = 0.01
MAX_ITERATIONS = 200
ROWS_PER_FIT_TASK = 10_000

# Up to this many weights, aggregating the full Gram matrix on each pass is affordable.
NARROW_MODEL_WIDTH = 256
MAX_NEWTON_ITERATIONS = 25
# Newton's method stops after a step this small; the remaining error is roughly the square of the step.
NEWTON_TOLERANCE = 0.1
LBFGS_TOLERANCE = 1e-6

# MLlib's type tag for a serialized sparse vector.
SPARSE_VECTOR_TYPE = 0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Weights:
    """An intercept, a weight per numeric feature and a weight per category, in the order of ``encoding``.

    Weights for ``joined_inputs`` are stored in ``joined`` instead, with columns ``input``, ``category`` and ``weight``.
    ``settled`` is false if the fit hit its iteration limit before converging.
    """

    encoding: Encoding
    intercept: float
    numeric: dict[str, float]
    categorical: dict[str, list[float]]
    settled: bool = True
    joined_inputs: list[str] = field(default_factory=list)
    joined: DataFrame | None = None

    def with_sum(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the intercept plus the weighted sum of each row's features."""
        check_column_conflicts(rows, output_col)
        category_weights = {
            feature: self._by_category(feature) for feature in self.categorical
        }
        enriched_df, lookup_exprs = look_up_categories(rows, category_weights, "double")
        enriched_df, weight_cols = join_category_values(
            enriched_df, self.joined, self.joined_inputs, "weight"
        )
        terms = [
            f"{self.intercept}D",
            *(
                f"coalesce({expr}, 0)"
                for expr in [*lookup_exprs, *map(quoted, weight_cols)]
            ),
        ]
        terms += [
            f"{weight}D * {self.encoding.filled(feature)}"
            for feature, weight in self.numeric.items()
        ]
        scored_df = enriched_df.withColumn(output_col, F.expr(" + ".join(terms)))
        return scored_df.drop(*set(enriched_df.columns).difference(rows.columns))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all weights, including the intercept, as ``processed_input``, ``category`` and ``weight``."""
        rows = [("intercept", None, self.intercept)]
        rows += [(name, None, weight) for name, weight in self.numeric.items()]
        rows += [
            (name, *entry)
            for name in self.categorical
            for entry in self._by_category(name).items()
        ]
        local_df = create_local_df(
            spark, rows, "processed_input string, category string, weight double"
        )
        return local_df.union(self.joined) if self.joined_inputs else local_df

    def nested_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``processed_input``, with either a scalar ``weight`` or its ``category_weights``."""
        rows = [
            (name, weight, [])
            for name, weight in [("intercept", self.intercept), *self.numeric.items()]
        ]
        rows += [
            (name, None, list(self._by_category(name).items()))
            for name in self.categorical
        ]
        array_type = "array<struct<category: string, weight: double>>"
        local_df = create_local_df(
            spark,
            rows,
            f"processed_input string, weight double, category_weights {array_type}",
        )
        if not self.joined_inputs:
            return local_df
        entries = sort_array(collect_list(struct("category", "weight")))
        return local_df.union(self.joined.groupBy("input").agg(lit(None), entries))

    def _by_category(self, feature: str) -> dict[str | None, float]:
        return dict(
            zip(
                self.encoding.categories[feature],
                self.categorical[feature],
                strict=True,
            )
        )


@dataclass(frozen=True)
class Classifier:
    """A binary logistic regression model. ``classes`` holds the negative label, then the positive label."""

    label: str
    label_type: str
    classes: list
    weights: Weights
    metrics: dict | None = None

    @property
    def training_rows(self) -> int:
        return self.weights.encoding.training_rows

    def predict(
        self,
        rows: DataFrame,
        threshold: float = THRESHOLD,
        probability: str = "probability",
    ) -> DataFrame:
        """Add the ``probability`` of the positive class, ``predicted_<label>`` and ``predicted_<label>_probs``.

        All input columns are preserved, so a name conflict with an output column raises an error.
        """
        negative, positive = (
            lit(value).cast(self.label_type) for value in self.classes
        )
        positive_prob = col(probability)
        output_cols = {
            f"predicted_{self.label}": when(
                positive_prob > threshold, positive
            ).otherwise(negative),
            f"predicted_{self.label}_probs": array(
                struct(positive.alias("label"), positive_prob.alias("prob")),
                struct(negative.alias("label"), (1 - positive_prob).alias("prob")),
            ),
        }
        check_column_conflicts(rows, *output_cols)
        return self._with_probability(rows, probability).withColumns(output_cols)

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Return one row of classification metrics for labelled data."""
        is_positive = col(self.label) == self.classes[1]
        prob_col = get_unused_column_name(rows, "probability")
        return classification_metrics(
            self._with_probability(rows, prob_col), is_positive, col(prob_col)
        )

    def log_loss(self, rows: DataFrame) -> DataFrame:
        """Return one row with ``scored_rows`` and ``log_loss``, computed from the log-odds to avoid clipping."""
        logit_col = get_unused_column_name(rows, "log_odds")
        neg_margin = when(
            col(self.label) == self.classes[1], -col(logit_col)
        ).otherwise(col(logit_col))
        loss = greatest(neg_margin, lit(0)) + log1p(exp(-F.abs(neg_margin)))
        scored_df = self.weights.with_sum(
            rows.filter(col(self.label).isNotNull()), logit_col
        )
        return scored_df.agg(
            F.count("*").alias("scored_rows"), avg(loss).alias("log_loss")
        )

    def _with_probability(self, rows: DataFrame, output_col: str) -> DataFrame:
        return self.weights.with_sum(rows, output_col).withColumn(
            output_col, 1 / (1 + exp(-col(output_col)))
        )


@dataclass(frozen=True)
class Regressor:
    """A linear regression model."""

    label: str
    weights: Weights
    metrics: dict | None = None

    @property
    def training_rows(self) -> int:
        return self.weights.encoding.training_rows

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted_<label>`` column."""
        return self.weights.with_sum(rows, f"predicted_{self.label}")

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Return one row of regression metrics for labelled data."""
        prediction_col = get_unused_column_name(rows, "predicted")
        return regression_metrics(
            self.weights.with_sum(rows, prediction_col),
            col(self.label),
            col(prediction_col),
        )


def with_metrics(
    model: Classifier | Regressor, rows: DataFrame, evaluated_on: str = "training"
) -> Classifier | Regressor:
    """Return a copy of the model with its metrics on ``rows`` attached, so that they are saved with it."""
    return replace(
        model,
        metrics={"evaluated_on": evaluated_on, **model.evaluate(rows).first().asDict()},
    )


def train_classifier(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    classes: Sequence | None = None,
    penalty: float = DEFAULT_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> Classifier:
    """Fit a logistic regression to an integer, string or boolean label, skipping rows with a null label.

    ``classes`` gives the negative and positive labels; passing it saves a scan. By default, the greater label
    is the positive class. ``penalty`` is the L2 regularization strength relative to the total log loss. The
    default only ensures a unique solution; increase it when there are many rare categories.

    Rows with identical features are first aggregated into weighted examples, so the optimizer scans only distinct
    feature combinations. For categorical and small count features, their number plateaus as the table grows.
    """
    label_expr = col(label)
    labelled_df = rows.filter(label_expr.isNotNull())
    classes = list(
        classes
        or (
            row[0]
            for row in labelled_df.select(label).distinct().orderBy(label).take(3)
        )
    )
    error_msg = f"the training rows must hold both classes of {label!r} and no other value; the classes are {classes}"
    if len(classes) != 2:
        raise ValueError(error_msg)
    counts_df = materialize(
        labelled_df.groupBy(*features).agg(
            F.count("*").alias("_copies"),
            count_if(label_expr == classes[0]).alias("_negatives"),
            count_if(label_expr == classes[1]).alias("_positives"),
        )
    )
    totals_df = counts_df.agg(
        F.count("*"), F.sum("_copies"), F.sum("_negatives"), F.sum("_positives")
    )
    (distinct_count, row_count, negatives, positives), encoding = run_concurrently(
        rows.sparkSession,
        totals_df.first,
        lambda: fit_model_inputs(counts_df, features, "_copies"),
    )
    if not negatives or not positives or negatives + positives != row_count:
        raise ValueError(error_msg)
    train_df = counts_df.coalesce(1 + distinct_count // ROWS_PER_FIT_TASK)
    if isinstance(encoding, DistributedEncoding):
        weights = _fit_logistic_in_shards(
            train_df, encoding, math.log(positives / negatives), penalty, max_iterations
        )
    else:
        weights = _fit_logistic(train_df, encoding, penalty, max_iterations)
    return Classifier(
        label, rows.schema[label].dataType.simpleString(), classes, weights
    )


def train_regressor(
    rows: DataFrame, label: str, features: Sequence[str], ridge: float = 1e-7
) -> Regressor:
    """Fit a linear regression by least squares, skipping rows with a null label.

    The small ``ridge`` term ensures a unique solution for collinear features, such as one-hot encoded categories.
    A narrow model takes one pass for its encoding and one for the normal equations.
    """
    labelled_df = rows.filter(col(label).isNotNull()).select(label, *features)
    encoding = fit_model_inputs(labelled_df, features)
    if not encoding.numbers.training_rows:
        raise ValueError(f"no training row has a value of {label}")
    train_df = _build_training_examples(labelled_df, encoding, col(label), lit(1))
    if encoding.width <= NARROW_MODEL_WIDTH:
        return Regressor(
            label,
            _weights(
                GeneralizedLinearRegression(regParam=ridge).fit(train_df), encoding
            ),
        )
    model = LinearRegression(
        regParam=ridge, maxIter=MAX_ITERATIONS, tol=LBFGS_TOLERANCE
    ).fit(train_df)
    return Regressor(label, _weights(model, encoding, _has_converged(model)))


def _fit_logistic(
    counts_df: DataFrame, encoding: Encoding, penalty: float, max_iterations: int
) -> Weights:
    """Fit with Newton's method, falling back to L-BFGS if the model is wide or Newton's method doesn't converge.

    Both minimize the same loss. Newton's method needs a tenth of the passes, but can overshoot.
    """
    row_count = encoding.numbers.training_rows
    solver_params = {"weightCol": "weight", "regParam": penalty / row_count}
    if encoding.width <= NARROW_MODEL_WIDTH:
        count = col("_copies")
        max_steps = min(MAX_NEWTON_ITERATIONS, max_iterations)
        # MLlib initializes heavily weighted rows at extreme probabilities. Sample weights below 1 start near 0.5.
        proportions_df = _build_training_examples(
            counts_df, encoding, col("_positives") / count, count / row_count
        )
        newton = GeneralizedLinearRegression(
            family="binomial", maxIter=max_steps, tol=NEWTON_TOLERANCE, **solver_params
        )
        with cached(proportions_df):
            model = newton.fit(proportions_df)
        if model.summary.numIterations < max_steps:
            return _weights(model, encoding)
    by_class_df = counts_df.select(
        "*", posexplode(array("_negatives", "_positives")).alias("_class", "_rows")
    )
    train_df = _build_training_examples(
        by_class_df.filter(col("_rows") > 0), encoding, col("_class"), col("_rows")
    )
    lbfgs = LogisticRegression(
        standardization=False,
        maxIter=max_iterations,
        tol=LBFGS_TOLERANCE,
        **solver_params,
    )
    with cached(train_df):
        model = lbfgs.fit(train_df)
    return _weights(model, encoding, _has_converged(model))


def _fit_logistic_in_shards(
    counts_df: DataFrame,
    encoding: DistributedEncoding,
    base: float,
    penalty: float,
    max_iterations: int,
) -> Weights:
    """Fit a high-cardinality model from initial log-odds ``base``, without collecting the category weights."""
    numeric_encoding = encoding.numbers
    slot_offset = 1 + encoding.numbers.width
    train_df = encoding.apply(counts_df).selectExpr(
        "_positives AS positives",
        "_copies AS copies",
        f"array({', '.join(['1D', *_standardised_exprs(numeric_encoding)])}) AS numbers",
        "active_slots AS slots",
    )
    coefs_df, converged = fit_sharded(
        train_df, 1 + encoding.width, base, penalty, max_iterations
    )
    if not converged:
        log.warning("the weights had not settled after %d iterations", max_iterations)
    bias, *coefs = (
        weight
        for _, weight in sorted(
            coefs_df.filter(col("position") < slot_offset).collect()
        )
    )
    joined_df = encoding.slots.join(
        coefs_df.hint("merge"), col("slot") == col("position") - slot_offset
    )
    # Moving each feature's mean weight into the intercept minimizes the L2 penalty without changing the log-odds.
    means = dict(joined_df.groupBy("input").avg("weight").collect())
    centred = (
        col("weight")
        - map_from_arrays(lit(list(means)), lit(list(means.values())))[col("input")]
    )
    weights_df = materialize(
        joined_df.select("input", "category", centred.alias("weight"))
    )
    intercept, numeric = _unscale_coefficients(
        numeric_encoding, base + bias + math.fsum(means.values()), np.array(coefs)
    )
    return Weights(
        numeric_encoding,
        intercept,
        numeric,
        {},
        converged,
        list(encoding.inputs),
        weights_df,
    )


def _has_converged(model: Model) -> bool:
    if model.summary.totalIterations < model.getMaxIter():
        return True
    log.warning("the weights had not settled after %d iterations", model.getMaxIter())
    return False


def _build_training_examples(
    rows: DataFrame,
    encoding: Encoding | DistributedEncoding,
    label: Column,
    weight: Column,
) -> DataFrame:
    """Build MLlib's input: ``label``, ``weight`` and a ``features`` vector of numeric values, then one-hot slots.

    Numeric features are standardised, so that regularization and convergence criteria don't depend on their scale.
    """
    encoded_df = encoding.apply(
        rows.withColumns({"_label": label.cast("double"), "_weight": weight})
    )
    exprs = _standardised_exprs(encoding.numbers)
    is_narrow = encoding.width <= NARROW_MODEL_WIDTH
    vector = (
        _dense_vector(exprs, encoding.slot_count)
        if is_narrow
        else _sparse_vector_struct(exprs, encoding.width)
    )
    train_df = encoded_df.select("_label", "_weight", vector).toDF(
        "label", "weight", "features"
    )
    if is_narrow:
        return train_df
    path = new_scratch_path(rows.sparkSession)
    train_df.write.parquet(path)
    return rows.sparkSession.read.schema(
        train_df.drop("features").schema.add("features", VectorUDT())
    ).parquet(path)


def _standardised_exprs(encoding: Encoding) -> list[str]:
    return [
        f"(`{name}` - ({mean}D)) / {encoding.scales[name]}D"
        for name, mean in encoding.means.items()
    ]


def _unscale_coefficients(
    encoding: Encoding, intercept: float, weights: np.ndarray
) -> tuple[float, dict[str, float]]:
    """Convert the intercept and numeric weights from the standardised scale to the original feature scale."""
    numeric = dict(
        zip(
            encoding.scales,
            (weights / list(encoding.scales.values())).tolist(),
            strict=True,
        )
    )
    return (
        intercept - sum(numeric[name] * mean for name, mean in encoding.means.items()),
        numeric,
    )


def _dense_vector(numeric_exprs: list[str], slot_count: int) -> Column:
    one_hot_exprs = (
        f"double(array_contains(active_slots, {slot}))" for slot in range(slot_count)
    )
    return array_to_vector(
        F.expr(f"array({', '.join([*numeric_exprs, *one_hot_exprs])})")
    )


def _sparse_vector_struct(numeric_exprs: list[str], width: int) -> Column:
    """Build a struct in MLlib's sparse vector layout, which can be read back from Parquet as a vector.

    SQL can't construct the vector directly. ``VectorAssembler`` would add column metadata for every slot and
    serialize it with each task, which takes longer than the fit itself for high-cardinality features.
    """
    return F.expr(
        f"""named_struct(
        'type', {SPARSE_VECTOR_TYPE}Y,
        'size', {width},
        'indices', array({", ".join(map(str, range(len(numeric_exprs))))})
                   || transform(active_slots, slot -> slot + {len(numeric_exprs)}),
        'values', array({", ".join(numeric_exprs)}) || array_repeat(1D, size(active_slots)))"""
    )


def _weights(
    model: Model, encoding: Encoding | DistributedEncoding, converged: bool = True
) -> Weights:
    """Extract the fitted coefficients and convert them to the original feature scale."""
    numeric_encoding = encoding.numbers
    numeric_coefs, slot_coefs = np.split(
        model.coefficients.toArray(), [numeric_encoding.width]
    )
    intercept, numeric = _unscale_coefficients(
        numeric_encoding, model.intercept, numeric_coefs
    )
    if isinstance(encoding, DistributedEncoding):
        slot_table = pa.table(
            {"slot": np.arange(len(slot_coefs), dtype=np.int32), "weight": slot_coefs}
        )
        joined_df = encoding.slots.join(
            encoding.slots.sparkSession.createDataFrame(slot_table).hint("merge"),
            "slot",
        )
        weights_df = materialize(joined_df.select("input", "category", "weight"))
        return Weights(
            numeric_encoding,
            intercept,
            numeric,
            {},
            converged,
            list(encoding.inputs),
            weights_df,
        )
    coef_iter = iter(slot_coefs.tolist())
    categorical = {
        name: list(islice(coef_iter, len(slots)))
        for name, slots in encoding.categories.items()
    }
    return Weights(encoding, intercept, numeric, categorical, converged)
