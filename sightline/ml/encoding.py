"""Encode raw numeric, boolean and string columns as model features."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    stddev_pop,
)
from pyspark.sql.types import NumericType

from sightline.functions.names import get_unused_column_name
from sightline.operators.joins import lookup_join
from sightline.operators.running import with_row_numbers
from sightline.session import create_local_df
from sightline.sources.scratch import materialize

MAX_CATEGORIES = 2**16
MAX_INLINE_CATEGORIES = 128


class TooManyCategoriesError(ValueError):
    """Raised when there are too many categories for an ``Encoding`` and a ``DistributedEncoding`` is required."""


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: the mean and scale of each numeric feature, and the categories of every other feature.

    Numeric nulls are imputed with the mean. Categories are values cast to strings, sorted ascending with null last if
    present. Each category has one slot (its one-hot index); values unseen in training have none.
    """

    means: dict[str, float]
    scales: dict[str, float]
    categories: dict[str, list[str | None]]
    training_rows: int

    @property
    def numbers(self) -> "Encoding":
        """The encoding restricted to numeric features."""
        return replace(self, categories={})

    @property
    def slot_count(self) -> int:
        return sum(map(len, self.categories.values()))

    @property
    def width(self) -> int:
        """The number of weights in a linear model over these features."""
        return len(self.means) + self.slot_count

    def filled(self, name: str) -> str:
        """Return a SQL expression that imputes nulls in a numeric feature with its mean."""
        return f"coalesce(double(`{name}`), {self.means[name]}D)"

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame mapping each slot to its feature and category."""
        pairs = (
            (name, value)
            for name, values in self.categories.items()
            for value in values
        )
        slot_rows = ((slot, *pair) for slot, pair in enumerate(pairs))
        return create_local_df(
            spark, slot_rows, "slot int, input string, category string"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute numeric features and add ``active_slots``, the slots of each row's categories in ascending order."""
        slot_counter = count()
        slot_maps = {
            name: {value: next(slot_counter) for value in values}
            for name, values in self.categories.items()
        }
        prepared_df, slot_exprs = look_up_categories(df, slot_maps, "int")
        column_exprs = (
            f"{self.filled(name)} AS `{name}`" if name in self.means else f"`{name}`"
            for name in df.columns
        )
        return prepared_df.selectExpr(
            *column_exprs,
            f"array_compact(array({', '.join(slot_exprs)})::array<int>) AS active_slots",
        )


@dataclass(frozen=True)
class DistributedEncoding:
    """An encoding that stores its ``slots`` in a DataFrame, for categories that don't fit on a single machine."""

    numbers: Encoding
    inputs: Sequence[str]
    slots: DataFrame
    slot_count: int

    @property
    def width(self) -> int:
        return self.numbers.width + self.slot_count

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute numeric features and add ``active_slots``, using one join per categorical feature."""
        joined_df, slot_cols = join_category_values(df, self.slots, self.inputs, "slot")
        imputed_cols = {
            name: expr(self.numbers.filled(name)) for name in self.numbers.means
        }
        active_slots = array_compact(array(*slot_cols).cast("array<int>"))
        return joined_df.withColumns(
            imputed_cols | {"active_slots": active_slots}
        ).drop(*slot_cols)


def fit_model_inputs(
    df: DataFrame, features: Sequence[str], weight_col: str | None = None
) -> Encoding | DistributedEncoding:
    """Fit an ``Encoding`` if the categories can be collected, else a ``DistributedEncoding`` with the same slots."""
    try:
        return fit_encoding(df, features, weight_col, MAX_CATEGORIES)
    except TooManyCategoriesError:
        return fit_slot_table(df, features, weight_col)


def fit_slot_table(
    df: DataFrame, features: Sequence[str], weight_col: str | None = None
) -> DistributedEncoding:
    """Compute all means and categories in one pass, and assign slots without collecting the categories."""
    numeric, categorical = _split_features_by_type(df, features)
    stats_df = materialize(_compute_feature_stats(df, numeric, categorical, weight_col))
    is_category = col("input").isin(categorical)
    numeric_encoding = _encoding_from_stats(
        stats_df.filter(col("input").isNull() | ~is_category).toArrow(), numeric, []
    )
    sort_order = [
        array_position(lit(categorical).cast("array<string>"), col("input")),
        asc_nulls_last("category"),
    ]
    ranked_df = with_row_numbers(stats_df.filter(is_category), [], sort_order)
    slots_df = materialize(
        ranked_df.select(
            (col("rank") - 1).cast("int").alias("slot"), "input", "category"
        )
    )
    return DistributedEncoding(
        numeric_encoding, categorical, slots_df, slots_df.count()
    )


def join_category_values(
    df: DataFrame, lookup_df: DataFrame, features: Sequence[str], value_col: str
) -> tuple[DataFrame, list]:
    """Look up ``value_col`` for each feature's category. Return the joined DataFrame and the added column names."""
    key_col = get_unused_column_name(df, "category")
    output_cols = [
        get_unused_column_name(df, f"{name}_{value_col}") for name in features
    ]
    joined_df = df
    for name, output_col in zip(features, output_cols, strict=True):
        feature_lookup_df = (
            lookup_df.filter(col("input") == name)
            .select(_category_join_key("category"), value_col)
            .toDF(key_col, output_col)
        )
        base_df, keyed_df = (
            frame.withColumn(key_col, _category_join_key(name))
            for frame in (df, joined_df)
        )
        if df.isStreaming:
            joined_df = keyed_df.join(
                feature_lookup_df.hint("merge"), key_col, "left"
            ).drop(key_col)
        else:
            joined_df = lookup_join(
                keyed_df, feature_lookup_df, [key_col], skewed_like=base_df
            ).drop(key_col)
    return joined_df, output_cols


def fit_encoding(
    df: DataFrame,
    features: Sequence[str],
    weight_col: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> Encoding:
    """Compute all means and categories in one pass. ``weight_col`` names a column of frequency weights.

    Categories are collected to the driver, so exceeding ``max_categories`` raises ``TooManyCategoriesError``.
    """
    numeric, categorical = _split_features_by_type(df, features)
    max_rows = 1 + len(numeric) + max_categories
    stats = (
        _compute_feature_stats(df, numeric, categorical, weight_col)
        .limit(max_rows + 1)
        .toArrow()
    )
    if stats.num_rows > max_rows:
        raise TooManyCategoriesError(
            f"{categorical} have over {max_categories} categories"
        )
    return _encoding_from_stats(stats, numeric, categorical)


def look_up_categories(
    df: DataFrame, mappings: Mapping[str, Mapping[str | None, float]], value_type: str
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with helper columns, and a SQL lookup expression per feature (null if unmatched).

    Small mappings are inlined as literals in the plan. Larger ones, bounded by the model's size, are broadcast.
    """
    lookup_exprs = []
    for name, mapping in mappings.items():
        category_expr = f"string(`{name}`)"
        values_col = f"_{name}_values"
        if len(mapping) > MAX_INLINE_CATEGORIES:
            lookup_df = create_local_df(
                df.sparkSession,
                mapping.items(),
                f"_category string, `{values_col}` {value_type}",
            )
            df = df.join(
                broadcast(lookup_df), expr(f"{category_expr} <=> _category"), "left"
            ).drop("_category")
            lookup_exprs.append(f"`{values_col}`")
        else:
            # Null can't be a map key, so encode it as an empty string and prefix all other values.
            encoded_mapping = {
                "" if key is None else f"={key}": value
                for key, value in mapping.items()
            }
            df = df.withColumn(values_col, lit(json.dumps(encoded_mapping)))
            map_expr = f"from_json(`{values_col}`, 'map<string, {value_type}>')"
            lookup_exprs.append(
                f"try_element_at({map_expr}, coalesce('=' || {category_expr}, ''))"
            )
    return df, lookup_exprs


def _encoding_from_stats(
    stats: pa.Table, numeric: list[str], categorical: list[str]
) -> Encoding:
    means = dict.fromkeys(numeric, 0.0)
    scales = dict.fromkeys(numeric, 1.0)
    categories = {name: [] for name in categorical}
    row_count = 0
    for name, category, frequency, mean, scale in zip(
        *stats.to_pydict().values(), strict=True
    ):
        if name is None:
            row_count = frequency
        elif name in means:
            means[name], scales[name] = mean or 0.0, scale or 1.0
        else:
            categories[name].append(category)
    for values in categories.values():
        values.sort(key=lambda value: (value is None, value))
    return Encoding(means, scales, categories, row_count)


def _split_features_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    numeric = [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric, [name for name in features if name not in numeric]


def _compute_feature_stats(
    df: DataFrame,
    numeric: list[str],
    categorical: list[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row of statistics per numeric feature and per category, plus a total count row with null ``input``."""
    stack_exprs = [
        "null, string(null), double(null)",
        *(f"'{name}', null, double(`{name}`)" for name in numeric),
        *(f"'{name}', string(`{name}`), null" for name in categorical),
    ]
    unpivoted_df = df.selectExpr(
        f"{weight_col or 1} AS copies",
        f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (input, category, number)",
    )
    return unpivoted_df.groupBy("input", "category").agg(
        F.sum("copies").alias("rows"),
        expr(
            "try_divide(sum(number * copies), sum(copies) FILTER (WHERE number IS NOT NULL))"
        ).alias("mean"),
        stddev_pop("number").alias("scale"),
    )


def _category_join_key(name: str) -> Column:
    """Build a null-safe join key for a category, prefixing non-null values to distinguish them from null."""
    return expr(f"coalesce('=' || string(`{name}`), '')")
