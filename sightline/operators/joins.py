"""Skew-aware and null-safe joins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from sightline.functions.names import quoted, get_unused_column_name
from sightline.operators.sizing import broadcast_if_small, fits_broadcast, is_small
from sightline.sources.scratch import materialize

HOT_KEY_ROWS = 50_000
SAMPLED_ROWS_PER_SALT = 100
# Row limit for the hot key table, which is broadcast at 16 bytes per key. Salt buckets are enlarged until it fits.
HOT_TABLE_ROWS = 2**20
FILTER_VALUES = 20_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left or inner join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if its input files are small and its decoded rows fit the broadcast limits.
    Otherwise this falls back to ``salted_join``.
    """
    if is_small(lookup_df) and fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(
        fact_df, lookup_df, on, how, skewed_like=skewed_like, hot_rows=hot_rows
    )


def lookup_join_computed(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that is likely small. Measures its rows instead of its input files."""
    broadcast_df = broadcast_if_small(lookup_df)
    return (
        salted_join(fact_df, lookup_df, on, how)
        if broadcast_df is None
        else fact_df.join(broadcast_df, list(on), how)
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Like ``lookup_join``, but broadcasts neither side, even if Spark would based on their compressed size.

    Keys with more than about ``hot_rows`` fact rows are salted into buckets, and only those keys' lookup rows are
    replicated to each bucket. Adaptive query execution can't handle this alone: it doesn't split a skewed join
    whose other side is an aggregate on the same key.

    Hot keys are detected by sampling ``fact_df``, or ``skewed_like`` if it is given as a cheaper proxy.
    """
    on = list(on)
    hot_keys = (
        None
        if is_small(fact_df)
        else find_hot_keys(
            fact_df if skewed_like is None else skewed_like, on, hot_rows
        )
    )
    if hot_keys is None:
        return fact_df.join(lookup_df.hint("merge"), on, how)
    key_hash = xxhash64(*(col(name).cast(fact_df.schema[name].dataType) for name in on))
    hash_col, num_buckets_col, salt_col = (
        get_unused_column_name(fact_df, base_name)
        for base_name in ("key_hash", "pieces", "salt")
    )
    broadcast_hot_keys = broadcast(hot_keys.toDF(hash_col, num_buckets_col))
    num_buckets = coalesce(num_buckets_col, lit(1))
    # The salt must be deterministic across task retries, so it avoids random numbers and computed floats.
    stable_cols = [
        quoted(f.name)
        for f in fact_df.schema
        if isinstance(f.dataType, IntegralType | StringType)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *stable_cols), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_facts, replicated_lookup = (
        df.join(broadcast_hot_keys, key_hash == col(hash_col), "left")
        .withColumn(salt_col, salt)
        .drop(hash_col, num_buckets_col)
        for df, salt in ((fact_df, row_salt), (lookup_df, all_salts))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*on, salt_col], how
    ).drop(salt_col)


def find_hot_keys(
    fact_df: DataFrame, on: Sequence[str], hot_rows: int
) -> DataFrame | None:
    """Return each hot key's hash and salt bucket count (``pieces``) from a sample, or None if no key is hot."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / hot_rows)
    key_counts = (
        fact_df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("key"))
        .count()
    )
    bucket_counts = key_counts.select(
        "key", ceil(col("count") / (fraction * hot_rows)).alias("pieces")
    )
    hot_keys = bucket_counts.filter(col("pieces") > 1)
    if (num_hot_keys := hot_keys.count()) > HOT_TABLE_ROWS:
        return find_hot_keys(fact_df, on, 4 * hot_rows)
    return materialize(hot_keys) if num_hot_keys else None


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. Keys that fit the limits are broadcast to avoid shuffling ``df``."""
    distinct_keys = keys_df.select(*on).distinct()
    broadcast_keys = broadcast_if_small(distinct_keys)
    return df.join(
        distinct_keys.hint("merge") if broadcast_keys is None else broadcast_keys,
        list(on),
        "left_semi",
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose integer ``column`` has a value in ``keys_df``.

    Up to ``FILTER_VALUES`` distinct values are pushed down as a filter, so the scan prunes partitions and row groups.
    """
    values = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(FILTER_VALUES + 1)
        .toArrow()[0]
        .to_pylist()
    )
    return (
        df if len(values) > FILTER_VALUES else df.filter(isin_numbers(column, values))
    )


def isin_numbers(column: str, numbers: Iterable[int]) -> Column:
    """Like ``Column.isin``, but avoids a JVM call per number."""
    return expr(f"{quoted(column)} IN ({', '.join(map(str, numbers)) or 'NULL'})")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        (
            col(name) == col(alias)
            if name in never_null
            else col(name).eqNullSafe(col(alias))
        )
        for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
