"""Mix sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    nullif,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sightline.functions.names import get_unused_column_name
from sightline.functions.splits import hash_uniform
from sightline.llm.frames import identity_of, materialize_to_parquet, text_or_empty
from sightline.operators.joins import lookup_join

# A Poisson count is within TAIL_WIDTH * (stddev + 1) of its mean, except with probability below 1e-18.
TAIL_WIDTH = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    epochs: float = 1.0,
    seed: int = 42,
    *,
    size: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share, and return them in random order.

    ``weights`` maps sources to relative weights, or is an expression over each source's ``size``, such as
    ``temperature_weights``. Shares are fractions of the total ``size`` (characters by default), and the output is
    ``epochs`` times as large as the input. This gives each source a sampling rate. A document's copy count is drawn
    from a Poisson distribution with that mean, by applying the inverse CDF to a hash of the seed, id and text, so it
    is deterministic across partitionings and retries.

    The result has all input columns, a 1-based ``copy`` number and the ``shuffle_key`` it is sorted by. Null is
    treated as a regular source. Sources with no weight or no size are dropped, and weights for missing sources
    are ignored. Duplicate rows each get the same number of copies.
    """
    if not epochs >= 0:
        raise ValueError(f"epochs must not be negative, but is {epochs}")
    join_key_col, cdf_col, uniform_col, partition_col = (
        get_unused_column_name(docs, name)
        for name in ("source", "quantiles", "draw", "origin")
    )
    rates = compute_sampling_rates(
        docs,
        weights,
        epochs,
        length(text_or_empty(text)) if size is None else size,
        source,
    )
    cdfs = _build_poisson_cdfs(rates).select(
        _null_safe_key("source").alias(join_key_col), col("table").alias(cdf_col)
    )
    with_cdf = lookup_join(
        docs.withColumn(join_key_col, _null_safe_key(source)),
        materialize_to_parquet(cdfs),
        [join_key_col],
        "inner",
    )

    identity = identity_of(key, text)
    num_copies = col(cdf_col)["least"] + F.size(
        F.filter(col(cdf_col)["cumulative"], lambda prob: prob <= col(uniform_col))
    )
    with_uniform = with_cdf.withColumn(uniform_col, hash_uniform(identity, seed))
    copies = with_uniform.withColumn(
        "copy", explode(sequence(lit(1), nullif(num_copies, lit(0))))
    )
    # Duplicate rows share a shuffle key. Break ties by input partition so that heavy duplication doesn't skew one task.
    sort_keys = {
        "shuffle_key": xxhash64(lit(seed), identity, "copy"),
        partition_col: spark_partition_id(),
    }
    return (
        copies.withColumns(sort_keys)
        .drop(join_key_col, cdf_col, uniform_col)
        .orderBy(*sort_keys)
        .drop(partition_col)
    )


def temperature_weights(exponent: float) -> Column:
    """Weight each source by its size raised to ``exponent``: 1 keeps the original shares and 0 makes them uniform."""
    return F.pow("size", exponent)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    epochs: float,
    size: Column,
    source: str = "source",
) -> DataFrame:
    """Return each ``source`` in the mix with its ``size``, target ``share`` and ``rate`` (mean copies per document)."""
    source_sizes = docs.groupBy(col(source).cast("string").alias("source")).agg(
        F.sum(size).cast("double").alias("size")
    )
    weight = weights if isinstance(weights, Column) else _lookup_source_weight(weights)
    weighted = materialize_to_parquet(
        source_sizes.filter(col("size") > 0).withColumn(
            "weight", greatest(weight, lit(0.0))
        )
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0.0)) / col("size")
    return weighted.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    ).filter(col("rate") > 0)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(weight >= 0 for weight in weights.values()):
        raise ValueError(f"weights must not be negative: {weights}")
    keys = array(*(_null_safe_key(lit(name)) for name in weights)).cast("array<string>")
    values = lit([float(weight) for weight in weights.values()])
    return try_element_at(map_from_arrays(keys, values), _null_safe_key("source"))


def _null_safe_key(source: Column | str) -> Column:
    return coalesce(concat(lit("="), source), lit(""))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF per source: the minimum count (``least``) and ``cumulative`` probabilities from it.

    Probabilities are computed from the ratios of consecutive terms, since ``exp(-rate)`` underflows for high rates.
    """
    rate, count = col("rate"), col("count")
    half_width = TAIL_WIDTH * (sqrt(rate) + 1)
    with_min_count = rates.withColumn(
        "least", greatest(floor(rate - half_width), lit(0))
    )
    counts = with_min_count.withColumn(
        "count", explode(sequence("least", ceil(rate + half_width)))
    )
    cumulative_window = Window.partitionBy("source").orderBy("count")
    log_ratio = when(count > col("least"), log(rate / count)).otherwise(0.0)
    masses = counts.withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
    cumulative_probs = masses.withColumn(
        "chance",
        F.sum("mass").over(cumulative_window)
        / F.sum("mass").over(Window.partitionBy("source")),
    )
    cdf = struct(
        F.min("least").alias("least"),
        sort_array(collect_list("chance")).alias("cumulative"),
    )
    return cumulative_probs.groupBy("source").agg(cdf.alias("table"))
