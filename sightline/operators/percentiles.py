"""Exact and approximate percentiles per group. Both return ``count`` and one ``p<level>`` column per level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from sightline.operators.running import with_running_sums


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Sequence[int]
) -> DataFrame:
    """Compute linearly interpolated percentiles of the non-null values.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This instead counts each distinct
    value, finds its sorted position with a distributed running sum, and interpolates between two values per level.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = with_running_sums(
        value_counts, by, [value_col], {"_values": col("_copies")}
    )
    start_position = col("_values_before")
    total_count = col("_values_total")

    def value_at(position: Column) -> Column:
        return F.max(when(start_position <= position, col(value_col)))

    def interpolate_percentile(level: int) -> Column:
        position = level * (total_count - 1) / 100
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * F.max(position - floor(position))).alias(
            f"p{level}"
        )

    return cumulative_counts.groupBy(*by).agg(
        F.max(total_count).alias("count"), *map(interpolate_percentile, levels)
    )


def estimated_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    levels: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate percentiles using mergeable sketches, with a relative rank error of at most ``rank_error``."""
    approx_percentiles = percentile_approx(
        value_col, [level / 100 for level in levels], round(1 / rank_error)
    )
    aggregated_df = df.groupBy(*by).agg(
        count(value_col).alias("count"), approx_percentiles.alias("_estimates")
    )
    percentile_cols = (
        col("_estimates")[index].alias(f"p{level}")
        for index, level in enumerate(levels)
    )
    return aggregated_df.filter(col("count") > 0).select(*by, "count", *percentile_cols)
