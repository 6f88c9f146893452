"""Running sums and row numbers over groups of any size.

A window function processes each group in a single task. Here the rows are instead range-partitioned into ranges
of about equal size, each range is summed in its own window, and the preceding ranges' totals are added as offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from sightline.operators.joins import join_null_safe
from sightline.operators.ranking import Order
from sightline.operators.sizing import is_small
from sightline.sources.scratch import materialize

RANGE_COLUMN = "_range"


def with_range_ids(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``RANGE_COLUMN``. Each action resamples the bounds."""
    return df.repartitionByRange(*order).withColumn(RANGE_COLUMN, spark_partition_id())


def sum_before(amount: Column | str, by: Order, order: Order) -> Column:
    """Sum ``amount`` over the preceding rows of the group. Each group must fit in a single task."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_window), lit(0))


def with_running_sums(
    df: DataFrame, by: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before`` (exclusive running sum) and ``<name>_total`` (group total) for each amount."""
    if is_small(df):
        return _window_sums(df, by, order, amounts)
    partitioned_df = materialize(with_range_ids(df, [*by, *order]))
    partition_cols = [*by, RANGE_COLUMN]
    # Only groups that cross a range boundary have offsets, so there are at most two rows per range.
    offsets = broadcast(_range_offsets(partitioned_df, by, amounts))
    local_sums = join_null_safe(
        _window_sums(partitioned_df, partition_cols, order, amounts),
        offsets,
        partition_cols,
        "left",
    )
    sum_names = [
        f"{name}_{suffix}" for name in amounts for suffix in ("before", "total")
    ]
    global_sum_cols = (
        (col(name) + coalesce(f"_offset_{name}", lit(0))).alias(name)
        for name in sum_names
    )
    return local_sums.select(*df.columns, *global_sum_cols)


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group, or across the whole table if ``by`` is empty."""
    running_counts = with_running_sums(df, by, order, {"_rows": lit(1)})
    return running_counts.select(
        *df.columns, (col("_rows_before") + 1).alias(output_col)
    )


def _window_sums(
    df: DataFrame, by: Order, order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, amount in amounts.items():
        sums[f"{name}_before"] = sum_before(amount, by, order)
        sums[f"{name}_total"] = coalesce(F.sum(amount).over(unbounded_window), lit(0))
    return df.withColumns(sums)


def _range_offsets(
    partitioned_df: DataFrame, by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each range of a group that spans several, compute the offsets contributed by the group's other ranges."""
    sum_exprs = (
        coalesce(F.sum(amount), lit(0)).alias(name) for name, amount in amounts.items()
    )
    range_totals = partitioned_df.groupBy(*by, RANGE_COLUMN).agg(*sum_exprs)
    running_totals = _window_sums(
        range_totals,
        by,
        [RANGE_COLUMN],
        {"_pieces": lit(1)} | {n: col(n) for n in amounts},
    )
    return running_totals.filter(col("_pieces_total") > 1).select(
        *by,
        RANGE_COLUMN,
        *(col(f"{name}_before").alias(f"_offset_{name}_before") for name in amounts),
        *(
            (col(f"{name}_total") - col(name)).alias(f"_offset_{name}_total")
            for name in amounts
        ),
    )
