"""Top-k ranking, deduplication by latest version, and ordered list aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` as the first column. Each task keeps only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, by: Order, order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the row number in ``rank_col``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so a hot group sends ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest(df: DataFrame, key_cols: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    return top_k_per_group(df, key_cols, [desc(version_col)], 1, "_newest").drop(
        "_newest"
    )


def ordered_list(value: Column, *order: Column | str) -> Column:
    """Collect a group's values into an array, ascending by ``order``. The group must be bounded in size."""
    entry = struct(struct(*order).alias("order"), value.alias("value"))
    return sort_array(collect_list(entry))["value"]
