"""Size checks for choosing between a simple query plan and a scalable one. Both plans return the same rows."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from sightline.functions.names import quoted
from sightline.sources.filesystem import StoragePath

SMALL_INPUT_BYTES = "spark.sightline.smallInputBytes"
BROADCAST_ROWS = "spark.sightline.broadcastRows"
BROADCAST_BYTES = "spark.sightline.broadcastBytes"
DEFAULT_LIMITS = {
    SMALL_INPUT_BYTES: 8 * 2**20,
    BROADCAST_ROWS: 200_000,
    BROADCAST_BYTES: 64 * 2**20,
}
SMALL_INPUT_FILES = 32


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough that no group can overload a task.

    Only files are measured, so a DataFrame with no input files is treated as large.
    """
    files = df.inputFiles()
    if not 0 < len(files) <= SMALL_INPUT_FILES:
        return False
    total_bytes = sum(
        StoragePath(df.sparkSession, unquote(file)).size() for file in files
    )
    return total_bytes <= _get_limit(df, SMALL_INPUT_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and decoded size fit the broadcast limits. Intended for small input files."""
    num_rows, total_bytes = (
        df.coalesce(1)
        .selectExpr(
            "count(*)", f"sum({' + '.join(map(_estimated_bytes_expr, df.schema))})"
        )
        .first()
    )
    return num_rows <= _get_limit(df, BROADCAST_ROWS) and (
        total_bytes or 0
    ) <= _get_limit(df, BROADCAST_BYTES)


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limits.

    Both limits are applied in Spark, so the driver fetches at most one row beyond them.
    """
    max_rows = _get_limit(df, BROADCAST_ROWS)
    max_bytes = _get_limit(df, BROADCAST_BYTES)
    row_bytes_expr = " + ".join(map(_estimated_bytes_expr, df.schema))
    limited_df = df.limit(max_rows + 1).selectExpr(
        "*",
        f"{row_bytes_expr} AS _bytes",
        f"sum({row_bytes_expr}) OVER (ROWS UNBOUNDED PRECEDING) AS _bytes_so_far",
    )
    table = limited_df.filter(f"_bytes_so_far - _bytes <= {max_bytes}").toArrow()
    if table.num_rows > max_rows or table["_bytes"].to_numpy().sum() > max_bytes:
        return None
    return table.select(df.columns).combine_chunks()


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Evaluate ``df`` once and return it with a broadcast hint, or None if it exceeds the broadcast limits."""
    table = collect_if_small(df)
    return None if table is None else broadcast(df.sparkSession.createDataFrame(table))


def _estimated_bytes_expr(column: StructField) -> str:
    """Return a SQL expression that estimates the size in bytes of each value in the column."""
    name = quoted(column.name)
    data_type = column.dataType
    if isinstance(data_type, NumericType):
        return "8L"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * coalesce(array_size({name}), 0)"
    string_expr = (
        name if isinstance(data_type, StringType | BinaryType) else f"string({name})"
    )
    return f"8L + coalesce(octet_length({string_expr}), 0)"


def _get_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))
