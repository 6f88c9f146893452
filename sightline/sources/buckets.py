"""Bucketed Parquet directories, which can be joined and grouped on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external table just
long enough to be written or resolved, so no persistent metastore is needed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.functions.names import quoted
from sightline.sources.filesystem import StoragePath


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=StoragePath(df.sparkSession, path).qualified()
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    columns = ", ".join(map(quoted, bucket_cols))
    escaped_path = (
        StoragePath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"sightline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
