"""Tables sharded by suffix, for example one shard per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightline.sources.store import StoredTable

SUFFIX = "table_suffix"


def write_shards(df: DataFrame, table: StoredTable) -> DataFrame:
    """Write ``df`` partitioned by suffix and return the sharded table.

    Each shard is written as one file, unless it is oversized and gets split. The stored schema keeps the suffix
    a string, whereas partition type inference would make it numeric.
    """
    return table.replace(df, partition_by=[SUFFIX], cluster_by=[SUFFIX])


def filter_shard_range(df: DataFrame, start_suffix: str, end_suffix: str) -> DataFrame:
    """Filter to an inclusive range of suffixes, compared as strings. Spark prunes the other partitions."""
    return df.filter(col(SUFFIX).between(start_suffix, end_suffix))
