"""DataFrame helpers shared by the corpus operators."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import new_scratch_path

SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20
MIN_BYTES_PER_TASK = 2**18


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def identity_of(key: str, text: str) -> Column:
    """Hash id and text to distinguish documents that share an id and to spread duplicate texts across tasks."""
    return xxhash64(key, text_or_empty(text))


def null_safe_join_key(doc_id: Column, identity: Column) -> Column:
    """Build a join key that also matches null ids. ``identity_of`` alone collides across billions of documents."""
    return struct(doc_id.alias("doc_id"), identity.alias("identity"))


def materialize_to_parquet(df: DataFrame, **options: str | int) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory. Unlike a checkpoint, it allows column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files to parallelize expensive work. Return any other input unchanged."""
    files = df.inputFiles()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(
        StoragePath(df.sparkSession, unquote(file)).size() for file in files
    )
    num_partitions = min(cores, total_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > len(files)
        and total_bytes <= cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Pass it explicitly so Spark won't coalesce small but expensive partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
