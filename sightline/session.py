"""SparkSession builder for the CLI, and execution helpers that work with any session."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries have no watermark, so their state is unbounded. RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20


def build_session(
    app_name: str = "sightline", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``conf`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (conf or {}))
        .getOrCreate()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, held in the JVM so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to a few megabytes. The block must materialize all its results.

    A worker holds two batches at once, which dominates its memory use for high-dimensional vectors. A limit
    already set on the session takes precedence.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes. The block must materialize all its results."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
