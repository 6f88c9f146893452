"""Read a directory tree as a DataFrame.

Spark's built-in readers skip empty files and names that start with ``.`` or ``_``, so tasks list and read files
directly through PyArrow. Supports shared disks, S3, GCS, Azure and HDFS.
"""

import os
from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from sightline.functions.media import media_type_of_bytes
from sightline.session import create_local_df
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import materialize

ENTRIES_PER_TASK = 10_000
BYTES_PER_TASK = 64 * 2**20
ENTRIES_PER_BATCH = 4096
ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read files recursively, one row each: ``path`` relative to ``root``, ``media_type``, ``byte_count``, ``content``.

    All files are included regardless of name or size. The media type comes from magic bytes, never the file name.

    Listing is eager, but a file is opened only when a query needs its type or content. Spark pushes filters
    on ``path`` and ``byte_count`` down to the listing, so excluded files are never opened.
    """
    root_uri = StoragePath(spark, root).uri()

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = FileSystem.from_uri(root_uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        return (
            pa.array(map(read_bytes, paths.to_pylist()), pa.binary())
            for paths in batches
        )

    listing_df = list_files(spark, root)
    num_files, total_bytes = listing_df.agg(count("*"), F.sum("size")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        num_files // ENTRIES_PER_TASK + (total_bytes or 0) // BYTES_PER_TASK,
    )
    files_df = listing_df.repartition(num_partitions, "path").withColumn(
        "content", read_contents("path")
    )
    media_type = media_type_of_bytes(col("content"))
    return files_df.select(
        "path",
        media_type.alias("media_type"),
        col("size").alias("byte_count"),
        "content",
    )


def list_files(
    spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List the ``path`` and ``size`` of every file under ``root``. Directory symlinks aren't followed.

    Each task traverses its directories until it has seen ``entries_per_task`` entries, then returns the rest to be
    repartitioned for the next round. For a huge directory on a mounted disk, one task therefore only streams the names,
    and the per-file stat calls are spread over many tasks. On other storage, PyArrow lists names and sizes together.
    """
    root_uri = StoragePath(spark, root).uri()

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _walk(
            root_uri,
            deque(path for batch in batches for path in batch["path"].to_pylist()),
            entries_per_task,
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), ENTRY_SCHEMA)

    schema = "path string, size bigint"
    is_pending = col("size").isNull()
    files_df = create_local_df(spark, [], schema)
    pending_df = create_local_df(spark, [("", None)], schema)
    num_pending = 1
    while num_pending:
        num_partitions = min(
            num_pending,
            spark.sparkContext.defaultParallelism + num_pending // entries_per_task,
        )
        entries_df = materialize(
            pending_df.repartition(num_partitions, "path").mapInArrow(
                walk_partition, schema
            )
        )
        files_df = files_df.union(entries_df.filter(~is_pending))
        pending_df = entries_df.filter(is_pending)
        num_pending = pending_df.count()
    return files_df


def _walk(
    root_uri: str, pending_paths: deque[str], entry_budget: int
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for files, and ``(path, None)`` for directories and files deferred to other tasks."""
    filesystem, base_path = FileSystem.from_uri(root_uri)
    while pending_paths:
        path = pending_paths.popleft()
        if path and not path.endswith("/"):
            yield path, os.path.getsize(f"{base_path}/{path}")
        elif entry_budget <= 0:
            yield path, None
        else:
            entry_budget -= 1
            for name, size in _entries(filesystem, f"{base_path}/{path}"):
                entry_budget -= 1
                if size is None and entry_budget > 0:
                    pending_paths.append(path + name)
                else:
                    yield path + name, size


def _entries(
    filesystem: FileSystem, directory: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each entry's name and, if the listing provides it, its size. Directory names end with a slash."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(directory) as listing:
            for entry in listing:
                if entry.is_dir(follow_symlinks=False):
                    yield f"{entry.name}/", None
                elif entry.is_file():
                    yield entry.name, None
        return
    for info in filesystem.get_file_info(FileSelector(directory)):
        if info.type == FileType.Directory:
            yield f"{info.base_name}/", None
        elif info.is_file:
            yield info.base_name, info.size
