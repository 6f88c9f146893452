"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop file system path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, as other libraries expect."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = StoragePath(
            self._spark, f"{self.qualified()}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was written by another job")

    def read_table(self) -> pa.Table:
        return pq.read_table(pa.BufferReader(self.read()))

    def publish_table(self, table: pa.Table) -> None:
        """Atomically write a small Arrow table to this path as Parquet."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.publish(buffer.getvalue().to_pybytes())
