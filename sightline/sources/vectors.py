"""Read and write vectors as JSON Lines, the interchange format used with other indexes."""

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.store import StoredTable

VECTOR_SCHEMA = "id bigint, embedding array<float>"


def write_vectors(vectors: DataFrame, export: StoredTable) -> str:
    """Overwrite ``export`` with one ``{"id": ..., "embedding": [...]}`` line per row and return its directory."""
    export.replace(vectors.select("id", "embedding"), file_format="json")
    return export.folders[0]


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON Lines vectors, failing on malformed lines. The explicit schema preserves 64-bit ids."""
    return spark.read.schema(VECTOR_SCHEMA).json(path, mode="FAILFAST")
