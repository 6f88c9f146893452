"""Helpers for starting streaming queries, writing to sinks and awaiting termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sightline.sources.store import StoredTable
from sightline.sources.tables import SCHEMAS

POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and an optional trigger ``interval``, such as ``'1 minute'``."""

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
        """Stream Parquet files from ``landing_dir`` using the declared schema of ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(str(landing_dir))


def start(
    writer: DataStreamWriter, location: str, batch_config: Pace
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``location``."""
    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{location}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    location: str,
    batch_config: Pace,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent: the last batch is replayed after a crash."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return start(writer, location, batch_config)


def upsert_aggregates(
    totals_df: DataFrame,
    key_cols: Sequence[str],
    table: StoredTable,
    batch_config: Pace,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a stored table.

    Each micro-batch writes the new totals of its updated groups rather than increments, so replays are idempotent.
    """
    return start_foreach_batch(
        totals_df,
        lambda batch_df: table.upsert(batch_df, key_cols),
        table.location,
        batch_config,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def read_sink_table(table: StoredTable, schema: StructType | str) -> DataFrame:
    """Read the sink table, or return an empty DataFrame if nothing has been written yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)
