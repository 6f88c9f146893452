"""Compute the pod-warning alert metric from the log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from sightline.plans.logs.monitoring import pod_warnings
from sightline.sources.store import Store
from sightline.streaming.sinks import (
    Pace,
    await_all,
    upsert_aggregates,
    read_sink_table,
)

WINDOW_DURATION = "10 minutes"


def warning_counts(logs_df: DataFrame) -> DataFrame:
    """Count warnings per pod and ten-minute window, deduplicated by ``entry_id``.

    There is no watermark, so streaming state retains every warning's id. Other log entries add no state.
    """
    warnings_df = pod_warnings(logs_df).drop("body").dropDuplicates(["entry_id"])
    counts_df = warnings_df.groupBy(window("logged_at", WINDOW_DURATION), "pod").count()
    return counts_df.select(
        col("window.start").alias("window_start"), "pod", col("count").alias("warnings")
    )


def warning_counts_job(
    spark: SparkSession, landing_dir: str, output_dir: str, batch_config: Pace = Pace()
) -> DataFrame:
    """Update pod warning counts incrementally as log files arrive."""
    table = Store(spark, output_dir)["pod_warning_counts"]
    counts_df = warning_counts(batch_config.read(spark, landing_dir, "service_logs"))
    await_all(
        upsert_aggregates(counts_df, ["window_start", "pod"], table, batch_config)
    )
    return read_sink_table(table, counts_df.schema)
