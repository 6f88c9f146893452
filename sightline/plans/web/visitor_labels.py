"""Incremental updates to the return-buyer label table as new shards arrive.

The table is bucketed by visitor, so a merge shuffles only the incoming batch and never the existing data.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from sightline.plans.web.return_buyers import LABEL, visitor_label
from sightline.sources.shards import SUFFIX
from sightline.sources.store import Store, StoredTable
from sightline.sources.tables import list_table_files, read_table_files

# The last shard of each batch. A final batch holds the remaining shards.
BATCH_END_DATES = ("20170430", "20170630")
MAX_FILES_PER_BATCH = 100_000
VISITOR_KEY = "fullvisitorid"


def merge_session_batch(
    labels: StoredTable, batch_id: str, sessions: DataFrame, buckets: int | None = None
) -> bool:
    """Upsert a batch of sessions into the label table, or return False if ``batch_id`` was already merged.

    Only the batch's visitors are written, and the batch ID is recorded in the same atomic commit. The first batch
    sets the number of ``buckets``, which defaults to one per core.
    """
    properties = labels.properties
    merged_batch_ids = properties.get("deliveries", [])
    if batch_id in merged_batch_ids:
        return False
    visitors = sessions.groupBy(VISITOR_KEY).agg(
        visitor_label(),
        count("*").alias("sessions"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )
    buckets = (
        properties.get("buckets")
        or buckets
        or sessions.sparkSession.sparkContext.defaultParallelism
    )
    new_properties = {"deliveries": [*merged_batch_ids, batch_id], "buckets": buckets}
    if merged_batch_ids:
        labels.upsert(
            combined(visitors.repartition(buckets, VISITOR_KEY), labels.layers()),
            [VISITOR_KEY],
            new_properties,
        )
    else:
        labels.replace(
            visitors, new_properties, cluster_by=[VISITOR_KEY], buckets=buckets
        )
    return True


def combined(visitors: DataFrame, layers: Sequence[DataFrame]) -> DataFrame:
    """Merge each visitor's batch aggregates with their latest existing record across the table's ``layers``."""
    joined = visitors.withColumn("old", lit(None))
    for layer in layers:
        existing = layer.select(VISITOR_KEY, struct("*").alias("newer")).hint("merge")
        joined = (
            joined.join(existing, VISITOR_KEY, "left")
            .withColumn("old", coalesce("newer", "old"))
            .drop("newer")
        )
    return joined.select(
        VISITOR_KEY,
        greatest(LABEL, f"old.{LABEL}").alias(LABEL),
        (col("sessions") + coalesce("old.sessions", lit(0))).alias("sessions"),
        least("first_date", "old.first_date").alias("first_date"),
        greatest("last_date", "old.last_date").alias("last_date"),
    )


def visitor_labels_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_ends: Sequence[str] = BATCH_END_DATES,
    buckets: int | None = None,
    files_per_intake: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Merge unprocessed session files into the label table in batches, and return the table.

    New files are found by an anti-join against a manifest and recorded there in numbered groups (intakes) before
    their batches are merged. Late-arriving files for old shards therefore need no special handling, and the next
    run resumes an interrupted one. Only one intake's file names are collected to the driver at a time.
    """
    store = Store(spark, output_dir)
    labels = store["visitor_labels"]
    manifest = store["visitor_label_intakes"]
    suffix = col(SUFFIX)

    def merge_intake(intake_id: int) -> None:
        files = [
            row.file
            for row in manifest.read().filter(col("intake") == intake_id).collect()
        ]
        sessions = read_table_files(spark, data_dir, "web_sessions", files)
        for prev_end, end in pairwise([None, *sorted(delivery_ends), None]):
            batch = sessions if end is None else sessions.filter(suffix <= end)
            batch_id = (end or "rest") + (
                f" of intake {intake_id}" if intake_id > 1 else ""
            )
            merge_session_batch(
                labels,
                batch_id,
                batch if prev_end is None else batch.filter(suffix > prev_end),
                buckets,
            )

    intake_id, source_files = manifest.properties.get("number", 0), list_table_files(
        spark, data_dir, "web_sessions"
    )
    while True:
        if intake_id:
            merge_intake(intake_id)
        new_files = (
            source_files.join(manifest.read().hint("merge"), "file", "left_anti")
            if intake_id
            else source_files
        )
        if intake_id and new_files.isEmpty():
            return labels.read()
        intake_id += 1
        manifest_entries = (
            new_files.orderBy("file")
            .limit(files_per_intake)
            .withColumn("intake", lit(intake_id))
        )
        manifest.upsert(manifest_entries, ["file"], {"number": intake_id})
