"""A persistent cache of model replies that avoids paying for the same input twice.

A rate-limited run over a large table takes days, so interruptions are expected. The ledger is an append-only
Parquet directory per model::

    <ledger>/<digest of the model's name, options and reply type>/status=ok/part-*.parquet

Each run selects the inputs whose SHA-256 digest is not in the ledger and commits them in slices, in digest order.
No other state is needed, so resumed, incremental and initial runs all work the same way. Failures are logged under
``status=failed`` and never count as cache hits, so the next run retries them.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    current_timestamp,
    desc,
    lit,
    sha2,
    shiftright,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import DataType

from sightline.functions.names import (
    quoted,
    check_column_conflicts,
    get_unused_column_name,
)
from sightline.operators.inference import (
    OUTPUT_COLUMNS,
    Model,
    call_model,
    status_from_error,
)
from sightline.operators.joins import salted_join
from sightline.operators.ranking import top_k_per_group
from sightline.session import create_local_df
from sightline.sources.filesystem import StoragePath
from sightline.sources.scratch import materialize, new_scratch_path
from sightline.sources.store import Store

# Maximum minutes of work per slice when the model is rate limited.
SLICE_MINUTES = 10
PREFIX_BYTES = 4

ReplyValidator = Callable[[Column], Column]


class ReplyLedger:
    """A reply cache for any number of models, identified only by its location. Use one writer per model at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @classmethod
    def within(cls, store: Store) -> "ReplyLedger":
        """Return the ledger shared by all jobs that use this store's output directory."""
        return cls(store.spark, f"{store.folder}/reply_ledger")

    def answer(
        self,
        rows: DataFrame,
        column: str,
        model: Model,
        reply_type: str = "string",
        defect: ReplyValidator | None = None,
    ) -> DataFrame:
        """Add ``status``, ``reply`` and ``error`` as ``call_model`` does, for a string or binary column.

        The model is called eagerly, once per distinct input with no cached reply. ``defect`` is an optional
        validator that returns an error message for an invalid reply, which marks the call as failed.
        """
        check_column_conflicts(rows, *OUTPUT_COLUMNS)
        type_names = (
            rows.schema[column].dataType.simpleString(),
            DataType.fromDDL(reply_type).simpleString(),
        )
        model_dir = f"{self.location}/{hashlib.sha256(repr((model.identity, *type_names)).encode()).hexdigest()}"
        digest_col = get_unused_column_name(rows, "digest")
        hashed_df = materialize(
            rows.withColumn(digest_col, unhex(sha2(quoted(column), 256)))
        )
        inputs = (
            hashed_df.select(digest_col, quoted(column))
            .toDF("digest", "input")
            .dropna()
            .dropDuplicates(["digest"])
        )
        cached_replies = self._outcomes(model_dir, reply_type).filter("status = 'ok'")
        pending_df = materialize(
            inputs.join(cached_replies.hint("merge"), "digest", "left_anti")
        )
        for slice_df in _split_by_digest(pending_df, model):
            _validate_outcomes(
                call_model(slice_df, "input", model, reply_type), defect
            ).write.parquet(model_dir, "append", "status")

        # Deduplicate by digest: keep the earliest success (a crash may have stored two), else the latest failure.
        earliest_success_first = when(
            col("status") == "ok", col("called_at")
        ).asc_nulls_last()
        outcomes = self._outcomes(model_dir, reply_type)
        deduplicated_df = top_k_per_group(
            outcomes, ["digest"], [earliest_success_first, desc("called_at")], 1
        )
        joined_df = salted_join(
            hashed_df,
            deduplicated_df.select(col("digest").alias(digest_col), *OUTPUT_COLUMNS),
            [digest_col],
        )
        result_df = joined_df.withColumn("status", coalesce("status", lit("skipped")))
        return result_df.select(*map(quoted, rows.columns), *OUTPUT_COLUMNS)

    def _outcomes(self, model_dir: str, reply_type: str) -> DataFrame:
        schema = f"digest binary, reply {reply_type}, error string, called_at timestamp, status string"
        if not StoragePath(self.spark, model_dir).exists():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(model_dir)


def call_model_once_per_input(
    rows: DataFrame,
    column: str,
    model: Model,
    reply_type: str = "string",
    defect: ReplyValidator | None = None,
) -> DataFrame:
    """Run ``ReplyLedger.answer`` with a temporary ledger, so the model doesn't need a name.

    Duplicate inputs share one call, and later actions or executor loss don't trigger new calls.
    """
    ledger = ReplyLedger(rows.sparkSession, new_scratch_path(rows.sparkSession))
    return ledger.answer(
        rows, column, replace(model, name=model.name or "unnamed"), reply_type, defect
    )


def _split_by_digest(pending_df: DataFrame, model: Model) -> Iterator[DataFrame]:
    """Split the inputs into equal-width digest ranges, each repartitioned across the inference tasks."""
    rate_limited_size = (
        SLICE_MINUTES * model.batch_size * (model.calls_per_minute or math.inf)
    )
    num_slices = math.ceil(
        pending_df.count()
        / min(
            model.slice_size, max(rate_limited_size, model.workers * model.batch_size)
        )
    )
    digest_prefix = conv(F.hex(substring("digest", 1, PREFIX_BYTES)), 16, 10).cast(
        "bigint"
    )
    sliced_df = pending_df.withColumn(
        "slice", shiftright(digest_prefix * num_slices, 8 * PREFIX_BYTES)
    )
    if num_slices > 1:
        sliced_df = Store(pending_df.sparkSession)["inputs"].replace(
            sliced_df, partition_by=["slice"], cluster_by=["slice"]
        )
    num_partitions = max(
        model.workers, pending_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        sliced_df.filter(col("slice") == slice_id).repartition(num_partitions, "digest")
        for slice_id in range(num_slices)
    )


def _validate_outcomes(outcomes: DataFrame, defect: ReplyValidator | None) -> DataFrame:
    error = coalesce("error", defect(col("reply")) if defect else lit(None))
    return outcomes.select(
        "digest",
        when(error.isNull(), col("reply")).alias("reply"),
        error.alias("error"),
        current_timestamp().alias("called_at"),
        status_from_error(error).alias("status"),
    )
