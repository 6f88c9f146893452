"""Running a caller's model over a column.

The library ships no language or vision model. Generation, chat, embedding, annotation and inspection all
go through ``call_model`` with a ``Model`` that wraps whatever client or local runtime the caller has.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from sightline.functions.names import quoted, check_column_conflicts
from sightline.functions.ranges import sizes_to_offsets, runs

Predict = Callable[..., Sequence]
Outcome = tuple[Any, str | None]
OUTPUT_COLUMNS = ("status", "reply", "error")
# A reply may be far larger than its input, so a task hands them on about this many at a time.
REPLIES_PER_BATCH = 256


@dataclass(frozen=True)
class Model:
    """How to reach a model and how hard to drive it.

    ``load`` runs once per task and returns ``predict(inputs, **options)``, which answers a list of at most
    ``batch_size`` inputs with a list of replies. ``calls_per_minute`` holds for the whole job and is shared
    among ``workers`` tasks. An input that fails on its own is tried ``attempts`` times, after pauses that
    double from ``retry_seconds``.

    ``passing_errors`` are those that say nothing about the inputs, such as an outage or a spent quota. The whole
    batch is then tried ``patience`` times, after the same pauses, before the task fails.

    Replies and vectors are stored only for a model with a ``name``, which must change whenever its answers would. A
    ledger stores them in slices of about ``slice_size`` inputs, so a stop loses at most that many.
    """

    load: Callable[[], Predict]
    options: Mapping[str, Any] = field(default_factory=dict)
    batch_size: int = 5
    calls_per_minute: float | None = None
    workers: int = 8
    attempts: int = 1
    retry_seconds: float = 1.0
    passing_errors: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)
    patience: int = 8
    name: str | None = None
    slice_size: int = 100_000

    def __post_init__(self) -> None:
        if (
            min(
                self.batch_size,
                self.workers,
                self.attempts,
                self.patience,
                self.slice_size,
            )
            < 1
        ):
            raise ValueError(
                "batch_size, workers, attempts, patience and slice_size must be at least 1"
            )
        if self.calls_per_minute is not None and self.calls_per_minute <= 0:
            raise ValueError("calls_per_minute must be positive")

    @property
    def identity(self) -> str:
        """The model's name with its options."""
        if not self.name:
            raise ValueError(
                "give the model a name, so that its stored replies can be told from those of others"
            )
        return f"{self.name}({json.dumps(dict(self.options), sort_keys=True, default=repr)})"


def call_model(
    rows: DataFrame, column: str, model: Model, reply_type: str = "string"
) -> DataFrame:
    """Add ``status``, ``reply`` and ``error`` to every row.

    The status is ``'skipped'`` for a null input, ``'failed'`` if the input fails a call by itself, else
    ``'ok'``. A failed batch is split until the bad inputs stand alone, so they cost no other row its reply.
    A reply that isn't of ``reply_type`` fails its call too.

    Every action on the result calls the model again: store it before using it twice.
    """
    check_column_conflicts(rows, *OUTPUT_COLUMNS)
    declared = DataType.fromDDL(reply_type)
    arrow_type = to_arrow_type(declared)
    inputs_per_step = model.batch_size * math.ceil(REPLIES_PER_BATCH / model.batch_size)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = None
        for batch in batches:
            caller = caller or ModelClient(model, arrow_type)
            present = batch[column].is_valid().to_numpy(zero_copy_only=False)
            for some in runs(sizes_to_offsets(present), inputs_per_step):
                yield caller.answered(batch[some], batch[column][some].to_pylist())

    schema = StructType(
        [
            *rows.schema,
            StructField("reply", declared),
            StructField("error", StringType()),
        ]
    )
    paced = rows.repartition(model.workers) if model.calls_per_minute else rows
    status = when(col(column).isNull(), "skipped").otherwise(
        status_from_error(col("error"))
    )
    return (
        paced.mapInArrow(answer, schema)
        .withColumn("status", status)
        .select(*map(quoted, rows.columns), *OUTPUT_COLUMNS)
    )


def status_from_error(error: Column) -> Column:
    return when(error.isNull(), "ok").otherwise("failed")


class ModelClient:
    """One task's connection to the model and its share of the rate limit."""

    def __init__(self, model: Model, reply_type: pa.DataType):
        self.model = model
        self.reply_type = reply_type
        self.predict = model.load()
        self.interval = (
            60 * model.workers / model.calls_per_minute if model.calls_per_minute else 0
        )
        # The first call waits too, so a restarted task can't exceed its predecessor's share.
        self.last_call = time.monotonic()

    def answered(self, rows: pa.RecordBatch, inputs: list) -> pa.RecordBatch:
        """The rows with the ``reply`` and ``error`` for each one's input."""
        outcomes = self._outcomes(inputs)
        replies = pa.array([reply for reply, _ in outcomes], self.reply_type)
        errors = pa.array([error for _, error in outcomes], pa.string())
        return rows.append_column("reply", replies).append_column("error", errors)

    def _outcomes(self, inputs: list) -> list[Outcome]:
        present = [value for value in inputs if value is not None]
        size = self.model.batch_size
        batches = (
            present[start : start + size] for start in range(0, len(present), size)
        )
        outcomes = (
            outcome for batch in batches for outcome in self._isolate_failures(batch)
        )
        return [(None, None) if value is None else next(outcomes) for value in inputs]

    def _isolate_failures(self, batch: list, attempt: int = 1) -> list[Outcome]:
        try:
            return [(reply, None) for reply in self._outlast_outages(batch)]
        except self.model.passing_errors:
            raise
        except Exception as failure:
            error = f"{type(failure).__name__}: {failure}"
        if len(batch) > 1:
            middle = len(batch) // 2
            return self._isolate_failures(batch[:middle]) + self._isolate_failures(
                batch[middle:]
            )
        if attempt == self.model.attempts:
            return [(None, error)]
        time.sleep(self.model.retry_seconds * 2 ** (attempt - 1))
        return self._isolate_failures(batch, attempt + 1)

    def _outlast_outages(self, batch: list) -> list:
        for setbacks in range(self.model.patience - 1):
            try:
                return self._call(batch)
            except self.model.passing_errors:
                time.sleep(self.model.retry_seconds * 2**setbacks)
        return self._call(batch)

    def _call(self, batch: list) -> list:
        if self.interval:
            time.sleep(max(0.0, self.last_call + self.interval - time.monotonic()))
            self.last_call = time.monotonic()
        replies = list(self.predict(batch, **self.model.options))
        if len(pa.array(replies, self.reply_type)) != len(batch):
            raise ValueError(
                f"the model gave {len(replies)} replies to {len(batch)} inputs"
            )
        return replies
