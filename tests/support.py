"""Shared test helpers: sample tables, row comparison and NumPy reference implementations of the models."""

import math
import os
import re
import threading
import tracemalloc
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.operators.sizing import BROADCAST_ROWS, SMALL_INPUT_BYTES
from sightline.sources.tables import EMBEDDING_DIMENSION, SCHEMAS

# Spark settings that force the large-input query plans on small inputs.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES: "0",
    BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files owned by the test so that any read of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in original_contents:
        file.write_bytes(b"not parquet")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss within the context by unregistering all shuffle output whenever a job starts."""
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    seen_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output_per_job() -> None:
        while not stop_event.wait(0.001):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                seen_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output_per_job)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def capture_map_in_arrow_function(build_df: Callable[[], DataFrame]) -> Callable:
    """Return the function passed to ``mapInArrow`` so that a test can call it with its own batches."""
    df_class = type(SparkSession.active().range(0))
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        build_df()
    return spy.call_args.args[1]


def peak_megabytes(produce: Callable[[], Iterable]) -> float:
    """Return peak Python and NumPy memory usage in MB while consuming results without retaining them."""
    tracemalloc.start()
    try:
        deque(produce(), maxlen=0)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with the declared schema of ``table``, filling missing fields with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql(data_dir: str, query: str) -> pa.Table:
    return _connect_duckdb(data_dir).sql(query).to_arrow_table()


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return sql(data_dir, query).to_pandas()


def collect_records(rows: DataFrame, *order_by: str) -> list[dict]:
    return (rows.orderBy(*order_by) if order_by else rows).toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted((tuple(row.values()) for row in collect_records(rows)), key=_sort_key)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.columns == expected.column_names
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    actual_rows = tuples(actual)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"


def _sort_key(row: tuple) -> list:
    def to_sortable(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, list | dict) else value

    return [
        (value is None, 0 if value is None else to_sortable(value)) for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def word_counts(text: str | None) -> Counter:
    return Counter(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def word_cosine(left: Counter, right: Counter) -> float:
    dot_product = sum(count * right[word] for word, count in left.items())
    return (
        dot_product / (math.hypot(*left.values()) * math.hypot(*right.values()))
        if dot_product
        else 0.0
    )


def is_valid_vector(vector: list | None) -> bool:
    return len(vector or []) == EMBEDDING_DIMENSION and all(
        x is not None and math.isfinite(x) for x in vector
    )


def design_matrices(
    training: pd.DataFrame, *others: pd.DataFrame, numeric=(), categorical=()
) -> list[np.ndarray]:
    """Encode each DataFrame as an intercept, standardised numeric features and one-hot training categories."""

    def build_matrix(rows: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(rows))]
        for name in numeric:
            train_values = training[name].astype(float)
            columns.append(
                (
                    (rows[name].astype(float) - train_values.mean())
                    / (train_values.std() or 1)
                ).fillna(0)
            )
        for name in categorical:
            values = rows[name].map(repr).to_numpy()
            columns += [values == value for value in training[name].map(repr).unique()]
        return np.column_stack(columns).astype(float)

    return [build_matrix(rows) for rows in (training, *others)]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def log_loss(log_odds: np.ndarray, labels: Iterable) -> float:
    return np.logaddexp(
        0, np.where(np.asarray(labels, bool), -log_odds, log_odds)
    ).mean()


def fit_logistic_regression(features: np.ndarray, labels: Iterable) -> np.ndarray:
    """Fit a maximum-likelihood logistic regression using the damped Newton method."""
    labels = np.asarray(labels, float)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-7 * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (labels - probs))
        while (
            log_loss(features @ (weights + step), labels)
            > log_loss(features @ weights, labels) + 1e-12
        ):
            step /= 2
        weights += step
    return weights


def pairwise_auc(scores: Iterable, labels: Iterable) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
