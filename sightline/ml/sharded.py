"""Model-parallel logistic regression that never collects the full weight vector on one machine.

MLlib's solver collects the full gradient on every pass. Here, examples are partitioned into blocks and weights into
shards. On each pass, every shard sends each block the weights its examples use and receives their gradients. The
solver is vector-free L-BFGS (Chen et al., 2014): each step is a linear combination of the gradient, recent steps and
recent gradient differences, computed from their dot products alone. Only the dot products and the loss are collected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightline.functions.ranges import group_indices_by_value
from sightline.functions.vectors import to_matrix
from sightline.operators.ranking import ordered_list
from sightline.session import cached
from sightline.sources.scratch import new_scratch_path

BLOCK_BYTES = 2**23
BLOCKS_PER_TASK = 4
SHARDS_PER_TASK = 16
# Maximum weights per shard. Shards are smaller if they could otherwise receive over MAX_SHARD_GRADIENTS gradients.
MOST_SHARD_WEIGHTS = 2**15
MAX_SHARD_GRADIENTS = 2**22
LBFGS_HISTORY_SIZE = 3
# The fit has converged when a step's expected decrease is below this fraction of the loss.
TOLERANCE = 1e-8
# Armijo condition: halve any step that achieves less than this fraction of its expected decrease.
SUFFICIENT_DECREASE = 1e-4

# Vectors are serialized as bytes. Weights and gradients are serialized as float32 and summed as float64.
BLOCK_SCHEMA = (
    "positives binary, copies binary, numbers binary, positions binary, codes binary"
)
WEIGHT_SCHEMA = "block bigint, shard int, weights binary"
GRADIENT_SCHEMA = "block bigint, shard int, places binary, slopes binary, curvatures binary, loss double"
SHARD_SCHEMA = """shard int, routes array<struct<block: bigint, places: binary>>, weights binary, scales binary, basis binary,
            loss double, products array<array<double>>"""


class OptimizerState(NamedTuple):
    """The weight ``shards``, their loss, and the pairwise dot products of the gradient and L-BFGS history vectors."""

    shards: DataFrame
    loss: float
    products: np.ndarray


def fit_sharded(
    train_df: DataFrame,
    num_weights: int,
    base: float,
    penalty: float,
    max_iterations: int,
) -> tuple[DataFrame, bool]:
    """Fit the model and return ``num_weights`` rows of ``position`` and ``weight``, and whether it converged.

    Each example has a row count (``copies``), a count of ``positives``, numeric features (``numbers``) and a fixed
    number of one-hot ``slots``. Numeric weights precede slot weights, and ``base`` offsets the log-odds. The objective
    is the log loss plus ``penalty / 2`` times the squared L2 norm. The first weight is the unregularized intercept.
    """
    packed_df = train_df.mapInArrow(_pack_blocks, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    spark = train_df.sparkSession
    materialized_df = _materialize_as_parquet(packed_df)
    block_count = materialized_df.count()
    shard_size = max(1, min(MOST_SHARD_WEIGHTS, MAX_SHARD_GRADIENTS // block_count))
    block_partitions = _num_partitions(spark, block_count, BLOCKS_PER_TASK)
    shard_partitions = _num_partitions(
        spark, math.ceil(num_weights / shard_size), SHARDS_PER_TASK
    )

    def evaluate(
        blocks_df: DataFrame,
        state: OptimizerState | None = None,
        mix: np.ndarray | None = None,
    ) -> OptimizerState:
        if state is not None:
            routed_df = _flat_map(
                state.shards, partial(_emit_block_weights, mix=mix), WEIGHT_SCHEMA
            ).repartition(block_partitions, "block")
            weights_df = routed_df.groupBy("block").agg(
                ordered_list(col("weights"), "shard").alias("weights")
            )
            blocks_df = blocks_df.join(weights_df.hint("merge"), "block")
        grads_df = _flat_map(
            blocks_df,
            partial(_compute_block_gradients, base=base, shard_size=shard_size),
            GRADIENT_SCHEMA,
        )
        block_results = ordered_list(struct(*grads_df.columns), "block").alias(
            "replies"
        )
        shards_df = (
            grads_df.repartition(shard_partitions, "shard")
            .groupBy("shard")
            .agg(block_results)
        )
        if state is not None:
            prev_df = state.shards.select(
                "shard", "weights", "scales", "basis"
            ).repartition(shard_partitions, "shard")
            shards_df = shards_df.join(prev_df.hint("merge"), "shard")
        shards_df = _materialize_as_parquet(
            _flat_map(
                shards_df,
                partial(_update_shard, mix=mix, penalty=penalty),
                SHARD_SCHEMA,
            )
        )
        _, losses, dot_products = zip(
            *sorted(shards_df.select("shard", "loss", "products").collect()),
            strict=True,
        )
        return OptimizerState(shards_df, sum(losses), np.sum(dot_products, axis=0))

    with cached(
        materialized_df.repartition(block_partitions, "block")
    ) as partitioned_df:
        final_state, converged = _run_lbfgs(
            partial(evaluate, partitioned_df), max_iterations
        )
    shard_weights_df = _flat_map(
        final_state.shards.select("shard", "weights"),
        _emit_shard_weights,
        "shard int, weights array<double>",
    )
    exploded_df = shard_weights_df.select(
        "shard", posexplode("weights").alias("place", "weight")
    )
    return (
        exploded_df.select(
            (col("shard") * shard_size + col("place")).alias("position"), "weight"
        ),
        converged,
    )


def _run_lbfgs(
    evaluate: Callable[..., OptimizerState], max_iterations: int
) -> tuple[OptimizerState, bool]:
    state = evaluate()
    for _ in range(max_iterations):
        mix = _lbfgs_direction(state.products)
        while (expected_decrease := -state.products[0] @ mix) > TOLERANCE * max(
            state.loss, 1
        ):
            candidate = evaluate(state, mix)
            if candidate.loss <= state.loss - SUFFICIENT_DECREASE * expected_decrease:
                break
            mix = mix / 2
        else:
            return state, True
        state = candidate
    return state, False


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Return the search direction as coefficients over the basis, using the L-BFGS two-loop recursion.

    The basis is the gradient, followed by each step and its gradient difference, newest first.
    """
    mix, alphas = -np.eye(len(gram))[0], {}
    step_indices = [i for i in range(1, len(gram), 2) if gram[i, i + 1] > 0]
    for i in step_indices:
        alphas[i] = gram[i] @ mix / gram[i, i + 1]
        mix[i + 1] -= alphas[i]
    if step_indices:
        mix *= (
            gram[step_indices[0], step_indices[0] + 1]
            / gram[step_indices[0] + 1, step_indices[0] + 1]
        )
    for i in reversed(step_indices):
        mix[i] += alphas[i] - gram[i + 1] @ mix / gram[i, i + 1]
    return mix


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its sorted weight ``positions`` and each slot encoded as an index into them."""
    for first_batch in batches:
        buffered = [first_batch]
        num_bytes = first_batch.nbytes
        while num_bytes < BLOCK_BYTES and (batch := next(batches, None)) is not None:
            buffered = [*buffered, batch]
            num_bytes = num_bytes + batch.nbytes
        table = pa.Table.from_batches(buffered)
        numeric = to_matrix(table["numbers"])
        slots, codes = np.unique(
            to_matrix(table["slots"], np.int32), return_inverse=True
        )
        positions = np.append(np.arange(numeric.shape[1]), numeric.shape[1] + slots)
        counts = (
            table[name].to_numpy().astype(np.float64)
            for name in ("positives", "copies")
        )
        arrays = [
            *counts,
            numeric,
            positions.astype(np.int32),
            (numeric.shape[1] + codes).astype(np.int32),
        ]
        names = ["positives", "copies", "numbers", "positions", "codes"]
        yield pa.record_batch([[array.tobytes()] for array in arrays], names)


def _emit_block_weights(shard: dict, mix: np.ndarray) -> Iterator[tuple]:
    weights = _apply_step(*_unpack_shard(shard), mix)
    for route in shard["routes"]:
        yield route["block"], shard["shard"], _as_bytes(
            weights[np.frombuffer(route["places"], np.uint16)]
        )


def _compute_block_gradients(
    block: dict, base: float, shard_size: int
) -> Iterator[tuple]:
    """Yield a block's gradients by shard. The first pass uses zero weights and also yields the Hessian diagonal."""
    positives = np.frombuffer(block["positives"])
    counts = np.frombuffer(block["copies"])
    numeric = np.frombuffer(block["numbers"]).reshape(len(counts), -1)
    codes = np.frombuffer(block["codes"], np.int32).reshape(len(counts), -1)
    positions = np.frombuffer(block["positions"], np.int32)
    is_first_pass = "weights" not in block
    weights = (
        np.zeros(len(positions))
        if is_first_pass
        else _as_doubles(b"".join(block["weights"]))
    )

    def sum_by_feature(values: np.ndarray, power: int) -> np.ndarray:
        sums = sum(np.bincount(column, values, len(positions)) for column in codes.T)
        sums[: numeric.shape[1]] = values @ numeric**power
        return sums

    log_odds = base + numeric @ weights[: numeric.shape[1]] + weights[codes].sum(axis=1)
    probs = (1 + np.tanh(log_odds / 2)) / 2
    loss = np.sum(counts * np.logaddexp(0, log_odds) - positives * log_odds)
    gradient = sum_by_feature(counts * probs - positives, 1)
    hessian_diag = (
        sum_by_feature(counts * probs * (1 - probs), 2) if is_first_pass else None
    )
    for shard, indices in group_indices_by_value(positions // shard_size).items():
        offsets = (positions[indices] % shard_size).astype(np.uint16).tobytes()
        shard_hessian = _as_bytes(hessian_diag[indices]) if is_first_pass else None
        yield block["block"], shard, offsets, _as_bytes(
            gradient[indices]
        ), shard_hessian, (loss if shard == 0 else 0.0)


def _update_shard(
    shard: dict, mix: np.ndarray | None, penalty: float
) -> Iterator[tuple]:
    """Aggregate the block gradients and yield the updated shard.

    The basis is preconditioned by the initial Hessian diagonal, so rare and frequent categories converge at
    similar rates.
    """
    block_results = shard["replies"]
    offsets = np.frombuffer(
        b"".join(result["places"] for result in block_results), np.uint16
    )

    def sum_over_blocks(name: str) -> np.ndarray:
        return np.bincount(
            offsets, _as_doubles(b"".join(result[name] for result in block_results))
        )

    loss_gradient = sum_over_blocks("slopes")
    penalties = np.full(len(loss_gradient), float(penalty))
    if shard["shard"] == 0:
        penalties[0] = 0
    if mix is None:
        weights = np.zeros(len(loss_gradient))
        hessian_diag = sum_over_blocks("curvatures") + penalties
        scales = 1 / np.sqrt(np.where(hessian_diag > 0, hessian_diag, 1))
        basis = (scales * loss_gradient)[None]
    else:
        prev_weights, scales, basis = _unpack_shard(shard)
        weights = _apply_step(prev_weights, scales, basis, mix)
        gradient = scales * (loss_gradient + penalties * weights)
        history = basis[1 : 2 * LBFGS_HISTORY_SIZE - 1]
        basis = np.vstack(
            [gradient, (weights - prev_weights) / scales, gradient - basis[0], history]
        )
    loss = sum(result["loss"] for result in block_results) + penalties @ weights**2 / 2
    routes = [(result["block"], result["places"]) for result in block_results]
    yield shard["shard"], routes, *map(_as_bytes, (weights, scales, basis)), loss, (
        basis @ basis.T
    ).tolist()


def _emit_shard_weights(shard: dict) -> Iterator[tuple]:
    yield shard["shard"], _as_doubles(shard["weights"])


def _unpack_shard(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weights, scales, basis = (
        _as_doubles(shard[name]) for name in ("weights", "scales", "basis")
    )
    return weights, scales, basis.reshape(-1, len(weights))


def _apply_step(
    weights: np.ndarray, scales: np.ndarray, basis: np.ndarray, mix: np.ndarray
) -> np.ndarray:
    """Apply the step with basis coefficients ``mix``, rounding the weights to their serialized float32 precision."""
    return _as_doubles(_as_bytes(weights + scales * (mix @ basis)))


def _as_bytes(values: np.ndarray) -> bytes:
    return values.astype(np.float32).tobytes()


def _as_doubles(buffer: bytes) -> np.ndarray:
    return np.frombuffer(buffer, np.float32).astype(np.float64)


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block or shard row and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                output_rows = func(batch.slice(i, 1).to_pylist()[0])
                yield pa.record_batch(
                    [list(column) for column in zip(*output_rows, strict=True)],
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_batches, schema)


def _materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back. A checkpoint would keep the size estimate, which each pass's joins square."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _num_partitions(spark: SparkSession, num_items: int, items_per_task: int) -> int:
    return max(
        min(num_items, spark.sparkContext.defaultParallelism),
        num_items // items_per_task,
    )
