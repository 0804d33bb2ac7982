"""Distributed linear and logistic regression with weights sharded across executors.

MLlib sends a dense, model-sized gradient to the driver on every iteration. Here the examples are
partitioned into blocks and the weights into shards, which exchange only the features a block uses.
Vector-free L-BFGS (Chen, Wang and Zhou, 2014) needs only inner products of recent updates, so the
driver collects about a hundred numbers per shard per iteration, and the final weights once.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrow_udf, avg, count, unwrap_udt

from shelfscope.sources.scratch import checkpoint_rdd_lazily

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 200_000
_REMEMBERED_STEPS = 5
_STEPS_PER_CHECKPOINT = 10

# Training converges after this many consecutive steps with a relative loss change within tolerance.
_CALM_STEPS = 3
_TOLERANCE = 1e-4


class Objective(NamedTuple):
    """L2-regularized objective: total loss plus ``penalty`` / 2 times the squared weight norm.

    ``loss`` maps scores and labels to per-example losses and their derivatives. ``intercept`` is
    the optimal constant score, and ``curvature`` is the second derivative of the loss there.
    """

    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    penalty: float
    intercept: float
    curvature: float


def least_squares(mean: float, penalty: float) -> Objective:
    """Return the ridge regression objective for labels with the given mean."""

    def loss(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (scores - labels) ** 2 / 2, scores - labels

    return Objective(loss, penalty, mean, 1.0)


def logistic(share: float, penalty: float) -> Objective:
    """Return the logistic regression objective for 0/1 labels with positive rate ``share``."""

    def loss(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        softplus = np.logaddexp(0, scores)
        return softplus - labels * scores, np.exp(scores - softplus) - labels

    return Objective(loss, penalty, math.log(share / (1 - share)), share * (1 - share))


def get_num_features(examples: DataFrame) -> int:
    """Return the dimension of the hashed ``features`` vector."""
    return examples.schema["features"].metadata["ml_attr"]["num_attrs"]


def _active_feature_indices(width: int) -> Column:
    """Return the active indices of ``features``, plus index ``width`` for the intercept."""
    return array_append(unwrap_udt("features")["indices"], width)


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _pack_block(
    width: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into one block whose ``places`` index its distinct features (``slots``)."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        flat_indices = pc.list_flatten(table["slots"]).to_numpy()
        is_active = np.zeros(width + 1, bool)
        is_active[flat_indices] = True
        indices = np.flatnonzero(is_active).astype(np.int32)
        block = {
            "slots": indices,
            "cuts": np.searchsorted(indices, np.arange(1, shards) * width // shards),
            "places": np.cumsum(is_active, dtype=np.int32)[flat_indices] - 1,
            "sizes": pc.list_value_length(table["slots"]).to_numpy(),
            **{name: table[name].to_numpy() for name in ("copies", "label")},
        }
        yield pa.record_batch([[pickle.dumps(block)]], ["block"])


def _build_blocks(examples: DataFrame, rows: int, alike: str, shards: int) -> RDD:
    """Build (id, block) pairs of deduplicated examples, each with its count and mean label."""
    width = get_num_features(examples)
    num_blocks = math.ceil(rows / _BLOCK_ROWS)
    deduplicated = examples.groupBy(
        alike, _active_feature_indices(width).alias("slots")
    ).agg(count("*").alias("copies"), avg("label").alias("label"))
    partitioned = deduplicated.repartitionByRange(
        num_blocks, alike, F.hash("slots")
    ).drop(alike)
    packed = partitioned.mapInArrow(
        partial(_pack_block, width, shards), "block binary"
    ).rdd
    keyed = packed.mapPartitionsWithIndex(
        lambda block_id, partition: ((block_id, row.block) for row in partition)
    )
    return keyed.partitionBy(num_blocks).mapValues(pickle.loads)


def _sum_by_shard(block: dict, values: np.ndarray) -> list[np.ndarray]:
    """Sum per-example values for each active feature in the block and split the sums by shard."""
    return np.split(
        np.bincount(block["places"], np.repeat(values, block["sizes"])), block["cuts"]
    )


def _init_shards(blocks: RDD, num_shards: int, width: int, objective: Objective) -> RDD:
    """Initialize (id, shard) pairs for the intercept-only model, with weight ``routes`` per block.

    ``scale`` is a diagonal preconditioner, so rare and common features converge equally fast. In
    scaled units, ``basis`` holds the gradient, then each recent step and its gradient difference.
    """

    def emit_feature_counts(keyed_block: tuple[int, dict]) -> Iterator[tuple]:
        block_id, block = keyed_block
        indices = np.split(block["slots"], block["cuts"])
        counts = _sum_by_shard(block, block["copies"])
        return enumerate(
            (block_id, *part) for part in zip(indices, counts, strict=True)
        )

    def build_shard(messages: Iterable[tuple]) -> dict:
        block_ids, block_features, counts = zip(*messages, strict=True)
        indices, positions = np.unique(
            np.concatenate(block_features), return_inverse=True
        )
        routes = np.split(
            positions.astype(np.int32),
            np.cumsum([len(part) for part in block_features[:-1]]),
        )
        penalty = np.where(indices == width, 0.0, objective.penalty)
        curvature = (
            objective.curvature * np.bincount(positions, np.concatenate(counts))
            + penalty
        )
        return {
            "slots": indices,
            "routes": dict(zip(block_ids, routes, strict=True)),
            "penalty": penalty,
            "scale": curvature**-0.5,
            "weights": np.where(indices == width, objective.intercept, 0.0),
            "basis": np.zeros((1, len(indices))),
        }

    return (
        blocks.flatMap(emit_feature_counts)
        .groupByKey(num_shards)
        .mapValues(build_shard)
    )


def _route_messages(recipients: RDD, messages: RDD) -> RDD:
    """Attach an ``inbox``, sorted by sender, to each block or shard. Only messages are shuffled."""
    num_partitions = recipients.getNumPartitions()
    inboxes = messages.groupByKey(num_partitions).mapValues(
        lambda received: {"inbox": sorted(received)}
    )
    return recipients.union(inboxes).reduceByKey(or_, num_partitions)


def _apply_step(
    blocks: RDD, shards: RDD, coefficients: np.ndarray, objective: Objective
) -> RDD:
    """Apply the step ``coefficients @ basis`` and return the shards with their partial ``loss``."""

    def compute_weights(shard: dict) -> np.ndarray:
        return shard["weights"] + shard["scale"] * (coefficients @ shard["basis"])

    def send_weights(keyed_shard: tuple[int, dict]) -> Iterator[tuple]:
        shard_id, shard = keyed_shard
        weights = compute_weights(shard)
        return (
            (block_id, (shard_id, weights[route]))
            for block_id, route in shard["routes"].items()
        )

    def send_gradient(keyed_block: tuple[int, dict]) -> Iterator[tuple]:
        block_id, block = keyed_block
        weights = np.concatenate([shard_weights for _, shard_weights in block["inbox"]])
        scores = _sum_runs(weights[block["places"]], block["sizes"])
        losses, derivatives = objective.loss(scores, block["label"])
        shard_gradients = _sum_by_shard(block, block["copies"] * derivatives)
        loss = (block["copies"] * losses).sum() / len(shard_gradients)
        return enumerate((block_id, gradient, loss) for gradient in shard_gradients)

    def update_shard(shard: dict) -> dict:
        weights = compute_weights(shard)
        basis = shard["basis"]
        gradient = shard["penalty"] * weights
        loss = (gradient * weights).sum() / 2
        for block_id, block_gradient, block_loss in shard.pop("inbox"):
            gradient[shard["routes"][block_id]] += block_gradient
            loss += block_loss
        gradient *= shard["scale"]
        history = basis[1 : 2 * _REMEMBERED_STEPS - 1]
        basis = np.vstack(
            [gradient, coefficients @ basis, gradient - basis[0], history]
        )
        return shard | {"weights": weights, "basis": basis, "loss": loss}

    gradients = _route_messages(blocks, shards.flatMap(send_weights)).flatMap(
        send_gradient
    )
    return _route_messages(shards, gradients).mapValues(update_shard)


def _lbfgs_step_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return the next step's basis coefficients by L-BFGS two-loop recursion on the Gram matrix."""
    coefficients, alphas = -np.eye(len(gram))[0], {}
    step_indices = [i for i in range(1, len(gram), 2) if gram[i, i + 1] > 0]
    for i in step_indices:
        alphas[i] = coefficients @ gram[i] / gram[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    for i in step_indices[:1]:
        coefficients *= gram[i, i + 1] / gram[i + 1, i + 1]
    for i in reversed(step_indices):
        coefficients[i] += alphas[i] - coefficients @ gram[i + 1] / gram[i, i + 1]
    return coefficients


def _minimize(
    blocks: RDD, shards: RDD, objective: Objective, max_steps: int
) -> tuple[list, int]:
    """Run L-BFGS; return (feature indices, best weights) per shard and the attempted step count."""
    loss = math.inf
    coefficients = np.zeros(1)
    slope = 0.0
    steps = 0
    accepted_steps = 0
    stalled_steps = 0
    trial = shards.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while stalled_steps < _CALM_STEPS and steps < max_steps:
            steps += 1
            trial = _apply_step(blocks, shards, coefficients, objective).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if (accepted_steps + 1) % _STEPS_PER_CHECKPOINT == 0:
                checkpoint_rdd_lazily(trial)
            shard_stats = trial.values().map(
                lambda shard: (shard["loss"], shard["basis"] @ shard["basis"].T)
            )
            trial_loss, gram = map(sum, zip(*shard_stats.collect(), strict=True))
            if not math.isfinite(trial_loss):
                raise ValueError("The labels must be finite numbers")
            stalled_steps = (
                stalled_steps + 1
                if abs(loss - trial_loss) <= _TOLERANCE * trial_loss
                else 0
            )
            if trial_loss <= loss:
                shards.unpersist()
                shards, loss, coefficients, accepted_steps = (
                    trial,
                    trial_loss,
                    _lbfgs_step_coefficients(gram),
                    accepted_steps + 1,
                )
                slope = coefficients @ gram[0]
            else:
                # The step overshot; backtrack using quadratic interpolation.
                trial.unpersist()
                shrink_factor = max(slope / (2 * (loss + slope - trial_loss)), 0.05)
                coefficients, slope = (
                    coefficients * shrink_factor,
                    slope * shrink_factor,
                )
        return (
            shards.values()
            .map(lambda shard: (shard["slots"], shard["weights"]))
            .collect(),
            steps,
        )
    finally:
        shards.unpersist()
        trial.unpersist()


def fit_linear_model(
    examples: DataFrame, rows: int, alike: str, objective: Objective, max_steps: int
) -> tuple[Column, int]:
    """Fit a linear model on hashed ``features``; return its score column and attempted step count.

    Args:
        examples: binary ``features``, a numeric ``label`` and the column named by ``alike``.
        rows: the number of examples.
        alike: a range-partitioning column that co-locates examples sharing rare tokens. It only
            reduces shuffle traffic.
        objective: the objective to minimize.
        max_steps: the maximum number of optimizer steps.
    """
    sc = examples.sparkSession.sparkContext
    width = get_num_features(examples)
    num_shards = min(sc.defaultParallelism, math.ceil(rows / _BLOCK_ROWS))
    blocks = _build_blocks(examples, rows, alike, num_shards).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        shards = _init_shards(blocks, num_shards, width, objective)
        fitted_shards, steps = _minimize(blocks, shards, objective, max_steps)
    finally:
        blocks.unpersist()
    weights = np.zeros(width + 1)
    for indices, shard_weights in fitted_shards:
        weights[indices] = shard_weights
    broadcast_weights = sc.broadcast(weights)

    @arrow_udf("double")
    def score(indices: pa.Array) -> pa.Array:
        flat_indices = pc.list_flatten(indices).to_numpy()
        sizes = pc.list_value_length(indices).to_numpy()
        return pa.array(_sum_runs(broadcast_weights.value[flat_indices], sizes))

    return score(_active_feature_indices(width)), steps
