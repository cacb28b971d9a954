"""Per-task training and evaluation for a single epoch.

The *state* of a run is one vector: the network's parameters and, for Adam, both moments and the
step count. Tasks return sums, so their results can be aggregated by addition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shardlearn.kernels.arrow import SparseRows, max_batch_rows, to_inputs, to_matrix
from shardlearn.kernels.dense_steps import DenseSgdUpdater
from shardlearn.kernels.network import Network, adam_schedule, adam_update, seeded_rng
from shardlearn.kernels.products import aligned_copy, aligned_empty
from shardlearn.settings import SCORE_EPSILON, TrainingSpec

# Inputs, targets, and the weight of each output in the loss gradient.
Examples = tuple[np.ndarray | SparseRows, np.ndarray, np.ndarray]


class Classification:
    """Cross-entropy against the one-hot label: categorical for softmax outputs, binary otherwise."""

    columns = ("features", "label")
    metric = "accuracy"

    def examples(self, block: pa.RecordBatch, network: Network) -> Examples:
        """Return the block's features, one-hot labels and loss weights."""
        inputs = to_inputs(block["features"], network.sizes[0], network.params.dtype)
        labels = block["label"].to_numpy(False)
        n_classes = network.sizes[-1]
        targets = (labels[:, None] == np.arange(n_classes)).astype(network.params.dtype)
        if not targets.any(axis=1).all():
            raise ValueError(f"labels must be whole numbers from 0 to {n_classes - 1}")
        return (
            inputs,
            targets,
            np.full_like(targets, 1 if network.output == "softmax" else 1 / n_classes),
        )

    def measure(
        self, network: Network, outputs: np.ndarray, examples: Examples
    ) -> tuple[float, float]:
        """Return the total loss and the number of correct predictions."""
        is_target = examples[1] == 1
        scores = np.clip(outputs.astype(np.float64), SCORE_EPSILON, 1 - SCORE_EPSILON)
        if network.output == "softmax":
            loss = -np.log(scores[is_target]).sum()
        else:
            loss = (
                -np.log(np.where(is_target, scores, 1 - scores)).sum()
                / network.sizes[-1]
            )
        return loss, (outputs.argmax(axis=1) == is_target.argmax(axis=1)).sum()


@dataclass(frozen=True)
class QRegression:
    """Squared error of the taken action's Q-value, against fixed targets computed by the given network."""

    gamma: float
    columns = ("state", "action", "reward", "next_state", "done")
    metric = "q"

    def examples(self, block: pa.RecordBatch, network: Network) -> Examples:
        """Return the block's states, Bellman targets and loss weights."""
        (state_dim, *_, n_actions), dtype = network.sizes, network.params.dtype
        non_terminal = ~block["done"].to_numpy(False)
        next_q_values = network.predict(
            to_matrix(block["next_state"].filter(non_terminal), state_dim, dtype)
        )
        targets = block["reward"].to_numpy().astype(dtype)
        targets[non_terminal] += self.gamma * next_q_values.max(axis=1)
        is_taken = block["action"].to_numpy()[:, None] == np.arange(n_actions)
        return (
            to_matrix(block["state"], state_dim, dtype),
            targets[:, None],
            (is_taken * 2 / n_actions).astype(dtype),
        )

    def measure(
        self, network: Network, outputs: np.ndarray, examples: Examples
    ) -> tuple[float, float]:
        """Return the total loss and the sum of the taken actions' Q-values."""
        _, targets, loss_weights = examples
        q_values = outputs[loss_weights > 0].astype(np.float64)
        return (
            np.square(q_values - targets[:, 0]).sum() / network.sizes[-1],
            q_values.sum(),
        )


Objective = Classification | QRegression


def initial_state(network: Network, optimizer: str, precision: str) -> np.ndarray:
    """Build the state vector for a run that starts from this network."""
    moments = np.zeros(2 * network.params.size + 1 if optimizer == "adam" else 0)
    return np.concatenate([network.params, moments], dtype=precision)


def apply_gradient(
    state: np.ndarray, gradient: np.ndarray, n_rows: float, spec: TrainingSpec
) -> None:
    """Update the state in place with a gradient summed over ``n_rows``. Overwrites ``gradient``."""
    if spec.optimizer == "sgd":
        gradient *= spec.rate / n_rows
        state -= gradient
    else:
        gradient /= n_rows
        state[-1] += 1
        adam_update(
            *state[:-1].reshape(3, -1),
            gradient,
            *adam_schedule(spec.rate, float(state[-1])),
        )


def iter_example_chunks(
    rows: pa.RecordBatch,
    network: Network,
    objective: Objective,
    batch_size: int = 1,
    order: np.ndarray | None = None,
) -> Iterator[Examples]:
    """Yield examples in the given order, in memory-bounded chunks sized to a multiple of ``batch_size``."""
    chunk_size = (
        max(
            max_batch_rows(rows[objective.columns[0]], network.sizes[0]) // batch_size,
            1,
        )
        * batch_size
    )
    for start in range(0, len(rows), chunk_size):
        chunk = (
            rows.slice(start, chunk_size)
            if order is None
            else rows.take(order[start : start + chunk_size])
        )
        yield objective.examples(chunk, network)


def measure(network: Network, objective: Objective, examples: Examples) -> np.ndarray:
    """Sum the loss, metric and hidden activity over the examples, retrying in double precision on overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        outputs, activity = network.forward(examples[0])
    if not np.isfinite(activity + outputs.sum()):
        outputs, activity = network.with_params(
            network.params.astype(np.float64)
        ).forward(examples[0])
    return np.array([*objective.measure(network, outputs, examples), activity])


def accumulate_gradient(
    total: np.ndarray,
    network: Network,
    objective: Objective,
    examples: Examples,
    spec: TrainingSpec,
) -> np.ndarray:
    """Add the examples' gradient to the start of ``total`` and return the ``measure`` sums from the same pass."""
    gradient_sum = network.with_params(total[: network.params.size])
    outputs = []
    activity = 0.0
    for indices, gradient, batch_outputs, batch_activity in _iter_batch_gradients(
        network, examples, network.chunk_rows, spec
    ):
        gradient_sum.add_narrowed(slice(None) if indices is None else indices, gradient)
        outputs.append(batch_outputs)
        activity += batch_activity
    return np.array(
        [*objective.measure(network, np.concatenate(outputs), examples), activity]
    )


def train_epoch(
    start_state: np.ndarray,
    network: Network,
    objective: Objective,
    rows: pa.RecordBatch,
    spec: TrainingSpec,
    *seed_parts: int,
) -> tuple[np.ndarray, bool]:
    """Train for one epoch on a shard's ``rows``; return the new state and whether the epoch was retried.

    ``network`` has the parameters of ``start_state``. All rows are reshuffled if ``spec.reshuffle`` is set.
    The first attempt is unclipped; if it overflows and ``spec.rescue_gradient_norm`` is set, the epoch
    is retried with gradient clipping.
    """

    def run_epoch(max_norm: float | None) -> np.ndarray:
        state = aligned_copy(start_state)
        rng = seeded_rng(spec.seed, *seed_parts)
        order = rng.permutation(len(rows)) if spec.reshuffle else None
        model = network.with_params(state[: network.params.size])
        for examples in iter_example_chunks(
            rows, network, objective, spec.batch_size, order
        ):
            if (
                spec.optimizer == "sgd"
                and not max_norm
                and isinstance(examples[0], np.ndarray)
            ):
                examples = _train_full_batches(model, examples, spec, rng)
            for indices, gradient, outputs, _ in _iter_batch_gradients(
                model, examples, spec.batch_size, spec, rng
            ):
                norm = (
                    float(np.linalg.norm(gradient.params.astype(np.float64)))
                    if max_norm
                    else 0.0
                )
                if np.isfinite(norm):
                    _apply_batch_update(
                        state,
                        model,
                        indices,
                        gradient,
                        max(len(outputs), norm / (max_norm or 1)),
                        spec,
                    )
        return state

    with np.errstate(over="ignore", invalid="ignore"):
        state = run_epoch(None)
        needs_retry = spec.rescue_gradient_norm is not None and not np.isfinite(
            np.vdot(state, state)
        )
        return (
            run_epoch(spec.rescue_gradient_norm) if needs_retry else state
        ), needs_retry


def _train_full_batches(
    network: Network, examples: Examples, spec: TrainingSpec, rng: np.random.Generator
) -> Examples:
    """Take an unclipped SGD step for each full batch of dense examples and return the remaining examples."""
    if len(examples[0]) < spec.batch_size:
        return examples
    n_processed = DenseSgdUpdater(network, spec).learn(*examples, rng)
    return tuple(part[n_processed:] for part in examples)


def _iter_batch_gradients(
    network: Network,
    examples: Examples,
    batch_size: int,
    spec: TrainingSpec,
    rng: np.random.Generator | None = None,
) -> Iterator[tuple[np.ndarray | None, Network, np.ndarray, float]]:
    """Yield each batch's active feature indices (None if dense), their gradient, the outputs and the activity."""
    gradient = None
    buffers = network.work_arrays(min(batch_size, len(examples[0])))
    for start in range(0, len(examples[0]), batch_size):
        inputs, *loss_args = (part[start : start + batch_size] for part in examples)
        indices, inputs = (
            (None, inputs) if isinstance(inputs, np.ndarray) else inputs.compact()
        )
        model = network if indices is None else network.narrowed(indices)
        if gradient is None or gradient.sizes != model.sizes:
            gradient = model.with_params(
                aligned_empty(model.params.shape, model.params.dtype)
            )
        results = model.backpropagate(
            inputs,
            *loss_args,
            gradient,
            spec.activity_penalty,
            spec.dropout,
            rng,
            buffers,
        )
        yield indices, gradient, *results


def _apply_batch_update(
    state: np.ndarray,
    network: Network,
    indices: np.ndarray | None,
    gradient: Network,
    divisor: float,
    spec: TrainingSpec,
) -> None:
    """Apply one update. On a sparse batch, SGD skips inactive features; Adam's momentum updates all weights."""
    if indices is None:
        apply_gradient(state, gradient.params, divisor, spec)
    elif spec.optimizer == "sgd":
        gradient.params *= -spec.rate / divisor
        network.add_narrowed(indices, gradient)
    else:
        dense_gradient = network.with_params(np.zeros_like(network.params))
        dense_gradient.add_narrowed(indices, gradient)
        apply_gradient(state, dense_gradient.params, divisor, spec)
