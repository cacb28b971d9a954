"""Unit tests for the numerical kernels that run inside Spark tasks. No Spark session is required."""

import tracemalloc
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardlearn.kernels.agents import Experience, train_agents
from shardlearn.kernels.arrow import (
    rebatch,
    split_batches_by_key,
    to_bytes,
    to_list_array,
    to_matrix,
    rebatch_by_group,
)
from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.kernels.products import product
from shardlearn.kernels.training import (
    Classification,
    QRegression,
    apply_gradient,
    initial_state,
    train_epoch,
    measure,
)
from shardlearn.settings import Q_NETWORK, TABULAR_CLASSIFIER, AgentSettings
from tests import plain

SMALL_SPEC = replace(
    TABULAR_CLASSIFIER, hidden=(6, 5), batch_size=8, dropout=0.0, precision="float64"
)


def make_random_block(n_rows: int, width: int, n_outputs: int) -> pa.RecordBatch:
    rng = seeded_rng(1)
    vectors = {
        name: to_list_array(rng.normal(size=(n_rows, width)))
        for name in ("features", "state", "next_state")
    }
    classes = {
        name: rng.integers(n_outputs, size=n_rows) for name in ("label", "action")
    }
    return pa.record_batch(
        vectors
        | classes
        | {"reward": rng.normal(size=n_rows), "done": rng.random(n_rows) < 0.3}
    )


@pytest.mark.parametrize("dropout", [0.0, 0.3])
@pytest.mark.parametrize(
    ("output", "objective"),
    [
        ("sigmoid", Classification()),
        ("softmax", Classification()),
        ("linear", QRegression(0.9)),
    ],
)
def test_gradients_match_finite_differences(output, objective, dropout):
    template = Network((4, 6, 5, 3), output)
    network = template.with_params(seeded_rng(0).normal(0, 0.5, template.params.size))
    examples = objective.examples(make_random_block(9, 4, 3), network)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = Network(template.sizes, output)
        outputs, activity = template.with_params(params).backpropagate(
            *examples, gradient, 0.01, dropout, seeded_rng(2)
        )
        return (
            objective.measure(network, outputs, examples)[0] + 0.01 * activity,
            gradient.params,
        )

    numerical_gradient = [
        (
            compute_loss_and_gradient(network.params + delta)[0]
            - compute_loss_and_gradient(network.params - delta)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(network.params.size)
    ]
    np.testing.assert_allclose(
        compute_loss_and_gradient(network.params)[1], numerical_gradient, atol=1e-6
    )


def make_sparse_block(matrix: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    vectors = [
        {"size": len(row), "indices": np.flatnonzero(row), "values": row[row != 0]}
        for row in matrix
    ]
    return pa.record_batch({"features": vectors, "label": labels})


def train_one_epoch(
    block: pa.RecordBatch, network: Network, spec
) -> tuple[np.ndarray, bool]:
    state = initial_state(network, spec.optimizer, spec.precision)
    return train_epoch(
        state,
        network.with_params(state[: network.params.size]),
        Classification(),
        block,
        spec,
        7,
    )


@pytest.mark.parametrize("density", [0.01, 0.9])
def test_epoch_without_overflow_matches_reference_sgd(density):
    rng = seeded_rng(3)
    x = rng.normal(0, 12, (50, 200)) * (rng.random((50, 200)) < density)
    labels = rng.integers(2, size=50)
    network = Network.random(SMALL_SPEC.sizes(200, 2), "sigmoid", rng)
    expected = [
        param
        for layer in zip(network.weights, network.biases, strict=True)
        for param in layer
    ]
    max_norm = 0.0
    for indices in map(
        list, batched(seeded_rng(SMALL_SPEC.seed, 7).permutation(50), 8)
    ):
        with np.errstate(over="ignore"):
            output_grads = (
                plain.sigmoid_scores(expected, x[indices]) - np.eye(2)[labels[indices]]
            ) / 2
        gradient = plain.mean_gradient(expected, x[indices], output_grads, penalty=0.01)
        expected = plain.sgd_step(expected, gradient)
        max_norm = max(max_norm, np.linalg.norm(plain.flatten_params(gradient)))

    state, retried = train_one_epoch(make_sparse_block(x, labels), network, SMALL_SPEC)
    np.testing.assert_allclose(
        state, plain.flatten_params(expected), rtol=1e-9, atol=1e-12
    )
    assert not retried and (density < 0.5 or max_norm > SMALL_SPEC.rescue_gradient_norm)


@pytest.mark.parametrize("orders", ["CC", "CF", "FC", "FF"])
@pytest.mark.parametrize(
    "shape",
    [(64, 256, 256), (256, 37, 192), (33, 256, 256), (64, 300, 128), (32, 0, 64)],
)
def test_tiled_matmul_matches_numpy(shape, orders):
    rng = seeded_rng(6)
    left, right = (
        rng.integers(-9, 9, shape[i : i + 2]).astype("float32", order)
        for i, order in enumerate(orders)
    )
    out = np.full(shape[::2], np.nan, "float32")
    product(left, right, out)
    np.testing.assert_array_equal(out, left @ right)
    np.testing.assert_array_equal(product(left, right), left @ right)


@pytest.mark.parametrize("batch_size", [32, 64])
def test_wide_layers_use_tiled_matmul_without_changing_result(monkeypatch, batch_size):
    spec = replace(TABULAR_CLASSIFIER, batch_size=batch_size)
    block = make_random_block(128, 5, 2)
    matmul_sizes = []
    matmul = np.matmul
    network = Network.random(spec.sizes(5, 2), "sigmoid", seeded_rng(7))
    expected, _ = train_one_epoch(block, network, replace(spec, precision="float64"))

    def spy_matmul(left, right, out):
        matmul_sizes.append(left.shape[-2] * left.shape[-1] * right.shape[-1])
        return matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    np.testing.assert_allclose(
        train_one_epoch(block, network, spec)[0], expected, atol=1e-6
    )
    assert max(matmul_sizes) <= 1_000_000


@pytest.mark.parametrize(
    "changes",
    [
        {"batch_size": 32},
        {"batch_size": 64},
        {"batch_size": 7, "hidden": (5, 131, 5, 5), "precision": "float64"},
        {
            "batch_size": 9,
            "hidden": (127,),
            "output": "softmax",
            "dropout": 0.0,
            "activity_penalty": 0.0,
        },
        {"batch_size": 3, "hidden": ()},
    ],
)
def test_full_dense_batches_match_sgd_without_materializing_full_gradient(
    monkeypatch, changes
):
    spec = replace(TABULAR_CLASSIFIER, reshuffle=False, **changes)
    block = make_random_block(200, 5, 2)
    network = Network.random(spec.sizes(5, 2), spec.output, seeded_rng(7))
    expected, gradient = (
        network.with_params(network.params.astype(spec.precision)) for _ in range(2)
    )
    rng = seeded_rng(spec.seed, 7)
    backpropagate = Network.backpropagate
    batch_sizes = []
    for start in range(0, len(block), spec.batch_size):
        examples = Classification().examples(
            block.slice(start, spec.batch_size), expected
        )
        expected.backpropagate(
            *examples, gradient, spec.activity_penalty, spec.dropout, rng
        )
        apply_gradient(expected.params, gradient.params, len(examples[0]), spec)

    def spy_backpropagate(self, inputs, *args):
        batch_sizes.append(len(inputs))
        return backpropagate(self, inputs, *args)

    monkeypatch.setattr(Network, "backpropagate", spy_backpropagate)
    np.testing.assert_allclose(
        train_one_epoch(block, network, spec)[0], expected.params, atol=1e-7
    )
    assert batch_sizes == [len(block) % spec.batch_size]


def test_adam_gives_same_result_for_sparse_and_dense_vectors():
    rng = seeded_rng(4)
    spec = replace(SMALL_SPEC, optimizer="adam", dropout=0.3)
    x = rng.normal(size=(40, 90)) * (rng.random((40, 90)) < 0.02)
    labels = rng.integers(2, size=40)
    network = Network.random(spec.sizes(90, 2), "sigmoid", rng)
    dense_state, _ = train_one_epoch(
        pa.record_batch({"features": to_list_array(x), "label": labels}), network, spec
    )
    np.testing.assert_allclose(
        train_one_epoch(make_sparse_block(x, labels), network, spec)[0],
        dense_state,
        atol=1e-12,
    )


def test_overflowing_epoch_is_retried_with_gradient_clipping():
    rng = seeded_rng(5)
    spec = replace(SMALL_SPEC, precision="float32")
    block = make_sparse_block(rng.uniform(0, 5000, (400, 3)), rng.integers(2, size=400))
    network = Network.random(spec.sizes(3, 2), "sigmoid", rng)
    assert not np.isfinite(
        train_one_epoch(block, network, replace(spec, rescue_gradient_norm=None))[0]
    ).all()
    state, retried = train_one_epoch(block, network, spec)
    assert (
        retried
        and np.linalg.norm(state - network.params)
        <= 50 * spec.rate * spec.rescue_gradient_norm
    )

    scaled_network = network.with_params(state * np.float32(1e15))
    assert np.isfinite(
        measure(
            scaled_network,
            Classification(),
            Classification().examples(block, scaled_network),
        )
    ).all()


def test_forward_pass_reuses_buffers_across_chunks(monkeypatch):
    network = Network.random((5, 256, 2), "linear", seeded_rng(7))
    buffers = []
    matmul = np.matmul
    x = seeded_rng(8).normal(size=(3 * network.chunk_rows + 5, 5))
    monkeypatch.setattr(
        np, "matmul", lambda *arrays: buffers.append(matmul(*arrays)) or buffers[-1]
    )
    outputs, activity = network.forward(x)
    pre_activations = x @ network.weights[0]
    np.testing.assert_allclose(
        outputs, np.maximum(pre_activations, 0) @ network.weights[1], atol=1e-12
    )
    assert activity == pytest.approx(np.square(pre_activations).sum(), rel=1e-12)
    assert len(buffers) == 8 and all(
        np.shares_memory(hidden, buffers[0]) for hidden in buffers[::2]
    )


def test_dropout_zeroes_configured_fraction_and_preserves_mean():
    network = Network((1, 1, 1), "linear", np.array([1.0, 0.0, 1.0, 0.0]))
    inputs = np.ones((100_001, 1))
    outputs, _ = network.backpropagate(
        inputs, inputs, inputs, Network((1, 1, 1), "linear"), 0, 0.3, seeded_rng(0)
    )
    assert np.mean(outputs == 0) == pytest.approx(0.3, abs=0.01)
    assert outputs.mean() == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize("output", ["sigmoid", "softmax"])
def test_predict_handles_extreme_inputs_without_overflow(output):
    network = Network((1, 2), output, np.array([1.0, -1.0, 0.0, 0.0]))
    with np.errstate(over="raise", invalid="raise"):
        np.testing.assert_array_equal(
            network.predict(np.array([[1e6], [-1e6]])), [[1, 0], [0, 1]]
        )


def test_image_scoring_has_bounded_peak_memory():
    pixels = seeded_rng(8).integers(256, size=(10_000, 784), dtype=np.uint8)
    network = Network.random((784, 128, 10), "softmax", seeded_rng(9))
    images = pa.array(map(bytes, pixels))
    tracemalloc.start()
    scores = network.predict_column(images)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(scores, network.predict(pixels / 255), atol=1e-12)
    assert peak_bytes < 10 << 20


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="the limit is"):
        Network((1_000_000, 256, 2), "sigmoid")


@pytest.mark.parametrize(
    ("hidden", "n_actions"), [((24, 24), 2), ((5,), 3), ((4, 3, 6), 1)]
)
def test_vectorized_training_matches_per_agent_training(hidden, n_actions):
    settings = AgentSettings(state_width=3, n_actions=n_actions, hidden=hidden)
    counts = np.array([3, 0, 200, 131, *[2] * 50])
    ends = np.cumsum(counts)
    block = make_random_block(ends[-1], 3, n_actions)
    objective = QRegression(settings.gamma)
    networks = [
        Network.random(settings.sizes, "linear", seeded_rng(agent_id))
        for agent_id in range(len(counts))
    ]
    states = np.stack(
        [initial_state(network, "adam", "float64") for network in networks]
    )
    vectorized_states = train_agents(
        states, Experience(block, settings), ends - counts, ends, settings
    )

    gradient = Network(settings.sizes, "linear")
    for state, end, count in zip(states, ends, counts, strict=True):
        network = gradient.with_params(state[: gradient.params.size])
        for row in range(end - count, end):
            network.backpropagate(
                *objective.examples(block.slice(row, 1), network), gradient
            )
            apply_gradient(state, gradient.params, 1, Q_NETWORK)
    np.testing.assert_allclose(vectorized_states, states, atol=1e-9)


def test_to_bytes_packs_only_valid_uint8_tensors():
    tensors = pa.array(
        [
            [[9], [9]],
            [[0], [255]],
            None,
            [[1], [256]],
            [[None], [1]],
            [[-1], [1]],
            [[51], [102]],
        ]
    )
    packed = to_bytes(tensors.slice(1), 2)
    assert packed.to_pylist() == [b"\x00\xff", None, None, None, None, b"\x33\x66"]
    np.testing.assert_array_equal(
        to_matrix(packed.drop_null().slice(1), 2), [[0.2, 0.4]]
    )


def test_to_matrix_rejects_mismatched_vector_width():
    with pytest.raises(ValueError, match="width 2"):
        to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]), 2)


@given(st.lists(st.lists(st.integers(0, 1), max_size=9), max_size=6), st.integers(1, 7))
def test_rebatching_preserves_all_rows_in_order(increments, n_rows):
    keys = np.cumsum([step for batch in increments for step in batch], dtype=np.int64)
    ends = np.cumsum(list(map(len, increments)), dtype=int)
    batches = [pa.record_batch({"key": chunk}) for chunk in np.split(keys, ends)]

    def collect_and_check_keys(output_batches) -> list[list[int]]:
        chunks = [batch["key"].to_pylist() for batch in output_batches]
        assert [key for chunk in chunks for key in chunk] == keys.tolist() and all(
            chunks
        )
        return chunks

    assert all(
        len(set(chunk)) == 1
        for chunk in collect_and_check_keys(
            batch for _, batch in split_batches_by_key(batches, ["key"])
        )
    )
    assert all(
        len(chunk) == n_rows
        for chunk in collect_and_check_keys(rebatch(batches, n_rows))[:-1]
    )
    groups_per_batch = [
        len(set(chunk))
        for chunk in collect_and_check_keys(
            rebatch_by_group(batches, "key", n_rows, n_groups=3)
        )
    ]
    assert (
        sum(groups_per_batch) == len(set(keys))
        and max(groups_per_batch, default=0) <= 3
    )
