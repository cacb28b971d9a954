"""Single-machine reference implementations of the training algorithms. They share no code with the library."""

import numpy as np

from tests.support import read_rows


def load_saved_network(data_dir: str, name: str) -> list[np.ndarray]:
    """Load a network from ``model_layers`` as ``[W0, b0, W1, b1, W2, b2]``."""
    rows = [
        row for row in read_rows(data_dir, "model_layers") if row["model_name"] == name
    ]
    return [
        array
        for row in sorted(rows, key=lambda row: row["layer"])
        for array in (
            np.reshape(row["weights"], (row["n_in"], row["n_out"])),
            np.array(row["bias"]),
        )
    ]


def unpack_q_network(params) -> list[np.ndarray]:
    w0, b0, w1, b1, w2, b2 = np.split(np.array(params, float), [96, 120, 696, 720, 768])
    return [w0.reshape(4, 24), b0, w1.reshape(24, 24), b1, w2.reshape(24, 2), b2]


def flatten_params(network: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in network])


def pre_activations(network: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    w0, b0, w1, b1, w2, b2 = network
    z0 = x @ w0 + b0
    z1 = np.maximum(z0, 0) @ w1 + b1
    return [z0, z1, np.maximum(z1, 0) @ w2 + b2]


def sigmoid_scores(network: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-pre_activations(network, x)[2]))


def softmax_scores(network: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(pre_activations(network, x)[2])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def mean_gradient(
    network: list[np.ndarray], x: np.ndarray, d2: np.ndarray, penalty: float = 0
) -> list[np.ndarray]:
    """Return the mean parameter gradient, given each row's loss gradient ``d2`` at the output pre-activation."""
    z0, z1, _ = pre_activations(network, x)
    d1 = (d2 @ network[4].T) * (z1 > 0) + 2 * penalty * z1
    d0 = (d1 @ network[2].T) * (z0 > 0) + 2 * penalty * z0
    grad_sums = [
        x.T @ d0,
        d0.sum(0),
        np.maximum(z0, 0).T @ d1,
        d1.sum(0),
        np.maximum(z1, 0).T @ d2,
        d2.sum(0),
    ]
    return [grad_sum / len(x) for grad_sum in grad_sums]


def sgd_step(network: list[np.ndarray], gradient: list[np.ndarray]) -> list[np.ndarray]:
    return [param - 0.01 * grad for param, grad in zip(network, gradient, strict=True)]


class QLearner:
    """A 4-24-24-2 Q-network trained with Adam. Transitions are dicts with unshaped rewards."""

    def __init__(self, params):
        self.params = np.array(params, float)
        self.mean = 0
        self.square = 0
        self.updates = 0

    def errors(self, transitions: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return the TD errors (Q-value minus target) and the Q-values of the actions taken."""
        network = unpack_q_network(self.params)
        q = pre_activations(network, np.array([row["state"] for row in transitions]))[2]
        next_q = pre_activations(
            network, np.array([row["next_state"] or [0] * 4 for row in transitions])
        )[2]
        action_values = np.array(
            [q[n, row["action"]] for n, row in enumerate(transitions)]
        )
        targets = [
            -10 if row["done"] else row["reward"] + 0.95 * next_q[n].max()
            for n, row in enumerate(transitions)
        ]
        return action_values - targets, action_values

    def loss(self, transitions: list[dict]) -> float:
        return float(np.mean(self.errors(transitions)[0] ** 2 / 2))

    def update(self, transitions: list[dict]) -> None:
        output_grads = (
            np.eye(2)[[row["action"] for row in transitions]]
            * self.errors(transitions)[0][:, None]
        )
        states = np.array([row["state"] for row in transitions])
        gradient = flatten_params(
            mean_gradient(unpack_q_network(self.params), states, output_grads)
        )
        self.updates += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        m_hat = self.mean / (1 - 0.9**self.updates)
        v_hat = self.square / (1 - 0.999**self.updates)
        self.params = self.params - 0.001 * m_hat / (np.sqrt(v_hat) + 1e-8)
