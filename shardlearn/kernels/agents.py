"""Q-learning with one update per transition, vectorized across agents.

Updates are sequential within an agent but independent across agents. Stacking the agents'
networks replaces many tiny per-agent updates with a few batched array operations.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlearn.kernels.arrow import to_matrix
from shardlearn.kernels.network import ADAM_DECAYS, adam_schedule, layer_views
from shardlearn.kernels.products import aligned_copy, aligned_empty
from shardlearn.settings import AgentSettings

# Maximum number of agents per stack, and of update steps prepared at a time.
_AGENTS_PER_STACK = 48
_STEPS_PER_CHUNK = 128


class Experience:
    """Transitions as arrays. ``states`` has state and next-state columns, with a final row of ones for the bias."""

    def __init__(self, batch: pa.RecordBatch, settings: AgentSettings):
        width = settings.state_width
        self.states = np.ones((len(batch), width + 1, 2))
        self.states[:, :-1, 0] = to_matrix(batch["state"], width)
        self.states[:, :-1, 1] = to_matrix(
            pc.coalesce(batch["next_state"], batch["state"]), width
        )
        self.actions = batch["action"].to_numpy()
        self.rewards = batch["reward"].to_numpy()
        self.discounts = settings.gamma * ~batch["done"].to_numpy(False)
        self.losses = np.zeros(len(batch))

    def slope_maps(self, rows: np.ndarray, n_actions: int) -> np.ndarray:
        """Build one matrix per transition that maps ``[Q-values, max next Q-value, 1]`` to the loss gradient.

        Q-values and gradients are interleaved by state and next state. Only one gradient entry is non-zero.
        """
        grad_maps = np.zeros((*rows.shape, 2 * n_actions, 2 * n_actions + 2))
        batch_idx = np.indices(rows.shape, sparse=True)
        action_idx = 2 * self.actions[rows]
        scale = 2 / n_actions
        grad_maps[*batch_idx, action_idx, action_idx] = scale
        grad_maps[*batch_idx, action_idx, -2] = -scale * self.discounts[rows]
        grad_maps[*batch_idx, action_idx, -1] = -scale * self.rewards[rows]
        return grad_maps


def train_agents(
    states: np.ndarray,
    experience: Experience,
    starts: np.ndarray,
    ends: np.ndarray,
    settings: AgentSettings,
) -> np.ndarray:
    """Apply one Adam update to agent ``i`` for each transition in ``starts[i]:ends[i]``.

    ``states`` holds each agent's training state; an updated copy is returned. Each TD target is computed
    from the current weights. The loss before each update is stored in ``experience.losses``.
    """
    states, counts = states.copy(), ends - starts
    longest_first = np.argsort(-counts, kind="stable")
    for agents in np.split(
        longest_first, range(_AGENTS_PER_STACK, len(counts), _AGENTS_PER_STACK)
    ):
        # The stack shrinks whenever an agent runs out of transitions.
        for start_step, end_step in pairwise(np.union1d(0, counts[agents])):
            # Drop the agent axis for a single agent, which lets NumPy use its fast paths.
            active = agents[counts[agents] >= end_step].squeeze()
            stack = _NetworkStack(states[active, :-1], settings)
            for chunk_start in range(start_step, end_step, _STEPS_PER_CHUNK):
                steps = np.arange(
                    chunk_start, min(chunk_start + _STEPS_PER_CHUNK, end_step)
                )
                rows = np.add.outer(steps, starts[active])
                adam_steps = np.add.outer(steps + 1, states[active, -1])
                stack.learn(experience, rows, adam_steps)
            states[active, :-1] = np.concatenate(
                [stack.params, *stack.moments], axis=-1
            )
    states[:, -1] += counts
    return states


def train_agents_with_snapshots(
    states: np.ndarray,
    experience: Experience,
    agents: np.ndarray,
    ends: np.ndarray,
    settings: AgentSettings,
) -> np.ndarray:
    """Return a snapshot of the state of ``agents[i]`` after training on transitions ``ends[i - 1]:ends[i]``.

    ``agents`` must be sorted, so that each agent's segments are contiguous.
    """
    states, snapshots = states.copy(), np.empty((len(ends), states.shape[1]))
    starts = np.append(0, ends[:-1])
    segment_ranks = np.arange(len(agents)) - np.searchsorted(agents, agents)
    for rank in range(segment_ranks.max() + 1):
        mask = segment_ranks == rank
        snapshots[mask] = train_agents(
            states[agents[mask]], experience, starts[mask], ends[mask], settings
        )
        states[agents[mask]] = snapshots[mask]
    return snapshots


class _NetworkStack:
    """A stack of agent networks that are updated in lockstep.

    NumPy call overhead dominates the cost of an update, so every call is pre-bound to its buffers, and
    arrays that need the same operation are stored contiguously and share a call. As in ``Experience``,
    a layer's activations have one column for the state and one for the next state.
    """

    def __init__(self, states: np.ndarray, settings: AgentSettings):
        stack_shape = states.shape[:-1]
        n_actions = settings.n_actions
        params, *moments = np.split(states, 3, axis=-1)
        self.settings = settings
        self.params = aligned_copy(params)
        self.moments = aligned_copy(np.stack(moments))
        # Per-update increments to the two Adam moments: the gradient and its square.
        self.gains = aligned_empty(self.moments.shape, self.moments.dtype)
        # Broadcasting reduces memory traffic for a stack, but costs more than the arithmetic for a single agent.
        decays = np.reshape(ADAM_DECAYS, (2, 1))
        self.decays = (
            decays[..., None]
            if stack_shape
            else aligned_copy(np.broadcast_to(decays, self.moments.shape))
        )
        self.product = matmul = np.matmul if stack_shape else np.ndarray.dot
        layers = layer_views(self.params, settings.sizes)
        gradients = layer_views(self.gains[0], settings.sizes)

        # The input vector for the matrices from ``Experience.slope_maps``, and views into it.
        self.terms = np.ones((*stack_shape, 2 * n_actions + 2, 1))
        q = self.terms[..., :-2, :].reshape(*stack_shape, n_actions, 2)
        max_next_q = self.terms[..., -2, :]
        next_q = [q[..., action, 1:] for action in range(n_actions)]

        # Activations of all hidden layers, each with a bias row, and their signs, which are the ReLU derivatives.
        offsets = np.cumsum(
            [0, *(math.prod((*stack_shape, size + 1, 2)) for size in settings.hidden)]
        )
        hidden = np.ones((2, offsets[-1]))
        hidden_views = [
            hidden[:, start:end].reshape(2, *stack_shape, -1, 2)
            for start, end in pairwise(offsets)
        ]
        outputs = [*(activations[..., :-1, :] for activations, _ in hidden_views), q]
        deltas = [np.empty(output.shape) for output in outputs]
        self.first_layer = (layers[0].mT, outputs[0], deltas[0].mT, gradients[0])
        self.output_slope = deltas[-1].reshape(*stack_shape, 2 * n_actions, 1)

        self.forward: list[Callable] = []
        self.backward: list[Callable] = []
        for layer, (activations, relu_mask) in enumerate(hidden_views, 1):
            self.forward += [
                partial(
                    np.maximum, activations, np.zeros_like(activations), out=activations
                ),
                partial(matmul, layers[layer].mT, activations, outputs[layer]),
            ]
            self.backward[:0] = [
                partial(matmul, activations, deltas[layer].mT, gradients[layer]),
                partial(
                    matmul, layers[layer][..., :-1, :], deltas[layer], deltas[layer - 1]
                ),
                partial(
                    np.multiply,
                    deltas[layer - 1],
                    relu_mask[..., :-1, :],
                    deltas[layer - 1],
                ),
            ]
        self.forward.append(partial(np.sign, *hidden))
        self.forward.append(partial(np.maximum, next_q[0], next_q[-1], out=max_next_q))
        self.forward += [
            partial(np.maximum, max_next_q, value, out=max_next_q)
            for value in next_q[1:-1]
        ]

    def learn(
        self, experience: Experience, rows: np.ndarray, adam_steps: np.ndarray
    ) -> None:
        """Train on the transitions ``rows[step]`` in order, using ``adam_steps[step]`` as the Adam timesteps."""
        n_actions = self.settings.n_actions
        matmul = self.product
        terms = self.terms
        output_delta = self.output_slope
        first_weights, first_output, first_delta, first_gradient = self.first_layer
        params = self.params
        moments = self.moments
        increments = self.gains
        decays = self.decays
        (first_moment, second_moment), (gradient, update) = moments, increments
        add = np.add
        subtract = np.subtract
        multiply = np.multiply
        divide = np.divide
        sqrt = np.sqrt
        grad_maps = experience.slope_maps(rows, n_actions)
        output_deltas = np.empty((*rows.shape, 2 * n_actions, 1))
        step_sizes, epsilons = adam_schedule(
            self.settings.rate, adam_steps[..., None] if rows.ndim > 1 else adam_steps
        )
        for step, inputs in enumerate(experience.states[rows]):
            matmul(first_weights, inputs, first_output)
            for op in self.forward:
                op()
            output_deltas[step] = matmul(grad_maps[step], terms, output_delta)
            for op in self.backward:
                op()
            matmul(inputs, first_delta, first_gradient)
            # Same rule as ``adam_update``, applied to both moments at once.
            multiply(gradient, gradient, update)
            add(multiply(moments, decays, moments), increments, moments)
            add(sqrt(second_moment, update), epsilons[step, ...], update)
            multiply(
                divide(first_moment, update, update), step_sizes[step, ...], update
            )
            subtract(params, update, params)
        # Flush to zero: the moments of dead units decay to subnormals, which are slow and do not affect the weights.
        moments[np.abs(moments) < 1e-200] = 0
        experience.losses[rows] = (
            np.square(output_deltas).sum(axis=(-2, -1)) * n_actions / 4
        )
