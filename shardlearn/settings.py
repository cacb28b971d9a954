"""Hyperparameter defaults and presets used by the jobs."""

import math
from dataclasses import dataclass

DEFAULT_SEED = 1234

# Weights are checkpointed at every episode or epoch that is a multiple of this interval.
CHECKPOINT_INTERVAL = 50

# Scores are clipped to [epsilon, 1 - epsilon] before taking the log, so every loss is finite.
SCORE_EPSILON = 1e-7


@dataclass(frozen=True)
class TrainingSpec:
    """Configuration for distributed training of one network.

    If ``batch_size`` is set, each shard trains in mini-batches and the results are averaged across
    shards after each epoch. If it is None, each epoch is a single full-batch gradient update.
    """

    hidden: tuple[int, ...]
    output: str
    epochs: int
    batch_size: int | None
    optimizer: str = "sgd"
    rate: float = 0.01
    dropout: float = 0.0
    # L2 regularization coefficient for the hidden pre-activations.
    activity_penalty: float = 0.0
    # If a shard's unclipped updates overflow, it retries the epoch with gradients clipped to this norm.
    rescue_gradient_norm: float | None = None
    validation_fraction: float = 0.0
    # Whether to reshuffle each shard's rows every epoch.
    reshuffle: bool = True
    # Unless n_shards is set, the shard count exceeds min_shards only if each shard gets at least min_shard_rows.
    n_shards: int | None = None
    min_shards: int = 1
    min_shard_rows: int = 10_000
    precision: str = "float32"
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.optimizer not in ("sgd", "adam"):
            raise ValueError(f"the optimizer must be sgd or adam: {self.optimizer!r}")
        if not 0 <= self.dropout < 1 or (self.dropout and self.batch_size is None):
            raise ValueError("dropout must be in [0, 1) and needs mini-batches")
        if self.n_shards is not None and self.n_shards < 1:
            raise ValueError(f"there must be at least one shard: {self.n_shards}")

    def sizes(self, n_inputs, n_outputs) -> tuple:
        """Return the layer sizes, from input to output."""
        return (n_inputs, *self.hidden, n_outputs)


# For encoded tabular data: one sigmoid output per class with binary cross-entropy loss.
TABULAR_CLASSIFIER = TrainingSpec(
    hidden=(256, 256),
    output="sigmoid",
    epochs=25,
    batch_size=64,
    dropout=0.3,
    activity_penalty=0.01,
    rescue_gradient_norm=100.0,
    validation_fraction=0.1,
)

# For images and other dense arrays: softmax output with categorical cross-entropy loss.
ARRAY_CLASSIFIER = TrainingSpec(
    hidden=(128, 128),
    output="softmax",
    epochs=10,
    batch_size=32,
    dropout=0.2,
    validation_fraction=0.1,
    min_shards=2,
    min_shard_rows=2_500,
)

# For Q-value estimation: one linear output per action with squared error loss.
Q_NETWORK = TrainingSpec(
    hidden=(24, 24),
    output="linear",
    epochs=20,
    batch_size=32,
    optimizer="adam",
    rate=0.001,
    min_shard_rows=2_000,
    precision="float64",
)


@dataclass(frozen=True)
class AgentSettings:
    """Environment dimensions and hyperparameters for a Q-learning agent with experience replay."""

    state_width: int = 4
    n_actions: int = 2
    hidden: tuple[int, ...] = Q_NETWORK.hidden
    rate: float = Q_NETWORK.rate
    # Discount factor for the value of the next state.
    gamma: float = 0.95
    # Overrides the reward of an episode's terminal step.
    terminal_penalty: float = -10.0
    memory_capacity: int = 2_000
    replay_size: int = 32
    # Epsilon-greedy exploration: initial probability of a random action, and its decay factor per replay.
    epsilon_start: float = 1.0
    epsilon_decay: float = 0.995
    epsilon_floor: float = 0.01
    checkpoint_every: int = CHECKPOINT_INTERVAL
    seed: int = DEFAULT_SEED

    @property
    def sizes(self) -> tuple[int, ...]:
        """The layer sizes of the agent's Q-network."""
        return (self.state_width, *self.hidden, self.n_actions)

    @property
    def max_decays(self) -> int:
        """The number of epsilon decay steps. Epsilon decays while above the floor, so it ends just below it."""
        return max(
            math.ceil(
                math.log(self.epsilon_floor / self.epsilon_start, self.epsilon_decay)
            ),
            0,
        )


POLE_BALANCING = AgentSettings()
