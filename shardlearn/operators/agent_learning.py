"""Q-learning with a separate network for each agent.

Spark handles the parallelizable work: sampling replay batches, joining them to the transitions
and sorting them by agent. Only the updates, which depend on one another, run sequentially.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.vectors import empty_if_null
from shardlearn.kernels.agents import (
    Experience,
    train_agents,
    train_agents_with_snapshots,
)
from shardlearn.kernels.arrow import (
    run_starts,
    to_list_array,
    to_matrix,
    rebatch_by_group,
)
from shardlearn.kernels.network import Network, parameter_count, seeded_rng
from shardlearn.kernels.training import QRegression, initial_state, measure
from shardlearn.operators.episodes import epsilon_after
from shardlearn.operators.ordering import newest
from shardlearn.operators.partitioning import (
    salted_join,
    join_exploded,
    get_shuffle_partitions,
)
from shardlearn.operators.replay import BROADCAST_AGENTS, sample_episode_batches
from shardlearn.operators.transitions import EXPERIENCE_COLUMNS
from shardlearn.settings import CHECKPOINT_INTERVAL, POLE_BALANCING, AgentSettings
from shardlearn.sources.incremental import AppendTable
from shardlearn.sources.storage import materialize, resolve_output_dir, publish

# Maximum number of episodes an agent trains on in its first job.
MAX_SEGMENT_EPISODES = 5 * CHECKPOINT_INTERVAL

# How many times the segment length doubles. The defaults reach 256,000 updates, enough to amortize per-job overhead.
_MAX_DOUBLINGS = 5

# A task buffers complete agents until it has this many rows or agents, then trains them as one batch.
_GATHER_ROWS = 250_000
_GATHER_AGENTS = 1_000

_LEARNED_SCHEMA = (
    "agent_id bigint, episode bigint, replays_before bigint, replay_loss double, "
    "params array<double>, optimizer array<double>"
)
WARM_START_SCHEMA = (
    "agent_id bigint, from_episode bigint, memory_size bigint, loss_before double, loss_after double, "
    "params array<double>"
)


class AgentLearners:
    """Trains all agents with experience replay and persists their progress under ``path``.

    Training runs in *segments* (the ``leg`` column) with a bounded number of episodes, ending at a
    checkpoint by default. A task therefore never loads all of a long log, and an interruption loses at
    most one segment. Each segment commits its losses, weights and optimizer states in a single write,
    and already stored episodes are skipped, so a restart neither loses nor repeats any. The first
    segment includes every agent and spans ``leg_episodes`` episodes. The next few double in length, so
    a long log needs few jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: AgentSettings = POLE_BALANCING,
        leg_episodes: int = MAX_SEGMENT_EPISODES,
    ):
        self.spark = spark
        self.settings = settings
        self.leg_episodes = leg_episodes
        schema = f"{_LEARNED_SCHEMA}, saved_at timestamp_ntz, checkpointed boolean"
        self._progress = AppendTable(spark, path, schema, ["checkpointed"])

    def learn(self, episodes: DataFrame, transitions: DataFrame) -> None:
        """Run experience replay after each of the completed ``episodes`` not yet trained on.

        Episodes must include ``transition_count``; transitions must include ``ordinal`` and shaped rewards.
        """
        if first_batch := self._progress.next_batch():
            states = materialize(_latest_states(self._progress.read()))
            self._run_legs(
                materialize(self._in_legs(episodes, states)),
                transitions,
                [states],
                first_batch,
            )
        else:
            self._run_legs(
                episodes.withColumn(
                    "leg", _segment_for_block(self._block_of("episode"))
                ),
                transitions,
                [],
                first_batch,
            )

    def go_on(
        self,
        episodes: DataFrame,
        transitions: DataFrame,
        pointers: DataFrame,
        first_batch: int,
    ) -> DataFrame:
        """Resume training like ``learn``, using the caller's ``pointers`` to the ``batch`` of each agent's latest state.

        Only those batches are read, and segments are written starting at ``first_batch``. Return the new pointers.
        """
        states = materialize(_latest_states(self._progress.look_up(pointers)))
        pending = materialize(self._in_legs(episodes, states))
        self._run_legs(pending, transitions, [states], first_batch)
        return pending.groupBy("agent_id").agg(
            (F.max("leg") + first_batch).alias("batch")
        )

    def report(self) -> DataFrame:
        """Return the pre-replay ``epsilon``, ``checkpointed`` and ``replay_loss`` for each processed episode."""
        epsilon = epsilon_after(F.col("replays_before"), self.settings).alias("epsilon")
        return self._progress.read().select(
            "agent_id", "episode", epsilon, "checkpointed", "replay_loss"
        )

    def checkpoints(self) -> DataFrame:
        """Return the weights after each checkpointed episode, in the ``agent_checkpoints`` schema plus ``n_replays``."""
        n_replays = F.col("replays_before") + F.col("replay_loss").isNotNull().cast(
            "int"
        )
        checkpoints = self._progress.read().filter("checkpointed")
        return checkpoints.select(
            "agent_id", "episode", "saved_at", "params", n_replays.alias("n_replays")
        )

    def _block_of(self, episode: str) -> Column:
        """Return the episode's block index. Block n ends at episode ``(n + 1) * leg_episodes``."""
        return F.expr(f"greatest({episode} - 1, 0) div {self.leg_episodes:d}")

    def _in_legs(self, episodes: DataFrame, states: DataFrame) -> DataFrame:
        """Return the episodes after each agent's saved state, with a segment index ``leg`` that restarts at 0."""
        last_trained = states.select("agent_id", F.col("episode").alias("reached"))
        joined = salted_join(
            episodes, last_trained, "agent_id", self._block_of("episode")
        ).fillna({"reached": -1})
        segment = _segment_for_block(
            self._block_of("episode") - self._block_of("reached + 1")
        )
        return joined.filter("episode > reached").withColumn("leg", segment)

    def _run_legs(
        self,
        episodes: DataFrame,
        transitions: DataFrame,
        states: list[DataFrame],
        first_batch: int,
    ) -> None:
        agent_counts = dict(
            episodes.groupBy("leg").agg(F.count_distinct("agent_id")).collect()
        )
        n_segments = max(agent_counts, default=-1) + 1
        max_partitions = get_shuffle_partitions(transitions)

        def filter_active_agents(rows: DataFrame, segment: int) -> DataFrame:
            """Drop agents that finish before ``segment``, unless the remaining agents are too many to broadcast."""
            if agent_counts.get(segment, 0) > BROADCAST_AGENTS:
                return rows
            active_agents = (
                episodes.filter(F.col("leg") >= segment).select("agent_id").distinct()
            )
            return rows.join(F.broadcast(active_agents), "agent_id", "left_semi")

        # The first segment has every agent's samples and uses them immediately. Only later segments' are persisted.
        samples = self._draws_of(episodes.filter("leg = 0"), transitions)
        for segment in range(n_segments):
            if segment == 1:
                remaining_samples = self._draws_of(
                    episodes.filter("leg > 0"),
                    filter_active_agents(transitions, segment),
                )
                samples = publish(
                    remaining_samples.hint("rebalance", "leg"),
                    resolve_output_dir(self.spark),
                    ["leg"],
                )
            if agent_counts.get(segment, 0) < agent_counts.get(segment - 1, 0):
                states = [
                    filter_active_agents(prior_states, segment)
                    for prior_states in states
                ]
            rows = samples.filter(F.col("leg") == segment).drop("leg")
            for prior_states in states:
                rows = rows.unionByName(prior_states, allowMissingColumns=True)
            # Late segments have few agents, and empty partitions still incur task scheduling overhead.
            n_partitions = min(max_partitions, agent_counts.get(segment, 1))
            results = _by_agent(
                rows,
                n_partitions,
                ["episode", "draw"],
                _train_on_replay_batches,
                self.settings,
                _LEARNED_SCHEMA,
            )
            results = results.withColumns(
                {
                    "saved_at": F.localtimestamp(),
                    "checkpointed": F.col("episode") % self.settings.checkpoint_every
                    == 0,
                }
            )
            states = [
                _resumable_states(self._progress.write(results, first_batch + segment))
            ]

    def _draws_of(self, episodes: DataFrame, transitions: DataFrame) -> DataFrame:
        """Return one row per sampled transition, plus a row with a null ``draw`` for each episode without a replay."""
        key_columns = ["agent_id", "episode", "leg"]
        samples = sample_episode_batches(episodes, self.settings, keep=["leg"])
        sampled_transitions = join_exploded(
            transitions, samples, ["agent_id", "ordinal"]
        ).select(*key_columns, "draw", *EXPERIENCE_COLUMNS)
        without_replay = episodes.filter(
            F.col("transition_count") <= self.settings.replay_size
        ).select(*key_columns)
        return sampled_transitions.unionByName(without_replay, allowMissingColumns=True)


def _segment_for_block(block: Column) -> Column:
    """Map an agent's n-th pending block to its segment. Segments span 1, 2, 4, ... blocks, up to the doubling limit."""
    n_doublings = sum(
        (block + 1 >= 1 << segment).cast("bigint")
        for segment in range(1, _MAX_DOUBLINGS)
    )
    return n_doublings + F.shiftright(block + 1, _MAX_DOUBLINGS)


def _resumable_states(progress: DataFrame) -> DataFrame:
    """Select the rows training can resume from: every checkpoint and each agent's last row in a segment."""
    return progress.filter(F.col("optimizer").isNotNull()).select(
        "agent_id", "episode", "params", "optimizer"
    )


def _latest_states(progress: DataFrame) -> DataFrame:
    return newest(_resumable_states(progress), ["agent_id"], ["episode"])


def warm_start(
    memories: DataFrame,
    checkpoints: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
) -> DataFrame:
    """Run one update per transition in replay memory, starting from each agent's single row in ``checkpoints``.

    Return the new ``params`` and the mean loss over the memory before and after training. The work per
    agent is bounded by its replay memory capacity.
    """
    rows = memories.select("agent_id", "seq", *EXPERIENCE_COLUMNS).unionByName(
        checkpoints.select("agent_id", "episode", "params"), allowMissingColumns=True
    )
    return _by_agent(
        rows,
        get_shuffle_partitions(rows),
        ["seq"],
        _train_on_memories,
        settings,
        WARM_START_SCHEMA,
    )


def _by_agent(
    rows: DataFrame,
    n_partitions: int,
    order_by: Sequence[str],
    train_fn: Callable,
    settings: AgentSettings,
    schema: str,
) -> DataFrame:
    """Partition and sort rows by agent, then apply ``train_fn`` to batches that never split an agent."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for agent_batch in rebatch_by_group(
            batches, "agent_id", _GATHER_ROWS, _GATHER_AGENTS
        ):
            yield from train_fn(agent_batch, settings)

    sorted_rows = rows.repartition(n_partitions, "agent_id").sortWithinPartitions(
        "agent_id", *order_by
    )
    state_columns = {
        name: empty_if_null(F.col(name))
        for name in ("params", "optimizer")
        if name in rows.columns
    }
    return sorted_rows.withColumns(state_columns).mapInArrow(train_partition, schema)


def _split_checkpoint_rows(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into checkpoint rows (non-empty ``params``) and all other rows."""
    is_checkpoint = rows["params"].value_lengths().to_numpy() > 0
    return rows.filter(is_checkpoint), rows.filter(~is_checkpoint)


def _train_on_replay_batches(
    rows: pa.RecordBatch, settings: AgentSettings
) -> Iterator[pa.RecordBatch]:
    """Train on the sampled replay batches, resuming each agent from its last row with ``params``."""
    checkpoints, rows = (
        _split_checkpoint_rows(rows) if "params" in rows.schema.names else (None, rows)
    )
    if not len(rows):
        return
    episodes = rows.take(
        run_starts(rows["agent_id"].to_numpy(), rows["episode"].to_numpy())
    )
    agent_ids, agent_starts, agent_indices = np.unique(
        episodes["agent_id"], return_index=True, return_inverse=True
    )
    states = _restore_or_init_states(agent_ids.tolist(), checkpoints, settings)

    has_replay = episodes["draw"].is_valid().to_numpy(False)
    replay_offsets = np.cumsum(has_replay) - has_replay
    completed_replays = states[:, -1].astype(np.int64) // settings.replay_size
    replays_before = (
        replay_offsets
        - replay_offsets[agent_starts][agent_indices]
        + completed_replays[agent_indices]
    )

    is_last = np.append(agent_indices[1:] != agent_indices[:-1], True)
    needs_snapshot = is_last | (
        episodes["episode"].to_numpy() % settings.checkpoint_every == 0
    )
    experience = Experience(rows.filter(rows["draw"].is_valid()), settings)
    snapshot_offsets = np.cumsum(has_replay)[needs_snapshot] * settings.replay_size
    snapshots = train_agents_with_snapshots(
        states, experience, agent_indices[needs_snapshot], snapshot_offsets, settings
    )

    n_params = parameter_count(settings.sizes)
    losses = np.zeros(len(episodes))
    losses[has_replay] = experience.losses.reshape(-1, settings.replay_size).mean(
        axis=1
    )
    yield pa.record_batch(
        {
            "agent_id": episodes["agent_id"],
            "episode": episodes["episode"],
            "replays_before": replays_before,
            "replay_loss": pa.array(losses, mask=~has_replay),
            "params": to_list_array(snapshots[:, :n_params], needs_snapshot),
            "optimizer": to_list_array(snapshots[:, n_params:], needs_snapshot),
        }
    )


def _restore_or_init_states(
    agent_ids: list[int], checkpoints: pa.RecordBatch | None, settings: AgentSettings
) -> np.ndarray:
    """Restore each agent's saved training state, or initialize a random network seeded by its id."""
    states = {}
    if checkpoints is not None:
        for agent_id, params, optimizer in zip(
            checkpoints["agent_id"],
            checkpoints["params"],
            checkpoints["optimizer"],
            strict=True,
        ):
            states[agent_id.as_py()] = np.concatenate([params.values, optimizer.values])
    for agent_id in set(agent_ids) - states.keys():
        network = Network.random(
            settings.sizes, "linear", seeded_rng(settings.seed, agent_id)
        )
        states[agent_id] = initial_state(network, "adam", "float64")
    return np.stack([states[agent_id] for agent_id in agent_ids])


def _train_on_memories(
    rows: pa.RecordBatch, settings: AgentSettings
) -> Iterator[pa.RecordBatch]:
    """Train on the replay memory of each agent that has a checkpoint (a row with ``params``)."""
    n_params = parameter_count(settings.sizes)
    objective = QRegression(settings.gamma)
    checkpoints, memories = _split_checkpoint_rows(rows)
    memory_agent_ids = memories["agent_id"].to_numpy()
    agent_ids = checkpoints["agent_id"].to_numpy()
    starts, ends = np.searchsorted(
        memory_agent_ids, agent_ids, "left"
    ), np.searchsorted(memory_agent_ids, agent_ids, "right")
    has_memory = ends > starts
    if not has_memory.any():
        return
    checkpoints, starts, ends = (
        checkpoints.filter(has_memory),
        starts[has_memory],
        ends[has_memory],
    )

    def compute_mean_losses(states: np.ndarray) -> Iterator[float]:
        for state, start, end in zip(states, starts, ends, strict=True):
            network = Network(settings.sizes, "linear", state[:n_params])
            yield measure(
                network, objective, objective.examples(memories[start:end], network)
            )[0] / (end - start)

    initial_states = np.pad(
        to_matrix(checkpoints["params"], n_params), ((0, 0), (0, 2 * n_params + 1))
    )
    trained_states = train_agents(
        initial_states, Experience(memories, settings), starts, ends, settings
    )
    yield pa.record_batch(
        {
            "agent_id": checkpoints["agent_id"],
            "from_episode": checkpoints["episode"],
            "memory_size": ends - starts,
            "loss_before": list(compute_mean_losses(initial_states)),
            "loss_after": list(compute_mean_losses(trained_states)),
            "params": to_list_array(trained_states[:, :n_params]),
        }
    )
