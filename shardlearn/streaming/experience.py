"""Stateful streaming operators for agent steps and transitions.

Step state is keyed by agent and *block* of consecutive ``seq`` values, which spreads a high-volume
agent across many tasks and bounds the size of each state value regardless of log length.
"""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.transitions import (
    has_valid_state,
    is_valid_step,
    is_terminal,
    is_valid_transition,
)
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.streaming.packed_state import BlockDirectory, with_packed_state

_BLOCK_SHIFT = 13
_BLOCK_STEPS = 1 << _BLOCK_SHIFT


def pair_streaming_steps(
    steps: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    with_pointers: bool = False,
) -> DataFrame:
    """Emit each transition once, as soon as both of its steps have arrived, in either order.

    Terminal steps that are not valid transitions are also emitted, with ``is_transition`` false, because
    they still end an episode. The state holds a compressed seen flag per step and buffers the few steps
    whose neighbours are still missing. ``with_pointers`` adds an ``is_pointer`` row for each previously
    seen agent with new steps, giving the last ``batch`` in which that agent sent steps.
    """
    state_cols = _get_state_column_names("state", settings)
    next_state_cols = _get_state_column_names("next_state", settings)
    offset = F.col("seq").bitwiseAND(_BLOCK_STEPS - 1)
    blocks_back = F.col("_back")
    # Replicate each block's first step to the previous block, whose last step needs it as a successor.
    flat_steps = steps.withColumn(
        "_back", F.explode(F.when(offset == 0, F.lit([0, 1])).otherwise(F.lit([0])))
    ).select(
        "agent_id",
        (F.shiftright("seq", _BLOCK_SHIFT) - blocks_back).alias("block"),
        (offset + blocks_back * _BLOCK_STEPS).cast("int").alias("place"),
        has_valid_state(settings).alias("observed"),
        is_valid_step(settings).alias("sound"),
        F.zeroifnull("action").alias("action"),
        F.zeroifnull("reward").alias("reward"),
        is_terminal().alias("done"),
        *_flatten_state("state", settings),
    )

    def pair_steps(
        state: bytes, incoming: np.ndarray
    ) -> tuple[bytes, dict[str, np.ndarray]]:
        n_offsets = _BLOCK_STEPS + 1
        state = zlib.decompress(state) if state else bytes(n_offsets)
        previously_seen = np.frombuffer(state[:n_offsets], bool)
        buffered = np.frombuffer(state[n_offsets:], incoming.dtype)
        records = _deduplicate_steps(
            np.concatenate(
                [buffered, incoming.compress(~previously_seen[incoming["place"]])]
            )
        )
        offsets = records["place"]
        seen = previously_seen.copy()
        seen[offsets] = True
        is_new = ~previously_seen[offsets]
        next_idx = np.roll(np.arange(len(records)), -1)
        is_paired = (
            records["sound"]
            & records["observed"][next_idx]
            & (offsets[next_idx] == offsets + 1)
        )
        should_emit = np.where(
            records["done"], is_new, is_paired & (is_new | is_new[next_idx])
        ) & (offsets < _BLOCK_STEPS)
        output = {name: records[name][should_emit] for name in records.dtype.names}
        output |= {
            name: records[source][next_idx[should_emit]]
            for name, source in zip(next_state_cols, state_cols, strict=True)
        }
        has_both_neighbors = (
            seen[np.maximum(offsets - 1, 0)]
            & seen[np.minimum(offsets + 1, _BLOCK_STEPS)]
        )
        return (
            zlib.compress(
                seen.tobytes() + records.compress(~has_both_neighbors).tobytes(), 1
            ),
            output,
        )

    output_schema = f"place int, sound boolean, {_build_flat_schema(settings)}"
    directory, pointer_cols = (
        (BlockDirectory("done", _select_last_updated_block), ["is_pointer", "batch"])
        if with_pointers
        else (None, [])
    )
    paired_steps = with_packed_state(
        flat_steps,
        ["agent_id", "block"],
        _deduplicate_steps,
        pair_steps,
        output_schema,
        "append",
        directory=directory,
    )
    seq = _seq(F.col("place")).alias("seq")
    is_transition = F.col("sound").alias("is_transition")
    return paired_steps.select(
        "agent_id", seq, *_unflatten_experience(settings), is_transition, *pointer_cols
    )


def _select_last_updated_block(entries: np.ndarray, changing: np.ndarray) -> np.ndarray:
    return np.arange(len(entries)) == entries["batch"].argmax()


def _select_same_episode_blocks(
    entries: np.ndarray, changing: np.ndarray
) -> np.ndarray:
    """Select unchanged blocks around each changing block, through the nearest with a terminal step on each side."""
    end_episode = np.cumsum(entries["marked"])
    start_episode = end_episode - entries["marked"]
    affected_episodes = np.union1d(start_episode[changing], end_episode[changing])
    return (
        np.isin(start_episode, affected_episodes)
        | np.isin(end_episode, affected_episodes)
    ) & ~changing


def emit_episode_fragments(steps: DataFrame) -> DataFrame:
    """Split each block of incoming steps after every terminal step and emit the fragments that changed.

    Each fragment has ``first_seq``, ``last_seq`` and ``n_steps``. Interior fragments are complete episodes.
    A block's first and last fragments are flagged ``edge`` and may continue in other blocks. Both are
    emitted whenever the block receives steps, and the last is ``open`` and possibly empty. For each of those
    other blocks, an ``is_pointer`` row gives the ``batch`` that last emitted its boundary fragments.
    """
    unseen, non_terminal, terminal = range(3)
    flat_steps = steps.select(
        "agent_id",
        F.shiftright("seq", _BLOCK_SHIFT).alias("block"),
        F.col("seq").bitwiseAND(_BLOCK_STEPS - 1).cast("int").alias("place"),
        is_terminal().alias("done"),
    )

    def split_block(
        state: bytes, incoming: np.ndarray
    ) -> tuple[bytes, dict[str, np.ndarray]]:
        previous_statuses = np.frombuffer(
            zlib.decompress(state) if state else bytes([unseen]) * _BLOCK_STEPS,
            np.uint8,
        )
        statuses = previous_statuses.copy()
        statuses[incoming["place"]] = np.where(incoming["done"], terminal, non_terminal)
        offsets = np.flatnonzero(statuses != unseen)
        n_new_before = np.append(0, np.cumsum(previous_statuses[offsets] == unseen))
        split_points = np.flatnonzero(statuses[offsets] == terminal) + 1
        starts = np.append(0, split_points)
        ends = np.append(split_points, len(offsets))
        fragment_idx = np.arange(len(split_points) + 1)
        fragments = {
            "first": offsets[np.minimum(starts, ends - 1)],
            "last": offsets[ends - 1],
            "n_steps": ends - starts,
            "edge": (fragment_idx == 0) | (fragment_idx == len(split_points)),
            "open": fragment_idx == len(split_points),
        }
        # A fragment also changes when the terminal step immediately before it is new.
        should_emit = fragments["edge"] | (
            n_new_before[ends] > n_new_before[np.maximum(starts - 1, 0)]
        )
        return zlib.compress(statuses, 1), {
            name: values[should_emit] for name, values in fragments.items()
        }

    output_schema = "first int, last int, n_steps bigint, edge boolean, open boolean"
    directory = BlockDirectory("done", _select_same_episode_blocks)
    fragments = with_packed_state(
        flat_steps,
        ["agent_id", "block"],
        _deduplicate_steps,
        split_block,
        output_schema,
        "update",
        directory=directory,
    )
    seq_bounds = {
        f"{bound}_seq": F.when(F.col("n_steps") > 0, _seq(F.col(bound)))
        for bound in ("first", "last")
    }
    return fragments.withColumns(seq_bounds).drop("first", "last")


def update_replay_memory(
    transitions: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Keep each agent's latest valid transitions in state and emit the newly inserted ones.

    Each row includes ``oldest_seq``, a cutoff below which transitions are permanently evicted.
    """
    flat_transitions = transitions.filter(is_valid_transition(settings)).select(
        "agent_id",
        "seq",
        "action",
        "reward",
        is_terminal().alias("done"),
        *_flatten_state("state", settings),
        *_flatten_state("next_state", settings),
    )

    def get_latest_records(records: np.ndarray) -> np.ndarray:
        return records.take(
            np.unique(records["seq"], return_index=True)[1][-settings.memory_capacity :]
        )

    def update_memory(
        state: bytes, incoming: np.ndarray
    ) -> tuple[bytes, dict[str, np.ndarray]] | None:
        memory = get_latest_records(
            np.frombuffer(state + incoming.tobytes(), incoming.dtype)
        )
        inserted = memory.compress(
            ~np.isin(memory["seq"], np.frombuffer(state, incoming.dtype)["seq"])
        )
        oldest_seq = (
            memory["seq"][0]
            if len(memory) == settings.memory_capacity
            else np.iinfo(np.int64).min
        )
        output = {name: inserted[name] for name in memory.dtype.names} | {
            "oldest_seq": oldest_seq
        }
        return (memory.tobytes(), output) if len(inserted) else None

    output_schema = f"seq bigint, oldest_seq bigint, {_build_flat_schema(settings)}"
    memories = with_packed_state(
        flat_transitions,
        ["agent_id"],
        get_latest_records,
        update_memory,
        output_schema,
        "update",
    )
    return memories.select(
        "agent_id", "seq", *_unflatten_experience(settings), "oldest_seq"
    )


def _deduplicate_steps(records: np.ndarray) -> np.ndarray:
    """Deduplicate and sort a block's steps by their offset within the block."""
    return records.take(np.unique(records["place"], return_index=True)[1])


def _seq(offset: Column) -> Column:
    return F.shiftleft("block", _BLOCK_SHIFT) + offset


def _get_state_column_names(state_col: str, settings: AgentSettings) -> list[str]:
    return [f"{state_col}_{position}" for position in range(settings.state_width)]


def _flatten_state(state_col: str, settings: AgentSettings) -> list[Column]:
    """Flatten a state array into one column per element, filling missing values with 0."""
    names = enumerate(_get_state_column_names(state_col, settings))
    return [
        F.expr(f"coalesce(get({state_col}, {position}), 0F) AS {name}")
        for position, name in names
    ]


def _build_flat_schema(settings: AgentSettings) -> str:
    state_fields = (
        f"{name} float"
        for state_col in ("state", "next_state")
        for name in _get_state_column_names(state_col, settings)
    )
    return ", ".join(["action bigint", "reward double", "done boolean", *state_fields])


def _unflatten_experience(settings: AgentSettings) -> list[Column | str]:
    """Rebuild the transition columns from the flat columns defined by ``_build_flat_schema``."""
    state, next_state = (
        F.array(*_get_state_column_names(name, settings))
        for name in ("state", "next_state")
    )
    return [
        state.alias("state"),
        "action",
        "reward",
        F.when(~F.col("done"), next_state).alias("next_state"),
        "done",
    ]
