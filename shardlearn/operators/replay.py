"""Transition numbering, replay buffers and batch sampling for experience replay (Mnih et al. 2015).

Batches are sampled as buffer indices and then joined to the matching transitions, which avoids
copying the buffer for each episode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.draws import sample_without_replacement, random_bits
from shardlearn.operators.episodes import (
    episode_words,
    index_words,
    get_latest_transitions,
    step_numbers,
    step_words,
    to_bitmap_words,
    transition_numbers,
)
from shardlearn.operators.partitioning import join_exploded, get_shuffle_partitions
from shardlearn.operators.transitions import (
    EXPERIENCE_COLUMNS,
    STEP_KEY,
    pair_steps,
    shape_terminal_reward,
    transitions_of,
    restore_invalid_states,
)
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.sources.storage import materialize

# Maximum number of per-agent cutoffs to broadcast, at 16 bytes each.
BROADCAST_AGENTS = 2_000_000


def build_transitions(
    steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return the ``pair_steps`` rows with their ``episode`` and their ``step`` number within that episode."""
    numbered_df = step_numbers(index_words(episode_words(steps)))
    paired_df = restore_invalid_states(
        join_exploded(pair_steps(steps, settings), numbered_df, STEP_KEY),
        steps,
        settings,
    )
    return paired_df.select(*numbered_df.columns, *EXPERIENCE_COLUMNS, "reason")


def number_transitions(
    steps: DataFrame, index: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return the ``pair_steps`` rows with each transition's ``ordinal`` from the step log's ``index``."""
    numbered_df = join_exploded(
        pair_steps(steps, settings), transition_numbers(index), STEP_KEY, "left"
    )
    return restore_invalid_states(numbered_df, steps, settings)


def replay_window(
    steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return each agent's replay buffer: its latest transitions, with their ``recency`` and shaped rewards.

    The bitmaps give a cutoff for each full buffer, so older steps are filtered out before pairing.
    If there are too many cutoffs to broadcast, the filter is skipped and all steps are paired.
    """
    latest_df = materialize(
        get_latest_transitions(step_words(steps, settings), settings.memory_capacity)
    )
    cutoffs_df = latest_df.filter(
        F.col("recency") == settings.memory_capacity - 1
    ).selectExpr("agent_id", "seq AS cutoff")
    if cutoffs_df.count() <= BROADCAST_AGENTS:
        steps = steps.join(F.broadcast(cutoffs_df), "agent_id", "left").filter(
            "cutoff IS NULL OR seq >= cutoff"
        )
    return shape_terminal_reward(
        join_exploded(transitions_of(steps, settings), latest_df, STEP_KEY), settings
    )


def _sample_batches(
    buffers_df: DataFrame, settings: AgentSettings, *key: str
) -> DataFrame:
    """Return one row per ``draw`` with its sampled ``recency``, for each buffer larger than the batch size."""
    size = F.col("memory_size")
    indices = sample_without_replacement(
        settings.replay_size, size, random_bits(settings.seed, "replay", *key)
    )
    samples_df = buffers_df.filter(size > settings.replay_size).select(
        "*", F.posexplode(indices).alias("draw", "recency")
    )
    return samples_df.withColumn("draw", F.col("draw").cast("bigint"))


def sample_replay(
    transitions: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Sample one batch from each agent's current buffer as ``(agent_id, draw, memory_size, seq, recency)`` rows.

    Transitions are deduplicated. Agents are skipped unless their buffer is larger than the batch size.
    """
    latest_df = get_latest_transitions(
        to_bitmap_words(transitions, transition=F.lit(True)), settings.memory_capacity
    )
    buffers_df = latest_df.groupBy("agent_id").agg(
        F.count("*").alias("memory_size"),
        F.sort_array(F.collect_list("seq"), asc=False).alias("newest_first"),
    )
    seq = F.get("newest_first", F.col("recency").cast("int")).alias("seq")
    return _sample_batches(buffers_df, settings, "agent_id").select(
        "agent_id", "draw", "memory_size", seq, "recency"
    )


def with_memory_size(
    episodes: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Add ``memory_size``, the number of transitions in the replay buffer at the end of the episode."""
    return episodes.withColumn(
        "memory_size", F.least("transition_count", F.lit(settings.memory_capacity))
    )


def sample_episode_batches(
    episodes: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample a batch after each completed episode, identifying transitions by ``recency`` and ``ordinal``."""
    # Each episode explodes into many rows, so prevent Spark from coalescing these small partitions.
    episodes = episodes.repartition(
        get_shuffle_partitions(episodes), "agent_id", "episode"
    )
    samples_df = _sample_batches(
        with_memory_size(episodes, settings), settings, "agent_id", "episode"
    )
    ordinal = F.col("transition_count") - 1 - F.col("recency")
    return samples_df.select(
        "agent_id",
        "episode",
        "draw",
        "memory_size",
        "recency",
        ordinal.alias("ordinal"),
        *keep,
    )
