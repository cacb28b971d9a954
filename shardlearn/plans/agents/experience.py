"""Data preparation jobs for Q-learning: transitions, episodes, replay buffers and replay batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators import episodes, replay
from shardlearn.operators.partitioning import join_exploded
from shardlearn.operators.profiling import approx_quantiles, feature_dimension
from shardlearn.operators.transitions import (
    STEP_KEY,
    is_valid_transition,
    shape_terminal_reward,
    get_valid_transitions,
)
from shardlearn.settings import POLE_BALANCING
from shardlearn.sources.storage import (
    accepted,
    resolve_output_dir,
    publish,
    publish_with_quarantine,
)
from shardlearn.sources.tables import read_table


@job
def state_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's state dimension (its network's input size) and flag logs with inconsistent dimensions."""
    step_bitmaps = (
        read_table(spark, data_dir, "agent_steps")
        .groupBy(
            "agent_id", episodes.step_word_id(), F.array_size("state").alias("width")
        )
        .agg(episodes.bitmap_agg(F.lit(True)).alias("logged"))
    )
    widths = feature_dimension(
        step_bitmaps, F.col("width"), ["agent_id"], F.bit_count("logged")
    )
    return widths.withColumnRenamed("n_rows", "n_steps")


@job
def build_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each agent's log into episodes and pair every state with its next state.

    Writes ``transitions``, quarantining steps that do not form a valid transition.
    """
    transitions = replay.build_transitions(read_table(spark, data_dir, "agent_steps"))
    return accepted(
        publish_with_quarantine(
            transitions, f"{resolve_output_dir(spark, out_dir)}/transitions"
        )
    )


@job
def terminal_reward_shaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the reward of every stored terminal transition with the fixed penalty."""
    transitions = get_valid_transitions(
        read_table(spark, data_dir, "replay_transitions")
    )
    return shape_terminal_reward(transitions).select(*STEP_KEY, "done", "reward")


@job
def replay_window(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each agent's replay buffer from its latest 2,000 transitions. Writes ``memories``, including states."""
    replay_buffers = replay.replay_window(read_table(spark, data_dir, "agent_steps"))
    published = publish(
        replay_buffers, f"{resolve_output_dir(spark, out_dir)}/memories"
    )
    return published.select(*STEP_KEY, "recency", "action", "reward", "done")


@job
def replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one training batch from each agent's stored replay buffer."""
    return replay.sample_replay(
        read_table(spark, data_dir, "replay_transitions").filter(
            is_valid_transition(POLE_BALANCING)
        )
    )


@job
def replay_batches_by_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each episode's training batch from the replay buffer as of the end of that episode.

    These are the batches that ``q_learning_job`` trains on.
    """
    index = episodes.step_index(read_table(spark, data_dir, "agent_steps"))
    samples = replay.sample_episode_batches(
        episodes.episode_table(index).filter("finished")
    )
    sampled_transitions = join_exploded(
        samples, episodes.transition_numbers(index), ["agent_id", "ordinal"]
    )
    return sampled_transitions.select(
        "agent_id", "episode", "draw", "memory_size", "seq", "recency"
    )


@job
def epsilon_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exploration rate for each agent and episode, including unfinished episodes."""
    schedule = episodes.epsilon_schedule(read_table(spark, data_dir, "agent_steps"))
    return schedule.select("agent_id", "episode", "replays_before", "epsilon")


@job
def episode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the score (number of steps survived) and exploration rate of every finished episode."""
    return episodes.episode_scores(read_table(spark, data_dir, "agent_steps"))


@job
def approx_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of all agents' scores in each checkpoint interval."""
    index = episodes.index_words(
        episodes.episode_words(read_table(spark, data_dir, "agent_steps"))
    )
    first_episode = (
        F.col("episode") - F.col("episode") % POLE_BALANCING.checkpoint_every
    )
    finished_episodes = (
        episodes.episode_table(index)
        .filter("finished")
        .withColumn("first_episode", first_episode)
    )
    curve = approx_quantiles(
        finished_episodes, ["score"], [10, 50, 90], by=["first_episode"], accuracy=1_000
    )
    return curve.selectExpr(
        "first_episode", "percent", "n AS n_episodes", "value AS score"
    )
