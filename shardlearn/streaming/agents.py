"""Streaming jobs for agent experience: transitions, replay memories and episode scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.ordering import with_running_aggregates
from shardlearn.operators.partitioning import salted_join
from shardlearn.operators.transitions import EXPERIENCE_SCHEMA, shape_terminal_reward
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.sources.incremental import AppendTable, UpsertTable
from shardlearn.sources.storage import materialize, resolve_output_dir
from shardlearn.streaming.experience import (
    emit_episode_fragments,
    pair_streaming_steps,
    update_replay_memory,
)
from shardlearn.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_TRANSITIONS_SCHEMA = f"agent_id bigint, seq bigint, {EXPERIENCE_SCHEMA}"
_SCORES_SCHEMA = "agent_id bigint, last_seq bigint, first_seq bigint, score bigint"

# Limit each task to a span of 65,536 consecutive blocks of an agent.
_SPAN_SHIFT = 16


class ReplayMemoryTable(UpsertTable):
    """Replay memories stored as a log of inserts. Rows below the agent's latest ``oldest_seq`` count as evicted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{_TRANSITIONS_SCHEMA}, oldest_seq bigint", ["agent_id"]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        cutoffs = df.groupBy("agent_id").agg(F.max("oldest_seq").alias("cutoff"))
        return (
            salted_join(df, cutoffs, "agent_id", F.col("batch"))
            .filter("seq >= cutoff")
            .select(*df.columns)
        )


@job
def stream_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Pair each incoming step with its successor and append the transition to ``transitions`` exactly once."""
    out_dir = resolve_output_dir(spark, out_dir)
    paired_steps = pair_streaming_steps(pace.read(spark, data_dir, "agent_steps"))
    transitions = shape_terminal_reward(
        paired_steps.filter("is_transition").drop("is_transition")
    )
    table = AppendTable(spark, f"{out_dir}/transitions", _TRANSITIONS_SCHEMA)
    run_stream(transitions, "append", table.write, out_dir, pace)
    return table.read()


@job
def stream_replay_memory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    settings: AgentSettings = POLE_BALANCING,
) -> DataFrame:
    """Update each agent's replay memory as transitions arrive. Writes ``memories``, a ``ReplayMemoryTable``."""
    out_dir = resolve_output_dir(spark, out_dir)
    memories = update_replay_memory(
        pace.read(spark, data_dir, "replay_transitions"), settings
    )
    table = ReplayMemoryTable(spark, f"{out_dir}/memories")
    run_stream(
        shape_terminal_reward(memories, settings), "update", table.write, out_dir, pace
    )
    return table.read().drop("state", "next_state", "oldest_seq")


@job
def stream_episode_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score episodes as steps arrive, updating the score when a late step extends or splits an episode.

    Upserts ``episodes`` keyed by terminal step. Most episodes fall within one block of the log and come
    directly from streaming state. The rest are merged from the boundary fragments in ``edges``; each
    micro-batch reads only the fragments that the state points to.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fragments = emit_episode_fragments(pace.read(spark, data_dir, "agent_steps"))
    edges_table = AppendTable(
        spark, f"{out_dir}/edges", fragments.drop("is_pointer", "batch").schema.toDDL()
    )
    episodes_table = UpsertTable(
        spark, f"{out_dir}/episodes", _SCORES_SCHEMA, ["agent_id", "last_seq"]
    )

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        pointers = batch_df.filter("is_pointer").select("agent_id", "block", "batch")
        new_fragments = batch_df.filter("not is_pointer").drop("is_pointer", "batch")
        new_edges = edges_table.write(
            new_fragments.filter("edge"), batch_id
        ).withColumn("is_new", F.lit(True))
        merged_episodes = _merge_boundary_fragments(
            new_edges.unionByName(
                edges_table.look_up(pointers).withColumn("is_new", F.lit(False))
            )
        )
        updates = new_fragments.filter("not edge").unionByName(
            merged_episodes, allowMissingColumns=True
        )
        episodes_table.write(
            updates.selectExpr(
                "agent_id", "last_seq", "first_seq", "n_steps - 1 AS score"
            ),
            batch_id,
        )

    run_stream(fragments, "update", upsert_scores, out_dir, pace)
    return episodes_table.read()


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Merge boundary fragments and return the completed episodes with at least one ``is_new`` fragment."""
    spans = fragments.withColumn("span", F.shiftright("block", _SPAN_SHIFT))
    ends_episode = ~F.col("open")
    numbered = with_running_aggregates(
        spans,
        ["agent_id"],
        ["span"],
        ["block", "open"],
        sums={"run": ends_episode.cast("int")},
    )
    episodes = numbered.groupBy("agent_id", "run").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("n_steps").alias("n_steps"),
        (F.bool_or(ends_episode) & F.bool_or("is_new")).alias("due"),
    )
    return episodes.filter("due").drop("run", "due")
