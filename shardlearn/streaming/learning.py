"""Online training of each agent's Q-network from a stream of its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.agent_learning import AgentLearners
from shardlearn.operators.episodes import (
    episode_table,
    index_words,
    to_bitmap_words,
    transition_numbers,
    word_block_id,
)
from shardlearn.operators.partitioning import salted_join, join_exploded
from shardlearn.operators.replay import with_memory_size
from shardlearn.operators.transitions import (
    EXPERIENCE_COLUMNS,
    EXPERIENCE_SCHEMA,
    STEP_KEY,
    shape_terminal_reward,
)
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.sources.incremental import AppendTable
from shardlearn.sources.storage import materialize, resolve_output_dir
from shardlearn.streaming.experience import pair_streaming_steps
from shardlearn.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_COUNTERS_SCHEMA = "agent_id bigint, n_episodes bigint, n_transitions bigint, memory_batch bigint, state_batch bigint"
_MEMORIES_SCHEMA = f"agent_id bigint, ordinal bigint, {EXPERIENCE_SCHEMA}"
_EPISODES_SCHEMA = (
    "agent_id bigint, episode bigint, last_seq bigint, transition_count bigint"
)

# Salt the join to the counters in blocks of 65,536 transitions to limit skew from high-volume agents.
_ORDINAL_SHIFT = 16

# Training segments within micro-batch n are numbered from n * 2**24.
_SEGMENT_SHIFT = 24


@job
def stream_q_learning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    settings: AgentSettings = POLE_BALANCING,
) -> DataFrame:
    """Train each agent's Q-network as its steps arrive, running experience replay after each completed episode.

    Online updates cannot be undone, so experience is processed in arrival order, and by ``seq`` within
    a micro-batch: a late transition enters replay memory when it arrives. If steps arrive in order,
    the result matches ``q_learning_job``.

    Maintains each agent's ``counters`` and ``memories``, appends to ``episodes``, and writes the weights
    to ``progress`` every 50 episodes. Returns one row per episode.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    agent_state = _OnlineAgentState(spark, out_dir, settings)
    steps = pair_streaming_steps(
        pace.read(spark, data_dir, "agent_steps"), settings, with_pointers=True
    )
    run_stream(
        shape_terminal_reward(steps, settings),
        "append",
        agent_state.learn,
        out_dir,
        pace,
    )
    return agent_state.report()


class _OnlineAgentState:
    """Agent training state persisted across micro-batches.

    The streaming state points to the batch holding an agent's counters, which in turn point to the batches
    holding its replay memory and network. Each micro-batch reads only those, regardless of history length.
    It starts from the state that preceded it, so reprocessing it after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, out_dir: str, settings: AgentSettings):
        self.settings = settings
        self.counters = AppendTable(spark, f"{out_dir}/counters", _COUNTERS_SCHEMA)
        self.memories = AppendTable(spark, f"{out_dir}/memories", _MEMORIES_SCHEMA)
        self.episodes = AppendTable(spark, f"{out_dir}/episodes", _EPISODES_SCHEMA)
        self.learners = AgentLearners(spark, f"{out_dir}/progress", settings)

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Number a micro-batch's transitions and episodes, train on them and write the updated replay memories."""
        batch_df = materialize(batch_df)
        new_steps = batch_df.filter("not is_pointer")
        previous_counters = materialize(
            self.counters.look_up(
                batch_df.filter("is_pointer").select("agent_id", "batch")
            )
        )
        index = materialize(_build_incremental_index(new_steps, previous_counters))

        new_transitions = join_exploded(
            new_steps, transition_numbers(index), STEP_KEY
        ).select("agent_id", "ordinal", *EXPERIENCE_COLUMNS)
        transitions = new_transitions.unionByName(
            self.memories.look_up(
                previous_counters.selectExpr("agent_id", "memory_batch AS batch")
            )
        )
        completed_episodes = (
            episode_table(index)
            .filter("finished")
            .select("agent_id", "episode", "last_seq", "transition_count")
        )
        state_pointers = previous_counters.selectExpr(
            "agent_id", "state_batch AS batch"
        )
        updated_pointers = self.learners.go_on(
            self.episodes.write(completed_episodes, batch_id),
            transitions,
            state_pointers,
            batch_id << _SEGMENT_SHIFT,
        )
        updated_counters = self.counters.write(
            _update_counters(previous_counters, index, updated_pointers, batch_id),
            batch_id,
        )

        with_counters = salted_join(
            transitions,
            updated_counters,
            "agent_id",
            F.shiftright("ordinal", _ORDINAL_SHIFT),
        )
        retained_transitions = with_counters.filter(
            F.col("ordinal") >= F.col("n_transitions") - self.settings.memory_capacity
        )
        self.memories.write(retained_transitions.select(*transitions.columns), batch_id)

    def report(self) -> DataFrame:
        """Return one row per episode processed so far."""
        episodes = with_memory_size(self.episodes.read(), self.settings).drop(
            "transition_count"
        )
        return episodes.join(self.learners.report(), ["agent_id", "episode"])


def _build_incremental_index(new_steps: DataFrame, counters: DataFrame) -> DataFrame:
    """Build a micro-batch's bitmap index, offset by each agent's counts from previous batches."""
    words = to_bitmap_words(
        new_steps,
        logged=F.lit(True),
        terminal=F.col("done"),
        transition=F.col("is_transition"),
    )
    return salted_join(
        index_words(words), counters, "agent_id", word_block_id()
    ).withColumns(
        {
            "terminal_before": F.col("terminal_before") + F.zeroifnull("n_episodes"),
            "transition_before": F.col("transition_before")
            + F.zeroifnull("n_transitions"),
        }
    )


def _update_counters(
    previous_counters: DataFrame,
    index: DataFrame,
    state_pointers: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Return updated counters for every agent with steps in this micro-batch. Counter values never decrease."""
    running_counts = index.select(
        "agent_id",
        (F.col("terminal_before") + F.bit_count("terminal")).alias("n_episodes"),
        (F.col("transition_before") + F.bit_count("transition")).alias("n_transitions"),
        F.lit(batch_id).alias("memory_batch"),
    )
    updates = running_counts.unionByName(
        state_pointers.withColumnRenamed("batch", "state_batch"),
        allowMissingColumns=True,
    )
    all_counters = previous_counters.unionByName(updates, allowMissingColumns=True)
    return all_counters.groupBy("agent_id").agg(
        *(F.max(name).alias(name) for name in previous_counters.columns[1:])
    )
