"""Jobs that train per-agent or shared Q-networks from logged experience."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.agent_learning import (
    MAX_SEGMENT_EPISODES,
    WARM_START_SCHEMA,
    AgentLearners,
    warm_start,
)
from shardlearn.operators.agent_networks import q_as_of
from shardlearn.operators.episodes import episode_table, step_index
from shardlearn.operators.qvalues import bellman_error, fit_q_network, greedy_action
from shardlearn.operators.replay import (
    number_transitions,
    replay_window,
    with_memory_size,
)
from shardlearn.operators.transitions import (
    STEP_KEY,
    shape_terminal_reward,
    transitions_of,
    get_valid_transitions,
)
from shardlearn.operators.weights import (
    explode_weights,
    get_latest_checkpoints,
    filter_valid_weights,
)
from shardlearn.plans.agents.policy import load_control_network
from shardlearn.settings import POLE_BALANCING, Q_NETWORK, AgentSettings, TrainingSpec
from shardlearn.sources.incremental import AppendTable
from shardlearn.sources.networks import save_network
from shardlearn.sources.storage import (
    accepted,
    materialize,
    resolve_output_dir,
    publish,
    publish_with_quarantine,
)
from shardlearn.sources.tables import read_table

FULL_BATCH_ADAM = replace(Q_NETWORK, batch_size=None)


@job
def q_learning_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: AgentSettings = POLE_BALANCING,
    leg_episodes: int = MAX_SEGMENT_EPISODES,
) -> DataFrame:
    """Train each agent's Q-network on its log with experience replay and report per-episode metrics.

    Writes ``transitions`` with its quarantine, training ``progress`` with the checkpointed weights,
    and ``report``. Rerunning with the same ``out_dir`` resumes each agent from its saved progress
    and picks up newly logged episodes. Episodes already trained on are not reprocessed.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    learners, episodes, _ = _train_agents(
        spark, data_dir, out_dir, settings, leg_episodes
    )
    report = with_memory_size(episodes, settings).join(
        learners.report(), ["agent_id", "episode"]
    )
    columns = [
        "agent_id",
        "episode",
        "score",
        "epsilon",
        "memory_size",
        "checkpointed",
        "replay_loss",
    ]
    return publish(report.select(*columns), f"{out_dir}/report")


def _train_agents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: AgentSettings,
    leg_episodes: int,
) -> tuple[AgentLearners, DataFrame, DataFrame]:
    """Train all agents on the step log and return the learners, finished episodes and transitions."""
    steps = read_table(spark, data_dir, "agent_steps")
    index = step_index(steps, settings)
    published = publish_with_quarantine(
        number_transitions(steps, index, settings), f"{out_dir}/transitions"
    )
    episodes = materialize(episode_table(index).filter("finished"))
    transitions = accepted(published)
    learners = AgentLearners(spark, f"{out_dir}/progress", settings, leg_episodes)
    learners.learn(episodes, shape_terminal_reward(transitions, settings))
    return learners, episodes, transitions


def _read_checkpoints(
    spark: SparkSession, data_dir: str, learned_dir: str | None
) -> DataFrame:
    """Read checkpoints from a training job's output in ``learned_dir`` if given, otherwise from the input table."""
    if learned_dir is None:
        return read_table(spark, data_dir, "agent_checkpoints")
    return AgentLearners(spark, f"{learned_dir}/progress").checkpoints()


@job
def q_train_load_evaluate_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: AgentSettings = POLE_BALANCING,
) -> DataFrame:
    """Train each agent's Q-network, reload its checkpoints and evaluate each on subsequent transitions.

    Writes ``transitions`` and ``progress`` like ``q_learning_job``, so other jobs can use the directory
    as their ``learned_dir``. Also writes ``evaluation``: each valid checkpoint in single precision, with its
    mean squared Bellman error and mean maximum Q-value over the transitions up to the next checkpoint.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    checkpoint_key = ["agent_id", "episode"]
    _, episodes, transitions = _train_agents(
        spark, data_dir, out_dir, settings, MAX_SEGMENT_EPISODES
    )
    loaded = _read_checkpoints(spark, data_dir, out_dir).select(
        *checkpoint_key, "n_replays", F.col("params").cast("array<float>")
    )
    checkpoints = materialize(filter_valid_weights(loaded, settings.sizes))
    # Use seq as the as-of join timestamp: a checkpoint takes effect on the first step after its episode.
    timed_checkpoints = (
        checkpoints.join(episodes, checkpoint_key)
        .withColumn("saved_at", F.try_add("last_seq", F.lit(1)))
        .dropna()
    )
    scored = q_as_of(
        transitions.withColumn("logged_at", F.col("seq")),
        timed_checkpoints,
        settings,
        ["action", "reward", "done"],
    )
    metrics = scored.groupBy(*checkpoint_key).agg(
        F.count("*").alias("n_transitions"),
        F.avg(bellman_error(settings) ** 2).alias("mean_squared_error"),
        F.avg(F.array_max("q")).alias("mean_best_q"),
    )
    return publish(
        checkpoints.join(metrics, checkpoint_key, "left").fillna({"n_transitions": 0}),
        f"{out_dir}/evaluation",
    )


@job
def q_learning_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: AgentSettings = POLE_BALANCING,
    learned_dir: str | None = None,
) -> DataFrame:
    """Warm-start each agent from its latest valid checkpoint and train one ordered pass over its replay buffer.

    Checkpoints come from the input table, or from a training job's ``out_dir`` passed as ``learned_dir``.
    Appends the updated weights to ``checkpoints`` as a new batch. Returns the loss before and after training.
    """
    replay_buffers = replay_window(read_table(spark, data_dir, "agent_steps"), settings)
    checkpoints = get_latest_checkpoints(
        _read_checkpoints(spark, data_dir, learned_dir), settings.sizes
    )
    sink = AppendTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/checkpoints", WARM_START_SCHEMA
    )
    return sink.write(
        warm_start(replay_buffers, checkpoints, settings), sink.next_batch()
    ).drop("params")


@job
def checkpoint_load_latest(
    spark: SparkSession,
    data_dir: str,
    episode: int | None = None,
    learned_dir: str | None = None,
) -> DataFrame:
    """Load each agent's latest valid checkpoint, or the one for ``episode``, as a table of weights.

    Checkpoints come from the input table, or from a training job's ``out_dir`` passed as ``learned_dir``.
    """
    sizes = POLE_BALANCING.sizes
    checkpoints = get_latest_checkpoints(
        _read_checkpoints(spark, data_dir, learned_dir), sizes, episode
    )
    return explode_weights(checkpoints, sizes).select(
        "agent_id", "layer", "param", "pos", "episode", "value"
    )


@job
def fitted_q_iteration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = FULL_BATCH_ADAM,
) -> DataFrame:
    """Fine-tune the saved Q-network on all agents' transitions, recomputing targets for every update.

    Writes the final ``network`` and saves weights and optimizer state to ``checkpoints`` so that an
    interrupted run can resume. Returns the loss and the mean Q-value after each update.
    """
    transitions = transitions_of(read_table(spark, data_dir, "agent_steps"))
    out_dir = resolve_output_dir(spark, out_dir)
    initial_network = load_control_network(spark, data_dir)
    run = fit_q_network(
        transitions,
        spec,
        start=initial_network,
        checkpoint_dir=f"{out_dir}/checkpoints",
        with_history=True,
    )
    save_network(spark, run.network, f"{out_dir}/network")
    history = run.history.filter(F.col("n_train") > 0)
    return history.selectExpr(
        "epoch AS round", "train_loss AS loss", "train_q AS mean_q"
    )


@job
def shared_q_network_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = Q_NETWORK,
) -> DataFrame:
    """Run distributed training of a shared Q-network on all agents' stored transitions, then score them.

    Writes the final ``network`` and saves every epoch to ``checkpoints`` so that an interrupted run can resume.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    transitions = get_valid_transitions(
        read_table(spark, data_dir, "replay_transitions")
    )
    run = fit_q_network(transitions, spec, checkpoint_dir=f"{out_dir}/checkpoints")
    save_network(spark, run.network, f"{out_dir}/network")
    scored = greedy_action(transitions, run.network)
    return scored.selectExpr(
        *STEP_KEY, "action", "done", "q[0] AS q0", "q[1] AS q1", "greedy_action"
    )
