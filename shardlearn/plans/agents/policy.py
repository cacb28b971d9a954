"""Jobs that apply saved Q-networks to logged experience to compute actions, targets and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.vectors import argmax
from shardlearn.kernels.network import Network
from shardlearn.operators import qvalues
from shardlearn.operators.agent_networks import (
    q_as_of,
    q_under_own_network,
    build_timed_blocks,
)
from shardlearn.operators.episodes import step_epsilons
from shardlearn.operators.partitioning import join_exploded
from shardlearn.operators.transitions import (
    STEP_KEY,
    distinct_states,
    has_valid_action,
    transitions_of,
    get_valid_transitions,
)
from shardlearn.operators.weights import get_latest_checkpoints, filter_valid_weights
from shardlearn.settings import POLE_BALANCING
from shardlearn.sources.networks import read_saved_network
from shardlearn.sources.storage import resolve_output_dir, publish
from shardlearn.sources.tables import read_table


def load_control_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the saved Q-network shared by all agents."""
    return read_saved_network(spark, data_dir, "control")


@job
def greedy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-values and greedy action for every logged state using the shared network."""
    steps = distinct_states(read_table(spark, data_dir, "agent_steps"))
    scored = qvalues.greedy_action(steps, load_control_network(spark, data_dir))
    return scored.selectExpr(*STEP_KEY, "q[0] AS q0", "q[1] AS q1", "greedy_action")


@job
def epsilon_greedy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an epsilon-greedy action for every logged state using its episode's epsilon."""
    step_log = read_table(spark, data_dir, "agent_steps")
    steps = join_exploded(distinct_states(step_log), step_epsilons(step_log), STEP_KEY)
    actions = qvalues.epsilon_greedy(steps, load_control_network(spark, data_dir))
    return actions.select(
        *STEP_KEY, "epsilon", "greedy_action", "explored", "chosen_action"
    )


@job
def bellman_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-learning target of every stored transition."""
    transitions = get_valid_transitions(
        read_table(spark, data_dir, "replay_transitions")
    )
    targets = qvalues.bellman_target(transitions, load_control_network(spark, data_dir))
    return targets.select(*STEP_KEY, "best_next_q", "target")


@job
def q_target_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the regression training set for a Q-network. Writes each state and its target vector to ``targets``."""
    transitions = get_valid_transitions(
        read_table(spark, data_dir, "replay_transitions")
    )
    targets = qvalues.q_target_vector(
        transitions, load_control_network(spark, data_dir)
    )
    published = publish(
        targets.select(*STEP_KEY, "state", "action", "targets"),
        f"{resolve_output_dir(spark, out_dir)}/targets",
    )
    return published.selectExpr(
        *STEP_KEY, "action", "targets[0] AS target0", "targets[1] AS target1"
    )


@job
def agent_policy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each agent's logged actions match the greedy policy of its latest checkpoint."""
    step_log = read_table(spark, data_dir, "agent_steps").filter(
        has_valid_action(POLE_BALANCING)
    )
    checkpoints = get_latest_checkpoints(
        read_table(spark, data_dir, "agent_checkpoints"), POLE_BALANCING.sizes
    )
    scored = q_under_own_network(step_log, checkpoints)
    n_steps = F.count("*")
    n_agree = F.count_if(F.col("action") == argmax(F.col("q")))
    return scored.groupBy("agent_id", "episode").agg(
        n_steps.alias("n_steps"),
        n_agree.alias("n_agree"),
        (n_agree / n_steps).alias("agreement"),
        F.avg(F.array_max("q")).alias("mean_best_q"),
    )


@job
def checkpoint_bellman_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid checkpoint's mean squared Bellman error on transitions up to the agent's next checkpoint."""
    checkpoint_key = ["agent_id", "saved_at", "episode"]
    step_log = read_table(spark, data_dir, "agent_steps")
    blocks = build_timed_blocks(step_log)
    transitions = transitions_of(step_log, keep=["logged_at"], blocks=blocks)
    checkpoints = filter_valid_weights(
        read_table(spark, data_dir, "agent_checkpoints"), POLE_BALANCING.sizes
    )
    error = qvalues.bellman_error(POLE_BALANCING)
    errors = q_as_of(transitions, checkpoints, blocks=blocks).select(
        *checkpoint_key, (error * error).alias("squared")
    )
    return (
        errors.unionByName(
            checkpoints.select(*checkpoint_key), allowMissingColumns=True
        )
        .groupBy(*checkpoint_key)
        .agg(
            F.count("squared").alias("n_transitions"),
            F.avg("squared").alias("mean_squared_error"),
        )
    )
