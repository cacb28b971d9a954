"""Action selection, target computation and training for a Q-network shared by all agents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_below, uniform
from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.kernels.training import QRegression
from shardlearn.operators.scoring import make_scoring_udf, predict_class, predict_scores
from shardlearn.operators.shards import assign_random_shards, keep_existing_partitions
from shardlearn.operators.training import TrainingRun, train
from shardlearn.operators.transitions import STEP_KEY, shape_terminal_reward
from shardlearn.settings import POLE_BALANCING, Q_NETWORK, AgentSettings, TrainingSpec


def greedy_action(steps: DataFrame, network: Network) -> DataFrame:
    """Add the state's Q-values as ``q`` and their argmax as ``greedy_action``, breaking ties by lowest index."""
    return predict_class(
        predict_scores(steps, network, "state", "q"), "q", "greedy_action"
    )


def epsilon_greedy(
    steps: DataFrame, network: Network, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Add ``chosen_action``: a random action with per-step probability ``epsilon``, otherwise the greedy action."""
    should_explore = uniform(settings.seed, "explore", *STEP_KEY) < F.col("epsilon")
    random_action = random_below(network.sizes[-1], settings.seed, "action", *STEP_KEY)
    chosen_action = F.when(should_explore, random_action).otherwise(
        F.col("greedy_action")
    )
    return greedy_action(steps, network).withColumns(
        {"explored": should_explore, "chosen_action": chosen_action}
    )


def target_value(best_next_q: Column, settings: AgentSettings) -> Column:
    """Return the penalty for terminal steps, otherwise the reward plus the discounted maximum next Q-value."""
    td_target = F.col("reward") + settings.gamma * best_next_q
    return F.when(F.col("done"), float(settings.terminal_penalty)).otherwise(td_target)


def bellman_error(settings: AgentSettings) -> Column:
    """Return the taken action's Q-value in ``q`` minus the target computed from ``next_q``."""
    return F.get("q", F.col("action").cast("int")) - target_value(
        F.array_max("next_q"), settings
    )


def bellman_target(
    transitions: DataFrame, network: Network, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Add ``best_next_q`` (null if there is no next state) and the Q-learning ``target``."""
    best_next_q = F.array_max(
        make_scoring_udf(transitions.sparkSession, network)("next_state")
    )
    scored_df = transitions.withColumn("best_next_q", best_next_q)
    return scored_df.withColumn("target", target_value(F.col("best_next_q"), settings))


def q_target_vector(
    transitions: DataFrame, network: Network, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Add ``targets``: the state's Q-values with the taken action's entry replaced by its target."""
    q_udf = make_scoring_udf(transitions.sparkSession, network)
    scored_df = transitions.withColumns(
        {"_q": q_udf("state"), "_best": F.array_max(q_udf("next_state"))}
    )
    target = target_value(F.col("_best"), settings)
    action_targets = (
        F.when(F.col("action") == action, target).otherwise(F.get("_q", action))
        for action in range(network.sizes[-1])
    )
    return scored_df.withColumn("targets", F.array(*action_targets)).drop("_q", "_best")


def fit_q_network(
    transitions: DataFrame,
    spec: TrainingSpec = Q_NETWORK,
    settings: AgentSettings = POLE_BALANCING,
    start: Network | None = None,
    checkpoint_dir: str | None = None,
    with_history: bool = False,
) -> TrainingRun:
    """Run fitted Q iteration on already deduplicated transitions (Ernst et al. 2005; Riedmiller 2005).

    Targets are computed from weights frozen at the start of each epoch, which lets shards train
    in parallel. If ``start`` is omitted, the network is randomly initialized.
    """
    if start is None:
        layer_sizes = spec.sizes(settings.state_width, settings.n_actions)
        start = Network.random(layer_sizes, spec.output, seeded_rng(spec.seed))
    shaped_df = shape_terminal_reward(transitions, settings)
    examples = (
        keep_existing_partitions(shaped_df)
        if spec.batch_size is None
        else assign_random_shards(shaped_df, STEP_KEY, spec)
    )
    eval_splits = ["train"] if with_history else []
    return train(
        examples, start, QRegression(settings.gamma), spec, checkpoint_dir, eval_splits
    )
