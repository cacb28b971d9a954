"""Build transitions from logged steps ``(agent_id, seq, state, action, reward, done)``.

A step is a *transition* if it has a valid state, a known action and a finite reward, and either
ends its episode or is followed by a valid state at ``seq + 1``. A null ``done`` is treated as false.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.vectors import is_finite, is_valid_vector
from shardlearn.operators.step_blocks import BLOCK_KEY, StepBlocks
from shardlearn.settings import POLE_BALANCING, AgentSettings

STEP_KEY = ["agent_id", "seq"]
EXPERIENCE_COLUMNS = ["state", "action", "reward", "next_state", "done"]
EXPERIENCE_SCHEMA = "state array<float>, action bigint, reward double, next_state array<float>, done boolean"


def is_terminal() -> Column:
    """Check whether the step ended an episode."""
    return F.col("done").eqNullSafe(True)


def has_valid_state(settings: AgentSettings, column: str = "state") -> Column:
    """Check whether the state has the expected length and only finite values."""
    return is_valid_vector(F.col(column), settings.state_width)


def has_valid_action(settings: AgentSettings) -> Column:
    """Check whether the action is in the agent's action space."""
    return F.col("action").between(0, settings.n_actions - 1).eqNullSafe(True)


def is_valid_step(settings: AgentSettings) -> Column:
    """Check whether the step has a valid state, a valid action and a finite reward."""
    return (
        has_valid_state(settings)
        & has_valid_action(settings)
        & is_finite(F.col("reward"))
    )


def _aggregate_state(
    column: str,
    width: int,
    condition: Column,
    agg_fn: Callable[[Column], Column] = F.max,
) -> Column:
    """Build an aggregate returning the state of the rows matching ``condition``, which must all be duplicates.

    Aggregating element-wise keeps the buffer fixed-size, so Spark can use hash aggregation.
    """
    elements = [
        agg_fn(F.when(condition, F.get(column, position))) for position in range(width)
    ]
    return F.when(elements[0].isNotNull(), F.array(*elements))


def _deduplicate_in_blocks(
    df: DataFrame,
    settings: AgentSettings,
    keep: Sequence[str],
    blocks: StepBlocks,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Repartition by block and deduplicate the steps within each one. States must be valid or null.

    Skewed blocks are pre-aggregated so that their duplicates are not all shuffled to a single task.
    """
    key = [*BLOCK_KEY, "seq"]

    def build_aggregates(
        input_df: DataFrame, agg_fn: Callable[[Column], Column]
    ) -> list[Column]:
        state = _aggregate_state("state", settings.state_width, F.lit(True), agg_fn)
        other_cols = (
            column for column in input_df.columns if column not in (*key, "state")
        )
        return [
            state.alias("state"),
            *(agg_fn(F.col(column)).alias(column) for column in other_cols),
        ]

    skewed, non_skewed = blocks.split(df.select(*key, "state", *keep))
    df = non_skewed.unionByName(
        skewed.groupBy(*key).agg(*build_aggregates(skewed, F.max))
    )
    if headers is not None:
        df = df.unionByName(headers, allowMissingColumns=True)
    step_window = Window.partitionBy(*key).orderBy("seq")
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [
        *key,
        *build_aggregates(df, lambda value: F.max(value).over(full_window)),
        F.row_number().over(step_window).alias("_copy"),
    ]
    return blocks.gather(df).select(*columns).filter(F.col("_copy") == 1).drop("_copy")


def _pair_in_blocks(
    steps: DataFrame, settings: AgentSettings, keep: Sequence[str], blocks: StepBlocks
) -> DataFrame:
    seq, state = F.col("seq"), F.col("state")
    block = blocks.block_of(seq)
    prev_step_block = blocks.block_of(F.try_subtract(seq, F.lit(1)))
    # Replicate each block's first step into the previous block to supply the next state of its last step.
    target_blocks = F.when(
        prev_step_block != block, F.array(block, prev_step_block)
    ).otherwise(F.array(block))
    exploded = steps.withColumns(
        {
            "state": F.when(has_valid_state(settings), state),
            "_block": F.explode(target_blocks),
        }
    )
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("seq")
    has_next_step = F.lead(seq).over(block_window) - 1 == seq
    # Treat a null seq as its own successor, consistent with _pair_by_key.
    next_state = F.when(has_next_step, F.lead(state).over(block_window)).when(
        seq.isNull(), state
    )
    return (
        _deduplicate_in_blocks(
            exploded, settings, ["action", "reward", "done", *keep], blocks
        )
        .withColumns(
            {
                "action": F.col("action").cast("bigint"),
                "next_state": next_state,
                "done": is_terminal(),
            }
        )
        .filter(F.col("_block").eqNullSafe(block))
    )


def _pair_by_key(
    steps: DataFrame, settings: AgentSettings, keep: Sequence[str]
) -> DataFrame:
    is_current = F.col("_back") == 0
    is_valid = F.col("_valid")
    width = settings.state_width
    exploded = steps.withColumn("_valid", has_valid_state(settings)).withColumn(
        "_back", F.explode(F.lit([0, 1]))
    )
    return (
        exploded.withColumn("seq", F.try_subtract("seq", "_back"))
        .groupBy(*STEP_KEY)
        .agg(
            _aggregate_state("state", width, is_valid & is_current).alias("state"),
            F.max(F.when(is_current, F.col("action"))).cast("bigint").alias("action"),
            F.max(F.when(is_current, F.col("reward"))).alias("reward"),
            _aggregate_state("state", width, is_valid & ~is_current).alias(
                "next_state"
            ),
            F.max(F.when(is_current, is_terminal())).alias("done"),
            *(
                F.max(F.when(is_current, F.col(column))).alias(column)
                for column in keep
            ),
        )
    )


def pair_steps(
    steps: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    keep: Sequence[str] = (),
    blocks: StepBlocks | None = None,
) -> DataFrame:
    """Deduplicate steps and add ``next_state``, plus a rejection ``reason`` for those that are not transitions.

    Each step is keyed by both its own ``seq`` and its predecessor's, so a single aggregation removes
    duplicates and pairs consecutive steps. The output has one row per step key, and joining on that
    key needs no further shuffle. Invalid states are set to null; see ``restore_invalid_states``.

    If ``blocks`` is given, steps are paired within each block instead and stay partitioned by block.
    """
    paired = (
        _pair_by_key(steps, settings, keep)
        if blocks is None
        else _pair_in_blocks(steps, settings, keep, blocks)
    )
    done = F.col("done")
    next_state = F.col("next_state")
    reason = (
        F.when(F.col("state").isNull(), "bad_state")
        .when(~has_valid_action(settings), "bad_action")
        .when(~is_finite(F.col("reward")), "bad_reward")
        .when(~done & next_state.isNull(), "no_next_state")
    )
    return paired.filter(done.isNotNull()).withColumns(
        {"next_state": F.when(~done, next_state), "reason": reason}
    )


def restore_invalid_states(
    paired: DataFrame, steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Restore the logged values of invalid states in ``paired`` so quarantined rows keep their original data."""
    invalid_steps = steps.filter(
        F.col("state").isNotNull() & ~has_valid_state(settings)
    )
    logged_states = invalid_steps.groupBy(*STEP_KEY).agg(
        F.first("state").alias("logged_state")
    )
    restored = paired.join(logged_states.hint("merge"), STEP_KEY, "left")
    return restored.withColumn("state", F.coalesce("state", "logged_state")).select(
        *paired.columns
    )


def transitions_of(
    steps: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    keep: Sequence[str] = (),
    blocks: StepBlocks | None = None,
) -> DataFrame:
    """Return the deduplicated transitions in ``steps``, partitioned by block if ``blocks`` is given."""
    return (
        pair_steps(steps, settings, keep, blocks)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def distinct_states(
    steps: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    keep: Sequence[str] = (),
    blocks: StepBlocks | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return the steps that have a valid state, deduplicated by step key.

    If ``blocks`` is given, the result is partitioned by block. Optional ``headers`` (at most one row
    per block) share that shuffle and sort, and appear in the output with a null ``seq``.
    """
    valid_steps = steps.filter(has_valid_state(settings))
    if blocks is not None:
        return _deduplicate_in_blocks(
            valid_steps.withColumn("_block", blocks.block_of("seq")),
            settings,
            keep,
            blocks,
            headers,
        )
    return valid_steps.groupBy(*STEP_KEY).agg(
        _aggregate_state("state", settings.state_width, F.lit(True)).alias("state"),
        *(F.max(column).alias(column) for column in keep),
    )


def is_valid_transition(settings: AgentSettings) -> Column:
    """Check whether a stored row that already includes ``next_state`` is a valid transition."""
    return is_valid_step(settings) & (
        is_terminal() | has_valid_state(settings, "next_state")
    )


def get_valid_transitions(
    transitions: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return valid stored transitions, deduplicated by step key. Terminal ones get a null ``next_state``."""
    return (
        transitions.filter(is_valid_transition(settings))
        .groupBy(*STEP_KEY)
        .agg(
            _aggregate_state("state", settings.state_width, F.lit(True)).alias("state"),
            F.max("action").cast("bigint").alias("action"),
            F.max("reward").alias("reward"),
            _aggregate_state("next_state", settings.state_width, ~is_terminal()).alias(
                "next_state"
            ),
            F.max(is_terminal()).alias("done"),
        )
    )


def shape_terminal_reward(
    transitions: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Replace the reward of every terminal step with the terminal penalty, regardless of why the episode ended."""
    shaped_reward = F.when(F.col("done"), float(settings.terminal_penalty)).otherwise(
        F.col("reward")
    )
    return transitions.withColumn("reward", shaped_reward)
