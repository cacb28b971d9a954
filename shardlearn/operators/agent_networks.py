"""Score each agent's steps with that agent's own network checkpoints.

There are too many networks to broadcast, and joining one to every step would multiply the data.
Instead, networks and steps are unioned and sorted into one *timeline*, in which each network precedes
the steps it scores. Each task scans its partition once, holding one batch in memory at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.vectors import empty_if_null
from shardlearn.kernels.arrow import run_starts, to_list_array, to_matrix
from shardlearn.kernels.network import Network, parameter_count
from shardlearn.operators.ordering import sort_into_slices, with_running_aggregates
from shardlearn.operators.partitioning import replicate_per_block
from shardlearn.operators.step_blocks import BLOCK_KEY, StepBlocks
from shardlearn.operators.transitions import STEP_KEY, distinct_states
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.sources.storage import materialize

# Columns that uniquely identify a checkpoint within an agent.
_CHECKPOINT_KEY = ("episode", "saved_at")

# An agent's network is replicated once per block of 262,144 consecutive steps.
_BLOCK_SHIFT = 18

# Steps are paired in blocks of 2,048, small enough for a window to fit in memory.
_TIMED_BLOCK_SHIFT = 11

# One network per slice is broadcast; the slice count is capped to keep the broadcast under this size.
_MAX_CARRY_BYTES = 64 << 20

# Maximum total parameters across all networks replicated to one block: 4 MB in single precision.
_MAX_BLOCK_PARAMETERS = 1 << 20

# Network rows have a null seq and nulls sort first, so they precede steps with the same timestamp.
_TIME_ORDER = ("agent_id", "logged_at", "seq")


def q_under_own_network(
    steps: DataFrame, checkpoints: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Compute Q-values ``q`` for each distinct step with a valid state, using its agent's checkpoint.

    ``checkpoints`` must have at most one row per agent. The result also includes the step's ``action``
    and the checkpoint's ``episode`` and ``saved_at``. Agents without a checkpoint are dropped.
    """
    blocks = StepBlocks(steps, _BLOCK_SHIFT)
    networks = replicate_per_block(
        blocks.summary, _as_networks(checkpoints), "agent_id", F.col("_block")
    )
    rows = distinct_states(
        steps, settings, keep=["action"], blocks=blocks, headers=networks
    )
    # A network's null seq sorts first in its block. Deduplication used the same order, so Spark sorts only once.
    timeline = rows.sortWithinPartitions(*BLOCK_KEY, "seq")
    return _score_timeline(
        timeline, settings.sizes, [*STEP_KEY, "action"], {"q": "state"}
    )


def build_timed_blocks(step_log: DataFrame) -> StepBlocks:
    """Split a step log into blocks, each with a ``period`` of its min and max ``logged_at``. Nulls sort first."""
    period_start = F.when(F.every(F.col("logged_at").isNotNull()), F.min("logged_at"))
    return StepBlocks(
        step_log,
        _TIMED_BLOCK_SHIFT,
        F.array(period_start, F.max("logged_at")).alias("period"),
    )


def q_as_of(
    transitions: DataFrame,
    checkpoints: DataFrame,
    settings: AgentSettings = POLE_BALANCING,
    keep: Sequence[str] | None = None,
    blocks: StepBlocks | None = None,
) -> DataFrame:
    """Replace both states with ``q`` and ``next_q``, computed with the checkpoint as of ``logged_at``.

    Uses the agent's latest checkpoint saved at or before that time and adds its ``episode`` and
    ``saved_at``. Transitions without one are dropped. If the transitions are already partitioned by
    ``build_timed_blocks``, pass those ``blocks`` to co-locate the networks and avoid reshuffling the transitions.

    Every column is sorted and serialized to Python. ``keep`` prunes them to ``agent_id`` and those listed.
    """
    requested_columns = transitions.columns if keep is None else ["agent_id", *keep]
    keep = [
        column
        for column in dict.fromkeys(requested_columns)
        if column not in ("state", "next_state", "_block")
    ]
    next_state = F.coalesce("next_state", "state").alias("next_state")
    columns = [*dict.fromkeys([*keep, *_TIME_ORDER]), "state", next_state]
    networks = _as_networks(checkpoints).withColumn(
        "logged_at", F.col("network.saved_at")
    )
    if blocks is None:
        timeline = _timeline_in_slices(transitions.select(*columns), networks, settings)
    else:
        timeline = _timeline_in_blocks(
            transitions.select(*columns, "_block"), networks, settings, blocks
        )
    return _score_timeline(
        timeline, settings.sizes, keep, {"q": "state", "next_q": "next_state"}
    )


def _timeline_in_blocks(
    steps: DataFrame, networks: DataFrame, settings: AgentSettings, blocks: StepBlocks
) -> DataFrame:
    """Build the timeline by replicating to each block the networks active during its period.

    Steps keep their partitioning. When timestamps are far out of ``seq`` order, periods overlap and
    replication becomes expensive, so this falls back to sorting the timeline into slices.
    """
    network_key = F.struct(
        "agent_id", *(F.col("network")[column] for column in _CHECKPOINT_KEY)
    )
    networks = networks.withColumn("_name", network_key).dropDuplicates(["_name"])
    network_numbers, ranges = _number_networks(networks, blocks)
    if not _should_replicate_networks(ranges, settings):
        return _timeline_in_slices(
            steps.drop("_block"), networks.drop("_name"), settings
        )
    required_numbers = ranges.select(
        *BLOCK_KEY, F.explode(F.sequence("first", "last")).alias("number")
    )
    # Both sides of these joins grow with the input, so neither may be broadcast.
    assignments = required_numbers.join(
        network_numbers.hint("merge"), ["agent_id", "number"]
    ).select("_name", "_block")
    replicas = blocks.gather(
        assignments.join(networks.hint("merge"), "_name").drop("_name")
    )
    return blocks.gather(
        steps.unionByName(replicas, allowMissingColumns=True)
    ).sortWithinPartitions(*_TIME_ORDER)


def _number_networks(
    networks: DataFrame, blocks: StepBlocks
) -> tuple[DataFrame, DataFrame]:
    """Return each network's per-agent ``number``, and the ``first`` and ``last`` number active in each block."""
    saves = networks.select("agent_id", "logged_at", "_name")
    bounds = blocks.summary.select(
        *BLOCK_KEY, "n_steps", F.explode("period").alias("logged_at")
    )
    is_save = F.col("_name").isNotNull()
    slices = sort_into_slices(
        saves.unionByName(bounds, allowMissingColumns=True),
        ["agent_id", "logged_at", ~is_save],
    )
    running_sums = {"number": is_save.cast("int")}
    # The counts carried between slices have one row per agent, so they must not be broadcast.
    numbered = materialize(
        with_running_aggregates(
            slices.hint("merge"), ["agent_id"], ["_slice"], ["_offset"], running_sums
        )
    )
    ranges = (
        numbered.filter(~is_save)
        .groupBy(*BLOCK_KEY, "n_steps")
        .agg(
            F.greatest(F.min("number") - 1, F.lit(0)).alias("first"),
            (F.max("number") - 1).alias("last"),
        )
    )
    return numbered.filter(is_save).select(
        "agent_id", "number", "_name"
    ), ranges.filter(F.col("last") >= 0)


def _should_replicate_networks(ranges: DataFrame, settings: AgentSettings) -> bool:
    """Check that every block fits the parameter limit and extra replicas are no larger than the transitions' states."""
    n_replicas = F.col("last") - F.col("first") + 1
    agent_stats = ranges.groupBy("agent_id").agg(
        F.max(n_replicas).alias("most"),
        (F.sum(n_replicas) - (F.max("last") + 1)).alias("n_extra"),
        F.sum("n_steps").alias("n_steps"),
    )
    max_replicas, n_extra, n_steps = (
        agent_stats.agg(F.max("most"), F.sum("n_extra"), F.sum("n_steps"))
        .fillna(0)
        .first()
    )
    n_params = parameter_count(settings.sizes)
    return (
        max_replicas * n_params <= _MAX_BLOCK_PARAMETERS
        and n_extra * n_params <= n_steps * 2 * settings.state_width
    )


def _timeline_in_slices(
    steps: DataFrame, networks: DataFrame, settings: AgentSettings
) -> DataFrame:
    """Build the timeline by sorting all rows into evenly sized slices, avoiding skew by agent or time.

    The last network from the preceding slices is carried forward to the first row of each slice.
    """
    slices = sort_into_slices(
        steps.unionByName(networks, allowMissingColumns=True),
        _TIME_ORDER,
        at_most=max(_MAX_CARRY_BYTES // (8 * parameter_count(settings.sizes)), 1),
    )
    is_first = F.col("_offset") == 0
    has_network = F.col("network").isNotNull()
    preceding_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        slices.filter(is_first | has_network)
        .groupBy("_slice")
        .agg(F.max_by("network", "_offset").alias("last"))
        .select(
            "_slice",
            F.last("last", ignorenulls=True).over(preceding_window).alias("carried"),
        )
    )
    return slices.join(F.broadcast(carryover), "_slice").withColumn(
        "network", F.coalesce("network", F.when(is_first, F.col("carried")))
    )


def _as_networks(checkpoints: DataFrame) -> DataFrame:
    network = F.struct(F.col("agent_id").alias("owner"), *_CHECKPOINT_KEY, "params")
    return checkpoints.select("agent_id", network.alias("network"))


def _score_timeline(
    timeline: DataFrame,
    sizes: Sequence[int],
    keep: Sequence[str],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Score each step with the nearest preceding network, provided both belong to the same agent."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            has_network = batch["params"].value_lengths().to_numpy() > 0
            networks = pa.concat_batches([*carryover, batch.filter(has_network)])
            if not len(networks):
                continue
            network_idx = np.cumsum(has_network) + len(carryover) - 1
            same_agent = (network_idx >= 0) & (
                networks["owner"].to_numpy()[network_idx]
                == batch["agent_id"].to_numpy()
            )
            can_score = same_agent & batch["state"].is_valid().to_numpy(False)
            rows, network_idx = batch.filter(can_score), network_idx[can_score]
            params = to_matrix(networks["params"], parameter_count(sizes))
            result = {name: rows[name] for name in keep} | {
                name: networks[name].take(network_idx) for name in _CHECKPOINT_KEY
            }
            for name, source in outputs.items():
                inputs = to_matrix(rows[source], sizes[0])
                values = np.empty((len(rows), sizes[-1]))
                for start, end in pairwise([*run_starts(network_idx), len(rows)]):
                    values[start:end] = Network(
                        sizes, "linear", params[network_idx[start]]
                    ).predict(inputs[start:end])
                result[name] = to_list_array(values)
            carryover = [networks[-1:]]
            yield pa.record_batch(result)

    agent_rows = timeline.filter(F.col("agent_id").isNotNull())
    flat = agent_rows.select(*keep, *outputs.values(), "network.*").withColumn(
        "params", empty_if_null(F.col("params"))
    )
    output_columns = (F.lit(None).cast("array<double>").alias(name) for name in outputs)
    return flat.mapInArrow(
        score_batches, flat.select(*keep, *_CHECKPOINT_KEY, *output_columns).schema
    )
