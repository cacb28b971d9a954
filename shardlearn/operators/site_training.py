"""Federated training with one shard per site: each site trains a network replica, averaged after each epoch.

Updates within a site are sequential, so its rows cannot be processed in parallel. To limit task
size, a large site is split into separately stored segments (indexed by the ``leg`` column), and its
weights are carried over from one segment to the next.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_below
from shardlearn.kernels.network import Network, parameter_count
from shardlearn.kernels.training import Objective, train_epoch
from shardlearn.operators.ordering import with_rank
from shardlearn.operators.partitioning import salted_join, get_shuffle_partitions
from shardlearn.operators.shards import (
    SUMS_SCHEMA,
    ROWS_PER_TASK,
    Census,
    pack_blocks,
    records,
    sum_vectors,
    unpack_blocks,
)
from shardlearn.operators.training import Trainer, TrainingRun, run_epochs
from shardlearn.settings import TrainingSpec
from shardlearn.sources.storage import materialize, resolve_output_dir, publish


def train_by_site(
    examples: DataFrame,
    site_col: str,
    order_col: str,
    network: Network,
    objective: Objective,
    spec: TrainingSpec,
    checkpoint_dir: str | None = None,
    leg_rows: int = ROWS_PER_TASK,
) -> TrainingRun:
    """Train with one shard per value of the integer column ``site_col``, in ascending ``order_col`` order.

    ``held_out`` rows are used only for evaluation and supply the history metrics. ``leg_rows`` limits
    how many rows of one site a task processes and does not affect the result.
    """
    n_tasks = get_shuffle_partitions(examples)
    leg_rows = math.ceil(leg_rows / spec.batch_size) * spec.batch_size
    salt = random_below(4 * n_tasks, spec.seed, "scatter", order_col)
    sharded = examples.withColumn(
        "shard", F.when(F.col("held_out"), salt).otherwise(F.col(site_col))
    )
    site_sizes = (
        sharded.filter(~F.col("held_out"))
        .groupBy("shard")
        .agg(F.count("*").alias("site_rows"))
    )
    large_sites = site_sizes.filter(F.col("site_rows") > leg_rows)
    max_site_rows, n_large_site_rows = large_sites.agg(
        F.max("site_rows"), F.sum("site_rows")
    ).first()

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(n_tasks, "shard").sortWithinPartitions(
            "shard", "held_out", order_col
        )

    if max_site_rows is None:
        trainer = Trainer(repartition_and_sort(sharded), network.sizes, objective, spec)
    else:
        sharded = salted_join(sharded, large_sites, "shard", salt)
        is_large = ~F.col("held_out") & F.col("site_rows").isNotNull()
        segments = _write_segments(
            sharded.filter(is_large), order_col, objective.columns, leg_rows
        )
        segment_args = (
            segments,
            math.ceil(max_site_rows / leg_rows),
            n_large_site_rows,
        )
        trainer = _SegmentedTrainer(
            repartition_and_sort(sharded.filter(~is_large)),
            network.sizes,
            objective,
            spec,
            *segment_args,
        )
    return run_epochs(trainer, network, checkpoint_dir, measured=["validation"])


def _write_segments(
    df: DataFrame, order_col: str, columns: Sequence[str], leg_rows: int
) -> DataFrame:
    """Write large sites as packed blocks partitioned by ``leg``. ``part`` orders the blocks within a segment."""
    keys = ["shard", "site_rows", "leg", "is_last_leg"]
    segmented = with_rank(df, ["shard"], [order_col], "position").selectExpr(
        "*",
        f"position div {leg_rows:d} AS leg",
        f"(leg + 1) * {leg_rows:d} >= site_rows AS is_last_leg",
    )
    ordered = segmented.repartition("shard", "leg").sortWithinPartitions(
        "shard", "position"
    )
    return publish(
        pack_blocks(ordered, keys, columns, "shard"),
        resolve_output_dir(df.sparkSession),
        ["leg"],
    )


class _SegmentedTrainer(Trainer):
    """A trainer that processes small sites in one pass and large sites one segment at a time in each epoch."""

    def __init__(
        self,
        small_site_examples: DataFrame,
        sizes: Sequence[int],
        objective: Objective,
        spec: TrainingSpec,
        segments: DataFrame,
        n_segments: int,
        n_large_site_rows: int,
    ):
        super().__init__(small_site_examples, sizes, objective, spec)
        self._legs = segments
        self._n_legs = n_segments
        self._n_long_rows = n_large_site_rows

    def _prepare(self) -> Census:
        segments = self._legs.withColumn("held_out", F.lit(False))
        return Census.of(self._cached.unionByName(segments, allowMissingColumns=True))

    def _sums(
        self, state: Broadcast, epoch: int, is_training: bool, measured: Sequence[str]
    ) -> list[np.ndarray]:
        totals, update_sum = super()._sums(state, epoch, is_training, measured)
        totals[0] += self._n_long_rows
        carried_states = self._legs.limit(0).select(
            "shard", F.col("block").alias("sums")
        )
        for segment in range(self._n_legs if is_training else 0):
            inputs = self._legs.filter(F.col("leg") == segment).unionByName(
                carried_states, allowMissingColumns=True
            )
            results = materialize(self._run_leg(inputs, state, (epoch, segment)))
            completed_sums = results.filter(F.col("shard").isNull()).drop("shard")
            update_sum += sum_vectors(
                completed_sums, get_shuffle_partitions(self._legs), update_sum.size
            )
            carried_states = results.filter(F.col("shard").isNotNull()).drop("source")
        return [totals, update_sum]

    def _run_leg(
        self, df: DataFrame, state: Broadcast, rng_key: tuple[int, int]
    ) -> DataFrame:
        """Train one segment. Return unfinished sites' states and finished sites' weighted sums (null ``shard``)."""
        sizes = self.sizes
        objective = self.objective
        spec = self.spec
        schema = pa.schema(
            {"source": pa.int64(), "sums": pa.binary(), "shard": pa.int64()}
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start_state = state.value
            partition_id = TaskContext.get().partitionId()
            network = Network(sizes, spec.output, start_state[: parameter_count(sizes)])
            completed_sum = np.zeros(start_state.size)
            for shard, site_records in groupby(records(batches), itemgetter("shard")):
                parts = list(site_records)
                site_state = (
                    np.frombuffer(parts.pop(0)["sums"], start_state.dtype)
                    if parts[0]["block"] is None
                    else start_state
                )
                site_state, _ = train_epoch(
                    site_state,
                    network,
                    objective,
                    unpack_blocks(parts),
                    spec,
                    *rng_key,
                    shard,
                )
                if parts[0]["is_last_leg"]:
                    completed_sum += parts[0]["site_rows"] * site_state.astype(
                        np.float64
                    )
                else:
                    yield pa.record_batch(
                        [[partition_id], [site_state.tobytes()], [shard]], schema=schema
                    )
            yield pa.record_batch(
                [[partition_id], [completed_sum.tobytes()], [None]], schema=schema
            )

        # A carried-over state has a null part, so it sorts before its site's blocks.
        ordered = df.repartition(
            get_shuffle_partitions(self._legs), "shard"
        ).sortWithinPartitions("shard", "part")
        return ordered.mapInArrow(train_partition, f"{SUMS_SCHEMA}, shard bigint")
