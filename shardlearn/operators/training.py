"""Data-parallel training of a single network, with one regular Spark job per epoch.

Examples are shuffled into shards once and cached. Each epoch broadcasts the weights, trains on
every shard, and sums the results (Zinkevich et al. 2010; McMahan et al. 2017). Only weights and a
few metric totals are collected to the driver. All randomness is seeded, so recomputing a lost
cache block or retrying a task gives identical results.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.kernels.network import Network, parameter_count
from shardlearn.kernels.products import aligned_copy
from shardlearn.kernels.training import (
    Objective,
    accumulate_gradient,
    apply_gradient,
    iter_example_chunks,
    initial_state,
    train_epoch,
    measure,
)
from shardlearn.operators.shards import (
    SUMS_SCHEMA,
    Census,
    pack_blocks,
    records,
    sum_vectors,
    compute_task_count,
    unpack_blocks,
)
from shardlearn.operators.wide_networks import (
    ROWS_SCHEMA,
    WideNetwork,
    supports_sparse_updates,
    reindex_features,
    iter_page_rows,
    build_slot_requests,
)
from shardlearn.settings import TrainingSpec
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.progress import TrainingProgress, ProgressStore

# Each pass accumulates metrics per dataset split; held-out rows form the validation split.
ROLES = ("train", "validation")


class Figures(NamedTuple):
    """Row count and mean metrics for one split. The means are None if the split is empty."""

    n: int
    loss: float | None
    metric: float | None
    activity: float | None
    # Fraction of rows whose shard had to retry the pass with a reduced step size.
    rescued: float | None

    @classmethod
    def of(cls, totals: np.ndarray, split: str) -> "Figures":
        """Compute one split's metrics from the totals of a pass."""
        n, *sums = totals.reshape(_TOTALS_SHAPE)[ROLES.index(split)].tolist()
        return cls(int(n), *(total / n if n else None for total in sums))


_TOTALS_SHAPE = (len(ROLES), len(Figures._fields))


@dataclass(frozen=True)
class _EpochTask:
    """The per-partition work of a pass: evaluate the broadcast state and optionally train from it."""

    sizes: tuple[int, ...]
    objective: Objective
    spec: TrainingSpec
    state: Broadcast
    epoch: int
    learns: bool
    measured: Sequence[str]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce a partition of blocks to one row of ``SUMS_SCHEMA``."""
        sums = np.concatenate(self.over(records(batches), self.state.value)).tobytes()
        yield pa.record_batch(
            {"source": [TaskContext.get().partitionId()], "sums": [sums]}
        )

    def over(
        self, blocks: Iterable[dict], start_state: np.ndarray, unpack=unpack_blocks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks' metric totals and the sum of their gradients or row-weighted shard states."""
        objective, spec = self.objective, self.spec
        network = Network(
            self.sizes,
            spec.output,
            aligned_copy(start_state[: parameter_count(self.sizes)]),
        )
        totals = np.zeros(_TOTALS_SHAPE)
        update_sum = np.zeros(start_state.size if self.learns else 0)
        for (shard, held_out), shard_blocks in groupby(
            blocks, itemgetter("shard", "held_out")
        ):
            split_index = int(held_out)
            is_training = self.learns and not held_out
            is_full_batch = is_training and spec.batch_size is None
            if is_training and not is_full_batch:
                shard_blocks = list(shard_blocks)
                rows = unpack(shard_blocks)
                shard_state, retried = train_epoch(
                    start_state, network, objective, rows, spec, self.epoch, shard
                )
                update_sum += len(rows) * shard_state.astype(np.float64)
                totals[split_index, -1] += retried * len(rows)
            for block in shard_blocks:
                totals[split_index, 0] += block["n_rows"]
                if is_full_batch:
                    for examples in iter_example_chunks(
                        unpack([block]), network, objective
                    ):
                        totals[split_index, 1:-1] += accumulate_gradient(
                            update_sum, network, objective, examples, spec
                        )
                elif ROLES[split_index] in self.measured:
                    for examples in iter_example_chunks(
                        unpack([block]), network, objective
                    ):
                        totals[split_index, 1:-1] += measure(
                            network, objective, examples
                        )
        return totals.ravel(), update_sum


class Trainer:
    """A context manager that caches sharded examples and runs training and evaluation passes over them."""

    # First-layer weight pages, set when that layer is stored as a table instead of in the state vector.
    pages: DataFrame | None = None

    def __init__(
        self,
        examples: DataFrame,
        sizes: Sequence[int],
        objective: Objective,
        spec: TrainingSpec,
    ):
        self.spark = examples.sparkSession
        self.sizes = tuple(sizes)
        self.objective = objective
        self.spec = spec
        training_shard = F.when(~F.col("held_out"), F.col("shard"))
        self._cached = pack_blocks(
            examples, ["shard", "held_out"], objective.columns, training_shard
        )

    def __enter__(self) -> "Trainer":
        self._cached.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            self.census = self._prepare()
        except BaseException:
            self._cached.unpersist()
            raise
        self._n_tasks = compute_task_count(self.spark, self.census.n_rows)
        self._blocks = self._cached.coalesce(self._n_tasks)
        return self

    def __exit__(self, *exc_info) -> None:
        self._cached.unpersist()

    def _prepare(self) -> Census:
        return Census.of(self._cached)

    def learn(
        self, state: np.ndarray, epoch: int, measured: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for one epoch. Return the updated state and the metric totals for the input state."""
        totals, update_sum = self._run(state, epoch, True, measured)
        n_rows = Figures.of(totals, "train").n
        state = state.copy()
        if n_rows and self.spec.batch_size is None:
            apply_gradient(
                state, update_sum[: parameter_count(self.sizes)], n_rows, self.spec
            )
        elif n_rows:
            state[:] = update_sum / n_rows
        return state, totals

    def measure(self, state: np.ndarray, measured: Sequence[str] = ROLES) -> np.ndarray:
        """Evaluate ``state`` and return its metric totals."""
        return self._run(state, 0, False, measured)[0]

    def _run(
        self, state: np.ndarray, epoch: int, is_training: bool, measured: Sequence[str]
    ) -> list[np.ndarray]:
        broadcast_state = self.spark.sparkContext.broadcast(state)
        try:
            return self._sums(broadcast_state, epoch, is_training, measured)
        finally:
            broadcast_state.destroy()

    def _sums(
        self, state: Broadcast, epoch: int, is_training: bool, measured: Sequence[str]
    ) -> list[np.ndarray]:
        """Run a pass and return its metric totals and the sum of its gradients or row-weighted shard states."""
        task = _EpochTask(
            self.sizes, self.objective, self.spec, state, epoch, is_training, measured
        )
        n_totals = math.prod(_TOTALS_SHAPE)
        results = self._blocks.mapInArrow(task.run, SUMS_SCHEMA)
        return np.split(
            sum_vectors(
                results, self._n_tasks, n_totals + is_training * state.value.size
            ),
            [n_totals],
        )


class _WideTrainer(Trainer):
    """A trainer whose shards receive only the first-layer rows they use and return sparse weight deltas."""

    def __init__(
        self,
        examples: DataFrame,
        network: WideNetwork,
        objective: Objective,
        spec: TrainingSpec,
    ):
        if not supports_sparse_updates(spec):
            raise ValueError(
                "a first layer that is kept as a table is trained by sgd in mini-batches"
            )
        super().__init__(examples, network.rest.sizes, objective, spec)
        self._shape, self.pages = network, network.pages

    def _prepare(self) -> Census:
        self._requests = build_slot_requests(self._cached)
        n_train_rows = F.sum(F.when(~F.col("held_out"), F.col("n_rows")))
        self._n_learning, self._n_sources = self._cached.agg(
            n_train_rows, F.max("shard") + 1
        ).first()
        return super()._prepare()

    def _sums(
        self, state: Broadcast, epoch: int, is_training: bool, measured: Sequence[str]
    ) -> list[np.ndarray]:
        task = _EpochTask(
            self.sizes, self.objective, self.spec, state, epoch, is_training, measured
        )
        n_train_rows = self._n_learning

        def process_shard(
            shard: int, slots: np.ndarray, first_layer: np.ndarray, blocks: list[dict]
        ) -> Iterator[dict]:
            shard_task = replace(task, sizes=(len(slots), *task.sizes[1:]))
            start_state = np.concatenate([first_layer.ravel(), state.value])
            totals, update_sum = shard_task.over(
                blocks,
                start_state,
                lambda packed: reindex_features(unpack_blocks(packed), slots),
            )
            yield {
                "shard": shard,
                "weights": np.concatenate(
                    [totals, update_sum[first_layer.size :]]
                ).tobytes(),
            }
            if is_training and (n_rows := Figures.of(totals, "train").n):
                delta = (
                    update_sum[: first_layer.size].reshape(first_layer.shape) / n_rows
                    - first_layer
                ) * (n_rows / n_train_rows)
                yield from iter_page_rows(shard, slots, delta.astype(first_layer.dtype))

        network = replace(self._shape, pages=self.pages)
        results = network.visit(
            self._cached, self._requests, process_shard, ROWS_SCHEMA
        ).persist(StorageLevel.DISK_ONLY)
        try:
            shard_sums = results.filter("page is null").selectExpr(
                "shard as source", "weights as sums"
            )
            n_totals = math.prod(_TOTALS_SHAPE)
            global_sums = sum_vectors(
                shard_sums,
                self._n_sources or 0,
                n_totals + is_training * state.value.size,
            )
            if is_training:
                self.pages = network.changed_pages(results.filter("page is not null"))
            return np.split(global_sums, [n_totals])
        finally:
            results.unpersist()


@dataclass(frozen=True)
class TrainingRun:
    """A trained network and its ``history``: one row of end-of-epoch metrics per ``epoch``, starting at 0.

    ``rescued_epochs`` lists the epochs in which a shard overflowed and retried with a reduced step size.
    """

    network: Network | WideNetwork
    history: DataFrame
    n_shards: int
    rescued_epochs: tuple[int, ...] = ()


def train(
    examples: DataFrame,
    network: Network | WideNetwork,
    objective: Objective,
    spec: TrainingSpec,
    checkpoint_dir: str | None = None,
    measured: Sequence[str] = ROLES,
) -> TrainingRun:
    """Train from ``network`` on examples partitioned by one of the functions in ``shards``.

    If ``checkpoint_dir`` is set, every epoch is checkpointed and training resumes from the latest
    checkpoint. Checkpoints created with different settings, examples or initial weights are rejected.
    ``measured`` lists the splits to report loss and metric for. Each epoch's result is evaluated during
    the next pass, so the full history costs only one extra job.
    """
    if not isinstance(network, WideNetwork):
        return run_epochs(
            Trainer(examples, network.sizes, objective, spec),
            network,
            checkpoint_dir,
            measured,
        )
    trainer = _WideTrainer(examples, network, objective, spec)
    run = run_epochs(trainer, network.rest, checkpoint_dir, measured)
    return replace(run, network=replace(network, pages=trainer.pages, rest=run.network))


def run_epochs(
    trainer: Trainer,
    network: Network,
    checkpoint_dir: str | None,
    measured: Sequence[str],
) -> TrainingRun:
    """Run the training loop used by ``train``. The trainer's context must not have been entered yet."""
    spark, spec = trainer.spark, trainer.spec
    if network.output != spec.output:
        raise ValueError(
            f"the network ends in {network.output}, but the spec is for {spec.output}"
        )
    initial_progress = TrainingProgress(
        initial_state(network, spec.optimizer, spec.precision), (), trainer.pages
    )
    with trainer, ProgressStore(
        spark, checkpoint_dir, network, spec, initial_progress, trainer.census
    ) as store:
        progress = store.newest(spec.epochs) or initial_progress
        trainer.pages = progress.pages
        while progress.epoch < spec.epochs:
            state, totals = trainer.learn(progress.state, progress.epoch + 1, measured)
            progress = TrainingProgress(
                state, (*progress.history, totals), trainer.pages
            )
            store.save(progress)
        history = (
            [*progress.history, trainer.measure(progress.state, measured)]
            if measured
            else []
        )
    trained_network = network.with_params(
        progress.state[: network.params.size].astype(np.float64)
    )
    retried_epochs = tuple(
        epoch
        for epoch, totals in enumerate(progress.history, 1)
        if Figures.of(totals, "train").rescued
    )
    history_df = _build_history_table(spark, history, trainer.objective, spec, measured)
    history_df = history_df.withColumn("rescued", F.col("epoch").isin(*retried_epochs))
    return TrainingRun(
        trained_network, history_df, trainer.census.n_shards, retried_epochs
    )


def _build_history_table(
    spark: SparkSession,
    history: Sequence[np.ndarray],
    objective: Objective,
    spec: TrainingSpec,
    measured: Sequence[str],
) -> DataFrame:
    def iter_metrics(totals: np.ndarray) -> Iterator[float | None]:
        for split in measured:
            n, loss, metric, activity, _ = Figures.of(totals, split)
            yield from (
                n,
                loss,
                metric,
                spec.activity_penalty * activity if n else None,
            )

    fields = (
        f"n_{split} bigint, {split}_loss double, {split}_{objective.metric} double, {split}_penalty double"
        for split in measured
    )
    rows = [(epoch, *iter_metrics(totals)) for epoch, totals in enumerate(history)]
    return create_local_dataframe(spark, rows, ", ".join(["epoch bigint", *fields]))
