"""Asynchronous SGD, in which workers update shared weights without waiting for one another."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Lock

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shardlearn.functions.draws import random_below
from shardlearn.kernels.network import Network
from shardlearn.kernels.training import Objective, initial_state
from shardlearn.operators.shards import assign_random_shards
from shardlearn.operators.training import ROLES, Figures, Trainer, TrainingRun
from shardlearn.settings import TrainingSpec
from shardlearn.sources.local import create_local_dataframe

_WORKER_UPDATE_SCHEMA = "worker bigint, epoch bigint, version bigint, staleness bigint, n_examples bigint, validation_loss double"


def train_asynchronously(
    examples: DataFrame,
    key: Sequence[str],
    network: Network,
    objective: Objective,
    spec: TrainingSpec,
    n_workers: int = 2,
) -> TrainingRun:
    """Train with asynchronous SGD, assigning each worker a random subset of the examples (Dean et al. 2012).

    A worker snapshots the shared weights, runs an epoch over its subset as a separate Spark job, and
    adds its weight delta, divided by ``n_workers``, to the current shared weights. A large subset
    is sharded further, so the number of workers does not limit parallelism.

    The history has one row per update: the ``version`` of the shared weights it produced, its
    ``staleness`` (updates applied since the snapshot), and the snapshot's ``validation_loss``.
    Results depend on thread timing; use ``train`` when runs must be reproducible.
    """
    if spec.optimizer != "sgd":
        raise ValueError("changes can be added out of order only under sgd")
    spark = examples.sparkSession
    shared_weights = initial_state(network, spec.optimizer, spec.precision)
    updates = []
    lock = Lock()

    def run_worker(worker_id: int) -> None:
        worker_spec = replace(spec, min_shards=1, seed=spec.seed + worker_id)
        subset = examples.filter(
            random_below(n_workers, spec.seed, "worker", *key) == worker_id
        )
        with Trainer(
            assign_random_shards(subset, key, worker_spec),
            network.sizes,
            objective,
            worker_spec,
        ) as trainer:
            for epoch in range(1, spec.epochs + 1):
                with lock:
                    snapshot, snapshot_version = shared_weights.copy(), len(updates)
                local_weights, totals = trainer.learn(snapshot, epoch, ["validation"])
                train_stats, val_stats = (Figures.of(totals, role) for role in ROLES)
                with lock:
                    np.add(
                        shared_weights,
                        (local_weights - snapshot) / n_workers,
                        out=shared_weights,
                    )
                    version, staleness = (
                        len(updates) + 1,
                        len(updates) - snapshot_version,
                    )
                    updates.append(
                        (
                            worker_id,
                            epoch,
                            version,
                            staleness,
                            train_stats.n + val_stats.n,
                            val_stats.loss,
                        )
                    )

    with ThreadPoolExecutor(n_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_worker), worker_id)
            for worker_id in range(n_workers)
        ]
        for future in futures:
            future.result()
    history = create_local_dataframe(spark, updates, _WORKER_UPDATE_SCHEMA)
    return TrainingRun(
        network.with_params(shared_weights.astype(np.float64)), history, n_workers
    )
