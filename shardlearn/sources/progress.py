"""Checkpoints for resuming an interrupted training run."""

import hashlib
import json
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.kernels.network import Network
from shardlearn.settings import TrainingSpec
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import (
    get_latest_table_versions,
    publish,
    read_published,
)

_SCHEMA = "run string, params array<double>, optimizer array<double>, history array<array<double>>, paged boolean"


@dataclass(frozen=True)
class TrainingProgress:
    """The current training state and the metrics recorded at the start of each completed epoch."""

    state: np.ndarray
    history: tuple[np.ndarray, ...] = ()
    # The first layer, if it is stored as a DataFrame rather than in ``state``.
    pages: DataFrame | None = None

    @property
    def epoch(self) -> int:
        """The number of completed epochs."""
        return len(self.history)


class ProgressStore:
    """A checkpoint store with one table per epoch under ``<path>/epoch=<n>``. A no-op without a path.

    Checkpoints are written in the background during the next epoch; exiting the ``with`` block waits for the write.
    Each identifies its run by the settings, the initial state and the counts and digest in ``examples``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        network: Network,
        spec: TrainingSpec,
        start: TrainingProgress,
        examples: tuple[int, ...],
    ):
        self.spark = spark
        self.path = path
        self.n_params = network.params.size
        self.precision = spec.precision
        pages_hash = (
            start.pages.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
            if path and start.pages
            else None
        )
        self.run = {
            # Exclude the epoch count so that a finished run can be extended.
            "settings": json.dumps(
                {**asdict(spec), "epochs": None, "sizes": network.sizes}
            ),
            "examples": list(examples),
            "starting weights": [hashlib.sha256(start.state).hexdigest(), pages_hash],
        }
        self._writer = ThreadPoolExecutor(max_workers=1)
        self._writing: Future | None = None

    def __enter__(self) -> "ProgressStore":
        return self

    def __exit__(self, *exc_info) -> None:
        self._writer.shutdown()
        self._wait()

    def newest(self, max_epoch: int) -> TrainingProgress | None:
        """Load the latest complete checkpoint at or before ``max_epoch``, skipping uncommitted and corrupt ones."""
        folders = (
            get_latest_table_versions(self.spark, self.path, "epoch")
            if self.path
            else {}
        )
        for epoch in sorted(
            (epoch for epoch in folders if epoch <= max_epoch), reverse=True
        ):
            reader = self.spark.read.schema(_SCHEMA).option("ignoreCorruptFiles", True)
            for row in reader.parquet(folders[epoch]).toArrow().to_pylist():
                stored_run = json.loads(row["run"] or "{}")
                for key, expected in self.run.items():
                    if stored_run.get(key) != expected:
                        raise ValueError(
                            f"{self.path} holds a run with other {key}: {stored_run.get(key)}"
                        )
                state = np.array(row["params"] + row["optimizer"], self.precision)
                pages = (
                    read_published(self.spark, f"{self.path}/pages={epoch}")
                    if row["paged"]
                    else None
                )
                return TrainingProgress(state, tuple(np.array(row["history"])), pages)
        return None

    def save(self, progress: TrainingProgress) -> None:
        """Write a checkpoint asynchronously, after waiting for the previous write to finish."""
        if self.path:
            self._wait()
            self._writing = self._writer.submit(
                inheritable_thread_target(self.spark)(self._write), progress
            )

    def _write(self, progress: TrainingProgress) -> None:
        params, optimizer_state = np.split(
            progress.state.astype(np.float64), [self.n_params]
        )
        if is_paged := progress.pages is not None:
            publish(progress.pages, f"{self.path}/pages={progress.epoch}")
        row = (
            json.dumps(self.run),
            params,
            optimizer_state,
            list(progress.history),
            is_paged,
        )
        publish(
            create_local_dataframe(self.spark, [row], _SCHEMA),
            f"{self.path}/epoch={progress.epoch}",
        )

    def _wait(self) -> None:
        if self._writing is not None:
            self._writing.result()
