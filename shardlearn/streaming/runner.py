"""Shared trigger, checkpoint and state store setup for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shardlearn.operators.partitioning import SHUFFLE_PARTITIONS, get_shuffle_partitions
from shardlearn.sources.tables import stream_table

# Use RocksDB because state without a watermark can outgrow the heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serializes session config changes when queries start from multiple threads.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval for a streaming query.

    A batch is limited to ``bytes_per_batch``, or to ``files_per_batch`` if set. When ``every`` is
    an interval such as ``"30 seconds"``, the job polls for new files until it is stopped.
    """

    bytes_per_batch: int = 16 << 30
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream with the configured batch size limit."""
        if self.files_per_batch:
            return stream_table(
                spark, data_dir, table, maxFilesPerTrigger=self.files_per_batch
            )
        return stream_table(
            spark, data_dir, table, maxBytesPerTrigger=self.bytes_per_batch
        )


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    mode: str,
    sink: Callable[[DataFrame, int], object],
    out_dir: str,
    pace: Pace,
) -> None:
    """Write a stream to ``sink``, checkpointing offsets and state in ``<out_dir>/stream``.

    On restart, Spark replays the unfinished batch with the same batch ID, so a sink that writes
    to ``sources.incremental`` tables has exactly-once semantics.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
    with _QUERY_START_LOCK, _use_state_defaults(stream):
        query = writer.option("checkpointLocation", f"{out_dir}/stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_defaults(stream: DataFrame) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    spark = stream.sparkSession
    defaults = _STATE_DEFAULTS | {SHUFFLE_PARTITIONS: get_shuffle_partitions(stream)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
