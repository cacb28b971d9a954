"""Parquet tables with exactly-once appends or upserts in numbered batches.

Writes are idempotent: rewriting a batch replaces it, so a stream can safely replay it. Each batch
writes only its own rows, because upserts are merged on read.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import (
    list_committed_versions,
    folder_bytes,
    get_latest_table_versions,
    publish,
)


class AppendTable:
    """An append-only table containing the rows of all its batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def next_batch(self) -> int:
        """Return the ID after that of the latest committed batch, or 0 if there is none."""
        return max(self._folders("batch"), default=-1) + 1

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write one batch, replacing any earlier attempt, and return the stored batch."""
        return publish(df, f"{self.path}/batch={batch}", self.partition_by)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(list(self._folders("batch").values())).drop("batch")

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_df``, which holds key columns and the ``batch`` of each row.

        Only the referenced batches are listed, and a min/max filter on each key enables Parquet data skipping.
        """
        keys = [column for column in lookup_df.columns if column != "batch"]
        batch_ids, *ranges = lookup_df.agg(
            F.collect_set("batch"), *(F.array(F.min(k), F.max(k)) for k in keys)
        ).first()
        batch_versions = (
            list_committed_versions(self.spark, f"{self.path}/batch={batch}")
            for batch in batch_ids
        )
        df = self._scan([versions[-1] for versions in batch_versions if versions])
        for key, (low, high) in zip(keys, ranges, strict=True):
            df = df.filter(F.col(key).between(low, high))
        return df.join(lookup_df, lookup_df.columns, "left_semi").select(
            *df.drop("batch").columns
        )

    def _folders(self, label: str) -> dict[int, str]:
        return get_latest_table_versions(self.spark, self.path, label)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop("version")
        )


class UpsertTable(AppendTable):
    """A merge-on-read table in which a batch's rows for a key replace all earlier rows for that key.

    Reads merge the latest snapshot with subsequent batches. Every ``snapshot_every`` batches, the table is
    compacted into a new snapshot if those batches exceed the current one in size. This keeps the data scanned
    close to the table size, and the total cost of snapshots at about twice that of the batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 20,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write one batch, plus a snapshot if one is due, and return the stored batch."""
        stored_df = super().write(df, batch)
        if (batch + 1) % self.snapshot_every == 0 and self._outgrew_snapshot():
            publish(self.read(), f"{self.path}/snapshot={batch}", self.partition_by)
        return stored_df

    def read(self) -> DataFrame:
        """Read the current rows by merging the latest snapshot with subsequent batches."""
        snapshot, batches = self._parts()
        df = self._scan(batches)
        for batch, folder in snapshot.items():
            snapshot_df = self.spark.read.schema(self.schema).parquet(folder)
            df = df.unionByName(snapshot_df.withColumn("batch", F.lit(batch)))
        return (self._current(df) if len(batches) + len(snapshot) > 1 else df).drop(
            "batch"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Keep the rows from the latest batch for each key."""
        latest_batch = F.max("batch").over(Window.partitionBy(*self.key))
        return (
            df.withColumn("_current", F.col("batch") == latest_batch)
            .filter("_current")
            .drop("_current")
        )

    def _parts(self) -> tuple[dict[int, str], list[str]]:
        """Return the latest snapshot, if any, as ``{batch: folder}``, and the folders of subsequent batches."""
        snapshot = dict(list(self._folders("snapshot").items())[-1:])
        snapshot_batch = max(snapshot, default=-1)
        return snapshot, [
            folder
            for batch, folder in self._folders("batch").items()
            if batch > snapshot_batch
        ]

    def _outgrew_snapshot(self) -> bool:
        snapshot, batches = self._parts()
        get_size = partial(folder_bytes, self.spark)
        return sum(map(get_size, batches)) > sum(map(get_size, snapshot.values()))
