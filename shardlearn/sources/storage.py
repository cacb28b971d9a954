"""Versioned table writes that never expose partial output after a failure or rerun.

Each write goes to a new ``version=<n>`` directory, and readers use the latest version that Spark
has committed. After the commit, older versions move to ``_superseded``, which Parquet readers
ignore, so any tool can read the table directory. Nothing is overwritten or deleted: old versions
remain available for rollback until the storage owner removes them.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shardlearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir``, defaulting to a unique path in shared storage."""
    return out_dir or f"{get_shared_dir(spark)}/shardlearn/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``, which support any storage Spark can read."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def folder_number(folder: str) -> int:
    """Parse the trailing number from a path such as ``weights/epoch=50``."""
    return int(folder.rpartition("=")[2])


def get_next_folder_number(spark: SparkSession, path: str, label: str) -> int:
    """Return the next n for ``<path>/<label>=<n>``, counting both committed and uncommitted directories."""
    return (
        max(map(folder_number, glob_paths(spark, f"{path}/{label}=*")), default=-1) + 1
    )


def list_committed_versions(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed version directories of the tables matching a glob, oldest version first."""
    markers = glob_paths(spark, f"{pattern}/version=*/_SUCCESS")
    return sorted(
        (marker.removesuffix("/_SUCCESS") for marker in markers), key=folder_number
    )


def get_latest_table_versions(
    spark: SparkSession, path: str, label: str
) -> dict[int, str]:
    """Return the latest committed version of each table ``<path>/<label>=<n>``, keyed and sorted by n."""
    versions = list_committed_versions(spark, f"{path}/{label}=*")
    latest_versions = {
        folder_number(version.rpartition("/")[0]): version for version in versions
    }
    return dict(sorted(latest_versions.items()))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    previous_versions = glob_paths(spark, f"{path}/version=*")
    folder = (
        f"{path}/version={max(map(folder_number, previous_versions), default=-1) + 1}"
    )
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(folder)
    for version in previous_versions:
        _move_into(spark, version, f"{path}/_superseded")
    published_df = spark.read.schema(df.schema).parquet(folder)
    return published_df.select(*df.columns) if partition_by else published_df


def _move_into(spark: SparkSession, source: str, folder: str) -> None:
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, f"{folder}/{source.rpartition('/')[2]}")
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} into {folder}")


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed version of a table written by ``publish``."""
    versions = list_committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[-1])


def with_intake_status(df: DataFrame) -> DataFrame:
    """Add an ``intake`` column: ``quarantined`` if ``reason`` is set, otherwise ``accepted``."""
    return df.withColumn(
        "intake", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    )


def raw_if_quarantined(*columns: str) -> Column:
    """Return a ``raw`` struct of ``columns`` so quarantined rows can be repaired, or null if ``reason`` is null."""
    return F.when(F.col("reason").isNotNull(), F.struct(*columns)).alias("raw")


def publish_with_quarantine(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` in a single pass, quarantining rows that have a ``reason``.

    Writes the ``intake=quarantined`` and ``intake=accepted`` partitions and returns the rows of both.
    """
    return publish(with_intake_status(df), path, ["intake", *partition_by])


def accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows, scanning only their partition."""
    return df.filter(F.col("intake") == "accepted").drop("intake", "reason")


def quarantined(df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their ``reason``."""
    return df.filter(F.col("intake") == "quarantined").drop("intake")
