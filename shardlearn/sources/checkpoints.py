"""Weight checkpoints, partitioned by epoch so that each epoch can be read independently."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardlearn.settings import CHECKPOINT_INTERVAL
from shardlearn.sources.storage import (
    folder_number,
    glob_paths,
    get_latest_table_versions,
    publish,
    get_next_folder_number,
)


def save_checkpoint(
    weights: DataFrame, path: str, interval: int = CHECKPOINT_INTERVAL
) -> None:
    """Save the rows whose ``epoch`` is a multiple of ``interval``, including epoch 0.

    Acts as an upsert on run and epoch: ``weights`` replaces any matching checkpoints, and all other
    runs and epochs are unchanged.
    """
    checkpoint_df = weights.filter(F.col("epoch") % interval == 0)
    folder = f"{path}/save={get_next_folder_number(weights.sparkSession, path, 'save')}"
    # Rebalance so that a small epoch gets one file while a large one, shared by every run, is still split.
    publish(checkpoint_df.hint("rebalance", "epoch"), folder, ["epoch"])


def load_checkpoint(
    spark: SparkSession,
    path: str,
    epoch: int | Literal["latest", "all"] = "latest",
    run_keys: Sequence[str] = ("run_id",),
    schema: StructType | None = None,
) -> DataFrame:
    """Load each run's most recently saved weights for one or all epochs, reading only the matching partitions.

    A missing epoch raises ``FileNotFoundError``, or returns an empty DataFrame if ``schema`` is given.
    """
    saves = get_latest_table_versions(spark, path, "save").values()
    folders = [
        folder for save in saves for folder in glob_paths(spark, f"{save}/epoch=*")
    ]
    target_epoch = (
        max(map(folder_number, folders), default=epoch) if epoch == "latest" else epoch
    )
    folders = [
        folder for folder in folders if target_epoch in ("all", folder_number(folder))
    ]
    if not folders and schema is None:
        raise FileNotFoundError(f"no checkpoint of epoch {target_epoch} at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = (
        reader.option("basePath", path)
        .parquet(*folders)
        .withColumn("epoch", F.col("epoch").cast("bigint"))
    )
    if len(folders) > len(set(map(folder_number, folders))):
        is_latest = F.col("save") == F.max("save").over(
            Window.partitionBy(*run_keys, "epoch")
        )
        df = df.withColumn("is_last", is_latest).filter("is_last")
    return (
        df.drop("save", "version", "is_last")
        if schema is None
        else df.select(*schema.names)
    )
