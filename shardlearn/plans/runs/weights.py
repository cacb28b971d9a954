"""Jobs that merge and checkpoint the weights uploaded by training workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.ordering import newest
from shardlearn.operators.weights import (
    explode_weights,
    merge_weights,
    filter_valid_uploads,
)
from shardlearn.settings import POLE_BALANCING
from shardlearn.sources.checkpoints import load_checkpoint, save_checkpoint
from shardlearn.sources.storage import resolve_output_dir
from shardlearn.sources.tables import read_table

# Layer sizes of the networks that these runs train.
UPLOAD_LAYER_SIZES = POLE_BALANCING.sizes


def explode_params(models: DataFrame) -> DataFrame:
    """Explode ``params`` into one ``(pos, value)`` row per parameter."""
    exploded = models.select("*", F.posexplode("params").alias("pos", "value"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint")).drop("params")


def _merge_worker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each worker's latest valid upload into one model per run and epoch."""
    uploads = filter_valid_uploads(
        read_table(spark, data_dir, "worker_weights"), UPLOAD_LAYER_SIZES
    )
    latest_uploads = newest(uploads, ["run_id", "epoch", "worker"], ["sent_at"])
    return merge_weights(latest_uploads, ["run_id", "epoch"]).withColumn(
        "epoch", F.col("epoch").cast("bigint")
    )


@job
def merge_worker_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the worker weights per run and epoch, weighted by each worker's training row count."""
    merged = explode_params(_merge_worker_models(spark, data_dir))
    return merged.select("run_id", "epoch", "pos", "value", "n_workers", "total_rows")


@job
def checkpoint_save(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each run's merged weights to ``checkpoints`` every 50 epochs, and read all checkpoints back."""
    path = f"{resolve_output_dir(spark, out_dir)}/checkpoints"
    models = _merge_worker_models(spark, data_dir).select("run_id", "epoch", "params")
    save_checkpoint(models, path)
    return explode_weights(
        load_checkpoint(spark, path, "all", schema=models.schema), UPLOAD_LAYER_SIZES
    )
