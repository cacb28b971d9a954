"""Streaming jobs for the scores and weights uploaded by training runs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.losses import categorical_cross_entropy
from shardlearn.functions.vectors import argmax
from shardlearn.kernels.network import parameter_count
from shardlearn.operators.ordering import newest
from shardlearn.operators.weights import merge_weights, filter_valid_uploads
from shardlearn.plans.runs.scores import RUN_SPLIT_KEY, is_evaluable
from shardlearn.plans.runs.weights import UPLOAD_LAYER_SIZES, explode_params
from shardlearn.sources.incremental import UpsertTable
from shardlearn.sources.storage import resolve_output_dir
from shardlearn.streaming.packed_state import with_packed_state
from shardlearn.streaming.repeats import deduplicate_stream
from shardlearn.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_METRICS_SCHEMA = "run_id bigint, split string, n bigint, accuracy double, loss double"

# Merge each run's workers in groups of 1,024 to bound the state size per key.
_WORKER_GROUP_SHIFT = 10


@job
def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each run's loss and accuracy into ``metrics`` as scored examples arrive.

    The state retains the key of every example seen so that late duplicates can be detected.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    scores = F.col("scores")
    label = F.col("label")
    example_metrics = (
        pace.read(spark, data_dir, "score_log")
        .filter(is_evaluable())
        .select(
            *RUN_SPLIT_KEY,
            "example_id",
            (argmax(scores) == label).cast("double").alias("right"),
            categorical_cross_entropy(scores, label).alias("loss"),
        )
    )
    metrics = (
        deduplicate_stream(example_metrics, ["run_id", "example_id"])
        .groupBy(*RUN_SPLIT_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg("right").alias("accuracy"),
            F.avg("loss").alias("loss"),
        )
    )
    table = UpsertTable(spark, f"{out_dir}/metrics", _METRICS_SCHEMA, RUN_SPLIT_KEY)
    run_stream(metrics, "update", table.write, out_dir, pace)
    return table.read()


@job
def stream_weight_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the merged model for each run's latest epoch as workers upload weights asynchronously.

    The state holds each worker's latest upload for that epoch, so batches need no table lookup. Upserts one
    row per run and worker group into ``models``; runs with multiple groups use the groups' weighted mean.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    merged = _merge_streaming_uploads(
        filter_valid_uploads(
            pace.read(spark, data_dir, "worker_weights"), UPLOAD_LAYER_SIZES
        )
    )
    table = UpsertTable(
        spark, f"{out_dir}/models", merged.schema.toDDL(), ["run_id", "team"]
    )
    run_stream(merged, "update", table.write, out_dir, pace)
    models = newest(
        merge_weights(table.read(), ["run_id", "epoch"], F.col("n_workers")),
        ["run_id"],
        ["epoch"],
    )
    return explode_params(models).select("run_id", "pos", "epoch", "n_workers", "value")


def _merge_streaming_uploads(uploads: DataFrame) -> DataFrame:
    """Emit the merged weights for each run and worker group whenever its state changes."""

    def get_latest_uploads(records: np.ndarray) -> np.ndarray:
        records = records.compress(records["epoch"] == records["epoch"].max())
        records = records.take(np.argsort(-records["sent"]))
        return records.take(np.unique(records["worker"], return_index=True)[1])

    def update_state(
        state: bytes, new_uploads: np.ndarray
    ) -> tuple[bytes, dict[str, np.ndarray]] | None:
        latest = get_latest_uploads(
            np.frombuffer(state + new_uploads.tobytes(), new_uploads.dtype)
        )
        mean = np.average(
            latest["params"].astype(np.float64),
            axis=0,
            weights=latest["n_rows"],
            keepdims=True,
        )
        model = {
            "epoch": latest["epoch"][0],
            "n_workers": len(latest),
            "n_rows": latest["n_rows"].sum(),
            "params": mean,
        }
        return None if latest.tobytes() == state else (latest.tobytes(), model)

    keyed_uploads = uploads.selectExpr(
        "* EXCEPT (sent_at)",
        f"bigint(shiftright(worker, {_WORKER_GROUP_SHIFT})) AS team",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at) AS sent",
    )
    output_schema = (
        "epoch bigint, n_workers bigint, n_rows bigint, params array<double>"
    )
    array_widths = {"params": parameter_count(UPLOAD_LAYER_SIZES)}
    return with_packed_state(
        keyed_uploads,
        ["run_id", "team"],
        get_latest_uploads,
        update_state,
        output_schema,
        "update",
        array_widths,
    )
