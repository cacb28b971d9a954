"""Streaming evaluation of the saved digit network on separate image and label streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.metrics import confusion_counts
from shardlearn.operators.scoring import predict_class, predict_scores
from shardlearn.plans.digits.examples import (
    IMAGE_SHAPE,
    has_valid_label,
    pack_valid_images,
)
from shardlearn.sources.incremental import AppendTable
from shardlearn.sources.networks import read_saved_network
from shardlearn.sources.storage import resolve_output_dir
from shardlearn.sources.tensors import with_shape_reason
from shardlearn.streaming.repeats import deduplicate_stream
from shardlearn.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_CONFUSION_COUNTS_SCHEMA = "split string, label bigint, prediction bigint, n bigint"


@job
def stream_digit_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score images as they arrive, join them to their labels and maintain a confusion matrix.

    Images are scored before the stream-stream join, so the join state holds predictions instead of
    pixels. Each micro-batch appends the counts for its newly joined rows to ``cells``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    images = pack_valid_images(
        with_shape_reason(
            pace.read(spark, data_dir, "digit_images"), "pixels", IMAGE_SHAPE
        )
    )
    predictions = predict_class(
        predict_scores(images, read_saved_network(spark, data_dir, "digits"))
    )
    labels = pace.read(spark, data_dir, "digit_labels").filter(has_valid_label())
    deduplicated_labels = deduplicate_stream(
        labels.select("image_id", F.col("label").cast("bigint")), ["image_id"]
    )
    labeled_predictions = predictions.select("image_id", "split", "prediction").join(
        deduplicated_labels, "image_id"
    )
    counts_table = AppendTable(spark, f"{out_dir}/cells", _CONFUSION_COUNTS_SCHEMA)

    def write_confusion_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(confusion_counts(batch_df, ["split"]), batch_id)

    run_stream(labeled_predictions, "append", write_confusion_counts, out_dir, pace)
    return (
        counts_table.read()
        .groupBy("split", "label", "prediction")
        .agg(F.sum("n").alias("n"))
    )
