"""Scoring digit images with the saved network.

Images are scored before the label join, so only scores are shuffled and never pixels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.draws import uniform
from shardlearn.functions.losses import categorical_cross_entropy
from shardlearn.functions.vectors import rescale_tensor
from shardlearn.operators.images import flatten_images, pack_images
from shardlearn.operators.metrics import crosstab
from shardlearn.operators.scoring import predict_class, predict_scores
from shardlearn.plans.digits.examples import (
    IMAGE_SHAPE,
    N_DIGITS,
    has_valid_split,
    pack_valid_images,
    read_images,
    join_digit_labels,
)
from shardlearn.settings import DEFAULT_SEED
from shardlearn.sources.networks import read_saved_network
from shardlearn.sources.storage import (
    accepted,
    resolve_output_dir,
    publish_with_quarantine,
)


def compute_metrics_by_split(predictions: DataFrame) -> DataFrame:
    """Compute ``n``, ``n_correct``, cross-entropy ``loss`` and ``accuracy`` for each split of the scored examples."""
    n = F.count("*")
    n_correct = F.count_if(F.col("label") == F.col("prediction"))
    return predictions.groupBy("split").agg(
        n.alias("n"),
        n_correct.alias("n_correct"),
        F.avg(categorical_cross_entropy(F.col("scores"), F.col("label"))).alias("loss"),
        (n_correct / n).alias("accuracy"),
    )


def _score_examples(
    spark: SparkSession, data_dir: str, images: DataFrame | None = None
) -> DataFrame:
    """Return the examples in ``images`` (default: all) with ``scores`` and ``prediction`` from their ``features``."""
    images = images or pack_valid_images(read_images(spark, data_dir))
    scored = predict_class(
        predict_scores(images, read_saved_network(spark, data_dir, "digits"))
    )
    return join_digit_labels(scored, data_dir)


@job
def digit_class_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-digit scores for every well-formed image. Writes ``scores``, quarantining malformed images."""
    images = pack_images(
        read_images(spark, data_dir).select("image_id", "pixels", "reason"), IMAGE_SHAPE
    )
    scored = predict_class(
        predict_scores(images, read_saved_network(spark, data_dir, "digits"), "pixels")
    )
    published = publish_with_quarantine(
        scored.drop("pixels"), f"{resolve_output_dir(spark, out_dir)}/scores"
    )
    return (
        accepted(published)
        .select(
            "image_id", "prediction", F.posexplode("scores").alias("digit", "score")
        )
        .selectExpr(
            "image_id",
            "bigint(digit) AS digit",
            "score",
            "digit = prediction AS predicted",
        )
    )


@job
def digit_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved network's loss and accuracy on the train and test examples."""
    return compute_metrics_by_split(_score_examples(spark, data_dir))


@job
def digit_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the saved network's confusion matrix: one row per split and label, one column per predicted digit."""
    confusion_matrix = crosstab(
        _score_examples(spark, data_dir), range(N_DIGITS), by=["split"]
    )
    return confusion_matrix.withColumn("label", F.col("label").cast("bigint"))


@job
def sampled_digit_accuracy(
    spark: SparkSession, data_dir: str, chance: float = 0.1
) -> DataFrame:
    """Estimate the saved network's accuracy by scoring only a random sample of the examples.

    All images are validated to count the examples, but only the sampled ones leave the JVM.
    """
    images = flatten_images(
        read_images(spark, data_dir).filter(has_valid_split()), IMAGE_SHAPE
    ).filter("reason IS NULL")
    is_sampled = uniform(DEFAULT_SEED, "sample", "image_id") < chance
    scoring_input = images.withColumn(
        "features",
        F.when(is_sampled, rescale_tensor(F.col("values"), element_type="double")),
    )
    n_sampled = F.count("prediction")
    n_correct = F.count_if(F.col("label") == F.col("prediction"))
    return (
        _score_examples(spark, data_dir, scoring_input)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_examples"),
            n_sampled.alias("n_sampled"),
            F.try_divide(n_correct, n_sampled).alias("accuracy"),
        )
    )
