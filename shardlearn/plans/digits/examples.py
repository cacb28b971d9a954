"""Validating digit images and converting them to training examples.

An *example* is a well-formed image in the ``train`` or ``test`` split with a label from 0 to 9.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.vectors import one_hot_label, rescale_tensor
from shardlearn.operators.images import (
    flatten_images,
    join_labels,
    pack_images,
    unpack_pixels,
)
from shardlearn.operators.profiling import dataset_shape
from shardlearn.operators.sampling import assign_minibatches, validation_split
from shardlearn.settings import ARRAY_CLASSIFIER
from shardlearn.sources.storage import (
    accepted,
    resolve_output_dir,
    publish_with_quarantine,
)
from shardlearn.sources.tables import SCHEMAS, read_table
from shardlearn.sources.tensors import read_tensors

IMAGE_SHAPE = (28, 28)
N_PIXELS = math.prod(IMAGE_SHAPE)
N_DIGITS = 10
SPLITS = ["train", "test"]


def has_valid_label() -> Column:
    """Check whether ``label`` is a digit from 0 to 9; false if it is null."""
    return F.col("label").between(0, N_DIGITS - 1).eqNullSafe(True)


def has_valid_split() -> Column:
    """Check whether ``split`` is exactly ``train`` or ``test``; false if it is null."""
    return F.col("split").isin(SPLITS) & F.col("split").isNotNull()


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all images, with a rejection ``reason`` for those that do not match the network's input shape."""
    path = f"{data_dir}/digit_images.parquet"
    return read_tensors(
        spark, path, "pixels", IMAGE_SHAPE, "flag", SCHEMAS["digit_images"]
    ).drop("scanned_at")


def pack_valid_images(images: DataFrame) -> DataFrame:
    """Return the well-formed train and test images, with their packed pixels as ``features``."""
    candidates = images.filter(has_valid_split()).select(
        "image_id", "site_id", "split", "pixels", "reason"
    )
    packed = pack_images(candidates, IMAGE_SHAPE).filter(F.col("reason").isNull())
    return packed.drop("reason", "raw_pixels").withColumnRenamed("pixels", "features")


def join_digit_labels(images: DataFrame, data_dir: str) -> DataFrame:
    """Join images to their ``label``, keeping only those with a valid digit label."""
    labels = read_table(images.sparkSession, data_dir, "digit_labels").filter(
        has_valid_label()
    )
    return join_labels(images, labels, "image_id").drop("has_label")


def ingest_examples(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the packed examples to ``path`` and return them, quarantining all other images."""
    images = pack_images(read_images(spark, data_dir), IMAGE_SHAPE)
    validated = _join_and_validate_labels(images, data_dir).withColumnRenamed(
        "pixels", "features"
    )
    return accepted(publish_with_quarantine(validated, path))


def _join_and_validate_labels(images: DataFrame, data_dir: str) -> DataFrame:
    """Left-join ``label`` and flag invalid splits and missing or invalid labels, keeping any existing ``reason``."""
    labels = read_table(images.sparkSession, data_dir, "digit_labels")
    rejection_reason = (
        F.when(~has_valid_split(), "bad_split")
        .when(~F.col("has_label"), "no_label")
        .when(~has_valid_label(), "bad_label")
    )
    joined = join_labels(images, labels, "image_id", "left")
    return joined.withColumn("reason", F.coalesce("reason", rejection_reason)).drop(
        "has_label"
    )


@job
def image_shape_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every image against the shape and pixel range that the network expects.

    Writes ``verdicts``, in which invalid images are quarantined with their pixels.
    """
    pixels, reason = F.col("pixels"), F.col("reason")
    n_values = F.aggregate(
        pixels,
        F.lit(0).cast("bigint"),
        lambda total, row: total + F.zeroifnull(F.array_size(row)),
    )
    validation_results = flatten_images(
        read_images(spark, data_dir), IMAGE_SHAPE
    ).select(
        "image_id",
        F.array_size(pixels).cast("bigint").alias("n_rows"),
        n_values.alias("n_values"),
        reason,
        F.when(reason.isNotNull(), pixels).alias("pixels"),
    )
    published = publish_with_quarantine(
        validation_results, f"{resolve_output_dir(spark, out_dir)}/verdicts"
    )
    return published.select(
        "image_id",
        "n_rows",
        "n_values",
        F.coalesce(reason, F.lit("ok")).alias("verdict"),
    )


@job
def image_label_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-outer-join images and labels by id and report each row's match status."""
    images = read_table(spark, data_dir, "digit_images").select(
        "image_id", "split", F.lit(True).alias("has_image")
    )
    status = (
        F.when(F.col("has_image").isNull(), "no_image")
        .when(~F.col("has_label"), "no_label")
        .when(~has_valid_label(), "bad_label")
        .otherwise("paired")
    )
    joined = join_labels(
        images, read_table(spark, data_dir, "digit_labels"), "image_id", "full"
    )
    return joined.select(
        "image_id", "split", F.col("label").cast("bigint"), status.alias("status")
    )


@job
def digit_dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images, valid labels and classes in each split. No pixels are read."""
    images, labels = (
        read_table(spark, data_dir, name) for name in ("digit_images", "digit_labels")
    )
    joined = join_labels(images, labels.filter(has_valid_label()), "image_id", "left")
    return dataset_shape(joined, ["split"], F.col("label")).withColumnRenamed(
        "n_rows", "n_images"
    )


@job
def digit_example_table_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw images and labels to normalised vectors with one-hot targets, for any trainer to read.

    Writes ``examples`` partitioned by split, and quarantines all other images. Quarantined rows keep
    their ``raw_split``, plus ``features`` if the image is well-formed or ``raw_pixels`` otherwise.
    Pixels stay packed during the label join and are unpacked to vectors afterwards.
    """
    images = pack_images(read_images(spark, data_dir).drop("site_id"), IMAGE_SHAPE)
    is_example = F.col("reason").isNull()
    examples = _join_and_validate_labels(images, data_dir).select(
        "image_id",
        # Invalid split values must not create partition directories.
        F.when(is_example, F.col("split")).otherwise("none").alias("split"),
        F.col("label").cast("bigint"),
        rescale_tensor(unpack_pixels(F.col("pixels"), N_PIXELS)).alias("features"),
        F.when(is_example, one_hot_label(F.col("label"), N_DIGITS)).alias("target"),
        "reason",
        F.when(~is_example, F.col("split")).alias("raw_split"),
        "raw_pixels",
    )
    published = publish_with_quarantine(
        examples, f"{resolve_output_dir(spark, out_dir)}/examples", ["split"]
    )
    return accepted(published).drop("raw_split", "raw_pixels")


def _read_training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "digit_images")
        .filter(F.col("split") == "train")
        .select("image_id")
    )


@job
def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which 10% of the training images the digit classifier holds out for validation."""
    ids = validation_split(
        _read_training_ids(spark, data_dir),
        ["image_id"],
        ARRAY_CLASSIFIER.validation_fraction,
    )
    return ids.select(
        "image_id",
        F.when(F.col("held_out"), "validation").otherwise("fit").alias("role"),
    )


@job
def minibatch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the training images across two workers and reshuffle each shard into mini-batches every epoch."""
    spec = ARRAY_CLASSIFIER
    ids = _read_training_ids(spark, data_dir)
    batches = assign_minibatches(
        ids, ["image_id"], spec.min_shards, spec.batch_size, spec.epochs
    )
    return batches.select("image_id", "epoch", F.col("shard").alias("worker"), "batch")
