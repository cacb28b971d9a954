"""Evaluation metrics for logged classifier scores, per run and split.

A row is *evaluable* if it has ``n_classes`` finite scores and its label is one of those classes.
Duplicate rows count once; deduplication runs after each row has been reduced to a few scalars.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.vectors import argmax, is_valid_vector
from shardlearn.operators import metrics
from shardlearn.sources.tables import read_table

RUN_SPLIT_KEY = ["run_id", "split"]


def has_valid_scores() -> Column:
    """Check that the row has one finite score for each class."""
    return is_valid_vector(F.col("scores"), F.col("n_classes"))


def is_evaluable() -> Column:
    """Check that the row has valid scores and an in-range label."""
    return (
        has_valid_scores()
        & (F.col("label") >= 0)
        & (F.col("label") < F.col("n_classes"))
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated labels and predictions; ``prediction`` is null for rows that are not evaluable."""
    prediction = F.when(is_evaluable(), argmax(F.col("scores"))).alias("prediction")
    score_log = read_table(spark, data_dir, "score_log")
    return score_log.select(
        *RUN_SPLIT_KEY, "example_id", F.col("label").cast("bigint"), prediction
    ).distinct()


@job
def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and top score of each logged score vector; null if the vector is invalid."""
    is_valid = has_valid_scores()
    scores = F.col("scores")
    return (
        read_table(spark, data_dir, "score_log")
        .groupBy("run_id", "example_id")
        .agg(
            F.max(F.when(is_valid, argmax(scores))).alias("prediction"),
            F.max(F.when(is_valid, F.array_max(scores)))
            .cast("double")
            .alias("top_score"),
        )
    )


@job
def loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the categorical, binary and squared loss of each run and split."""
    evaluable_df = read_table(spark, data_dir, "score_log").filter(is_evaluable())
    return metrics.evaluate_loss(
        evaluable_df, by=RUN_SPLIT_KEY, once_per=["example_id"]
    )


@job
def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the number of skipped rows for each run and split."""
    return metrics.accuracy(_read_predictions(spark, data_dir), RUN_SPLIT_KEY)


@job
def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall for each run and split."""
    return metrics.class_metrics(_read_predictions(spark, data_dir), RUN_SPLIT_KEY)


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and split, filling empty cells with zero."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), RUN_SPLIT_KEY)
