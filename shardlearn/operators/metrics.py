"""Evaluation metrics, grouped by the ``by`` columns. Null grouping values form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.losses import (
    binary_cross_entropy,
    categorical_cross_entropy,
    squared_error,
)

LOSSES = {
    "categorical_loss": categorical_cross_entropy,
    "binary_loss": binary_cross_entropy,
    "squared_loss": squared_error,
}


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def evaluate_loss(
    df: DataFrame,
    losses: Sequence[str] = tuple(LOSSES),
    by: Sequence[str] = (),
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count ``n`` and the mean of each named loss between ``scores`` and ``label``.

    If ``once_per`` is given, each group is deduplicated on those columns. Only keys and losses are shuffled.
    """
    scores, label = F.col("scores"), F.col("label")
    losses_df = df.select(
        *by, *once_per, *(LOSSES[name](scores, label).alias(name) for name in losses)
    )
    if once_per:
        losses_df = losses_df.dropDuplicates([*by, *once_per])
    return losses_df.groupBy(*by).agg(
        F.count("*").alias("n"), *(F.avg(name).alias(name) for name in losses)
    )


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy``. Rows with a null label or prediction count as ``n_skipped``."""
    is_correct = F.col(label) == F.col(prediction)
    n = F.count(is_correct)
    n_correct = F.count_if(is_correct)
    return df.groupBy(*by).agg(
        n.alias("n"),
        (F.count("*") - n).alias("n_skipped"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n).alias("accuracy"),
    )


def confusion_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return the row count ``n`` for each observed (label, prediction) pair."""
    # Drop nulls after aggregating: filtering on the prediction would make Spark run inference twice.
    n = F.count(F.col(label) == F.col(prediction))
    return df.groupBy(*by, label, prediction).agg(n.alias("n")).filter(F.col("n") > 0)


def class_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute counts, ``precision`` and ``recall`` for each ``class_id`` observed as a label or prediction."""
    confusion_df = confusion_counts(df, by, label, prediction)
    exploded_df = confusion_df.withColumn(
        "class_id", F.explode(F.array_distinct(F.array(label, prediction)))
    )
    is_actual = F.col("class_id") == F.col(label)
    is_predicted = F.col("class_id") == F.col(prediction)
    class_counts_df = exploded_df.groupBy(*by, "class_id").agg(
        _count_where(is_actual).alias("n_true"),
        _count_where(is_predicted).alias("n_predicted"),
        _count_where(is_actual & is_predicted).alias("n_correct"),
    )
    return class_counts_df.withColumns(
        {
            "precision": F.try_divide("n_correct", "n_predicted"),
            "recall": F.try_divide("n_correct", "n_true"),
        }
    )


def confusion_matrix(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return the count ``n`` for every combination of a group's observed labels and predictions, including zeros.

    Zero cells are derived from the aggregated counts, so their number depends only on the classes.
    """
    confusion_df = confusion_counts(df, by, label, prediction)
    by_label_df = confusion_df.groupBy(*by, label).agg(
        F.map_from_entries(F.collect_list(F.struct(prediction, "n"))).alias("counts")
    )
    matrices_df = by_label_df.groupBy(*by).agg(
        F.collect_list(F.struct(label, "counts")).alias("rows"),
        F.array_distinct(F.flatten(F.collect_list(F.map_keys("counts")))).alias(
            "predictions"
        ),
    )
    return (
        matrices_df.select(*by, "predictions", F.inline("rows"))
        .withColumn(prediction, F.explode("predictions"))
        .select(
            *by,
            label,
            prediction,
            F.zeroifnull(F.try_element_at("counts", prediction)).alias("n"),
        )
    )


def crosstab(
    df: DataFrame,
    classes: Sequence[int],
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Pivot the confusion matrix to one row per label and one ``predicted_<class>`` column per class."""
    confusion_df = confusion_counts(df, by, label, prediction)
    pivot_cols = (
        _count_where(F.col(prediction) == class_id).alias(f"predicted_{class_id}")
        for class_id in classes
    )
    return confusion_df.groupBy(*by, label).agg(*pivot_cols)


def split_report(
    predictions_df: DataFrame, n_classes: int, splits: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Return the full confusion matrix of ``label_index`` and ``prediction`` for each ``split``.

    Each row also includes its split's ``accuracy``, ``precision_class1`` and ``recall_class1``.
    """
    zeros_df = predictions_df.sparkSession.range(n_classes * n_classes).select(
        F.explode(F.lit(list(splits))).alias("split"),
        F.expr(f"id div {n_classes:d}").alias("label_index"),
        (F.col("id") % n_classes).alias("prediction"),
        F.lit(0).alias("n"),
    )
    counts_df = confusion_counts(predictions_df, ["split"], "label_index")
    matrix_df = (
        counts_df.unionByName(zeros_df)
        .groupBy("split", "label_index", "prediction")
        .agg(F.sum("n").alias("n"))
    )

    def conditional_rate(event: Column, condition: Column) -> Column:
        window = Window.partitionBy("split")
        return F.try_divide(
            _count_where(event & condition).over(window),
            _count_where(condition).over(window),
        )

    is_correct = F.col("label_index") == F.col("prediction")
    return matrix_df.withColumns(
        {
            "accuracy": conditional_rate(is_correct, F.lit(True)),
            "precision_class1": conditional_rate(is_correct, F.col("prediction") == 1),
            "recall_class1": conditional_rate(is_correct, F.col("label_index") == 1),
        }
    )
