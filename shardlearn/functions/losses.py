"""Per-row loss functions that compare a score vector with a class index."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardlearn.settings import SCORE_EPSILON


def _clip_score(score: Column) -> Column:
    score = score.cast("double")
    low, high = SCORE_EPSILON, 1 - SCORE_EPSILON
    return F.when(score < low, low).when(score > high, high).otherwise(score)


def _mean_over_classes(
    scores: Column, loss_fn: Callable[[Column, Column], Column]
) -> Column:
    total = F.aggregate(
        F.transform(scores, loss_fn), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.try_divide(total, F.size(scores))


def categorical_cross_entropy(scores: Column, label: Column) -> Column:
    """Return the negative log of the true class's score."""
    return -F.ln(_clip_score(F.get(scores, label.cast("int"))))


def binary_cross_entropy(scores: Column, label: Column) -> Column:
    """Return the binary cross-entropy against the one-hot label, averaged over the outputs."""

    def class_loss(score: Column, class_index: Column) -> Column:
        score = _clip_score(score)
        return -F.ln(
            F.when(class_index == label, score).when(class_index != label, 1 - score)
        )

    return _mean_over_classes(scores, class_loss)


def squared_error(scores: Column, label: Column) -> Column:
    """Return the squared error against the one-hot label, averaged over the outputs."""

    def class_loss(score: Column, class_index: Column) -> Column:
        error = score.cast("double") - (class_index == label).cast("double")
        return error * error

    return _mean_over_classes(scores, class_loss)
