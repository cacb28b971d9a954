"""Operations on weight tables, where each row stores one network's parameters in a ``params`` array."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.vectors import is_valid_vector
from shardlearn.kernels.network import parameter_count
from shardlearn.operators.ordering import newest


def filter_valid_weights(weights: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Keep rows whose ``params`` are all finite and have the expected length for the given layer sizes."""
    return weights.filter(is_valid_vector(F.col("params"), parameter_count(sizes)))


def filter_valid_uploads(uploads: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Keep worker uploads that have valid weights and were trained on at least one row."""
    return filter_valid_weights(uploads.filter(F.col("n_rows") > 0), sizes)


def get_latest_checkpoints(
    checkpoints: DataFrame, sizes: Sequence[int], episode: int | None = None
) -> DataFrame:
    """Return each agent's last saved valid checkpoint for ``episode``, or for its latest episode by default.

    Corrupt checkpoints are skipped, so an agent falls back to an older one.
    """
    if episode is not None:
        checkpoints = checkpoints.filter(F.col("episode") == episode)
    return newest(
        filter_valid_weights(checkpoints, sizes), ["agent_id"], ["episode", "saved_at"]
    )


def merge_weights(
    uploads: DataFrame, group_cols: Sequence[str], workers_per_row: Column | int = 1
) -> DataFrame:
    """Average ``params`` per group, weighted by ``n_rows``, and add ``n_workers`` and ``total_rows``.

    Each row represents ``workers_per_row`` workers. Vectors are partially aggregated before the shuffle,
    so groups with many workers do not cause skew.
    """
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("params")), F.col("n_rows").cast("double")
    )
    return uploads.groupBy(*group_cols).agg(
        vector_to_array(weighted_mean).alias("params"),
        F.sum(F.lit(workers_per_row)).alias("n_workers"),
        F.sum("n_rows").alias("total_rows"),
    )


def explode_weights(weights: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``params`` into one row per parameter: ``layer``, ``param`` (W or b), ``pos`` and ``value``."""
    param_structs, start = [], 1
    for layer, (n_in, n_out) in enumerate(pairwise(sizes)):
        for param, length in (("W", n_in * n_out), ("b", n_out)):
            values = F.slice("params", start, length).cast("array<double>")
            param_structs.append(
                F.struct(F.lit(layer).cast("bigint"), F.lit(param), values)
            )
            start += length
    other_cols = [column for column in weights.columns if column != "params"]
    return (
        weights.select(
            *other_cols,
            F.inline(F.array(*param_structs)).alias("layer", "param", "values")
        )
        .select(
            *other_cols, "layer", "param", F.posexplode("values").alias("pos", "value")
        )
        .withColumn("pos", F.col("pos").cast("bigint"))
    )
