"""Deterministic shuffling, splitting and batching, independent of partitioning and row order.

``key`` lists the columns that uniquely identify a row. Every random value is a hash of these columns and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_below, uniform
from shardlearn.operators.ordering import with_random_position
from shardlearn.settings import DEFAULT_SEED


def shuffle_rows(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, a random permutation of 0 to n - 1."""
    return with_random_position(df, [], key, seed, "shuffle")


def train_test_split(
    df: DataFrame,
    key: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, either ``train`` or ``test``. Assignments remain stable as the table grows."""
    is_train = uniform(seed, "split", *key) < train_fraction
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def validation_split(
    df: DataFrame, key: Sequence[str], fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``held_out``, which flags the validation rows excluded from training in every epoch."""
    return df.withColumn("held_out", uniform(seed, "validation", *key) < fraction)


def assign_shards(
    df: DataFrame, key: Sequence[str], n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shard``, the ID of the worker that trains on the row."""
    return df.withColumn("shard", random_below(n_shards, seed, "shard", *key))


def assign_minibatches(
    df: DataFrame,
    key: Sequence[str],
    n_shards: int,
    batch_size: int,
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate each row per ``epoch`` (starting at 1), with a fixed ``shard`` and a ``batch`` reassigned each epoch.

    Batches are numbered from 0 within each shard and epoch. Only the last may be smaller than ``batch_size``.
    """
    epoch = F.explode(
        F.sequence(F.lit(1), F.lit(epochs), F.lit(1)).cast("array<bigint>")
    )
    replicated_df = assign_shards(df, key, n_shards, seed).withColumn("epoch", epoch)
    shuffled_df = with_random_position(
        replicated_df, ["epoch", "shard"], key, seed, "batch"
    )
    return shuffled_df.withColumn("batch", F.expr(f"position div {batch_size:d}")).drop(
        "position"
    )
