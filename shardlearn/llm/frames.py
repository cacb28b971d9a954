"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.draws import uniform
from shardlearn.operators.partitioning import input_bytes
from shardlearn.sources.storage import materialize

BROADCAST_BYTES = 16 << 20

_SMALL_TASK_BYTES = 1 << 20
_FULL_TASK_BYTES = 4 << 20


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls become empty strings) and ``extra_cols``, repartitioning small inputs."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            text.alias("text"),
            *extra_cols
        )
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table so small that it may be a single row group. Larger tables are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    if _SMALL_TASK_BYTES < size_bytes < n_cores * _FULL_TASK_BYTES:
        return df.repartition(min(n_cores, math.ceil(size_bytes / _SMALL_TASK_BYTES)))
    return df


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, clean up its shuffle dependencies and reset its size estimate.

    A checkpoint inherits its plan's estimate, which every join multiplies. In a loop the estimate soon
    has so many digits that query planning stalls.
    """
    spark, source_df = df.sparkSession, df.select("*")
    checkpointed_jdf = materialize(source_df)._jdf
    source_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    rdd = checkpointed_jdf.queryExecution().analyzed().rdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpointed_jdf.schema(), False
        ),
        spark,
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame of string and fixed-width columns to compute its size in bytes."""
    string_bytes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    fixed_bytes = F.lit(8 * len(df.columns) + 16).cast("bigint")
    return df.agg(F.zeroifnull(F.sum(sum(string_bytes, fixed_bytes)))).first()[0]


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its size is at most ``BROADCAST_BYTES``.

    A larger one gets a sort-merge join hint. Both sides of that join are then plain shuffles,
    which lets adaptive query execution split a skewed key across many tasks.
    """
    return (
        F.broadcast(df)
        if measure_size_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def hash_sample(df: DataFrame, key: str, size: int, salt: str) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of a unique ``key``, prefiltering to about twice that many."""
    key_hash = uniform(0, salt, key)
    fraction = (2 * size + 64) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash, key).limit(size)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded``, preserving all columns."""
    excluded_ids = with_join_hint(
        checkpoint_and_reset_stats(
            excluded.select(F.col("doc_id").alias("unwanted_id")).distinct()
        )
    )
    return docs.filter("doc_id is not null").join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )
