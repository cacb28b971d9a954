"""Partitioning and join helpers that increase parallelism and mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_PARTITION_BYTES = 32 << 20
_STORED_RELATIONS = {"LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation"}


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the tables that ``df`` reads, from their metadata. Unknown sizes count as 0."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        int(str(leaf.stats().sizeInBytes()))
        for leaf in relations
        if leaf.nodeName() in _STORED_RELATIONS
    )
    return sum(size for size in sizes if size < 2**63 - 1)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for compute-heavy stages on ``df`` whose partitions Spark must not coalesce.

    Uses ``spark.sql.shuffle.partitions`` if it is set, and otherwise estimates the count from the input size.
    """
    spark = df.sparkSession
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    return (
        int(configured)
        if configured
        else estimate_partition_count(spark, 0 if df.isStreaming else input_bytes(df))
    )


def estimate_partition_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the partition count at one partition per 32 MB of stored input.

    The result is at least the number of cores and, on a cluster, at least ``spark.sql.shuffle.partitions``.
    """
    sc = spark.sparkContext
    min_partitions = (
        0 if sc.master.startswith("local") else int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(min_partitions, sc.defaultParallelism, -(-n_bytes // _PARTITION_BYTES))


def repartition_if_few_splits(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by ``key`` only if it has fewer input splits than half the number of cores.

    Call this before operations that cost far more per row than a shuffle. Large tables already have
    enough splits and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key) if 2 * df.rdd.getNumPartitions() < n_cores else df
    )


def replicate_per_block(
    df: DataFrame, lookup_df: DataFrame, key: str, block: Column
) -> DataFrame:
    """Replicate each row of ``lookup_df`` once per distinct ``_block`` of its key in ``df``."""
    return df.select(key, block.alias("_block")).distinct().join(lookup_df, key)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, block: Column, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join key with ``block`` to avoid skew."""
    salted_df = df.withColumn("_block", block)
    return salted_df.join(
        replicate_per_block(df, lookup_df, key, block), [key, "_block"], how
    ).drop("_block")


def join_exploded(
    df: DataFrame, exploded_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join to an exploded DataFrame; Spark would otherwise underestimate its size and broadcast it."""
    return df.join(exploded_df.hint("merge"), list(join_keys), how)
