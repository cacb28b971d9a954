"""Order-dependent operators that stay parallel on skewed data.

A window partitioned by group key processes each group in a single task. These operators split the
ordered rows into blocks, process each block independently, and propagate only one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_bits
from shardlearn.operators.partitioning import get_shuffle_partitions
from shardlearn.sources.storage import materialize

# Cap the slice count because tables with one row per slice are broadcast or processed in a single task.
MAX_SLICES = 1 << 14

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add the named running sums and maxima within each ``keys`` group, excluding the current row.

    Rows are ordered by ``blocks``, nested from coarse to fine, and then by ``order_by``. Key and block
    columns must be non-null, and ``blocks`` may be empty only if every group is known to be small.
    With no preceding rows, sums are 0 and maxima are null. Rows are shuffled once, but ``df`` is
    re-read for each block level, so it should be cheap to recompute.
    """
    sums, maxima, partition_cols = sums or {}, maxima or {}, [*keys, *blocks]
    aggs = {name: F.sum(value) for name, value in sums.items()}
    aggs |= {name: F.max(value) for name, value in maxima.items()}
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if descending else F.asc, order_by)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    block_aggs = {name: agg.over(preceding_window) for name, agg in aggs.items()}
    partial_df = df.withColumns(
        block_aggs | {name: F.zeroifnull(block_aggs[name]) for name in sums}
    )
    if not blocks:
        return partial_df

    prefix_cols = {name: f"_carried_{name}" for name in aggs}
    prefix_df = with_running_aggregates(
        df.groupBy(*partition_cols).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        ),
        keys,
        blocks[:-1],
        blocks[-1:],
        sums={prefix_cols[name]: F.col(name) for name in sums},
        maxima={prefix_cols[name]: F.col(name) for name in maxima},
        descending=descending,
    )
    totals = {name: F.col(name) + F.col(prefix_cols[name]) for name in sums}
    totals |= {name: F.greatest(name, prefix_cols[name]) for name in maxima}
    return (
        partial_df.join(prefix_df.drop(*aggs), partition_cols)
        .withColumns(totals)
        .drop(*prefix_cols.values())
    )


def with_random_position(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add ``position``, each row's zero-based index in a seeded random permutation of its group.

    Rows are ordered by a hash of ``id_cols``. Its leading bits define evenly sized blocks, so the
    ordering needs no sampling pass and is independent of the number of blocks.
    """
    row_hash = random_bits(seed, salt, *keys, *id_cols)
    block_bits = min(get_shuffle_partitions(df), MAX_SLICES).bit_length() + 3
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_block": F.shiftright(row_hash, 64 - block_bits)}
    )
    ranked_df = with_running_aggregates(
        hashed_df, keys, ["_block"], ["_ticket", *id_cols], sums={"position": F.lit(1)}
    )
    return ranked_df.select(*df.columns, "position")


def sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], at_most: int = MAX_SLICES
) -> DataFrame:
    """Sort into balanced range partitions, adding the partition ID ``_slice`` and the row's ``_offset`` within it.

    Use this when the sort order has no natural blocks. Spark resamples the range boundaries on each
    evaluation, so the result is materialized to ensure all consumers see the same slices.
    """
    n_slices = min(get_shuffle_partitions(df), at_most, MAX_SLICES)
    sorted_df = df.repartitionByRange(n_slices, *order_by).sortWithinPartitions(
        *order_by
    )
    offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)
    return materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_offset": offset})
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add each row's zero-based rank within its group. The ordering must have no ties."""
    sorted_df = sort_into_slices(df, [*keys, *order_by])
    return with_running_aggregates(
        sorted_df, keys, ["_slice"], ["_offset"], sums={rank_col: F.lit(1)}
    ).select(*df.columns, rank_col)


def newest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``version_cols``. Partial aggregation drops older rows before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    return (
        df.groupBy(*keys).agg(latest_record.alias("_newest")).select(*keys, "_newest.*")
    )
