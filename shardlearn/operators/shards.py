"""Shard and pack training examples, and aggregate task results.

Training requires examples with ``shard`` and ``held_out`` columns. Each shard's rows must be
contiguous within a single partition and sorted in training order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_bits
from shardlearn.kernels.arrow import rebatch, split_batches_by_key
from shardlearn.operators.sampling import assign_shards, validation_split
from shardlearn.settings import TrainingSpec

# Past this shard count, grow shards instead of adding more: averaging fewer, longer passes learns more per epoch.
# Add shards again once they reach ROWS_PER_TASK, since a task holds a shard's packed rows in memory to reshuffle them.
PREFERRED_SHARDS = 1_024
ROWS_PER_TASK = 250_000

# Cap shuffle partitions to limit fragmentation. Above this limit, each task processes multiple shards.
MAX_TASKS = 65_536

# Maximum rows per cached block. Does not affect training results.
MAX_BLOCK_ROWS = 16_384

# Maximum bytes of task results that a single task or the driver aggregates at once.
MAX_SUM_BYTES = 64 << 20

SUMS_SCHEMA = "source bigint, sums binary"


def shard_count(n_rows: int, spec: TrainingSpec) -> int:
    """Return the shard count for ``n_rows``. Ignores cluster size so results are reproducible across clusters."""
    if spec.n_shards:
        return spec.n_shards
    # Shard assignment is random; a margin of five standard deviations keeps each shard above the minimum size.
    max_shards = int(
        n_rows / (spec.min_shard_rows + 5 * math.sqrt(spec.min_shard_rows))
    )
    return max(
        spec.min_shards,
        min(max_shards, max(PREFERRED_SHARDS, math.ceil(n_rows / ROWS_PER_TASK))),
    )


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count that keeps tasks short, using a multiple of the core count to avoid idle cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, min(cores * math.ceil(n_rows / (cores * ROWS_PER_TASK)), MAX_TASKS)
    )


def repartition_evenly(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` so that uneven file splits do not skew every subsequent pass."""
    return df.repartition(compute_task_count(df.sparkSession, df.count()), *key)


def assign_random_shards(
    examples: DataFrame, key: Sequence[str], spec: TrainingSpec
) -> DataFrame:
    """Flag the validation rows and randomly assign all rows to evenly sized shards."""
    examples = validation_split(examples, key, spec.validation_fraction, spec.seed)
    n_rows = examples.filter(~F.col("held_out")).count()
    n_shards = shard_count(n_rows, spec)
    n_tasks = min(n_shards, compute_task_count(examples.sparkSession, n_rows))
    return (
        assign_shards(examples, key, n_shards, spec.seed)
        .repartitionById(n_tasks, F.col("shard").cast("int"))
        .sortWithinPartitions(
            "shard", "held_out", random_bits(spec.seed, "order", *key), *key
        )
    )


def keep_existing_partitions(examples: DataFrame) -> DataFrame:
    """Assign all rows to one training shard without a shuffle, which is sufficient for full-batch gradients."""
    return examples.withColumns({"shard": F.lit(0), "held_out": F.lit(False)})


def pack_blocks(
    examples: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *hash_cols: Column | str,
) -> DataFrame:
    """Serialize consecutive rows with equal ``keys`` into Arrow blocks, as ``(*keys, part, n_rows, digest, block)``.

    Packing avoids per-row conversion in each epoch. ``part`` is the block's index within its group, and
    ``digest`` is the sum of the per-row hashes of ``columns`` and ``hash_cols``.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_batches_by_key(batches, keys), itemgetter(0)):
            for part, batch in enumerate(
                rebatch((chunk for _, chunk in group), MAX_BLOCK_ROWS)
            ):
                block = batch.select(list(columns))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_batch(block)
                packed = {
                    "part": [part],
                    "n_rows": [len(block)],
                    "digest": [batch["_digest"].to_numpy().sum()],
                }
                packed["block"] = [sink.getvalue().to_pybytes()]
                yield pa.record_batch({key: batch[key][:1] for key in keys} | packed)

    schema = f"{examples.select(*keys).schema.toDDL()}, part bigint, n_rows bigint, digest bigint, block binary"
    return examples.select(
        *keys, *columns, F.xxhash64(*columns, *hash_cols).alias("_digest")
    ).mapInArrow(pack_partition, schema)


class Census(NamedTuple):
    """Row count, shard count and checksum of packed blocks. ``digest`` is independent of row and block order."""

    n_rows: int
    n_shards: int
    digest: int

    @classmethod
    def of(cls, blocks: DataFrame) -> "Census":
        """Summarize blocks with ``shard`` and ``held_out`` columns. Only shards with training rows are counted."""
        n_shards = F.count_distinct(F.when(~F.col("held_out"), F.col("shard")))
        totals = blocks.agg(
            F.sum("n_rows"), n_shards, F.sum(F.col("digest").cast("decimal(28)"))
        ).first()
        return cls(*(int(total or 0) % 2**64 for total in totals))


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, one at a time. Runs on executors and is intended for a few large rows, such as blocks."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def unpack_blocks(blocks: Iterable[dict]) -> pa.RecordBatch:
    """Deserialize blocks from ``pack_blocks`` into a single record batch. Runs on executors."""
    return pa.concat_batches(
        [pa.ipc.open_stream(block["block"]).read_next_batch() for block in blocks]
    )


def sum_vectors(
    vectors: DataFrame, n_sources: int, length: int, max_bytes: int = MAX_SUM_BYTES
) -> np.ndarray:
    """Sum ``SUMS_SCHEMA`` rows, each holding a vector of doubles and a ``source`` ID below ``n_sources``.

    Uses tree aggregation on the executors while the combined size exceeds ``max_bytes``. Vectors are
    always added in ``source`` order, so floating-point rounding does not depend on task timing.
    """

    def sum_in_source_order(table: pa.Table) -> np.ndarray:
        total = np.zeros(length)
        for index in np.argsort(table["source"].to_numpy()):
            total += np.frombuffer(table["sums"][int(index)].as_buffer())
        return total

    def sum_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table(
            {"source": [key[0].as_py()], "sums": [sum_in_source_order(table).tobytes()]}
        )

    fan_in = max(max_bytes // (8 * length), 2)
    while n_sources > fan_in:
        groups = vectors.withColumn("parent", F.expr(f"source div {fan_in}")).groupBy(
            "parent"
        )
        vectors = groups.applyInArrow(sum_group, SUMS_SCHEMA)
        n_sources = math.ceil(n_sources / fan_in)
    return sum_in_source_order(vectors.toArrow())
