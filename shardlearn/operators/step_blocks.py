"""Partition a step log by *block*: a fixed-size range of consecutive ``seq`` values for one agent.

A block contains all duplicates of its steps and is large enough to amortize copying the agent's network,
so deduplication and scoring share one shuffle. A long log is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.partitioning import get_shuffle_partitions
from shardlearn.sources.storage import materialize

BLOCK_KEY = ["agent_id", "_block"]

# Tasks sort before deduplication and may sort twice, so give each a third of the usual row count.
_TASKS_PER_PARTITION = 3

# A block is skewed if it exceeds this row count and most of its rows are duplicates.
_SKEW_THRESHOLD_ROWS = 4096

# Maximum number of skewed block keys to broadcast (16 bytes each), largest blocks first.
_MAX_CROWDED = 10_000


class StepBlocks:
    """The partitioning of a step log into blocks of ``2 ** shift`` steps.

    ``summary`` has one row per block with ``n_rows``, ``n_steps`` (an upper bound on distinct steps)
    and any additional ``aggregates``. Computing it does not read the state column.
    """

    def __init__(self, steps: DataFrame, shift: int, *aggregates: Column):
        self.shift = shift
        self.n_partitions = _TASKS_PER_PARTITION * get_shuffle_partitions(steps)
        n_rows = F.count("*")
        n_steps = F.least(n_rows, F.max("seq") - F.min("seq") + 1)
        blocks = steps.withColumn("_block", self.block_of("seq")).groupBy(*BLOCK_KEY)
        self.summary = materialize(
            blocks.agg(n_rows.alias("n_rows"), n_steps.alias("n_steps"), *aggregates)
        )

    def block_of(self, seq: Column | str) -> Column:
        """Return the block index for ``seq``."""
        return F.shiftright(seq, self.shift)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by block key. Spark skips the shuffle if the input already has this partitioning."""
        return df.repartition(self.n_partitions, *BLOCK_KEY)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``seq`` falls in a skewed block and all remaining rows."""
        skewed = self.summary.filter(
            F.col("n_rows")
            > F.greatest(2 * F.col("n_steps"), F.lit(_SKEW_THRESHOLD_ROWS))
        )
        largest = skewed.orderBy(F.desc("n_rows"), *BLOCK_KEY).limit(_MAX_CROWDED)
        skewed_keys = F.broadcast(
            largest.selectExpr("agent_id AS _crowded_agent", "_block AS _crowded_block")
        )
        is_skewed = (F.col("agent_id") == F.col("_crowded_agent")) & (
            self.block_of("seq") == F.col("_crowded_block")
        )
        return df.join(skewed_keys, is_skewed, "left_semi"), df.join(
            skewed_keys, is_skewed, "left_anti"
        )
