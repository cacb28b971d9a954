"""Exact top-k inner-product search that prunes candidates using precomputed pivot distances.

Inputs have ``vec_id`` and ``embedding``, an array of integers or floats. Integer vectors are scored
exactly in 64 bits. A row is dropped if its id or vector is null, if the vector contains a null or
non-finite value, or if its squared norm would overflow the score type. Duplicate ids keep the
lexicographically smallest vector. Shorter vectors are zero-padded, ties go to the smaller id, and
empty input on either side gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shardlearn.kernels.arrow import to_list_array
from shardlearn.llm.frames import hash_sample, checkpoint_and_reset_stats
from shardlearn.llm.kernels.pivots import (
    find_top_k,
    compute_pivot_distances,
    select_pivots_farthest_first,
    to_block,
    to_matrix,
)

_MAX_SQUARED_NORM = {"bigint": 9e18, "double": 1e300}


@dataclass(frozen=True)
class PivotIndex:
    """Vectors and their ``distances`` to the pivots, checkpointed to shared storage."""

    rows: DataFrame
    n_rows: int
    pivots: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 32, sample_size: int = 4096
    ) -> "PivotIndex":
        """Index all ``vectors``. Pivots are chosen from a sample of ``sample_size``, which only affects speed."""
        rows = checkpoint_and_reset_stats(
            _select_valid_vectors(vectors, _score_type(vectors))
        )
        n_rows, n_dims = rows.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
        ).first()
        sample = hash_sample(rows, "vec_id", sample_size, "pivots").toArrow()
        pivots = select_pivots_farthest_first(
            to_matrix(sample["embedding"], n_dims), n_pivots
        )
        return cls(
            checkpoint_and_reset_stats(_with_pivot_distances(rows, pivots)),
            n_rows,
            pivots,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        rows_per_block: int = 4096,
        queries_per_block: int = 16384,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        ``skip_own`` excludes the row with the same id as the query. Indexed rows and queries are both
        partitioned into blocks, and each task searches one row block for one query block. The
        ``share_scored`` column is the fraction of the match's block that could not be pruned.
        """
        score_type = _score_type(self.rows)
        pivots = self.pivots
        if k < 1 or (score_type, _score_type(queries)) == ("bigint", "double"):
            raise ValueError(
                "k must be positive, and an index of integers takes only integer queries"
            )

        def search_block(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            query_block = to_block(query_table, pivots)
            index_block = to_block(index_table.sort_by("vec_id"), pivots)
            results = [
                find_top_k(query_block, query_idx, index_block, k, skip_own)
                for query_idx in range(len(query_table))
            ]
            counts = [len(ids) for ids, _, _ in results]
            columns = {
                "query_id": np.repeat(query_block.ids, counts),
                "vec_id": np.concatenate(
                    [index_block.ids[:0], *(ids for ids, _, _ in results)]
                ),
                "score": np.concatenate(
                    [
                        index_block.vectors.ravel()[:0],
                        *(scores for _, scores, _ in results),
                    ]
                ),
                "share_scored": np.repeat(
                    [n_scored / max(len(index_table), 1) for _, _, n_scored in results],
                    counts,
                ),
            }
            return pa.table(columns)

        # Truncate queries to the index dimension; extra components would only be multiplied by zero.
        valid_queries = _select_valid_vectors(queries, score_type).withColumn(
            "embedding", F.slice("embedding", 1, pivots.shape[1])
        )
        valid_queries = checkpoint_and_reset_stats(
            _with_pivot_distances(valid_queries, pivots)
        )
        grid = {
            "query_block": math.ceil(valid_queries.count() / queries_per_block),
            "block": math.ceil(self.n_rows / rows_per_block),
        }
        cells = _group_by_grid_cell(valid_queries, grid, "query_block").cogroup(
            _group_by_grid_cell(self.rows, grid, "block")
        )
        candidates = cells.applyInArrow(
            search_block,
            f"query_id bigint, vec_id bigint, score {score_type}, share_scored double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "share_scored"
        )
        return ranked.filter(F.col("rank") <= k)


def _score_type(vectors: DataFrame) -> str:
    return (
        "bigint"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )


def _select_valid_vectors(vectors: DataFrame, score_type: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{score_type}>")
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[score_type])
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield to_list_array(
                compute_pivot_distances(pivots, to_matrix(vectors, pivots.shape[1]))
            )

    return df.withColumn("distances", compute_distances("embedding"))


def _group_by_grid_cell(df: DataFrame, grid: dict[str, int], partition_axis: str):
    """Group rows by grid cell, hash-partitioning along ``partition_axis`` and replicating along the other axis."""
    for axis, n_blocks in grid.items():
        n_blocks = F.lit(max(n_blocks, 1)).cast("bigint")
        all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1))
        df = df.withColumn(
            axis,
            (
                F.pmod(F.xxhash64("vec_id"), n_blocks)
                if axis == partition_axis
                else all_blocks
            ),
        )
    return df.groupBy(*grid)
