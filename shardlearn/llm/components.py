"""Connected components of a graph stored as a DataFrame of edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import checkpoint_and_reset_stats


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component.

    Each iteration links nodes to their smallest neighbour and contracts the resulting trees to single
    nodes, so the number of iterations is logarithmic in the component size. Minima are aggregated
    before the shuffle and every iteration is checkpointed.
    """
    edges = _distinct_edges(df, src_col, dst_col)
    forests = []
    while not edges.isEmpty():
        forest = _compress_paths(
            checkpoint_and_reset_stats(
                edges.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        edges = _distinct_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "node", forest), "root", forest
            ),
            "node",
            "root",
        )
        forests.append(forest)
    if len(forests) > 1:
        return _compress_paths(reduce(lambda left, right: left.union(right), forests))
    return forests[0] if forests else edges


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented_edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return checkpoint_and_reset_stats(oriented_edges.filter("node != root").distinct())


def _replace_with_parents(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any, and flag the updated rows in ``moved``."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("target"))
    updates = {
        column: F.coalesce("target", column),
        "moved": F.col("target").isNotNull(),
    }
    return df.join(parents, column, "left").withColumns(updates).drop("target")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which doubles the distance covered with each join."""
    while True:
        updated_forest = checkpoint_and_reset_stats(
            _replace_with_parents(forest, "root", forest)
        )
        forest = updated_forest.select("node", "root")
        if updated_forest.filter("moved").isEmpty():
            return forest
