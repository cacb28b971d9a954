"""Near-duplicate detection using an exact Jaccard self-join of word shingles on PartEnum signatures.

Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set of
distinct ``width``-word shingles; a shorter text is a single shingle. No similar pair is missed, and
every match is verified on the full sets. Shingles and sets are compared as 64-bit hashes.

The operators read ``doc_id`` and ``text``. Null or blank texts have no shingles and match nothing.
Rows with a null id are dropped. Rows that share an id are treated as one document with the matches
of all their texts. Long texts are not truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm import jaccard_candidates as candidates
from shardlearn.llm.components import connected_components
from shardlearn.llm.frames import (
    with_join_hint,
    checkpoint_and_reset_stats,
    select_texts,
    exclude_documents,
)
from shardlearn.llm.jaccard_candidates import get_shingles
from shardlearn.llm.kernels.partenum import PartEnum, overlaps, spanning_forest

# Each task compares a block with its candidate blocks. These are the approximate size limits for either side.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Documents are connected if their similarity is at least ``threshold``. Each set is first compared
    with one anchor, the representative of one of its buckets. Sets that match the same anchor are
    already connected and are never compared with each other, so a large near-duplicate cluster costs
    one comparison per member. All other candidate pairs that share a bucket are compared in blocks.
    """
    scheme = PartEnum(Fraction(str(threshold)))
    doc_stats, distinct_sets, candidate_sets, buckets = _find_candidates(
        docs, scheme, width
    )
    anchor_groups = _compare_with_anchors(
        candidate_sets, buckets.drop("buckets"), scheme
    )
    id_cols = ["doc_id", "other_id"]
    block_edges = _compare_blocks(
        candidate_sets, buckets, anchor_groups, scheme, every_link=False
    )
    edges = (
        _find_exact_duplicates(doc_stats, distinct_sets)
        .union(anchor_groups.filter("joined").select(*id_cols))
        .union(block_edges.select(*id_cols))
    )
    components = connected_components(edges, *id_cols).withColumnRenamed(
        "node", "doc_id"
    )
    labeled_docs = doc_stats.join(with_join_hint(components), "doc_id", "left")
    return labeled_docs.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def similar_pairs(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return all similar pairs as ``doc_id``, ``other_id`` and ``similarity``, with ``doc_id < other_id``.

    Documents with identical sets are represented by their smallest id: the others are paired only
    with it, at similarity 1. The output is quadratic in the size of a near-duplicate cluster.
    """
    scheme = PartEnum(Fraction(str(threshold)))
    doc_stats, distinct_sets, candidate_sets, buckets = _find_candidates(
        docs, scheme, width
    )
    set_sizes = distinct_sets.select(
        "set_id", "n_shingles", F.lit(False).alias("joined")
    )
    anchor_groups = checkpoint_and_reset_stats(
        buckets.drop("buckets").join(set_sizes, "set_id")
    )
    edges = _compare_blocks(
        candidate_sets, buckets, anchor_groups, scheme, every_link=True
    )
    id_cols = ["doc_id", "other_id"]
    near_pairs = edges.select(
        F.least(*id_cols).alias("doc_id"),
        F.greatest(*id_cols).alias("other_id"),
        "similarity",
    )
    exact_pairs = (
        _find_exact_duplicates(doc_stats, distinct_sets)
        .distinct()
        .withColumn("similarity", F.lit(1.0))
    )
    return near_pairs.union(exact_pairs).filter("doc_id < other_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share an id, all are dropped when any of them duplicates a smaller id. Otherwise
    the row whose text sorts first is kept.
    """
    groups = near_duplicate_groups(docs, threshold, width)
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.min("component_id").alias("first_id")
    )
    duplicates = checkpoint_and_reset_stats(
        id_stats.filter("n_rows > 1 or first_id < doc_id")
    )
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("first_id = doc_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.join(with_join_hint(repeated_ids), "doc_id", "left_semi")
    deduped = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct(F.isnull("text"), "text")).alias("row")
    )
    return unique_docs.unionByName(deduped.select("row.*"))


def _find_candidates(
    docs: DataFrame, scheme: PartEnum, width: int
) -> tuple[DataFrame, ...]:
    """Return per-document set statistics, the distinct sets, the candidate sets and their buckets."""
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    doc_stats = candidates.compute_set_stats(texts, scheme, width)
    distinct_sets = checkpoint_and_reset_stats(
        doc_stats.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles", "n_signatures", "least_shared")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )
    n_shingles = doc_stats.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    shared_counts = candidates.count_shared_signatures(texts, scheme, width, n_shingles)
    n_private = F.greatest(F.col("n_signatures") - F.col("n_shared"), F.lit(0)).alias(
        "n_private"
    )
    candidate_stats = distinct_sets.join(shared_counts, "set_id").filter(
        "n_shared >= least_shared"
    )
    candidate_sets = candidates.fetch_shingles(
        texts, candidate_stats.select("doc_id", "set_id", n_private), width
    )
    return (
        doc_stats,
        distinct_sets,
        candidate_sets,
        candidates.select_rare_signatures(candidate_sets, scheme),
    )


def _find_exact_duplicates(doc_stats: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Pair the smallest ``doc_id`` of each duplicated set with every ``other_id`` that has the same set."""
    duplicates = with_join_hint(
        distinct_sets.filter("n_copies > 1").select("set_id", "doc_id")
    )
    return (
        doc_stats.withColumnRenamed("doc_id", "other_id")
        .join(duplicates, "set_id")
        .select("doc_id", "other_id")
    )


def _compare_with_anchors(
    candidate_sets: DataFrame, anchors: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Compare each set with its anchor, adding the match flag ``joined``, the set size and both document ids."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, anchor_shingles = get_shingles(batch), get_shingles(
                batch, "anchor_shingles"
            )
            pairs = (
                (shingles.row(row), anchor_shingles.row(row))
                for row in range(len(batch))
            )
            n_common = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs],
                np.int64,
            )
            is_match = scheme.is_similar(
                n_common, shingles.sizes, anchor_shingles.sizes
            )
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, shingles.sizes, is_match],
                [*keep_cols, "n_shingles", "joined"],
            )

    keep_cols = ["set_id", "anchor", "distant", "doc_id", "other_id"]
    anchor_sets = candidate_sets.selectExpr(
        "set_id as anchor", "doc_id as other_id", "shingles as anchor_shingles"
    )
    pairs = candidate_sets.join(with_join_hint(anchors), "set_id").join(
        anchor_sets.hint("merge"), "anchor"
    )
    return checkpoint_and_reset_stats(
        pairs.mapInArrow(
            compare_batches,
            f"{pairs.select(keep_cols).schema.toDDL()}, n_shingles bigint, joined boolean",
        )
    )


def _compare_blocks(
    candidate_sets: DataFrame,
    buckets: DataFrame,
    anchor_groups: DataFrame,
    scheme: PartEnum,
    every_link: bool,
) -> DataFrame:
    """Return similar pairs from blocks that share a bucket: all if ``every_link``, else a spanning forest per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        left = tile.filter(pc.field("on_left"))
        right = tile.filter(~pc.field("on_left"))
        left_sets = get_shingles(left)
        right_sets = get_shingles(right)
        n_common = overlaps(left_sets, right_sets)
        unique_pair_mask = (
            left["set_id"].to_numpy()[:, None] < right["set_id"].to_numpy()
        )
        unique_pair_mask |= right["block"].to_numpy() != right["left"].to_numpy()
        adjacency = unique_pair_mask & scheme.is_similar(
            n_common, left_sets.sizes[:, None], right_sets.sizes
        )
        row, column = np.nonzero(
            adjacency if every_link else spanning_forest(adjacency)
        )
        similarity = n_common[row, column] / (
            left_sets.sizes[row] + right_sets.sizes[column] - n_common[row, column]
        )
        pair_ids = {
            "doc_id": left["doc_id"].take(row),
            "other_id": right["doc_id"].take(column),
        }
        return pa.table(pair_ids | {"similarity": similarity})

    blocks = with_join_hint(_assign_blocks(anchor_groups))
    assigned_sets = buckets.select("set_id", "buckets").join(blocks, "set_id")
    block_signatures = assigned_sets.select(
        F.explode("buckets").alias("signature"), *blocks.columns[1:]
    )
    tiles = _tiles(
        _find_candidate_block_pairs(
            checkpoint_and_reset_stats(block_signatures.distinct())
        )
    )
    rows = candidate_sets.join(blocks.select("set_id", "block"), "set_id").join(
        tiles.hint("merge"), "block"
    )
    return rows.groupBy("left", "batch").applyInArrow(
        compare_tile, "doc_id bigint, other_id bigint, similarity double"
    )


def _assign_blocks(anchor_groups: DataFrame) -> DataFrame:
    """Group sets by anchor and outcome (``team``), then hash each into a ``block`` with fill ratio ``full``."""
    load = F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES
    ).alias("needed")
    keys = ["anchor", "joined", "distant"]
    with_load = anchor_groups.join(
        with_join_hint(
            checkpoint_and_reset_stats(anchor_groups.groupBy(keys).agg(load))
        ),
        keys,
    )
    group_id = F.xxhash64(*keys)
    n_blocks = F.ceil("needed")
    block_cols = {
        "team": group_id,
        "block": F.xxhash64(group_id, F.pmod("set_id", n_blocks)),
        "full": F.col("needed") / n_blocks,
    }
    return checkpoint_and_reset_stats(
        with_load.withColumns(block_cols).select(
            "set_id", "joined", "distant", *block_cols
        )
    )


def _find_candidate_block_pairs(signatures: DataFrame) -> DataFrame:
    """Pair blocks that share a bucket and are not known to be connected, with the larger block as ``left``.

    Blocks are joined to anchor groups first, to avoid a quadratic self-join within a ``joined`` or ``distant`` group.
    """
    signatures = signatures.withColumn("block", F.struct("full", "block"))
    groups = signatures.selectExpr(
        "signature", "team as other_team", "distant as other_distant"
    ).distinct()
    bucket_matches = signatures.join(groups.hint("merge"), "signature").filter(
        "not (distant and other_distant)"
    )
    unresolved = bucket_matches.filter(
        "team < other_team or (team = other_team and not joined)"
    )
    other_blocks = signatures.select(
        "signature", F.col("team").alias("other_team"), F.col("block").alias("other")
    )
    pairs = unresolved.join(other_blocks.hint("merge"), ["signature", "other_team"])
    ordered_pairs = pairs.selectExpr(
        "greatest(block, other).block as left", "least(block, other) as partner"
    )
    return checkpoint_and_reset_stats(
        ordered_pairs.select("left", "partner.*").distinct()
    )


def _tiles(pairs: DataFrame) -> DataFrame:
    """Assign each ``block`` to its tiles. Small right blocks share a ``batch`` to reuse one copy of the left block."""
    counts = pairs.groupBy("left").agg(
        F.ceil(F.sum(F.col("full").cast("decimal(18, 6)"))).alias("n_batches")
    )
    batch = F.pmod("block", F.col("n_batches").cast("bigint")).alias("batch")
    pairs_with_counts = pairs.join(
        with_join_hint(checkpoint_and_reset_stats(counts)), "left"
    )
    right_blocks = pairs_with_counts.select(
        "left", batch, "block", F.lit(False).alias("on_left")
    )
    return right_blocks.union(
        right_blocks.select("left", "batch", "left", F.lit(True)).distinct()
    )
