"""Exact corpus token statistics, computed from a histogram of tokenized document lengths.

The histogram stays small at any scale: T tokens allow at most sqrt(2 T) + 1 distinct lengths. Totals,
quantiles and the tokens lost to any context limit can be derived from it without rescanning the text.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.llm.frames import select_texts
from shardlearn.llm.kernels.encoder import CHUNK_BYTES, Encoder
from shardlearn.llm.kernels.ragged import rebatch_by_text_bytes


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row's full ``text``. Null or empty text has 0 tokens."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": encoder.encode(chunk["text"]).sizes,
                }
            )

    return select_texts(docs).mapInArrow(count_tokens, "doc_id bigint, n_tokens bigint")


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``, with its document count ``n_docs``.

    ``longer_docs`` and ``longer_tokens`` are sums over all greater lengths. ``truncated_tokens`` is the
    corpus size after truncating documents to this length, and ``quantile`` is the fraction of documents
    that need no truncation. ``total_docs`` and ``total_tokens`` are the same in every row.

    All rows are counted, including duplicates and rows with a null id. Null and empty texts have length 0,
    and empty input produces an empty histogram.
    """
    counts = (
        token_lengths(docs, tokenizer_path)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    longest_first = Window.orderBy(F.desc("n_tokens"))
    windows = {
        "longer": longest_first.rowsBetween(Window.unboundedPreceding, -1),
        "total": longest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    metrics = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("n_tokens")}
    sums = {
        f"{scope}_{unit}": F.zeroifnull(F.sum(metric).over(window))
        for scope, window in windows.items()
        for unit, metric in metrics.items()
    }
    return counts.withColumns(sums).withColumns(
        {
            "truncated_tokens": F.expr(
                "total_tokens - longer_tokens + n_tokens * longer_docs"
            ),
            "quantile": F.expr("(total_docs - longer_docs) / total_docs"),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    total_docs = histogram.agg(F.zeroifnull(F.max("total_docs"))).first()[0]
    ranks = [
        math.ceil(Fraction(str(probability)) * total_docs)
        for probability in probabilities
    ]
    targets = F.arrays_zip(
        F.lit(list(map(float, probabilities))).alias("share"),
        F.lit(ranks).alias("rank"),
    )
    candidates = histogram.select("*", F.inline(targets)).filter(
        "total_docs - longer_docs >= rank"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``cut_docs``) and remaining tokens (``truncated_tokens``) per ``context_limit``.

    Both are derived from the row with the greatest length within the limit, or from the totals if there is none.
    """
    limit = F.explode(F.lit(list(limits)).cast("array<bigint>")).alias("context_limit")
    over_limit = (
        histogram.select("*", limit)
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                "min(if(n_tokens <= context_limit, longer_docs, total_docs)) as cut_docs"
            ),
            F.expr(
                "min(if(n_tokens <= context_limit, longer_tokens, total_tokens)) as their_tokens"
            ),
        )
    )
    return over_limit.selectExpr(
        "context_limit",
        "cut_docs",
        "total_tokens - their_tokens + context_limit * cut_docs as truncated_tokens",
    )
