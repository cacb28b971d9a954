"""Detect benchmark passages in training documents, allowing for word substitutions.

Words are runs of letters and digits in any script, so matching ignores case and any punctuation, symbols,
invalid bytes or whitespace between words. In a script without spaces, a whole clause counts as one word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import (
    with_join_hint,
    measure_size_bytes,
    checkpoint_and_reset_stats,
    select_texts,
    exclude_documents,
)
from shardlearn.llm.kernels.ragged import (
    slice_by_weight,
    rebatch_by_text_bytes,
    utf8_bytes,
)
from shardlearn.llm.kernels.spaced_seeds import (
    OverlapRule,
    SeedTable,
    hash_normalized_words,
)

_COLUMNS = ["doc_id", "item_id", "start", "stop", "n_words", "n_substituted"]
_SCHEMA = ", ".join(f"{name} bigint" for name in _COLUMNS)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Find passages shared by ``docs`` (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    Returns one row per passage with both ids, its zero-based character offsets ``start`` and ``stop``
    (exclusive) in the document, and the word counts ``n_words`` and ``n_substituted``. Clean documents
    produce no rows. A benchmark of up to ``broadcast_bytes`` is broadcast, so only the matches are
    shuffled. For a larger one, the seeds of both sides are shuffled, with the same result.

    Null texts, empty texts and empty tables produce no matches, long texts are not truncated, and rows
    with a null id are dropped. Matches from duplicate rows are deduplicated. If two alignments have the
    same number of matching words, the earlier one is reported.
    """
    texts = select_texts(docs).filter("doc_id is not null")
    items = select_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).filter("doc_id is not null")
    join_fn = (
        _find_overlaps_by_broadcast
        if measure_size_bytes(items) <= broadcast_bytes
        else _find_overlaps_by_shuffle
    )
    return join_fn(texts, items, rule).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop all rows for a ``doc_id`` if any of them contains a benchmark passage. All columns are preserved."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, rule))


def _find_overlaps_by_broadcast(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_table = SeedTable(broadcast_items.value["text"].combine_chunks(), rule)
        for chunk in rebatch_by_text_bytes(batches):
            yield _build_overlap_batch(
                seed_table, chunk, broadcast_items.value["doc_id"].to_numpy()
            )

    return texts.mapInArrow(scan_partition, _SCHEMA)


def _find_overlaps_by_shuffle(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            words = hash_normalized_words(chunk["text"])[0]
            hashes, positions = rule.seeds(words)
            seeds = pa.table(
                {
                    "doc_id": chunk["doc_id"].take(words.owners[positions]),
                    "seed": hashes.view(np.int64),
                }
            )
            yield from seeds.group_by(["doc_id", "seed"], use_threads=False).aggregate(
                []
            ).to_batches()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(
                utf8_bytes(batch["text"]).sizes + utf8_bytes(batch["item"]).sizes,
                1 << 20,
            ):
                pairs = pa.table(batch[rows])
                distinct_items = pairs.group_by(
                    ["item_id", "item"], use_threads=False
                ).aggregate([])
                seed_table = SeedTable(distinct_items["item"].combine_chunks(), rule)
                for chunk in (
                    pairs.group_by(["doc_id", "text"], use_threads=False)
                    .aggregate([])
                    .to_batches()
                ):
                    yield _build_overlap_batch(
                        seed_table, chunk, distinct_items["item_id"].to_numpy()
                    )

    doc_seeds, item_seeds = (
        df.mapInArrow(extract_seeds, "doc_id bigint, seed bigint")
        for df in (texts, items)
    )
    matches = doc_seeds.join(
        item_seeds.withColumnRenamed("doc_id", "item_id").hint("merge"), "seed"
    )
    candidates = texts.join(
        with_join_hint(
            checkpoint_and_reset_stats(matches.select("doc_id", "item_id").distinct())
        ),
        "doc_id",
    )
    pairs = candidates.join(
        items.toDF("item_id", "item").distinct().hint("merge"), "item_id"
    )
    return pairs.mapInArrow(verify_candidates, _SCHEMA)


def _build_overlap_batch(
    seed_table: SeedTable, chunk: pa.RecordBatch, item_ids: np.ndarray
) -> pa.RecordBatch:
    doc_idx, item_idx, *passage_cols = (
        np.array(list(seed_table.overlaps(chunk["text"])), np.int64)
        .reshape(-1, len(_COLUMNS))
        .T
    )
    return pa.record_batch(
        [chunk["doc_id"].take(doc_idx), item_ids[item_idx], *passage_cols], _COLUMNS
    )
