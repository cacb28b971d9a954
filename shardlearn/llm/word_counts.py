"""Exact corpus word counts and the smoothed unigram model built from them.

Words are split on ASCII whitespace, with A-Z lowercased. Every text ends with an additional
end-of-text token, which is counted like a word.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import checkpoint_and_reset_stats, select_texts
from shardlearn.llm.kernels.ragged import (
    StringMemoizer,
    sizes_to_bounds,
    rebatch_by_text_bytes,
)
from shardlearn.llm.kernels.words import split_words

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""

CHUNK_BYTES = 8 << 20

WordScorer = Callable[[pa.Array], pa.Array]

_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``word`` and ``count`` in shared storage, with corpus totals."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the tokens in every row's ``text``. Null text contributes only the end-of-text token."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
                yield pa.record_batch(
                    split_words(chunk["text"])[0].value_counts().flatten(),
                    ["word", "count"],
                )
                yield pa.record_batch(
                    {"word": pa.array([END], chunk["text"].type), "count": [len(chunk)]}
                )

        partial_counts = select_texts(docs).mapInArrow(
            count_words, "word string, count bigint"
        )
        table = checkpoint_and_reset_stats(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        end_token_count = F.sum(F.when(F.col("word") == END, F.col("count")))
        return cls(
            table,
            *table.agg(
                F.zeroifnull(F.sum("count")),
                F.count("*"),
                F.zeroifnull(end_token_count),
            ).first(),
        )

    def score(
        self,
        docs: DataFrame,
        word_scorer: WordScorer | None = None,
        n_common: int = 1 << 18,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``.

        ``base_score`` sums log10((count + 0.5) / (N + 0.5 (V + 1))) over the tokens, where N is the corpus
        token count and V the vocabulary size. Up to ``n_common`` short, frequent words are broadcast and
        looked up during the scan. Only the other words are joined to the table, so hot keys are never shuffled.
        If ``word_scorer`` is given, an extra ``score`` column holds the sum of its per-word scores.

        Null text is treated as empty. Duplicate rows and rows with a null id are each scored.
        """
        scanned = checkpoint_and_reset_stats(
            self._scan(docs, word_scorer, n_common).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_words = scanned.select("row", F.explode("other_words").alias("word")).join(
            self.table.hint("merge"), "word"
        )
        rare_stats = rare_words.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / _SMOOTHING + 1)).alias("rare_gain"),
        )
        oov_log_prob = math.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        )
        return scanned.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
            (
                F.col("n_tokens") * oov_log_prob
                + F.col("gain")
                + F.zeroifnull("rare_gain")
            ).alias("base_score"),
            *(["score"] if word_scorer else []),
        )

    def _scan(
        self, docs: DataFrame, word_scorer: WordScorer | None, n_common: int
    ) -> DataFrame:
        """Return each text's token counts, log-probability ``gain`` of common over unknown words, and ``other_words``."""
        common_broadcast = docs.sparkSession.sparkContext.broadcast(
            self._most_common(n_common)
        )
        n_texts = self.n_texts

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_words = common_broadcast.value
            cached_scorer = StringMemoizer(word_scorer) if word_scorer else None
            gains = np.append(
                np.log10(common_words["count"].to_numpy() / _SMOOTHING + 1), 0.0
            )
            for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
                words, doc_indices = split_words(chunk["text"])
                encoded = words.dictionary_encode()
                distinct_words = encoded.dictionary
                codes = encoded.indices.to_numpy()
                common_indices = (
                    pc.index_in(distinct_words, common_words["word"])
                    .fill_null(-1)
                    .to_numpy()[codes]
                )
                scores = (
                    cached_scorer(distinct_words).to_numpy()
                    if cached_scorer
                    else np.zeros(len(distinct_words))
                )
                n_words, n_others = (
                    np.bincount(indices, minlength=len(chunk))
                    for indices in (doc_indices, doc_indices[common_indices < 0])
                )
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_words + 1,
                    "n_common": n_words - n_others + (n_texts > 0),
                    "gain": np.bincount(doc_indices, gains[common_indices], len(chunk))
                    + math.log10(n_texts / _SMOOTHING + 1),
                    "score": np.bincount(doc_indices, scores[codes], len(chunk)).astype(
                        float
                    ),
                    "other_words": pa.ListArray.from_arrays(
                        sizes_to_bounds(n_others), words.filter(common_indices < 0)
                    ),
                }
                yield pa.record_batch(columns)

        schema = "doc_id bigint, n_tokens bigint, n_common bigint, gain double, score double, other_words array<string>"
        return select_texts(docs).mapInArrow(score_batches, schema)

    def _most_common(self, max_words: int) -> pa.Table:
        """Collect up to ``max_words`` of the most frequent short words, taking only whole log-frequency buckets."""
        short_words = self.table.filter(
            F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        bucket = F.floor(4 * F.log2("count"))
        histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
        n_buckets = np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_words, "right"
        )
        return short_words.filter(
            bucket.isin([value for value, _ in histogram[:n_buckets]])
        ).toArrow()
