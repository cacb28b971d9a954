"""Score texts under a unigram subword model, marginalizing over all segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices, and its
probability is the product of the word probabilities and the end-of-text probability. Texts are split
into words as in ``word_counts``.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import select_texts
from shardlearn.llm.kernels.lattice import PieceTrie
from shardlearn.llm.kernels.ragged import StringMemoizer, rebatch_by_text_bytes
from shardlearn.llm.kernels.words import split_words
from shardlearn.llm.word_counts import CHUNK_BYTES, END, WordCounts

_WORD_START = "▁"


@dataclass(frozen=True)
class SubwordModel:
    """A fixed subword vocabulary with natural log probabilities. The last weight is for end-of-text."""

    trie: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def from_scores(
        cls, scores: Mapping[str, float], end_share: float = 1e-3
    ) -> "SubwordModel":
        """Build a model from pieces and their log weights. A leading U+2581 marks the start of a word.

        Bytes missing from the vocabulary fall back to the lowest weight, so every text has a nonzero probability.
        """
        encoded = {
            piece.replace(_WORD_START, " ").encode(): score
            for piece, score in scores.items()
        }
        pieces = {
            piece: score
            for piece, score in encoded.items()
            if piece and b" " not in piece[1:]
        }
        min_score = min(pieces.values(), default=0.0)
        pieces = {bytes([byte]): min_score for byte in range(256)} | pieces
        weights = np.array(list(pieces.values()), float)
        weights += math.log1p(-end_share) - np.logaddexp.reduce(weights)
        return cls(PieceTrie(list(pieces)), np.append(weights, math.log(end_share)))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordModel":
        """Load the pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities, which are used as is. BPE models store integer merge
        ranks instead, which are converted to weights using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.from_scores(
            dict(zip(map(processor.id_to_piece, ids), scores.tolist(), strict=True))
        )

    def adapt(
        self, counts: WordCounts, n_iterations: int = 2, prior_count: float = 10_000
    ) -> "SubwordModel":
        """Return a copy with weights adapted to a corpus by expectation maximization over all its words.

        The current weights act as a prior of ``prior_count`` pseudocounts, so an empty corpus leaves them unchanged.
        """
        prior = prior_count * np.exp(self.log_weights)
        model = self
        for _ in range(n_iterations):
            piece_counts = prior + model._expected_uses(counts)
            model = replace(
                model,
                log_weights=np.log(
                    np.maximum(piece_counts / piece_counts.sum(), np.finfo(float).tiny)
                ),
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 marginal probability of each full ``text``.

        A null or empty text gets only the end-of-text probability. Duplicate rows and rows with a null id
        are each scored, and empty input gives an empty result. No shuffle is performed.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            score_words = StringMemoizer(self._log10_marginals)
            for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
                words, text_idx = split_words(chunk["text"])
                scores = (
                    np.bincount(text_idx, score_words(words).to_numpy(), len(chunk))
                    + end_score
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        end_score = self.log_weights[-1] / math.log(10)
        return select_texts(docs).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )

    def score_beside(self, counts: WordCounts, docs: DataFrame) -> DataFrame:
        """Compute ``score`` together with the ``WordCounts.score`` metrics in a single scan of the texts."""
        scored = counts.score(docs, self._log10_marginals)
        return scored.withColumn(
            "score", F.col("score") + self.log_weights[-1] / math.log(10)
        )

    def _log10_marginals(self, words: pa.Array) -> pa.Array:
        return pa.array(self.trie.log_marginals(words, self.log_weights) / math.log(10))

    def _expected_uses(self, counts: WordCounts) -> np.ndarray:
        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(self.log_weights))
            for batch in batches:
                piece_counts += self.trie.expected_uses(
                    batch["word"], batch["count"].to_numpy(), self.log_weights
                )
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(piece_counts),
                    "uses": piece_counts[piece_counts != 0],
                }
            )

        partial_counts = counts.table.filter(F.col("word") != END).mapInArrow(
            compute_partial_counts, "piece bigint, uses double"
        )
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.bincount(
            totals["piece"].to_numpy(),
            totals["uses"].to_numpy(),
            len(self.log_weights) - 1,
        )
        return np.append(piece_counts, counts.n_texts)
