"""Language identification using a small byte-level CNN over the full text."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.draws import random_below, uniform
from shardlearn.llm.frames import repartition_if_small, select_texts
from shardlearn.llm.kernels.byte_cnn import ByteCnn, CnnSettings, train
from shardlearn.llm.kernels.ragged import slice_texts_by_bytes, utf8_bytes
from shardlearn.sources.local import create_local_dataframe

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: tuple[str, ...]
    network: ByteCnn | None
    window: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = 8192,
        settings: CnnSettings = CnnSettings(),
    ) -> "LanguageModel":
        """Train on the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``) whose text contains a letter.

        Samples at most ``sample_size`` documents, with an equal quota per language, and takes a random
        1,024-character excerpt from each. Rows are deduplicated by id, and the result does not depend on
        row order or partitioning. Returns an untrained model if no rows qualify.
        """
        sample = _stratified_sample(docs, sample_size, settings.seed)
        if not len(sample):
            return cls((), None, settings.window)
        languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        excerpts = utf8_bytes(pc.ascii_lower(sample["excerpt"].combine_chunks()))
        return cls(
            tuple(languages), train(excerpts, classes, settings), settings.window
        )

    def prediction(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, its mean probability over all text windows.

        Predicts ``und`` with score 0 if the text is null, the text has no letters, or the model is
        untrained. Ties go to the language that sorts first.
        """
        labels = [*self.languages, UNDETERMINED]
        network = self.network
        window = self.window

        @F.arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[rows]
                for batch in batches
                for rows in slice_texts_by_bytes(batch, 1 << 20)
            ):
                label_idx = np.full(len(texts), len(labels) - 1)
                scores = np.zeros(len(texts))
                if network is not None:
                    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                        zero_copy_only=False
                    )
                    probs = network.classify(utf8_bytes(pc.ascii_lower(texts)), window)[
                        has_letter
                    ]
                    label_idx[has_letter], scores[has_letter] = probs.argmax(
                        axis=1
                    ), probs.max(axis=1).clip(0, 1)
                yield pa.StructArray.from_arrays(
                    [pa.array(labels).take(label_idx), scores], ["lang_pred", "score"]
                )

        return predict(F.coalesce(text, F.lit("")))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and null ids."""
        return (
            select_texts(docs)
            .select("doc_id", self.prediction().alias("found"))
            .select("doc_id", "found.*")
        )

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score`` in a ``wanted`` language, preserving all columns.

        ``wanted`` defaults to all trained languages. An untrained model keeps every row that contains a letter.
        """
        if self.network is None:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        predicted = self.prediction()
        wanted = sorted(
            set(self.languages if wanted is None else wanted) - {UNDETERMINED}
        )
        return repartition_if_small(docs).filter(
            predicted["lang_pred"].isin(wanted) & (predicted["score"] >= min_score)
        )


def _stratified_sample(docs: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample the documents with the lowest id hashes per language and return their ``lang`` and ``excerpt``."""
    sample_key = uniform(seed, "language", "doc_id").alias("ticket")
    labelled = docs.select(sample_key, F.col("lang").cast("string"), "text").filter(
        "lang is not null"
    )
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("ticket"))
        .limit(size + 1)
        .collect()
    )
    if len(counts) > size:
        raise ValueError(f"a sample of {size} documents cannot hold every language")
    quota = size // max(len(counts), 1)
    rates = [(lang, (2 * quota + 16) / max(count, 1)) for lang, count in counts]
    with_rates = labelled.join(
        F.broadcast(
            create_local_dataframe(docs.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    n_offsets = F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    excerpt = F.substring(
        "text",
        random_below(n_offsets, seed, "excerpt", "ticket") + 1,
        _EXCERPT_CHARACTERS,
    )
    candidates = with_rates.filter(
        F.when(F.col("ticket") < F.col("rate"), F.col("text")).rlike(r"\p{L}")
    )
    excerpts = candidates.groupBy("lang", "ticket").agg(F.min(excerpt).alias("excerpt"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    sample = (
        excerpts.withColumn("place", rank).filter(F.col("place") <= quota).toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])
