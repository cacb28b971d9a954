"""Document quality classifier that combines text features with hierarchical host and path priors.

A logistic regression on text statistics gives each document's log odds. Paths are nested within hosts
and hosts within the corpus, with the variance at each level estimated from the corpus by the method of
moments. A site's mean quality is shrunk towards its parent's, more strongly for sites with fewer
documents, and replaces the corpus-wide prior in the document's odds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.kernels.arrow import to_list_array
from shardlearn.llm.frames import (
    hash_sample,
    with_join_hint,
    checkpoint_and_reset_stats,
    select_texts,
    exclude_documents,
)
from shardlearn.llm.kernels.ragged import from_list_array, rebatch_by_text_bytes
from shardlearn.llm.kernels.text_statistics import (
    N_STATISTICS,
    fit_logistic,
    text_statistics,
)

# Site priors are clipped to this probability so the text score can always outweigh them.
_MAX_PROBABILITY = 0.999
# Prior weight, in documents, for a level whose sites differ no more than expected by chance.
_FULL_POOLING_WEIGHT = 1e15


class _AnovaLevel(NamedTuple):
    """Aggregates for one level of a nested ANOVA, used to estimate its between-group variance."""

    n_groups: int
    explained: float
    concentration: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    sample_size: int = 50_000,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) given partial ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns ``doc_id``; ``text_score``, the probability of good quality from the text alone;
    ``host_prior`` and ``path_prior``, the smoothed mean quality of the site's other documents; ``score``,
    the combined probability; and ``keep``, true if ``score >= threshold``. The text model is fitted on at
    most ``sample_size`` labelled documents. Site statistics include every document, using its label if
    present and its text score otherwise.

    Null texts are treated as empty, and long texts are not truncated. A null host or path forms its own
    group. Null labels are ignored and conflicting ones averaged. Duplicate rows and rows with a null id
    are each scored. Without labels all scores are 0.5, and empty input gives an empty result.
    """
    valid_labels = labels.filter(F.col("quality").cast("double").isin(0.0, 1.0))
    mean_labels = checkpoint_and_reset_stats(
        valid_labels.groupBy("doc_id").agg(
            F.avg(F.col("quality").cast("double")).alias("label")
        )
    )
    features = checkpoint_and_reset_stats(
        _extract_features(docs, host, path).join(
            with_join_hint(mean_labels), "doc_id", "left"
        )
    )
    text_scores = (
        features.withColumn("evidence", _fit_text_model(features, sample_size))
        .withColumn("text_score", _sigmoid(F.col("evidence")))
        .withColumn("good", F.coalesce("label", "text_score"))
    )
    with_priors, global_mean = _with_site_priors(text_scores)
    score = _sigmoid(
        F.col("evidence")
        + _log_odds(F.col("path_prior"))
        - _log_odds(F.lit(global_mean))
    )
    scored = with_priors.select(
        "doc_id", "text_score", "host_prior", "path_prior", score.alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column | str, path: Column | str
) -> DataFrame:
    """Filter documents with ``score_quality``, preserving all columns. An id is dropped if any of its rows fails."""
    return exclude_documents(
        docs, score_quality(docs, labels, host, path).filter("not keep")
    )


def _extract_features(
    docs: DataFrame, host: Column | str, path: Column | str
) -> DataFrame:
    """Compute text ``statistics`` and host and path hashes. This is the only scan of the texts."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            statistics = to_list_array(text_statistics(chunk["text"]).astype("float32"))
            yield chunk.drop_columns("text").append_column("statistics", statistics)

    texts = select_texts(
        docs, F.xxhash64(host).alias("host"), F.xxhash64(path).alias("path")
    )
    return texts.mapInArrow(
        compute_statistics,
        "doc_id bigint, host bigint, path bigint, statistics array<float>",
    )


def _fit_text_model(features: DataFrame, sample_size: int) -> Column:
    """Fit the text model and return the log odds of good quality as an expression over ``statistics``."""
    labelled = features.filter(F.col("label").isNotNull())
    examples = labelled.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    sample = hash_sample(examples, "doc_id", sample_size, "quality").toArrow()
    feature_matrix = (
        from_list_array(sample["statistics"])
        .values.reshape(-1, N_STATISTICS)
        .astype(float)
    )
    weights, intercept = fit_logistic(feature_matrix, sample["label"].to_numpy())
    return sum(
        (F.col("statistics")[i] * weight for i, weight in enumerate(weights.tolist())),
        F.lit(intercept),
    )


def _with_site_priors(df: DataFrame) -> tuple[DataFrame, float]:
    """Add ``host_prior`` and ``path_prior``, and return the result with the corpus-wide mean quality."""
    quality = F.col("good")
    path_stats = checkpoint_and_reset_stats(
        df.groupBy("host", "path").agg(
            F.sum(F.lit(1.0)).alias("path_n"),
            F.sum(quality).alias("path_good"),
            F.sum(quality * quality).alias("squares"),
        )
    )
    host_stats = checkpoint_and_reset_stats(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
        )
    )
    global_mean, host_weight, path_weight = _estimate_priors(
        path_stats.join(with_join_hint(host_stats), "host"), host_stats
    )

    def downweight(value: Column, n: Column) -> Column:
        """Scale a path's contribution to its host to at most ``path_weight`` documents, regardless of its size."""
        return value * path_weight / (n + path_weight)

    n, total = F.col("path_n"), F.col("path_good")
    weighted_host_stats = path_stats.groupBy("host").agg(
        F.sum(downweight(n, n)).alias("n"), F.sum(downweight(total, n)).alias("total")
    )
    with_stats = df.join(
        with_join_hint(
            checkpoint_and_reset_stats(
                path_stats.join(
                    with_join_hint(checkpoint_and_reset_stats(weighted_host_stats)),
                    "host",
                )
            )
        ),
        ["host", "path"],
    )
    # Leave-one-out: exclude each document from both priors, since its own log odds are added later.
    host_n = F.col("n") - downweight(n, n) + downweight(n - 1, n - 1)
    host_total = (
        F.col("total") - downweight(total, n) + downweight(total - quality, n - 1)
    )
    host_prior = (host_total + host_weight * global_mean) / (host_n + host_weight)
    path_prior = (total - quality + path_weight * host_prior) / (n - 1 + path_weight)
    return (
        with_stats.withColumns({"host_prior": host_prior, "path_prior": path_prior}),
        global_mean,
    )


def _estimate_priors(
    site_stats: DataFrame, host_stats: DataFrame
) -> tuple[float, float, float]:
    """Estimate the global mean and the host and path prior weights (in documents) using nested ANOVA."""
    n, total, sum_squares, sum_squared_sizes, *by_path = site_stats.selectExpr(
        "sum(path_n)",
        "sum(path_good)",
        "sum(squares)",
        "sum(path_n * path_n)",
        "count(*)",
        "sum(path_good * path_good / path_n)",
        "sum(path_n * path_n / host_n)",
    ).first()
    if not n:
        return 0.5, _FULL_POOLING_WEIGHT, _FULL_POOLING_WEIGHT
    by_host = host_stats.selectExpr(
        "count(*)",
        "sum(host_good * host_good / host_n)",
        "sum(host_n * host_n) / sum(host_n)",
    )
    path = _AnovaLevel(*by_path)
    host = _AnovaLevel(*by_host.first())
    corpus = _AnovaLevel(1, total * total / n, n)
    global_mean = total / n
    residual_variance = (
        (sum_squares - path.explained) / (n - path.n_groups)
        if n > path.n_groups
        else global_mean * (1 - global_mean)
    )

    def estimate_variance(
        level: _AnovaLevel, parent: _AnovaLevel, nested_term: float = 0.0
    ) -> float:
        if level.n_groups == parent.n_groups:
            return 0.0
        excess = (
            level.explained
            - parent.explained
            - (level.n_groups - parent.n_groups) * residual_variance
            - nested_term
        )
        return max(excess / (n - level.concentration), 0.0)

    def to_prior_weight(variance: float) -> float:
        return (
            max(residual_variance / variance, 1.0)
            if variance > 1e-12
            else _FULL_POOLING_WEIGHT
        )

    path_variance = estimate_variance(path, host)
    host_variance = estimate_variance(
        host, corpus, path_variance * (path.concentration - sum_squared_sizes / n)
    )
    return global_mean, to_prior_weight(host_variance), to_prior_weight(path_variance)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _log_odds(probability: Column) -> Column:
    probability = F.least(
        F.greatest(probability, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return F.ln(probability / (1 - probability))
