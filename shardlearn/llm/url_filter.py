"""Rule-based URL classification, falling back to character n-gram models trained on the rule-labeled URLs.

One Markov model is trained on allowed URLs and one on blocked URLs. Each interpolates all context lengths
up to its order with Witten-Bell smoothing, so a long context gains weight the more often it is observed.
Only built-in Spark expressions are used.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import with_join_hint, checkpoint_and_reset_stats

ALLOW, BLOCK = "allow", "block"

# The models use printable ASCII plus three control characters: start of URL, end of URL and out-of-vocabulary.
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
_ALPHABET_SIZE = 128
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """A ``verdict`` for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    The longest matching rule wins; ties go to the longer host, then to a block rule. Unmatched URLs are
    allowed if ``allow_probability`` is at least ``threshold``. That probability is calibrated from
    ``log_ratio`` (see ``score_urls``), and both columns are also returned.

    A null URL, or one without ``://``, has an empty host and path and is classified by the models. Long URLs
    are not truncated. Duplicate rows and rows with a null id each get a verdict, but URLs are deduplicated
    for training. If no rule matches any URL, all are allowed. Empty input produces an empty result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    with_rules = parsed.withColumns(
        {"url_key": F.xxhash64("url"), "fit": _best_matching_rule(rules)}
    )
    scores = score_urls(with_rules.select("url", "fit.verdict"), order)
    model_verdict = F.when(F.col("allow_probability") >= threshold, ALLOW).otherwise(
        BLOCK
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    scored = with_rules.join(with_join_hint(scores), "url_key")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "log_ratio", "allow_probability"
    )


def score_urls(urls: DataFrame, order: int = 4) -> DataFrame:
    """Train on the URLs with a ``verdict``, then return the hash ``url_key`` and two scores per distinct ``url``.

    ``log_ratio`` is the log-likelihood ratio of the allow model to the block model, averaged over the URL's
    characters and end marker, each conditioned on up to ``order`` preceding characters.
    One fifth of the labeled URLs is held out from training to calibrate ``allow_probability``.
    """
    url_key = F.xxhash64("url")
    held_out = (F.pmod(url_key, F.lit(_CALIBRATION_FOLDS)) == 0).alias("held_out")
    distinct_urls = checkpoint_and_reset_stats(
        urls.groupBy("url").agg(F.max("verdict").alias("verdict"))
    )
    ngrams = distinct_urls.select(
        url_key.alias("url_key"),
        "verdict",
        held_out,
        F.explode(_char_ngrams("url", order)).alias("gram"),
    )
    train_counts = [
        F.count_if(~F.col("held_out") & (F.col("verdict") == label)).alias(label)
        for label in (ALLOW, BLOCK)
    ]
    ratios = _log_ratios(
        checkpoint_and_reset_stats(ngrams.groupBy("gram").agg(*train_counts)), order
    )
    per_url = ngrams.join(with_join_hint(ratios), "gram").groupBy(
        "url_key", "verdict", "held_out"
    )
    scores = checkpoint_and_reset_stats(
        per_url.agg(F.avg("log_ratio").alias("log_ratio"))
    )
    slope, intercept = _calibrate(scores.filter("held_out and verdict is not null"))
    probability = (1 + F.tanh((slope * F.col("log_ratio") + intercept) / 2)) / 2
    return scores.select("url_key", "log_ratio", probability.alias("allow_probability"))


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-priority matching rule as a struct of its name (``rule``) and ``verdict``, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _char_ngrams(url_col: str, order: int) -> Column:
    """Extract padded character n-grams of length ``order + 1``, lowercased and with all digits mapped to 0."""
    normalized = F.regexp_replace(
        F.lower(F.regexp_replace(url_col, "[^ -~]", _OTHER)), "[0-9]", "0"
    )
    padded = F.concat(F.lit(_START * order), normalized, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """For each ``gram``, compute the ``log_ratio`` of its last character's probability under the two models."""
    labels = (ALLOW, BLOCK)
    suffixes = counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "ending": F.expr("right(gram, depth + 1)"),
            "context": F.expr("left(right(gram, depth + 1), depth)"),
        }
    )
    suffix_stats = suffixes.groupBy("context", "ending").agg(
        *(F.sum(label).alias(label) for label in labels)
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    suffix_stats = suffix_stats.selectExpr(
        "ending",
        *(f"{label} as {label}_count" for label in labels),
        *(
            f"sum({label}) over (partition by context) as {label}_total"
            for label in labels
        ),
        *(
            f"count_if({label} > 0) over (partition by context) as {label}_kinds"
            for label in labels
        ),
    )
    with_stats = suffixes.select("gram", "depth", "ending").join(
        with_join_hint(checkpoint_and_reset_stats(suffix_stats)), "ending"
    )
    stats_by_depth = F.sort_array(
        F.collect_list(F.struct("depth", *suffix_stats.columns[1:]))
    )

    def smoothed_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            count, total, n_distinct = (
                level[f"{label}_{stat}"] for stat in ("count", "total", "kinds")
            )
            return F.coalesce(
                F.try_divide(count + n_distinct * lower_order_prob, total + n_distinct),
                lower_order_prob,
            )

        return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)

    levels = with_stats.groupBy("gram").agg(stats_by_depth.alias("levels"))
    return checkpoint_and_reset_stats(
        levels.select(
            "gram",
            F.ln(smoothed_probability(ALLOW) / smoothed_probability(BLOCK)).alias(
                "log_ratio"
            ),
        )
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept mapping ``log_ratio`` to log odds, assuming Gaussian classes with equal variance.

    Fall back to the identity if either class is missing or the allow mean does not exceed the block mean.
    """
    moments = held_out.groupBy("verdict").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    class_stats = {verdict: stats for verdict, *stats in moments.collect()}
    if (
        class_stats.keys() != {ALLOW, BLOCK}
        or class_stats[ALLOW][1] <= class_stats[BLOCK][1]
    ):
        return 1.0, 0.0
    (n_allowed, allowed_mean, allowed_variance), (
        n_blocked,
        blocked_mean,
        blocked_variance,
    ) = (class_stats[ALLOW], class_stats[BLOCK])
    pooled_variance = (n_allowed * allowed_variance + n_blocked * blocked_variance) / (
        n_allowed + n_blocked
    )
    slope = (allowed_mean - blocked_mean) / max(pooled_variance, _MIN_VARIANCE)
    return (
        slope,
        math.log(n_allowed / n_blocked) - slope * (allowed_mean + blocked_mean) / 2,
    )
