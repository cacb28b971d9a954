"""Test the quality classifier's held-out accuracy and the effect of site priors on its scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.llm import jobs
from shardlearn.llm.quality import score_quality
from shardlearn.llm.url_filter import url_host, url_path
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import generate_junk, generate_prose, with_conflicting_columns


def compute_quality_scores(spark, rows: list[tuple], labels: list[tuple]):
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string, url string")
    )
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    return (
        score_quality(docs_df, labels_df, url_host("url"), url_path("url"))
        .toPandas()
        .set_index("doc_id")
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs_df, labels_df.where("doc_id % 2 = 0"), "source", "lang", sample_size=1000
    )
    held_out_df = scored.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_job_scores_every_document_once(spark, tiny_dir):
    scored = jobs.document_quality(spark, tiny_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(
        jobs.read_table(spark, tiny_dir, "documents").toPandas().doc_id
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.keep == (scored.score >= 0.5)).all()
    )


def test_site_priors_rank_identical_texts_with_shrinkage_for_sparse_sites(spark):
    counts = {
        "good/a": (95, 5),
        "good/b": (90, 10),
        "good/c": (35, 65),
        "good/new": (0, 0),
        "lone/a": (0, 0),
    }
    counts |= {
        "bad/a": (0, 100),
        "bad/b": (10, 90),
        "bad/new": (0, 0),
        "tiny/a": (0, 1),
        "fair/a": (80, 20),
    }
    labels = [
        (site, quality)
        for site, (n_good, n_bad) in counts.items()
        for quality in [1] * n_good + [0] * n_bad
    ]
    sites = [*counts, *(site for site, _ in labels)]
    rows = [
        (doc_id, "The same words.", f"https://{site}")
        for doc_id, site in enumerate(sites)
    ]
    scored = compute_quality_scores(
        spark,
        rows,
        [(doc_id, quality) for doc_id, (_, quality) in enumerate(labels, len(counts))],
    )
    scores = {site: scored.score[doc_id] for doc_id, site in enumerate(counts)}
    assert scores["lone/a"] == pytest.approx(scored.text_score[0])
    assert (
        scores["good/a"]
        > scores["good/new"]
        > scores["lone/a"]
        > scores["tiny/a"]
        > scores["bad/a"]
    )
    assert scores["good/c"] < 0.5 and scores["bad/new"] < 0.3
    # Both sites have only negative labels, but bad/a has 100 of them and tiny/a has just one.
    assert scores["bad/a"] < 0.02 and scores["tiny/a"] > 0.15


def test_shrinkage_estimates_have_lower_mse_than_raw_or_pooled_rates(spark):
    rng = np.random.default_rng(0)
    host_rates = np.repeat(rng.beta(3, 3, 60), 4)
    true_rates = np.repeat(rng.beta(20 * host_rates, 20 * (1 - host_rates)), 8)
    labels = (rng.random(len(true_rates)) < true_rates).astype(int)
    rows = [
        (doc_id, "", f"https://host{doc_id // 32}/{doc_id // 8 % 4}")
        for doc_id in range(len(true_rates))
    ]
    shrunk_rates = (
        compute_quality_scores(spark, rows, list(enumerate(labels.tolist())))
        .sort_index()
        .path_prior
    )
    raw_rates = np.repeat(labels.reshape(-1, 8).mean(axis=1), 8)
    errors = [
        np.mean((estimate - true_rates) ** 2)
        for estimate in (shrunk_rates, raw_rates, labels.mean())
    ]
    assert errors[0] < 0.6 * min(errors[1:])


def test_scores_all_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_prose(rng, rng.randint(1, 40)) if n % 3 else generate_junk(rng),
            "x://a/",
        )
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (4, 1),
    ]
    rows += [
        (200, None, None),
        (201, "", "x://a/"),
        (202, "Twice.", None),
        (202, "Twice.", None),
        (None, "No id.", ""),
    ]
    rows += [(203, generate_prose(rng, 50) + " $$$ |" * 200_000, "x://a/")]
    scored = compute_quality_scores(spark, rows, labels)
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    assert (
        scored.text_score[200] == scored.text_score[201]
        and scored.score[202].nunique() == 1
    )
    assert not scored.keep[203]


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    scored = compute_quality_scores(
        spark, [(1, "a", "x://a/"), (2, "$ $", "x://b/")], []
    )
    assert scored.score.tolist() == [0.5, 0.5] and scored.keep.all()
    assert compute_quality_scores(spark, [], [(1, 1)]).empty
