"""Test URL rules on handwritten cases and character n-gram models against a reference. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shardlearn.llm import jobs
from shardlearn.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, score_urls
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import generate_words, with_conflicting_columns


def pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string")
    )


def extract_char_ngrams(url: str, order: int) -> list[tuple[str, str]]:
    text = (
        "\x02" * order
        + re.sub(r"\d", "0", re.sub("[^ -~]", "\x1a", url).lower())
        + "\x03"
    )
    return [(text[i - order : i], text[i]) for i in range(order, len(text))]


def mean_log_probability(url: str, train_urls: list[str], order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for train_url in train_urls
        for ngram in extract_char_ngrams(train_url, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    log_probs = []
    for context, character in extract_char_ngrams(url, order):
        probability = 1 / 128
        for start in reversed(range(order + 1)):
            if counts := counts_by_context[context[start:]]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(
    spark, runs_python
):
    cases = [
        ("https://shop.COM/x?q=/en/", "shop.com", "/x", "com/", ALLOW),
        (
            "http://m.example.com/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("ftp://net/es/a://b", "net", "/es/a://b", "net/es/", BLOCK),
        (
            "http://a.net/fr/" + "é\n" * 50_000,
            "a.net",
            "/fr/" + "é\n" * 50_000,
            "net/fr/",
            BLOCK,
        ),
    ]
    unmatched = [
        ("http://É.com", "É.com", ""),
        ("http://a.com?x/", "a.com", ""),
        ("x://a.com:80/", "a.com:80", "/"),
    ]
    unmatched += [("a.com/", "", ""), ("", "", ""), (None, "", "")]
    rows = list(enumerate(case[0] for case in cases + unmatched))
    classified = classify_urls(
        pages(spark, [*rows, rows[-1], (None, "x://a.com/")]), jobs.URL_RULES
    )
    null_id_row, *actual, duplicate_row = classified.orderBy("page_id").collect()
    assert [row[1:5] for row in actual[: len(cases)]] == [case[1:] for case in cases]
    assert [row[1:4] for row in actual[len(cases) :]] == [
        (host, path, None) for _, host, path in unmatched
    ]
    assert all(
        row.verdict == (ALLOW if row.allow_probability >= 0.5 else BLOCK)
        for row in actual[len(cases) :]
    )
    assert duplicate_row == actual[-1] and null_id_row.rule == "com/"
    assert not runs_python(classified)


@pytest.mark.parametrize("order", [0, 3])
def test_log_ratios_match_witten_bell_reference(spark, order):
    rng = random.Random(0)
    classes = [(ALLOW, "north"), (BLOCK, "south"), (None, "east")]
    rows = [
        (f"HTTP://{n}.{generate_words(rng, 1, language)[0]}/", label)
        for n in range(12)
        for label, language in classes
    ]
    urls = create_local_dataframe(spark, rows, "url string, verdict string").withColumn(
        "url_key", F.xxhash64("url")
    )
    scored = urls.join(score_urls(urls.union(urls), order), "url_key").collect()
    train_sets = [
        [row.url for row in scored if row.verdict == label and row.url_key % 5]
        for label in (ALLOW, BLOCK)
    ]
    assert len(scored) == len(rows)
    for row in scored:
        allow_log_prob, block_log_prob = (
            mean_log_probability(row.url, train_urls, order)
            for train_urls in train_sets
        )
        assert row.log_ratio == pytest.approx(allow_log_prob - block_log_prob)


def test_models_generalize_to_hosts_with_no_matching_rule(spark):
    rng = random.Random(1)

    def make_url(language: str, suffix: str) -> str:
        return "https://{}-{}.{ending}/{}/{}".format(
            *generate_words(rng, 4, language), ending=suffix
        )

    urls = [make_url(*args) for args in [("north", "test"), ("south", "test")] * 100]
    urls += [
        make_url(*args) for args in [("north", "a.test"), ("south", "b.test")] * 300
    ]
    classified = classify_urls(
        pages(spark, list(enumerate(urls))),
        [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")],
    )
    unmatched = classified.where("rule is null").toPandas()
    should_allow = unmatched.page_id % 2 == 0
    assert (
        len(unmatched) == 200
        and ((unmatched.verdict == ALLOW) == should_allow).mean() > 0.97
    )
    assert ((unmatched.allow_probability - should_allow) ** 2).mean() < 0.03


def test_block_rule_wins_ties_and_empty_rules_allow_all(spark):
    single_page_df = pages(spark, [(1, "x://a.test/")])
    assert (
        classify_urls(single_page_df, [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")])
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(single_page_df, []).first()[3:] == (None, ALLOW, 0.0, 0.5)
    assert classify_urls(pages(spark, []), jobs.URL_RULES).collect() == []


def test_job_classifies_every_page_and_models_agree_with_rules(spark, large_dir):
    classified = jobs.page_verdicts(spark, large_dir).toPandas()
    assert (
        classified.page_id.is_unique
        and len(classified) == jobs.read_table(spark, large_dir, "pages").count()
    )
    matched = classified[classified.rule.notna()]
    assert (
        (matched.allow_probability >= 0.5) == (matched.verdict == ALLOW)
    ).mean() > 0.95
