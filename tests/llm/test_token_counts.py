"""Test encoding and token length statistics against the reference tokenizer applied to whole texts."""

import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardlearn.llm import jobs
from shardlearn.llm.kernels.encoder import Encoder
from shardlearn.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import documents, get_tokenizer_path
from tests.support import assert_same_rows, read_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'!aZé1語\U0001f527\0",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILE))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def reference_histogram(lengths: list[int]) -> list[dict]:
    return [
        {
            "n_tokens": limit,
            "n_docs": n_docs,
            "longer_docs": sum(length > limit for length in lengths),
            "longer_tokens": sum(length for length in lengths if length > limit),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "truncated_tokens": sum(min(length, limit) for length in lengths),
            "quantile": sum(length <= limit for length in lengths) / len(lengths),
        }
        for limit, n_docs in Counter(lengths).items()
    ]


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoded.row(i).tolist() for i in range(len(texts))] == expected


def test_histogram_totals_and_quantiles_match_reference_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "a b c d e"),
        (4, "long " * 200_000),
        (5, "x"),
    ]
    lengths = reference_token_counts([text for _, text in rows])
    histogram = length_histogram(
        documents(spark, rows), get_tokenizer_path(jobs.TOKENIZER_FILE)
    )
    assert_same_rows(histogram, reference_histogram(lengths))

    limits = [0, 1, 2, 3, 2048, 10**10]
    quantiles = [0, 0.25, 0.5, 0.9, 1]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert sorted(truncated_totals(histogram, limits).collect()) == expected
    expected = [
        (q, sorted(lengths)[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == expected


def test_limit_below_min_length_truncates_all_documents(spark):
    histogram = length_histogram(
        documents(spark, ["a b c", "a b c d"]), get_tokenizer_path(jobs.TOKENIZER_FILE)
    )
    assert truncated_totals(histogram, [2]).collect() == [(2, 2, 4)]


def test_empty_input_returns_empty_histogram(spark):
    histogram = length_histogram(
        documents(spark, []), get_tokenizer_path(jobs.TOKENIZER_FILE)
    )
    assert histogram.collect() == truncated_totals(histogram, [8]).collect() == []
    assert length_quantiles(histogram, [0.5]).collect() == []


def test_job_histogram_matches_reference_tokenizer(spark, small_dir):
    lengths = reference_token_counts(
        [row["text"] for row in read_rows(small_dir, "documents")]
    )
    assert_same_rows(
        jobs.token_length_histogram(spark, small_dir), reference_histogram(lengths)
    )
