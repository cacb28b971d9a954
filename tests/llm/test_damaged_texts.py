"""Tests for corpus jobs on malformed crawl text: invalid encodings, control characters and very long words."""

import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shardlearn.llm import jobs
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import generate_prose

# These texts are synthetic and deliberately corrupted for the test.
MALFORMED_TEXTS = [
    b"cut inside a character \xe2\x80",
    b"\x80\xbf starts inside one and has \xff\xfe too \xc2",
    b"half a surrogate pair \xed\xa0\xbd in the middle",
    b"zero\x00bytes\x00 and \x1b[31m escapes \x7f",
    "İİİ ẞ and K change their length in lower case \U0001f600 \u0085".encode(),
    b" \t\r\n\x0b\x0c",
    b"QUJD" * 50_000,
    b">" * 50_000,
]


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory) -> str:
    """Write tables containing the malformed texts followed by valid prose, and return their directory."""
    data_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(0)
    texts = [
        *MALFORMED_TEXTS,
        *(
            generate_prose(rng, 10, ("north", "south")[index % 2]).encode()
            for index in range(20)
        ),
    ]
    texts_df = create_local_dataframe(
        spark, list(enumerate(texts)), "id bigint, text binary"
    ).selectExpr("id", "string(text) as text")
    lang_expr = "if(id % 2 = 0, 'north', 'south') as lang"
    tables = {
        "documents": texts_df.selectExpr(
            "id as doc_id", "text", lang_expr, "'a' as source"
        ),
        "labels": texts_df.selectExpr("id as doc_id", "1 as quality"),
        "benchmark": texts_df.filter("id in (1, 4)").selectExpr(
            "id as item_id", "text"
        ),
        "pages": texts_df.selectExpr(
            "id as page_id", "concat('https://a.com/', text) as url"
        ),
        "conversations": texts_df.selectExpr(
            "id as conv_id", "0 as turn", "'user' as role", "text"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_documents,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.reply_dialogues,
        jobs.page_verdicts,
        jobs.document_languages,
    ],
)
def test_returns_one_finite_result_per_row(spark, damaged_dir, job):
    rows = job(spark, damaged_dir).collect()
    assert sorted(row[0] for row in rows) == list(range(len(MALFORMED_TEXTS) + 20))
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_packing_preserves_token_count(spark, damaged_dir):
    totals = jobs.token_length_histogram(spark, damaged_dir).first()
    n_packed_tokens = (
        jobs.packed_documents(spark, damaged_dir).agg(F.sum("length")).first()[0]
    )
    assert (
        totals.total_docs == len(MALFORMED_TEXTS) + 20
        and n_packed_tokens == totals.total_tokens + totals.total_docs
    )


def test_overlap_offsets_are_correct_when_lowercasing_changes_byte_length(
    spark, damaged_dir
):
    [overlap] = jobs.benchmark_overlaps(spark, damaged_dir).collect()
    assert (overlap.doc_id, overlap.start, overlap.stop) == (
        4,
        0,
        MALFORMED_TEXTS[4].decode().index(" \U0001f600"),
    )


def test_language_filter_does_not_modify_texts(spark, damaged_dir):
    docs = jobs.read_table(spark, damaged_dir, "documents")
    filtered_docs = corpus_pipeline.filter_language(spark, docs, damaged_dir)
    assert filtered_docs.exceptAll(docs).isEmpty()
    assert sorted(row.doc_id for row in docs.exceptAll(filtered_docs).collect()) == [
        5,
        7,
    ]
