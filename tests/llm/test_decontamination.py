"""Tests for spaced-seed search against a brute-force sliding-window reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.llm import jobs
from shardlearn.llm.decontamination import find_overlaps
from shardlearn.llm.kernels.spaced_seeds import OverlapRule, SeedTable
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import documents
from tests.support import read_rows

BENCHMARK_ITEM = [f"word{index}" for index in range(20)]

parametrize_join_strategies = pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])


def benchmark(spark, rows: list[tuple]):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def overlap_exists(text: list[str], item: list[str]) -> bool:
    window, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    return len(item) >= 8 and any(
        sum(
            text_word != item_word
            for text_word, item_word in zip(
                text[text_start : text_start + window], item[item_start:]
            )
        )
        <= max_mismatches
        for text_start in range(len(text) - window + 1)
        for item_start in range(len(item) - window + 1)
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32))
def test_spaced_seed_search_matches_brute_force(seed):
    rng = random.Random(seed)
    texts, items = (
        [rng.choices("ab", k=rng.randrange(size)) for _ in range(6)]
        for size in (50, 25)
    )
    table = SeedTable(pa.array(map(" ".join, items)), OverlapRule())
    actual_pairs = {
        passage[:2] for passage in table.overlaps(pa.array(map(" ".join, texts)))
    }
    assert actual_pairs == {
        (a, b) for a in range(6) for b in range(6) if overlap_exists(texts[a], items[b])
    }


@pytest.mark.parametrize(
    "sign",
    [
        "\u3000",
        "\u205f",
        "\ufeff",
        "\ufffd",
        "，",
        "。",
        "،",
        "→",
        "×",
        "² ",
        " ✔\ufe0f ",
    ],
)
def test_detects_overlap_across_unicode_separators(sign):
    text = sign.join(BENCHMARK_ITEM)
    table = SeedTable(pa.array([" ".join(BENCHMARK_ITEM)]), OverlapRule())
    assert list(table.overlaps(pa.array([text]))) == [
        (0, 0, 0, len(text), len(BENCHMARK_ITEM), 0)
    ]


def test_unicode_letters_and_combining_marks_do_not_split_words():
    texts = pa.array(["naïve nai\u0308ve слово λέξη كلمة किताब 単語 ٤٢"])
    assert [
        passage[4:] for passage in SeedTable(texts, OverlapRule()).overlaps(texts)
    ] == [(8, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(least_words=5)


@parametrize_join_strategies
def test_finds_edited_passages_and_reports_character_offsets(spark, broadcast_bytes):
    def replace_words(interval: int) -> str:
        return " ".join(
            "other" if index % interval == 2 else word
            for index, word in enumerate(BENCHMARK_ITEM)
        )

    item_text = " ".join(BENCHMARK_ITEM)
    uppercase_text = ",\n“".join(BENCHMARK_ITEM).upper()
    rows = [
        (1, f"Éé {item_text}."),
        (1, f"Éé {item_text}."),
        (2, uppercase_text),
        (3, replace_words(7)),
        (4, replace_words(4)),
    ]
    rows += [
        (5, " ".join(BENCHMARK_ITEM[:12])),
        (6, " ".join(BENCHMARK_ITEM[12:])),
        (7, None),
        (8, ""),
        (None, item_text),
    ]
    rows += [
        (9, "filler " * 300_000 + item_text),
        (10, "so a b c d e f g h"),
        (11, f"{item_text} and {item_text}"),
    ]
    items = [
        (1, item_text),
        (1, item_text),
        (2, "A b c d e f g h"),
        (3, "a b c"),
        (4, None),
        (None, item_text),
    ]
    overlaps = find_overlaps(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert sorted(overlaps.collect()) == [
        (1, 1, 3, 3 + len(item_text), 20, 0),
        (2, 1, 0, len(uppercase_text), 20, 0),
        (3, 1, 0, len(replace_words(7)), 20, 3),
        (9, 1, 2_100_000, 2_100_000 + len(item_text), 20, 0),
        (10, 2, 3, 18, 8, 0),
        (11, 1, 0, len(item_text), 20, 0),
        (11, 1, len(item_text) + 5, 2 * len(item_text) + 5, 20, 0),
    ]


@parametrize_join_strategies
def test_empty_tables_have_no_overlaps(spark, broadcast_bytes):
    text = " ".join(BENCHMARK_ITEM)
    for texts, items in (([text], []), ([], [(1, text)])):
        assert find_overlaps(
            documents(spark, texts),
            benchmark(spark, items),
            OverlapRule(),
            broadcast_bytes,
        ).isEmpty()


def test_job_finds_all_verbatim_matches_without_false_positives(spark, small_dir):
    texts, items = (
        {
            row[key]: re.findall(r"\w+", row["text"].lower())
            for row in read_rows(small_dir, table)
        }
        for key, table in (("doc_id", "documents"), ("item_id", "benchmark"))
    )
    actual_pairs = {
        row[:2] for row in jobs.benchmark_overlaps(spark, small_dir).collect()
    }
    normalized_texts = {
        doc_id: f" {' '.join(words)} " for doc_id, words in texts.items()
    }
    verbatim_pairs = {
        (a, b)
        for b, item in items.items()
        for a, text in normalized_texts.items()
        if f" {' '.join(item)} " in text
    }
    assert verbatim_pairs and verbatim_pairs <= actual_pairs
    assert all(
        overlap_exists(texts[a], items[b]) for a, b in actual_pairs - verbatim_pairs
    )
