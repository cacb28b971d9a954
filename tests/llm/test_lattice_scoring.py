"""Test lattice likelihoods against brute-force segmentation, and word counts against a Counter-based reference."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.llm import jobs
from shardlearn.llm.kernels import lattice
from shardlearn.llm.kernels.lattice import PieceTrie
from shardlearn.llm.kernels.ragged import StringMemoizer
from shardlearn.llm.lattice_scoring import SubwordModel
from shardlearn.llm.word_counts import WordCounts
from tests.llm.corpus import documents, get_tokenizer_path, split_words
from tests.support import assert_same_rows, read_rows

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b" a",
    b"ab",
    b"ba",
    b"aab",
    "é".encode(),
    " éa".encode(),
]
WEIGHTS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))


def iter_segmentations(word_bytes: bytes) -> Iterator[list[int]]:
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word_bytes[len(piece) :])
            )


def reference_word_model_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[dict]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens := [*split_words(text), None]),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / total) for token in tokens
            ),
        }
        for doc_id, text in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=8), min_size=1, max_size=5),
    st.sampled_from([1, 3, 255]),
)
def test_marginals_and_expected_counts_match_brute_force(words, parallel_steps):
    marginals = []
    piece_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, 1):
        paths = list(iter_segmentations(f" {word}".encode()))
        marginals.append(sum(WEIGHTS[path].prod() for path in paths))
        for path in paths:
            np.add.at(piece_counts, path, count * WEIGHTS[path].prod() / marginals[-1])

    trie = PieceTrie(PIECES)
    counts = np.arange(1, len(words) + 1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lattice, "_PARALLEL_STEPS", parallel_steps)
        np.testing.assert_allclose(
            trie.log_marginals(pa.array(words), np.log(WEIGHTS)), np.log(marginals)
        )
        np.testing.assert_allclose(
            trie.expected_uses(pa.array(words), counts, np.log(WEIGHTS)), piece_counts
        )


def test_memoizer_recomputes_only_strings_that_do_not_fit_in_cache():
    computed = []
    memoizer = StringMemoizer(
        lambda strings: computed.extend(strings.to_pylist()) or strings, kept_bytes=3
    )
    for strings in (["a", "b", "a", "ccc"], ["ccc", "b", "d"]):
        assert memoizer(pa.array(strings)).to_pylist() == strings
    assert computed == ["a", "b", "ccc", "ccc", "d"]


def test_text_likelihood_is_product_of_word_and_end_probabilities(spark):
    model = SubwordModel.from_scores(
        {"▁": -1, "a": -1, "▁a": -1, "aa": -1, "never": -60}, end_share=0.2
    )
    rows = [
        (1, "A\naa"),
        (1, "A\naa"),
        (2, None),
        (3, " "),
        (None, "a"),
        (4, "a " * 300_000),
        (5, "\U0001f527"),
    ]
    rows.append((6, "a" * 50_000))
    scores = model.score(documents(spark, rows)).collect()
    p_a, p_aa = 0.2**2 + 0.2, 0.2**3 + 2 * 0.2**2
    expected = [
        math.log10(0.2 * product) for product in (p_a * p_aa, p_a * p_aa, 1, 1, p_a)
    ]
    assert [row.score for row in scores[:6]] == pytest.approx(
        [*expected, 300_000 * math.log10(p_a) + math.log10(0.2)]
    )
    assert -120 < scores[6].score < -100
    # Asymptotically, each additional "a" multiplies the marginal by the positive root of x^2 = 0.2 x + 0.2.
    assert scores[7].score == pytest.approx(
        50_000 * math.log10(0.1 + math.sqrt(0.21)), abs=2
    )


@pytest.mark.parametrize("n_common", [0, 2, 1000])
def test_word_scores_match_reference_for_any_broadcast_size(spark, n_common):
    train_texts = ["the the the cat", "The\tdog " + "x" * 99, None, "É é the cat"]
    rows = [
        (1, "the CAT bird é"),
        (1, "the CAT bird é"),
        (None, "dog\x0bdog"),
        (2, None),
        (3, "x" * 99 + " a\xa0b"),
    ]
    scored = WordCounts.of(documents(spark, train_texts)).score(
        documents(spark, rows), n_common=n_common
    )
    assert_same_rows(scored, reference_word_model_scores(train_texts, rows))


def test_empty_corpus_leaves_weights_unchanged_and_returns_no_scores(spark):
    counts = WordCounts.of(documents(spark, []))
    model = SubwordModel.from_scores({"▁a": -1})
    np.testing.assert_allclose(model.adapt(counts).log_weights, model.log_weights)
    assert_same_rows(
        counts.score(documents(spark, ["a"])),
        reference_word_model_scores([], [(0, "a")]),
    )
    assert model.score_beside(counts, documents(spark, [])).collect() == []


def test_job_fits_training_fold_and_beats_pretrained_model_on_held_out_docs(
    spark, small_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored = jobs.document_likelihoods(spark, small_dir)
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_word_model_scores(train_texts, rows),
    )

    actual = scored.toPandas()
    assert set(actual.doc_id[actual.held_out]) == held_out_ids
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    pretrained = SubwordModel.from_sentencepiece(get_tokenizer_path(jobs.SUBWORD_FILE))
    held_out_df = documents(spark, [row for row in rows if row[0] in held_out_ids])
    assert (
        pretrained.score(held_out_df).toPandas().score.sum()
        < actual.score[actual.held_out].sum()
        < 0
    )
    adapted = pretrained.adapt(WordCounts.of(documents(spark, train_texts)))
    assert_same_rows(
        scored.where("held_out").select("doc_id", "score"), adapted.score(held_out_df)
    )
