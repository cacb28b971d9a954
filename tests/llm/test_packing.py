"""Test sequence packing: sum-of-squares placement against brute force, and lossless round trips."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardlearn.llm import jobs
from shardlearn.llm.kernels.sum_of_squares import Piece, choose_fill_level, pack
from shardlearn.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import documents, get_tokenizer_path
from tests.support import get_executed_plan, read_rows


def encode_texts(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILE))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, 1], "<u4").tobytes() for token_ids in encoded]


def numbered(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, n, 0, np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in enumerate(lengths)
    ]


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_choose_fill_level_minimizes_sum_of_squares(open_windows, length):
    counts = np.array([0, *open_windows, 0], np.int32)

    def sum_of_squares_after(level: int) -> int:
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + length] += 1
        return np.square(new_counts[1:-1]).sum()

    candidate_levels = [
        level for level in reversed(range(11 - length)) if level == 0 or counts[level]
    ]
    assert choose_fill_level(counts, length) == min(
        candidate_levels, key=sum_of_squares_after
    )


@given(
    st.lists(st.integers(1, 40)),
    st.integers(1, 16),
    st.integers(1, 8),
    st.integers(1, 16),
)
def test_pack_assigns_each_token_to_exactly_one_window(
    lengths, capacity, max_open, min_gap
):
    windows = list(pack(numbered(lengths), capacity, max_open, min_gap))
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    rebuilt = defaultdict(bytes)
    for piece in sorted(piece for window in windows for piece in window):
        assert 4 * piece.start == len(rebuilt[piece.doc_id]) and piece.length
        rebuilt[piece.doc_id] += piece.ids
    assert list(rebuilt.values()) == [document.ids for document in numbered(lengths)]


def test_pack_is_near_optimal_where_best_fit_is_not():
    lengths = np.random.default_rng(0).choice([2, 3], 6000).tolist()
    windows = list(pack(numbered(lengths), capacity=9, max_open=4096, least_gap=9))
    assert sum(map(len, windows)) == len(lengths)
    assert 9 * len(windows) - sum(lengths) < 60


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice é"),
        (3, "Twice é"),
        (None, "No id"),
        (4, "long text " * 40_000),
    ]
    pieces = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(jobs.TOKENIZER_FILE),
        end_id=1,
        capacity=100,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, pad_id=7, capacity=100).collect()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding

    rebuilt = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in pieces.orderBy("start").collect():
        assert piece.offset in sequences[piece.sequence_id].offsets
        rebuilt[piece.doc_id] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    for (doc_id, _), ids in zip(
        rows, encode_texts([text for _, text in rows]), strict=True
    ):
        expected[doc_id] += ids
    assert rebuilt == expected
    assert "Exchange" not in get_executed_plan(pieces)


def test_empty_input_returns_no_pieces(spark):
    assert jobs.packed_pieces(documents(spark, [])).collect() == []


def test_job_packs_all_tokens_contiguously_with_little_padding(spark, small_dir):
    docs = read_rows(small_dir, "documents")
    encoded = dict(
        zip(
            (row["doc_id"] for row in docs),
            encode_texts([row["text"] for row in docs]),
            strict=True,
        )
    )
    pieces = jobs.packed_documents(spark, small_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        assert 4 * piece.doc_tokens == len(encoded[piece.doc_id])
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    assert (4 * pieces.groupby("doc_id").length.sum()).to_dict() == {
        key: len(ids) for key, ids in encoded.items()
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
