"""Tests for the Jaccard join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardlearn.llm import jaccard_candidates, jaccard_join, jobs, sql
from shardlearn.llm.components import connected_components
from shardlearn.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from shardlearn.llm.kernels.partenum import PartEnum, overlaps, spanning_forest
from shardlearn.llm.kernels.ragged import Ragged, sizes_to_bounds
from shardlearn.llm.kernels.words import shingle_sets
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import documents, generate_words, split_words
from tests.support import assert_same_rows, run_duckdb_query


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], Fraction]:
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def as_ragged(*sets) -> Ragged:
    return Ragged(
        np.concatenate([np.sort(np.array(elements, np.uint64)) for elements in sets]),
        sizes_to_bounds([*map(len, sets)]),
    )


@pytest.fixture(scope="module")
def tangled_texts() -> list[str]:
    """Generate copies with varying edits, chains of overlapping texts, short texts and pages sharing a template."""
    rng, texts = random.Random(0), []
    for length in (3, 6, 14, 40, 68, 130, 260, 700):
        base = generate_words(rng, length)
        for _ in range(14):
            variant = base[: length - rng.randrange(length // 6 + 1)]
            for _ in range(rng.randrange(length // 40 + 2)):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(4)}"
            texts.append(" ".join(variant))
    chain_words = generate_words(rng, 500)
    template = generate_words(rng, 90)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [
        " ".join(template + generate_words(rng, rng.randint(8, 50), "south"))
        for _ in range(70)
    ]
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\x0b\x1c\xa0aAbéÉ\0", max_size=60), max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap_counts(texts, width):
    hashed = shingle_sets(pa.array(["sliced off", *texts])[1:], width)
    expected = [
        [len(shingles(a, width) & shingles(b, width)) for b in texts] for a in texts
    ]
    assert overlaps(hashed, hashed).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
    st.integers(2, 4),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_minimum_signature_count(
    n_common, threshold, cells, seed
):
    rng = np.random.default_rng(seed)
    scheme = PartEnum(Fraction(threshold), cells)
    n_different = int(n_common / scheme.threshold) - n_common
    # A narrow hash range concentrates all elements in a few cells, which is the worst case.
    elements = rng.integers(
        1, rng.choice([2**40, 2**60, 2**63]), n_common + n_different, np.uint64
    ) * np.uint64(2)
    split_index = rng.integers(n_different + 1)
    signatures = scheme.sign(
        as_ragged(elements[: n_common + split_index], elements[split_index:])
    )
    left, right = (
        signatures.values[signatures.owners[signatures.signings] == set_index]
        for set_index in (0, 1)
    )
    n_shared = len(np.intersect1d(left, right))
    assert all(
        n_shared >= signatures.least_shared[signatures.owners == set_index].min() >= 1
        for set_index in (0, 1)
    )
    assert len(set(left)) == len(left)


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    sets = as_ragged(
        *(rng.integers(2**64, size=size, dtype=np.uint64) for size in range(10, 400))
    )
    signatures = PartEnum(Fraction("0.8")).sign(sets).values
    assert len(np.unique(signatures)) == len(signatures)


@given(st.integers(0, 2**32), st.floats(0, 1))
def test_spanning_forest_is_acyclic_and_preserves_components(seed, density):
    adjacency = np.random.default_rng(seed).random((6, 9)) < density**2

    def get_components(matrix: np.ndarray) -> dict:
        return reference_connected_components(
            range(15), [(row, 6 + column) for row, column in np.argwhere(matrix)]
        )

    forest = spanning_forest(adjacency)
    assert (
        get_components(forest) == get_components(adjacency)
        and not (forest & ~adjacency).any()
    )
    assert forest.sum() == 15 - len(set(get_components(adjacency).values()))


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 900)
    edges = [
        (nodes[index], nodes[index + 1]) for index in range(599) if index != 200
    ] + [(nodes[-1], node) for node in nodes[600:]]
    components = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
    ).collect()
    assert sorted(components) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.55", 3)])
def test_near_duplicate_groups_match_brute_force(
    spark, tangled_texts, monkeypatch, threshold, width
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 9)
    sets = [shingles(text, width) for text in tangled_texts]
    roots = reference_connected_components(
        range(len(sets)), brute_force_similar_pairs(sets, Fraction(threshold))
    )
    groups = near_duplicate_groups(
        documents(spark, tangled_texts), float(threshold), width
    )
    assert sorted(groups.collect()) == [
        (doc_id, len(sets[doc_id]), root) for doc_id, root in roots.items()
    ]


def test_returns_all_similar_pairs_of_distinct_sets(spark, tangled_texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 9)
    sets = [shingles(text) for text in tangled_texts]
    expected = [
        (a, b, float(similarity))
        for (a, b), similarity in brute_force_similar_pairs(
            sets, Fraction("0.8")
        ).items()
        if sets.index(sets[a]) == a and sets.index(sets[b]) in (a, b)
    ]
    assert sorted(similar_pairs(documents(spark, tangled_texts)).collect()) == expected


def test_near_duplicate_groups_handle_edge_cases(spark):
    words = [f"w{index}" for index in range(150_000)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\tB "),
        (7, "É"),
        (8, "é"),
        (None, "a b"),
    ]
    # Four of five shingles is exactly the threshold; three of four is below it.
    rows += [
        (10, "1 2 3 4 5 6 7 8 9"),
        (11, "1 2 3 4 5 6 7 8"),
        (12, "1 2 3 4 5 6 7"),
        (12, "a b"),
        (6, "a\tB "),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[20_000:])),
        (22, " ".join(words[:100_000])),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(groups) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (6, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[
            (10, 5, 10),
            (11, 4, 10),
            (12, 1, 5),
            (12, 3, 5),
            (20, 149_996, 20),
            (21, 129_996, 20),
            (22, 99_996, 22),
        ],
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (3, "a b"),
            (1, "A b"),
            (1, "A b"),
            (2, "z"),
            (2, "y"),
            (4, None),
            (None, "q"),
        ],
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row[:3] for row in deduplicated_docs.collect()) == [
        (1, "A b", "extra"),
        (2, "y", "extra"),
        (4, None, "extra"),
    ]


def test_near_duplicates_and_templated_pages_skip_block_comparison(spark, monkeypatch):
    base, template = (
        " ".join(generate_words(random.Random(seed), 120)) for seed in (1, 2)
    )
    find_tiles, tiles = jaccard_join._tiles, []
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tiles.append(find_tiles(*args)) or tiles[-1],
    )
    texts = [f"{base} copy{index % 1500}" for index in range(2000)]
    texts += [
        " ".join([template, *(f"own{page}x{word}" for word in range(16 + page % 60))])
        for page in range(2000)
    ]
    groups = (
        near_duplicate_groups(documents(spark, texts)).groupBy("component_id").count()
    )
    assert groups.filter("count > 1").collect() == [(0, 2000)]
    assert tiles[0].isEmpty()


def test_hot_signature_does_not_cause_shard_skew():
    rng = np.random.default_rng(0)
    shard_loads = np.zeros(16)
    for _ in range(200):
        signatures = np.append(
            np.full(500, 7, np.uint64), rng.integers(2**64, size=500, dtype=np.uint64)
        )
        partitioned = jaccard_candidates._partition_signatures(
            signatures, rng.integers(1, 2**62, 1000), 16
        )
        shard_loads[partitioned["shard"].to_numpy()] += (
            partitioned["keys"].value_lengths().to_numpy()
        )
    assert shard_loads.max() < 1.6 * shard_loads.mean()


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(jobs.near_duplicate_documents(spark, small_dir), expected)
