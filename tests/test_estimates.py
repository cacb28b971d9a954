"""Tests that approximate results are within their stated error bounds of the exact values."""

import math
from collections import defaultdict

import numpy as np
import pytest

from shardlearn.plans.agents.experience import approx_learning_curve
from shardlearn.plans.agents.sql import EPISODE_SCORES
from shardlearn.plans.bank.profile import (
    approx_column_cardinality,
    approx_numeric_quantiles,
)
from shardlearn.plans.digits.scoring import sampled_digit_accuracy
from shardlearn.plans.digits.sql import DIGIT_MODEL_EVALUATION
from tests.awkward import BANK_COLUMNS
from tests.support import read_rows, collect_rows, run_duckdb_query


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_percentile(
    value: int | None, values: list[int], percent: int, rank_error: float
) -> None:
    if not values:
        assert value is None
        return
    tolerance = rank_error + 1 / len(values)
    assert value in values
    assert np.mean(np.less(values, value)) <= percent / 100 + tolerance
    assert np.mean(np.less_equal(values, value)) >= percent / 100 - tolerance


def test_cardinalities_are_within_five_percent(spark, data_dir):
    records = read_rows(data_dir, "bank_contacts")
    estimates = collect_rows(approx_column_cardinality(spark, data_dir))
    assert [row["column_name"] for row in estimates] == BANK_COLUMNS
    for row in estimates:
        values = [record[row["column_name"]] for record in records]
        assert row["n_null"] == values.count(None)
        assert row["approx_distinct"] == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    records = read_rows(data_dir, "bank_contacts")
    estimates = collect_rows(approx_numeric_quantiles(spark, data_dir))
    assert (
        len({(row["column_name"], row["percent"]) for row in estimates})
        == len(estimates)
        == 30
    )
    for row in estimates:
        values = [
            record[row["column_name"]]
            for record in records
            if record[row["column_name"]] is not None
        ]
        assert row["n"] == len(values)
        assert_is_percentile(row["value"], values, row["percent"], 0.001)


def test_learning_curve_is_within_rank_error_bound(spark, data_dir):
    scores_by_bucket = defaultdict(list)
    for episode in run_duckdb_query(data_dir, EPISODE_SCORES):
        scores_by_bucket[episode["episode"] // 50 * 50].append(episode["score"])
    curve = collect_rows(approx_learning_curve(spark, data_dir))
    assert (
        len({(row["first_episode"], row["percent"]) for row in curve})
        == len(curve)
        == 3 * len(scores_by_bucket)
    )
    for row in curve:
        assert row["n_episodes"] == len(scores_by_bucket[row["first_episode"]])
        assert_is_percentile(
            row["score"], scores_by_bucket[row["first_episode"]], row["percent"], 0.01
        )


def test_sampled_accuracy_is_close_to_exact_accuracy(spark, data_dir):
    exact = {
        row["split"]: row for row in run_duckdb_query(data_dir, DIGIT_MODEL_EVALUATION)
    }
    estimates = collect_rows(sampled_digit_accuracy(spark, data_dir))
    assert {row["split"]: row["n_examples"] for row in estimates} == {
        split: row["n"] for split, row in exact.items()
    }
    for row in estimates:
        assert abs(row["n_sampled"] - row["n_examples"] / 10) <= 1 + 1.5 * math.sqrt(
            row["n_examples"]
        )
        if row["n_sampled"]:
            assert abs(
                row["accuracy"] - exact[row["split"]]["accuracy"]
            ) <= 2.5 / math.sqrt(row["n_sampled"])
        else:
            assert row["accuracy"] is None
