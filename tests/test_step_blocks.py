"""Cleaning and scoring a step log within blocks. All steps and checkpoints are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shardlearn.operators import agent_networks, step_blocks
from shardlearn.operators.step_blocks import StepBlocks
from shardlearn.operators.transitions import distinct_states, pair_steps
from shardlearn.plans.agents import sql
from shardlearn.plans.agents.policy import (
    agent_policy_agreement,
    checkpoint_bellman_error,
)
from shardlearn.sources.tables import read_table
from tests import awkward
from tests.support import assert_same_rows, get_executed_plan, run_duckdb_query
from tests.test_scale import count_exchanges_above
from tests.test_worked_examples import make_constant_checkpoint, steps

STATEMENTS = {
    checkpoint_bellman_error: sql.CHECKPOINT_BELLMAN_ERROR,
    agent_policy_agreement: sql.AGENT_POLICY_AGREEMENT,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", STATEMENTS, ids=lambda job: job.__name__
)

# Null keys and timestamps, an all-null payload and conflicting duplicates, none of which valid tables should contain.
EDGE_CASE_STEPS = steps(
    {"logged_at": None},
    {"logged_at": awkward.at(5)},
    {"state": [1.0, 0.0, 0.0, 0.0]},
    {"seq": 2, "state": [0.0, 2.0, 0.0, 0.0], "action": 1},
    {"seq": 2, "state": None, "done": True, "logged_at": awkward.at(5)},
    {"seq": None, "logged_at": awkward.at(5)},
    dict.fromkeys(["state", "action", "reward", "done", "logged_at"]),
)


def make_timestamped_steps(seconds: list[int]) -> list[dict]:
    rng = random.Random(0)
    return [
        awkward.step(1, seq, rng, logged_at=awkward.at(second))
        for seq, second in enumerate(seconds)
    ]


def saved_at(seconds: range) -> list[dict]:
    rng = random.Random(1)
    return [
        make_constant_checkpoint(second, second) | {"params": awkward.vector(rng, 770)}
        for second in seconds
    ]


def capture_return_values(monkeypatch, target, name: str) -> list:
    """Patch a function with a spy and return the list that collects its return values."""
    results, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


@parametrize_jobs
def test_states_are_shuffled_once_before_inference(spark, small_dir, job):
    plan, state_scan_pattern = (
        get_executed_plan(job(spark, small_dir)),
        r"FileScan parquet \[[^]]*state#",
    )
    assert re.search(state_scan_pattern, plan), "the states were stored on their way"
    assert (
        count_exchanges_above(plan, state_scan_pattern)
        - count_exchanges_above(plan, "MapInArrow")
        == 1
    )


@pytest.mark.parametrize("shift", [0, 3, 11])
@pytest.mark.parametrize("operator", [pair_steps, distinct_states])
def test_results_are_independent_of_block_size(
    spark, awkward_dir, make_data, operator, shift
):
    for data_dir in (
        awkward_dir,
        make_data(
            agent_steps=EDGE_CASE_STEPS + steps({"agent_id": None}, {"agent_id": None})
        ),
    ):
        steps_df = read_table(spark, data_dir, "agent_steps")
        by_key_df = operator(steps_df, keep=["logged_at"])
        by_block_df = operator(
            steps_df, keep=["logged_at"], blocks=StepBlocks(steps_df, shift)
        )
        assert by_block_df.count() == by_key_df.count()
        assert by_block_df.select(*by_key_df.columns).exceptAll(by_key_df).isEmpty()


@parametrize_jobs
@pytest.mark.parametrize("seq", [0, 5])
def test_hot_key_is_deduplicated_before_gather(spark, make_data, monkeypatch, job, seq):
    step_log = make_timestamped_steps([*range(20)])
    data_dir = make_data(
        agent_steps=step_log + [step_log[seq]] * 5000,
        agent_checkpoints=saved_at(range(1)),
    )
    gathered_dfs = capture_return_values(monkeypatch, StepBlocks, "gather")
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, STATEMENTS[job]))
    assert max(df.count() for df in gathered_dfs) < 2 * len(step_log)


def test_split_isolates_only_largest_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(step_blocks, "_MAX_CROWDED", 1)
    steps_df = spark.range(11_000).selectExpr(
        "if(id < 5000, 1L, 2L) AS agent_id", "7L AS seq"
    )
    split_counts = [
        df.groupBy("agent_id").count().collect()
        for df in StepBlocks(steps_df, 11).split(steps_df)
    ]
    assert split_counts == [[(2, 6000)], [(1, 5000)]]


def test_long_log_spans_partitions_and_blocks_receive_only_active_networks(
    spark, make_data, monkeypatch
):
    data_dir = make_data(
        agent_steps=make_timestamped_steps([*range(20_000)]),
        agent_checkpoints=saved_at(range(3000, 30_000, 1000)),
    )
    timelines = capture_return_values(
        monkeypatch, agent_networks, "_timeline_in_blocks"
    )
    assert_same_rows(
        checkpoint_bellman_error(spark, data_dir),
        run_duckdb_query(data_dir, sql.CHECKPOINT_BELLMAN_ERROR),
    )
    # 17 networks become active, and each of 8 block boundaries adds a copy of the network active across it.
    assert timelines[0].filter("network IS NOT NULL").count() == 17 + 8
    assert (
        max(
            n for _, n in timelines[0].groupBy(F.spark_partition_id()).count().collect()
        )
        < 0.4 * 20_000
    )


@pytest.mark.parametrize(
    ("seconds", "saves", "is_sliced"),
    [
        ([*range(5000)], range(0, 5000, 50), False),
        ([*range(5000, 0, -1)], range(0, 5000, 50), False),
        (random.Random(2).sample(range(5000), 5000), range(0, 5000, 50), True),
        ([*range(1500)], range(1500), True),
    ],
    ids=["forwards", "backwards", "at_random", "saved_at_every_step"],
)
def test_falls_back_to_slices_when_network_replication_is_high(
    spark, make_data, monkeypatch, seconds, saves, is_sliced
):
    data_dir = make_data(
        agent_steps=make_timestamped_steps(seconds),
        agent_checkpoints=saved_at(saves) * 2,
    )
    sliced_timelines = capture_return_values(
        monkeypatch, agent_networks, "_timeline_in_slices"
    )
    assert_same_rows(
        checkpoint_bellman_error(spark, data_dir),
        run_duckdb_query(data_dir, sql.CHECKPOINT_BELLMAN_ERROR),
    )
    assert bool(sliced_timelines) == is_sliced


def test_networks_are_colocated_with_blocks_without_union_output_partitioning(
    spark, small_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.unionOutputPartitioning", False)
    assert_same_rows(
        checkpoint_bellman_error(session, small_dir),
        run_duckdb_query(small_dir, sql.CHECKPOINT_BELLMAN_ERROR),
    )


@parametrize_jobs
def test_steps_with_null_agent_id_are_excluded_in_any_partition(spark, make_data, job):
    step_log = make_timestamped_steps([*range(100)])
    null_agent_steps = [
        step | {"agent_id": None, "seq": step["seq"] << 18, "done": True}
        for step in step_log
    ]
    data_dir = make_data(
        agent_steps=step_log + null_agent_steps, agent_checkpoints=saved_at(range(1))
    )
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, STATEMENTS[job]))


def test_bellman_error_handles_null_keys_and_conflicting_duplicates(spark, make_data):
    checkpoints = [
        make_constant_checkpoint(0, 0, 2, 20) | {"saved_at": None},
        make_constant_checkpoint(None, 3, 4, 0),
    ]
    errors_df = checkpoint_bellman_error(
        spark, make_data(agent_steps=EDGE_CASE_STEPS, agent_checkpoints=checkpoints * 2)
    )
    # The second checkpoint's error is 4 - (1 + 0.95 * 4) on two non-terminal steps, 0 + 10 on the merged terminal step.
    expected = [(0, 1, 18**2), (None, 3, pytest.approx((2 * 0.8**2 + 10**2) / 3))]
    assert [row[2:] for row in errors_df.orderBy("saved_at").collect()] == expected


def test_policy_agreement_handles_null_keys_and_conflicting_duplicates(
    spark, make_data
):
    checkpoints = [
        make_constant_checkpoint(None, 3, 4, 0),
        make_constant_checkpoint(0, 0, 2, 20) | {"saved_at": None},
    ]
    agreement_df = agent_policy_agreement(
        spark, make_data(agent_steps=EDGE_CASE_STEPS, agent_checkpoints=checkpoints * 2)
    )
    assert agreement_df.collect() == [(1, 0, 4, 1, 1 / 4, 20.0)]
