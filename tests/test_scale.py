"""Tests for the properties that let jobs scale to large, skewed tables."""

import re
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shardlearn.kernels.arrow import to_bytes
from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.kernels.training import Classification, initial_state
from shardlearn.operators import episodes, partitioning, replay, shards
from shardlearn.operators.episodes import step_words
from shardlearn.operators.images import pack_images
from shardlearn.operators.ordering import (
    sort_into_slices,
    with_running_aggregates,
    with_rank,
)
from shardlearn.operators.shards import (
    SUMS_SCHEMA,
    ROWS_PER_TASK,
    assign_random_shards,
    shard_count,
    sum_vectors,
    keep_existing_partitions,
)
from shardlearn.operators.site_training import train_by_site
from shardlearn.operators.training import Trainer, train
from shardlearn.plans.agents import experience, learning, policy, sql
from shardlearn.plans.bank import profile, scoring
from shardlearn.plans.bank import training as bank_training
from shardlearn.plans.bank.records import CONTACT_ROLES
from shardlearn.plans.digits import examples as digit_examples
from shardlearn.plans.digits import scoring as digit_scoring
from shardlearn.plans.runs import scores, weights
from shardlearn.settings import (
    ARRAY_CLASSIFIER,
    TABULAR_CLASSIFIER,
    AgentSettings,
    TrainingSpec,
)
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_duckdb_query,
    write_table,
)

SPEC = TrainingSpec(
    hidden=(8,),
    output="softmax",
    epochs=2,
    batch_size=10,
    precision="float64",
    min_shards=3,
)
INITIAL_NETWORK = Network.random(SPEC.sizes(2, 3), SPEC.output, seeded_rng(0))


def examples(spark, n_partitions: int):
    df = spark.range(500, numPartitions=n_partitions)
    return df.selectExpr(
        "id",
        "array(sin(id), cos(id)) AS features",
        "id % 3 AS label",
        "false AS held_out",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("blocks", [[], ["block"], ["span", "block"]])
def test_running_aggregates_carry_across_blocks(spark, blocks, descending):
    df = spark.range(-20, 40).selectExpr(
        "id",
        "id % 2 = 0 AS key",
        "floor(id / 7) AS block",
        "floor(block / 3) AS span",
        "id * id % 11 AS x",
    )
    aggregates = {"sums": {"total": F.col("x")}, "maxima": {"peak": F.col("x")}}
    result = with_running_aggregates(
        df, ["key"], blocks, ["id"], descending=descending, **aggregates
    ).collect()
    for key in (False, True):
        group = sorted(
            (row for row in result if row.key == key),
            key=lambda row: row.id,
            reverse=descending,
        )
        preceding_values = [row.x for row in group[:-1]]
        assert [row.total for row in group] == [0, *accumulate(preceding_values)]
        assert [row.peak for row in group] == [None, *accumulate(preceding_values, max)]


def test_skewed_group_is_ranked_in_balanced_partitions(spark):
    df = spark.range(4000).selectExpr("id", "id < 3900 AS hot")
    partition_sizes = [
        n
        for _, n in sort_into_slices(df, ["hot", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.4 * 4000
    ranked_df = with_rank(df, ["hot"], [F.desc("id")], "rank")
    assert ranked_df.where("rank = if(hot, 3899, 3999) - id").count() == 4000


def test_step_log_compacts_to_bitmaps_regardless_of_duplicates(spark):
    payload_exprs = [
        "array_repeat(0F, 4) AS state",
        "0 AS action",
        "1D AS reward",
        "false AS done",
    ]
    steps_df = spark.range(64_000).selectExpr(
        "1L AS agent_id", "id % 6400 AS seq", *payload_exprs
    )
    bitmaps_df = step_words(steps_df).where("logged <> 0")
    assert bitmaps_df.agg(F.count("*"), F.sum(F.bit_count("transition"))).first() == (
        100,
        6399,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (experience.build_transitions, sql.TRANSITIONS),
        (experience.replay_window, sql.REPLAY_WINDOW),
        (experience.episode_scores, sql.EPISODE_SCORES),
        (experience.replay_batches_by_episode, None),
        (policy.epsilon_greedy_actions, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_step_log_results_are_independent_of_block_size(
    spark, awkward_dir, monkeypatch, job, statement
):
    expected = (
        run_duckdb_query(awkward_dir, statement)
        if statement
        else collect_rows(job(spark, awkward_dir))
    )
    monkeypatch.setattr(episodes, "BLOCK_SHIFT", 1)
    monkeypatch.setattr(episodes, "SPAN_SHIFT", 2)
    assert_same_rows(job(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        policy.checkpoint_bellman_error,
        policy.agent_policy_agreement,
        learning.q_learning_warm_start,
    ],
)
def test_agent_network_results_are_independent_of_arrow_batch_size_and_partitioning(
    spark, awkward_dir, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.shuffle.partitions", 23)
    assert_same_rows(job(session, awkward_dir), job(spark, awkward_dir))


def test_shard_count_scales_with_row_count_within_size_limits():
    assert [shard_count(n, TABULAR_CLASSIFIER) for n in (0, 20_000, 45_000)] == [
        1,
        1,
        4,
    ]
    assert shard_count(10, ARRAY_CLASSIFIER) == 2
    for n_rows in (10**power for power in range(5, 13)):
        assert (
            TABULAR_CLASSIFIER.min_shard_rows
            < n_rows / shard_count(n_rows, TABULAR_CLASSIFIER)
            <= ROWS_PER_TASK
        )


def test_task_count_is_multiple_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        shards.compute_task_count(spark, n_rows)
        for n_rows in (0, cores * ROWS_PER_TASK, cores * ROWS_PER_TASK + 1)
    ]
    assert counts == [cores, cores, 2 * cores]


def test_gradient_descent_balances_partitions_despite_skewed_input_files(
    spark, make_data, monkeypatch
):
    contact = (
        dict.fromkeys(CONTACT_ROLES.categorical, "no")
        | dict.fromkeys(CONTACT_ROLES.numeric, 1)
        | {"deposit": "no"}
    )
    data_dir = make_data(bank_contacts=[contact | {"id": i} for i in range(1997)])
    partition_sizes = []
    for i in range(1997, 2000):
        write_table(data_dir, "bank_contacts", [contact | {"id": i}])

    def spy_train(df, *args):
        partition_sizes.extend(
            df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
        return train(df, *args)

    monkeypatch.setattr(bank_training, "train", spy_train)
    bank_training.deposit_gradient_descent(
        spark, data_dir, spec=replace(bank_training.FULL_BATCH_DESCENT, epochs=1)
    )
    assert (
        sum(partition_sizes) == 2000
        and max(partition_sizes) < 1.2 * 2000 / spark.sparkContext.defaultParallelism
    )


def test_shuffle_partitions_are_derived_from_input_size_when_unset(
    spark, small_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.unset(partitioning.SHUFFLE_PARTITIONS)
    step_counts_df = (
        read_table(session, small_dir, "agent_steps").groupBy("agent_id").count()
    )
    assert (
        partitioning.get_shuffle_partitions(step_counts_df)
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(partitioning, "_PARTITION_BYTES", 1)
    assert (
        partitioning.get_shuffle_partitions(step_counts_df)
        == Path(small_dir, "agent_steps.parquet").stat().st_size
    )


def test_sums_task_results_with_tree_aggregation(spark):
    vectors = seeded_rng(0).normal(size=(30, 5))
    results_df = create_local_dataframe(
        spark, enumerate(vector.tobytes() for vector in vectors), SUMS_SCHEMA
    )
    np.testing.assert_allclose(
        sum_vectors(results_df, 30, 5, max_bytes=3 * 5 * 8), vectors.sum(axis=0)
    )


def test_single_step_averaged_across_shards_matches_full_batch_step(spark):
    spec = replace(SPEC, epochs=1, batch_size=1000)
    sharded_run = train(
        assign_random_shards(examples(spark, 2), ["id"], spec),
        INITIAL_NETWORK,
        Classification(),
        spec,
    )
    full_batch_run = train(
        keep_existing_partitions(examples(spark, 7)),
        INITIAL_NETWORK,
        Classification(),
        replace(spec, batch_size=None),
    )
    np.testing.assert_allclose(
        sharded_run.network.params, full_batch_run.network.params, atol=1e-14
    )


def test_training_is_independent_of_input_partitioning(spark):
    spec = replace(SPEC, dropout=0.2)
    runs = [
        train(
            assign_random_shards(examples(spark, n), ["id"], spec),
            INITIAL_NETWORK,
            Classification(),
            spec,
        )
        for n in (1, 9)
    ]
    np.testing.assert_array_equal(runs[0].network.params, runs[1].network.params)


@pytest.mark.parametrize("optimizer", ["sgd", "adam"])
def test_splitting_large_site_into_segments_and_blocks_preserves_result(
    spark, monkeypatch, optimizer
):
    sites_df = examples(spark, 3).withColumns(
        {
            "site": F.expr("CASE WHEN id < 20 THEN 0 WHEN id < 140 THEN 1 ELSE 2 END"),
            "held_out": F.expr("id >= 405"),
        }
    )
    args = (
        sites_df,
        "site",
        "id",
        INITIAL_NETWORK,
        Classification(),
        replace(SPEC, reshuffle=False, optimizer=optimizer),
    )
    baseline_run = train_by_site(*args)
    monkeypatch.setattr(shards, "MAX_BLOCK_ROWS", 35)
    segmented_run = train_by_site(*args, leg_rows=95)
    np.testing.assert_allclose(
        segmented_run.network.params, baseline_run.network.params, atol=1e-13
    )
    assert_same_rows(segmented_run.history, baseline_run.history)


def test_recomputing_evicted_cache_blocks_gives_same_result(spark):
    spec = replace(SPEC, dropout=0.2)
    state = initial_state(INITIAL_NETWORK, "sgd", "float64")
    with Trainer(
        assign_random_shards(examples(spark, 3), ["id"], spec),
        INITIAL_NETWORK.sizes,
        Classification(),
        spec,
    ) as trainer:
        cached, _ = trainer.learn(state, 1, [])
        spark.catalog.clearCache()
        recomputed, _ = trainer.learn(state, 1, [])
    np.testing.assert_array_equal(recomputed, cached)


def test_rejects_checkpoints_with_mismatched_settings_examples_or_weights(
    spark, tmp_path
):
    sharded_df = assign_random_shards(examples(spark, 1), ["id"], SPEC)
    train(
        sharded_df,
        INITIAL_NETWORK,
        Classification(),
        replace(SPEC, epochs=1),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="other settings"):
        train(
            sharded_df,
            INITIAL_NETWORK,
            Classification(),
            replace(SPEC, rate=0.5),
            str(tmp_path),
        )
    relabeled_df = sharded_df.withColumn("label", F.expr("if(id = 7, 0, label)"))
    with pytest.raises(ValueError, match="other examples"):
        train(relabeled_df, INITIAL_NETWORK, Classification(), SPEC, str(tmp_path))
    with pytest.raises(ValueError, match="other starting weights"):
        train(
            sharded_df,
            INITIAL_NETWORK.with_params(INITIAL_NETWORK.params / 2),
            Classification(),
            SPEC,
            str(tmp_path),
        )


def test_training_resumes_on_same_examples_with_different_partitioning(spark, tmp_path):
    for epochs, n_partitions in ((1, 2), (2, 7)):
        spec = replace(SPEC, batch_size=None, epochs=epochs)
        train(
            keep_existing_partitions(examples(spark, n_partitions)),
            INITIAL_NETWORK,
            Classification(),
            spec,
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("epoch=*/version=0"))) == 2


def test_reshuffle_covers_entire_shard_regardless_of_block_count(spark, monkeypatch):
    def fit_params(spec: TrainingSpec) -> np.ndarray:
        return train(
            assign_random_shards(examples(spark, 2), ["id"], spec),
            INITIAL_NETWORK,
            Classification(),
            spec,
        ).network.params

    single_block_params = fit_params(SPEC)
    monkeypatch.setattr(shards, "MAX_BLOCK_ROWS", 17)
    np.testing.assert_array_equal(fit_params(SPEC), single_block_params)
    assert not np.allclose(
        fit_params(replace(SPEC, reshuffle=False)), single_block_params
    )


def test_large_image_batch_is_packed_in_chunks(spark, monkeypatch):
    images_df = create_local_dataframe(
        spark, [], "pixels array<array<int>>, reason string"
    )
    map_funcs = []
    monkeypatch.setattr(
        images_df,
        "mapInArrow",
        lambda func, schema: map_funcs.append(func) or images_df,
    )
    pack_images(images_df, (28, 28))
    pixel_values = [i % 257 for i in range(1500)]
    batch = pa.record_batch(
        {
            "pixels": [[[value] * 28] * 28 for value in pixel_values],
            "reason": pa.nulls(1500, "string"),
        }
    )
    chunk_sizes = []

    def spy_to_bytes(tensors, width):
        chunk_sizes.append(len(tensors))
        return to_bytes(tensors, width)

    monkeypatch.setattr("shardlearn.operators.images.to_bytes", spy_to_bytes)
    packed = pa.concat_batches(map_funcs[0](iter([batch]))).to_pydict()
    assert max(chunk_sizes) < 1000
    assert packed["pixels"] == [
        bytes([value] * 784) if value < 256 else None for value in pixel_values
    ]
    assert packed["raw_pixels"] == [
        None if value < 256 else [[value] * 28] * 28 for value in pixel_values
    ]


def count_exchanges_above(plan: str, pattern: str) -> int:
    """Count the hash-partitioning shuffles between the first node matching ``pattern`` and the plan root."""
    nodes = [
        (re.search("[A-Z*]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    match_index = next(
        i for i, (_, line) in enumerate(nodes) if re.search(pattern, line)
    )
    depth, count = nodes[match_index][0], 0
    for indent, line in reversed(nodes[:match_index]):
        if indent < depth:
            depth = indent
            count = count + ("Exchange hashpartitioning" in line)
    return count


@pytest.mark.parametrize(
    "operator",
    [
        replay.build_transitions,
        replay.replay_window,
        lambda steps_df: replay.number_transitions(
            steps_df, episodes.step_index(steps_df)
        ),
    ],
)
def test_transition_operators_shuffle_states_once(spark, tiny_dir, operator):
    plan = get_executed_plan(operator(read_table(spark, tiny_dir, "agent_steps")))
    assert count_exchanges_above(plan, r"explode\(\[0,1\]\)") == 1


def test_replay_window_filters_steps_before_building_transitions(
    spark, small_dir, monkeypatch
):
    steps_df = read_table(spark, small_dir, "agent_steps")
    input_counts = []
    transitions_of = replay.transitions_of
    monkeypatch.setattr(
        replay,
        "transitions_of",
        lambda df, *args: input_counts.append(df.count()) or transitions_of(df, *args),
    )
    buffer_rows = collect_rows(
        replay.replay_window(steps_df, AgentSettings(memory_capacity=100))
    )
    monkeypatch.setattr(replay, "BROADCAST_AGENTS", 0)
    assert_same_rows(
        replay.replay_window(steps_df, AgentSettings(memory_capacity=100)), buffer_rows
    )
    assert input_counts[0] < 1.1 * len(buffer_rows) < input_counts[1] / 5


@pytest.mark.parametrize(
    "job",
    [
        experience.episode_scores,
        experience.replay_batches_by_episode,
        policy.epsilon_greedy_actions,
        policy.bellman_targets,
        policy.checkpoint_bellman_error,
        scoring.deposit_model_report,
        digit_scoring.digit_confusion_table,
        digit_scoring.digit_model_evaluation,
        scores.confusion_matrix,
        weights.merge_worker_weights,
    ],
)
def test_plans_avoid_cross_joins_row_udfs_and_repeated_scoring(spark, tiny_dir, job):
    plan = get_executed_plan(job(spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (digit_examples.digit_dataset_shape, "pixels"),
        (digit_examples.minibatch_assignment, "pixels"),
        (profile.kurtosis_profile, "job"),
        (policy.greedy_actions, "reward"),
    ],
)
def test_unused_columns_are_pruned_from_scans(spark, tiny_dir, job, unread):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(job(spark, tiny_dir))
    )
    assert scans and not any(f"{unread}#" in columns for columns in scans)
