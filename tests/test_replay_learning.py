"""Tests for replay sampling, epsilon-greedy exploration and per-agent Q-learning."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest

from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.operators import agent_learning, agent_networks
from shardlearn.operators.agent_learning import AgentLearners
from shardlearn.plans.agents import experience, policy, sql
from shardlearn.plans.agents.learning import (
    checkpoint_load_latest,
    q_learning_job,
    q_learning_warm_start,
    q_train_load_evaluate_job,
)
from shardlearn.settings import POLE_BALANCING
from shardlearn.sources import incremental
from shardlearn.sources.storage import quarantined, read_published
from shardlearn.streaming.learning import stream_q_learning
from tests import awkward, plain
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, write_table

parametrize_datasets = pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])


def group_rows(rows: list[dict], *key_cols: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_cols)(row)].append(row)
    return groups


def assert_drawn_from(batch: list[dict], buffer: list[int]) -> None:
    assert sorted(row["draw"] for row in batch) == (
        list(range(32)) if len(buffer) > 32 else []
    )
    assert len({row["seq"] for row in batch}) == len(batch)
    assert all(
        row["memory_size"] == len(buffer) and buffer[-1 - row["recency"]] == row["seq"]
        for row in batch
    )


def assert_uniform(samples: list[dict]) -> None:
    relative_positions = [
        (row["recency"] + 0.5) / row["memory_size"] for row in samples
    ]
    assert abs(np.mean(relative_positions) - 0.5) < 1.5 / math.sqrt(
        len(relative_positions)
    )


def query_sorted_seqs(data_dir: str, query: str) -> dict[int, list[int]]:
    groups = group_rows(run_duckdb_query(data_dir, query), "agent_id")
    return {
        agent_id: sorted(row["seq"] for row in rows)
        for agent_id, rows in groups.items()
    }


@parametrize_datasets
def test_replay_sample_has_32_distinct_rows_from_latest_2000(spark, request, data):
    data_dir = request.getfixturevalue(data)
    samples = collect_rows(experience.replay_sample(spark, data_dir))
    batches = group_rows(samples, "agent_id")
    for agent_id, seqs in query_sorted_seqs(data_dir, sql.VALID_TRANSITIONS).items():
        assert_drawn_from(batches.pop(agent_id, []), seqs[-2000:])
    assert not batches
    assert_uniform(samples)


@parametrize_datasets
def test_replay_batches_sample_from_buffer_as_of_episode_end(spark, request, data):
    data_dir = request.getfixturevalue(data)
    samples = collect_rows(experience.replay_batches_by_episode(spark, data_dir))
    batches = group_rows(samples, "agent_id", "episode")
    seqs_by_agent = query_sorted_seqs(data_dir, sql.TRANSITIONS)
    for episode in run_duckdb_query(data_dir, sql.EPISODE_SCORES):
        seqs = seqs_by_agent.get(episode["agent_id"], [])
        buffer = seqs[: bisect_right(seqs, episode["last_seq"])][-2000:]
        assert_drawn_from(
            batches.pop((episode["agent_id"], episode["episode"]), []), buffer
        )
    assert not batches
    assert_uniform(samples)
    for draw_index in (0, 31):
        assert_uniform(
            [
                row
                for row in samples
                if row["draw"] == draw_index and row["memory_size"] < 100
            ]
        )


def test_replay_sample_requires_buffer_larger_than_batch_size(spark, make_data):
    transitions = [
        row | {"next_state": [0.0] * 4, "stored_at": awkward.START_TIME}
        for size in (32, 33)
        for row in awkward.make_episodes(size, [size])
    ]
    sample, reversed_input_sample = (
        collect_rows(
            experience.replay_sample(spark, make_data(replay_transitions=rows))
        )
        for rows in (transitions, transitions[::-1])
    )
    assert Counter(row["agent_id"] for row in sample) == {33: 32}
    assert_same_rows(sample, reversed_input_sample)


def test_epsilon_decays_after_each_replay_and_stops_just_below_minimum(
    spark, make_data
):
    data_dir = make_data(
        agent_steps=awkward.make_episodes(1, [20, 12, 1, 5] + [1] * 1000)
    )
    report = sorted(
        collect_rows(experience.episode_scores(spark, data_dir)),
        key=itemgetter("episode"),
    )
    epsilon, n_transitions = 1.0, 0
    for row in report:
        assert row["epsilon"] == pytest.approx(epsilon, rel=1e-9)
        n_transitions += row["score"] + 1
        if n_transitions > 32 and epsilon > 0.01:
            epsilon *= 0.995
    assert [(row["score"], row["epsilon"]) for row in report[:4]] == [
        (19, 1),
        (11, 1),
        (0, 1),
        (4, 0.995),
    ]
    assert report[-1]["epsilon"] == pytest.approx(0.0099865, abs=1e-7)


@parametrize_datasets
def test_exploration_rate_matches_episode_epsilon(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actions_df = policy.epsilon_greedy_actions(spark, data_dir)
    deterministic_cols_sql = f"""
        SELECT agent_id, seq, epsilon, greedy_action FROM ({sql.GREEDY_ACTIONS})
        JOIN ({sql.STEPS}) USING (agent_id, seq) JOIN ({sql.EPISODES}) USING (agent_id, episode)"""
    assert_same_rows(
        actions_df.drop("explored", "chosen_action"),
        run_duckdb_query(data_dir, deterministic_cols_sql),
    )

    steps = actions_df.toPandas()
    explored = steps[steps.explored]
    exploited = steps[~steps.explored]
    assert (exploited.chosen_action == exploited.greedy_action).all()
    assert steps[steps.epsilon == 1].explored.all()
    assert abs(len(explored) - steps.epsilon.sum()) < 2.5 * math.sqrt(len(steps))
    for mask in (
        explored.chosen_action == 1,
        explored.chosen_action == explored.greedy_action,
    ):
        assert abs(mask.sum() - len(explored) / 2) < 2.5 * math.sqrt(len(explored))


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_q_learning_report_matches_reference_for_finished_episodes(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    report_df = q_learning_job(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT agent_id, episode, score, epsilon, least(n_transitions, 2000)::BIGINT AS memory_size,
               episode % 50 = 0 AS checkpointed, nullif(n_transitions > 32, false) AS has_loss
        FROM ({sql.EPISODES}) WHERE finished"""
    actual_df = report_df.selectExpr(
        "* EXCEPT (replay_loss)", "replay_loss BETWEEN 0 AND 1e9 AS has_loss"
    )
    assert_same_rows(actual_df, run_duckdb_query(data_dir, expected_sql))

    checkpoints_df = AgentLearners(spark, f"{tmp_path}/progress").checkpoints()
    checkpoints_df = checkpoints_df.where(
        "size(params) = 770 AND saved_at IS NOT NULL"
    ).select("agent_id", "episode")
    assert_same_rows(
        checkpoints_df, report_df.where("checkpointed").select("agent_id", "episode")
    )
    steps_df = read_published(
        spark, f"{tmp_path}/transitions", "agent_id bigint, seq bigint, intake string"
    )
    quarantined_sql = f"SELECT agent_id, seq FROM ({sql.STEPS}) WHERE NOT is_transition"
    assert_same_rows(quarantined(steps_df), run_duckdb_query(data_dir, quarantined_sql))


def test_q_learning_matches_reference_learner_on_same_samples(
    spark, make_data, tmp_path
):
    episode_lengths = {1: [30, 2, 1] + [3] * 49, 2: [40, 7], -3: [5]}
    data_dir = make_data(
        agent_steps=[
            row
            for agent_id, lengths in episode_lengths.items()
            for row in awkward.make_episodes(agent_id, lengths)
        ]
    )
    report = collect_rows(
        q_learning_job(spark, data_dir, str(tmp_path)).orderBy("episode")
    )
    checkpoints = group_rows(
        collect_rows(AgentLearners(spark, f"{tmp_path}/progress").checkpoints()),
        "agent_id",
        "episode",
    )
    samples = collect_rows(
        experience.replay_batches_by_episode(spark, data_dir).orderBy("draw")
    )
    batches = group_rows(samples, "agent_id", "episode")
    transitions = group_rows(
        run_duckdb_query(data_dir, sql.TRANSITIONS), "agent_id", "seq"
    )

    for agent_id, episodes in group_rows(report, "agent_id").items():
        initial_network = Network.random(
            POLE_BALANCING.sizes, "linear", seeded_rng(POLE_BALANCING.seed, agent_id)
        )
        learner = plain.QLearner(initial_network.params)
        for episode in episodes:
            losses, key = [], (agent_id, episode["episode"])
            for sample in batches[key]:
                losses.append(learner.loss(transitions[agent_id, sample["seq"]]))
                learner.update(transitions[agent_id, sample["seq"]])
            assert episode["replay_loss"] == (
                pytest.approx(np.mean(losses), rel=1e-9) if losses else None
            )
            if episode["checkpointed"]:
                np.testing.assert_allclose(
                    checkpoints[key][0]["params"], learner.params, atol=1e-9
                )


def test_training_resumes_after_failure_with_appended_steps(
    spark, make_data, tmp_path, monkeypatch
):
    episode_lengths = {1: [9] * 28, 2: [25] * 10, 3: [40], 4: [12] * 7}
    steps = [
        row
        for agent_id, lengths in episode_lengths.items()
        for row in awkward.make_episodes(agent_id, lengths)
    ]
    steps = sorted(
        steps + awkward.make_episodes(5, [50, 3], first_seq=900), key=itemgetter("seq")
    )
    data_dir = make_data(agent_steps=steps[:450])
    publish = incremental.publish

    def fail_on_second_segment(df, path, *args):
        if path.endswith("progress/batch=1"):
            raise ConnectionError("a failure made up for the test")
        return publish(df, path, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "publish", fail_on_second_segment)
        q_learning_job(spark, data_dir, str(tmp_path), leg_episodes=7)
    write_table(data_dir, "agent_steps", steps[450:])
    resumed_report = collect_rows(
        q_learning_job(spark, data_dir, str(tmp_path), leg_episodes=10)
    )
    assert_same_rows(resumed_report, q_learning_job(spark, data_dir))

    segment_dirs = sorted(tmp_path.glob("progress/*"))
    assert len(segment_dirs) > 2
    assert_same_rows(q_learning_job(spark, data_dir, str(tmp_path)), resumed_report)
    assert sorted(tmp_path.glob("progress/*")) == segment_dirs


def test_interrupted_job_resumes_from_checkpoint_with_default_settings(
    spark, make_data, tmp_path, monkeypatch
):
    data_dir = make_data(agent_steps=awkward.make_episodes(1, [2] * 320))
    publish = incremental.publish

    def fail_after_first_segment(df, path, *args):
        publish(df, path, *args)
        raise ConnectionError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "publish", fail_after_first_segment)
        q_learning_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        q_learning_job(spark, data_dir, str(tmp_path)), q_learning_job(spark, data_dir)
    )
    progress = spark.read.parquet(f"{tmp_path}/progress").toPandas()
    assert progress.groupby("batch").episode.agg(["min", "max"]).values.tolist() == [
        [0, 250],
        [251, 319],
    ]
    assert (progress.version == 0).all() and progress.optimizer[
        progress.episode % 50 == 0
    ].notna().all()


def test_segment_size_doubles_up_to_limit_without_changing_result(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        agent_steps=awkward.make_episodes(1, [5] * 100)
        + awkward.make_episodes(2, [20] * 6)
    )
    assert_same_rows(
        q_learning_job(spark, data_dir, str(tmp_path), leg_episodes=1),
        q_learning_job(spark, data_dir),
    )
    progress = spark.read.parquet(f"{tmp_path}/progress").toPandas()
    assert progress.groupby("batch").episode.max().tolist() == [
        1,
        3,
        7,
        15,
        31,
        63,
        95,
        99,
    ]


@pytest.mark.parametrize("job", [q_learning_job, stream_q_learning])
def test_segment_task_count_does_not_exceed_agent_count(
    spark, make_data, monkeypatch, job
):
    data_dir = make_data(
        agent_steps=awkward.make_episodes(1, [1] * 260) + awkward.make_episodes(2, [40])
    )
    task_counts, publish = [], incremental.publish

    def spy_publish(df, path, *args):
        if "/progress/" in path:
            task_counts.append(df.rdd.getNumPartitions())
        return publish(df, path, *args)

    monkeypatch.setattr(incremental, "publish", spy_publish)
    assert job(spark, data_dir).count() == 261
    assert task_counts == [2, 1]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_checkpoints_are_evaluated_on_later_episodes_and_support_warm_start(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    out_dir = str(tmp_path)
    evaluation_df = q_train_load_evaluate_job(spark, data_dir, out_dir)
    expected_sql = f"""
        SELECT agent_id, episode,
               (count_if(n_transitions > 32) OVER (PARTITION BY agent_id ORDER BY episode))::BIGINT AS n_replays
        FROM ({sql.EPISODES}) WHERE finished QUALIFY episode % 50 = 0"""
    assert_same_rows(
        evaluation_df.select("agent_id", "episode", "n_replays"),
        run_duckdb_query(data_dir, expected_sql),
    )

    transitions = group_rows(run_duckdb_query(data_dir, sql.TRANSITIONS), "agent_id")
    latest_episodes = {}
    for row in collect_rows(evaluation_df.orderBy("episode")):
        eval_rows = [
            t
            for t in transitions[row["agent_id"]]
            if 0 < t["episode"] - row["episode"] <= 50
        ]
        expected_metrics, latest_episodes[row["agent_id"]] = (None, None), row[
            "episode"
        ]
        if eval_rows:
            q = plain.pre_activations(
                plain.unpack_q_network(row["params"]),
                np.array([t["state"] for t in eval_rows]),
            )[2]
            expected_metrics = pytest.approx(
                (
                    2 * plain.QLearner(row["params"]).loss(eval_rows),
                    q.max(axis=1).mean(),
                ),
                rel=1e-9,
            )
        assert row["n_transitions"] == len(eval_rows)
        assert (row["mean_squared_error"], row["mean_best_q"]) == expected_metrics

    loaded_df = checkpoint_load_latest(spark, data_dir, learned_dir=out_dir).select(
        "agent_id", "episode"
    )
    warm_start_df = q_learning_warm_start(spark, data_dir, learned_dir=out_dir).select(
        "agent_id", "from_episode"
    )
    assert dict(loaded_df.distinct().collect()) == latest_episodes
    assert dict(warm_start_df.collect()) == {
        agent_id: episode
        for agent_id, episode in latest_episodes.items()
        if transitions[agent_id]
    }
    assert (
        data != "small_dir"
        or evaluation_df.where("episode >= 50").toPandas().mean_best_q.mean() > 2
    )


def test_evaluates_every_checkpoint_in_long_segment(spark, make_data, tmp_path):
    data_dir = make_data(agent_steps=awkward.make_episodes(1, [1] * 751))
    evaluation_df = q_train_load_evaluate_job(spark, data_dir, str(tmp_path))
    expected = [
        (episode, max(episode - 31, 0), min(750 - episode, 50))
        for episode in range(0, 751, 50)
    ]
    assert (
        sorted(evaluation_df.select("episode", "n_replays", "n_transitions").collect())
        == expected
    )
    assert len(list(tmp_path.glob("progress/batch=*"))) == 2


def test_later_segments_and_evaluation_shuffle_only_required_data(
    spark, make_data, monkeypatch
):
    short_logs = [
        row
        for agent_id in (2, 3, 4)
        for row in awkward.make_episodes(agent_id, [40, 3])
    ]
    data_dir = make_data(agent_steps=awkward.make_episodes(1, [1] * 260) + short_logs)
    inputs = defaultdict(list)

    def capture_inputs(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args: inputs[name].append(df) or original(df, *args),
        )

    capture_inputs(agent_learning, "_by_agent")
    capture_inputs(agent_learning, "publish")
    capture_inputs(agent_networks, "_score_timeline")
    evaluation_df = q_train_load_evaluate_job(spark, data_dir)
    assert dict(evaluation_df.groupBy("agent_id").sum("n_transitions").collect()) == {
        1: 259,
        2: 3,
        3: 3,
        4: 3,
    }
    (_, second_segment_df), [samples_df], [timeline_df] = (
        inputs["_by_agent"],
        inputs["publish"],
        inputs["_score_timeline"],
    )
    assert Counter(row.agent_id for row in second_segment_df.collect()) == {
        1: 9 * 32 + 6
    }
    assert Counter(row.agent_id for row in samples_df.collect()) == {1: 9 * 32}
    assert "ordinal" not in timeline_df.columns


def test_loads_checkpoint_for_requested_episode_instead_of_latest(spark, make_data):
    episode_values = [(0, 1.0), (50, 2.0), (50, 3.0), (50, awkward.NAN), (100, 4.0)]
    checkpoints = [
        {
            "agent_id": 1,
            "episode": episode,
            "saved_at": awkward.at(second),
            "params": [value] * 770,
        }
        for second, (episode, value) in enumerate(episode_values)
    ]
    weights_df = checkpoint_load_latest(
        spark, make_data(agent_checkpoints=checkpoints), episode=50
    )
    assert Counter(map(tuple, weights_df.select("episode", "value").collect())) == {
        (50, 3.0): 770
    }
