"""Tests that deterministic training jobs match single-node reference implementations."""

from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from shardlearn.plans.agents import sql as agent_sql
from shardlearn.plans.agents.learning import (
    FULL_BATCH_ADAM,
    fitted_q_iteration,
    q_learning_warm_start,
)
from shardlearn.plans.bank.sql import IS_COMPLETE
from shardlearn.plans.bank.training import FULL_BATCH_DESCENT, deposit_gradient_descent
from shardlearn.plans.digits.sql import DIGIT_EXAMPLE_TABLE
from shardlearn.plans.digits.training import SITE_AVERAGING, digit_model_averaging
from shardlearn.sources.networks import load_network
from tests import plain
from tests.support import assert_same_rows, read_rows, collect_rows, run_duckdb_query


def test_gradient_descent_matches_full_batch_reference(spark, awkward_dir, tmp_path):
    records = run_duckdb_query(
        awkward_dir,
        f"SELECT * FROM bank_contacts WHERE {IS_COMPLETE} AND deposit IN ('no', 'yes')",
    )
    slots = sorted(read_rows(awkward_dir, "model_inputs"), key=itemgetter("slot"))

    def encode(record: dict, slot: dict) -> float:
        value = record[slot["source_column"]]
        return (
            value / slot["divisor"]
            if slot["kind"] == "numeric"
            else value == slot["category"]
        )

    x = np.array([[encode(record, slot) for slot in slots] for record in records])
    y = np.array(
        [[record["deposit"] == "no", record["deposit"] == "yes"] for record in records],
        float,
    )
    network, expected = plain.load_saved_network(awkward_dir, "deposit"), []
    for iteration in range(26):
        final_network = network
        scores = plain.sigmoid_scores(network, x)
        p = np.clip(scores, 1e-7, 1 - 1e-7)
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        penalty = (
            0.01
            * sum(np.sum(z**2) for z in plain.pre_activations(network, x)[:2])
            / len(x)
        )
        expected.append(
            {"round": iteration, "loss": float(loss), "penalty": float(penalty)}
        )
        network = plain.sgd_step(
            network, plain.mean_gradient(network, x, (scores - y) / 2, penalty=0.01)
        )

    assert_same_rows(
        deposit_gradient_descent(spark, awkward_dir, str(tmp_path)), expected
    )
    np.testing.assert_allclose(
        load_network(spark, f"{tmp_path}/network").params,
        plain.flatten_params(final_network),
        atol=1e-12,
    )


def test_model_averaging_matches_reference_across_restart(spark, awkward_dir, tmp_path):
    examples = run_duckdb_query(
        awkward_dir,
        f"""SELECT site_id, split, label, pixels FROM ({DIGIT_EXAMPLE_TABLE})
            JOIN digit_images USING (image_id, split) ORDER BY site_id, image_id""",
    )

    def to_arrays(rows) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.array([np.ravel(row["pixels"]) / 255 for row in rows]),
            np.eye(10)[[row["label"] for row in rows]],
        )

    train_rows = [row for row in examples if row["split"] == "train"]
    sites = [list(rows) for _, rows in groupby(train_rows, itemgetter("site_id"))]
    assert max(map(len, sites)) > 32
    test_x, test_y = to_arrays([row for row in examples if row["split"] == "test"])
    network = plain.load_saved_network(awkward_dir, "digits")
    expected = []
    for epoch in range(11):
        scores = plain.softmax_scores(network, test_x)
        loss = -np.log(np.clip(scores[test_y == 1], 1e-7, 1 - 1e-7)).mean()
        accuracy = np.mean(scores.argmax(1) == test_y.argmax(1))
        expected.append(
            {"epoch": epoch, "test_loss": float(loss), "test_accuracy": float(accuracy)}
        )
        averaged = [0] * len(network)
        for site in sites:
            replica = network
            for x, y in map(to_arrays, batched(site, 32)):
                replica = plain.sgd_step(
                    replica,
                    plain.mean_gradient(
                        replica, x, plain.softmax_scores(replica, x) - y
                    ),
                )
            averaged = [
                total + params * len(site) / len(train_rows)
                for total, params in zip(averaged, replica, strict=True)
            ]
        network = averaged

    partial_history = digit_model_averaging(
        spark, awkward_dir, str(tmp_path), replace(SITE_AVERAGING, epochs=4)
    )
    assert_same_rows(partial_history, expected[:5])
    assert_same_rows(digit_model_averaging(spark, awkward_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("checkpoints/epoch=*/version=*"))) == 10


def test_fitted_q_iteration_matches_adam_reference_after_checkpoint_corruption(
    spark, awkward_dir, tmp_path
):
    transitions = run_duckdb_query(awkward_dir, agent_sql.TRANSITIONS)
    learner = plain.QLearner(
        plain.flatten_params(plain.load_saved_network(awkward_dir, "control"))
    )
    expected = []
    for iteration in range(21):
        mean_q = float(learner.errors(transitions)[1].mean())
        expected.append(
            {"round": iteration, "loss": learner.loss(transitions), "mean_q": mean_q}
        )
        learner.update(transitions)

    fitted_q_iteration(
        spark, awkward_dir, str(tmp_path), replace(FULL_BATCH_ADAM, epochs=7)
    )
    # Simulate checkpoint corruption: epoch 7 is uncommitted and epoch 6 is truncated.
    Path(tmp_path, "checkpoints/epoch=7/version=0/_SUCCESS").unlink()
    for file in tmp_path.glob("checkpoints/epoch=6/version=0/*.parquet"):
        file.write_bytes(file.read_bytes()[:100])

    assert_same_rows(fitted_q_iteration(spark, awkward_dir, str(tmp_path)), expected)
    recomputed_epochs = {
        path.parent.name for path in tmp_path.glob("checkpoints/epoch=*/version=1")
    }
    assert recomputed_epochs == {"epoch=6", "epoch=7"}


@pytest.mark.parametrize("data", ["tiny_dir", "awkward_dir"])
def test_warm_start_applies_one_update_per_replay_buffer_transition(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    transitions = run_duckdb_query(
        data_dir, f"SELECT * FROM ({agent_sql.TRANSITIONS}) ORDER BY seq"
    )
    expected, weights = [], {}
    for checkpoint in run_duckdb_query(data_dir, agent_sql.LATEST_CHECKPOINTS):
        agent_id, learner = checkpoint["agent_id"], plain.QLearner(checkpoint["params"])
        if replay_buffer := [row for row in transitions if row["agent_id"] == agent_id][
            -2000:
        ]:
            row = {
                "agent_id": agent_id,
                "from_episode": checkpoint["episode"],
                "memory_size": len(replay_buffer),
            }
            row["loss_before"] = learner.loss(replay_buffer)
            for transition in replay_buffer:
                learner.update([transition])
            expected.append(row | {"loss_after": learner.loss(replay_buffer)})
            weights[agent_id] = learner.params

    assert expected
    assert_same_rows(q_learning_warm_start(spark, data_dir, str(tmp_path)), expected)
    for row in spark.read.parquet(f"{tmp_path}/checkpoints").collect():
        np.testing.assert_allclose(row.params, weights[row.agent_id], atol=1e-9)


def test_warm_start_rerun_preserves_existing_checkpoints(spark, tiny_dir, tmp_path):
    q_learning_warm_start(spark, tiny_dir, str(tmp_path))
    before = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    q_learning_warm_start(spark, tiny_dir, str(tmp_path))
    after = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    assert before.items() < after.items()


def test_empty_input_produces_no_training_metrics(spark, empty_dir):
    assert deposit_gradient_descent(
        spark, empty_dir, spec=replace(FULL_BATCH_DESCENT, epochs=1)
    ).isEmpty()
    assert fitted_q_iteration(
        spark, empty_dir, spec=replace(FULL_BATCH_ADAM, epochs=1)
    ).isEmpty()
    assert q_learning_warm_start(spark, empty_dir).isEmpty()
    history = digit_model_averaging(
        spark, empty_dir, spec=replace(SITE_AVERAGING, epochs=1)
    )
    assert collect_rows(history) == [
        {"epoch": epoch, "test_loss": None, "test_accuracy": None} for epoch in (0, 1)
    ]
