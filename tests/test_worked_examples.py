"""Tests for metrics, weight merging, Q-learning arithmetic and reporting jobs against hand-computed results."""

import math
import random

import numpy as np
import pytest

from shardlearn.kernels.network import Network
from shardlearn.operators import metrics
from shardlearn.operators.qvalues import bellman_target, greedy_action, q_target_vector
from shardlearn.operators.scoring import predict_class
from shardlearn.operators.transitions import EXPERIENCE_SCHEMA
from shardlearn.operators.weights import merge_weights
from shardlearn.plans.agents.experience import state_widths
from shardlearn.plans.agents.policy import (
    agent_policy_agreement,
    checkpoint_bellman_error,
)
from shardlearn.plans.bank.features import unseen_categories
from shardlearn.plans.bank.ingest import csv_schema_inference
from shardlearn.plans.bank.profile import network_sizing
from shardlearn.plans.bank.scoring import deposit_model_report
from shardlearn.plans.digits.examples import image_label_pairing
from shardlearn.sources.local import create_local_dataframe
from tests import awkward

# Outputs the first two state values unchanged.
IDENTITY_NETWORK = Network((4, 2), "linear", np.array([1.0, 0, 0, 1, 0, 0, 0, 0, 0, 0]))

SAMPLE_CALL = awkward.make_call(random.Random(0), 0, nulls=0) | {
    "job": "cook",
    "deposit": "no",
}


def calls(*overrides: dict) -> list[dict]:
    return [
        SAMPLE_CALL | {"id": call_id, "updated_at": awkward.START_TIME} | override
        for call_id, override in enumerate(overrides)
    ]


def steps(*overrides: dict) -> list[dict]:
    defaults = {"action": 0, "reward": 1.0, "done": False}
    return [
        awkward.step(1, seq, random.Random(0), **defaults) | override
        for seq, override in enumerate(overrides)
    ]


def make_constant_checkpoint(episode: int, second: int, *q_values: float) -> dict:
    """Build a Q-network checkpoint with zero weights, so its output biases are the Q-values for every state."""
    return {
        "agent_id": 1,
        "episode": episode,
        "saved_at": awkward.at(second),
        "params": [0.0] * 768 + list(q_values),
    }


@pytest.fixture
def predictions(spark):
    pairs = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 5 + [(0, None)]
    return create_local_dataframe(spark, pairs, "label bigint, prediction bigint")


def test_computes_accuracy_precision_recall_and_crosstab(predictions):
    assert metrics.accuracy(predictions).collect() == [(10, 1, 7, 0.7)]
    assert metrics.class_metrics(predictions).filter("class_id = 1").collect() == [
        (1, 4, 3, 2, 2 / 3, 0.5)
    ]
    assert sorted(metrics.crosstab(predictions, [0, 1, 2]).collect()) == [
        (0, 5, 1, 0),
        (1, 2, 2, 0),
    ]


def test_split_report_includes_confusion_cells_for_empty_split(predictions):
    report_df = metrics.split_report(
        predictions.selectExpr(
            "'train' AS split", "label AS label_index", "prediction"
        ),
        2,
    )
    assert sorted(report_df.filter("label_index = 1 AND prediction = 0").collect()) == [
        ("test", 1, 0, 0, None, None, None),
        ("train", 1, 0, 2, 0.7, 2 / 3, 0.5),
    ]


def test_loss_is_finite_when_true_class_has_zero_probability(spark):
    scored_df = create_local_dataframe(
        spark, [(0, [0.0, 1.0])], "label int, scores array<float>"
    )
    assert metrics.evaluate_loss(scored_df).first() == pytest.approx(
        (1, -math.log(1e-7), -math.log(1e-7), 1)
    )


def test_ties_resolve_to_lowest_class_and_action(spark):
    assert (
        predict_class(
            create_local_dataframe(spark, [([1.0, 3.0, 3.0],)], "scores array<double>")
        )
        .first()
        .prediction
        == 1
    )
    states_df = create_local_dataframe(
        spark, [([2.0, 2.0, 0.0, 0.0],)], "state array<float>"
    )
    assert greedy_action(states_df, IDENTITY_NETWORK).first().greedy_action == 0


def test_merged_params_are_weighted_by_worker_row_count(spark):
    rows = [(0, 1, [1.0]), (0, 3, [5.0]), (1, 49, [0.1])]
    uploads_df = create_local_dataframe(
        spark, rows, "run int, n_rows int, params array<float>"
    )
    assert sorted(merge_weights(uploads_df, ["run"]).collect()) == [
        (0, [4.0], 2, 4),
        (1, [float(np.float32(0.1))], 1, 49),
    ]


def test_bellman_target_replaces_only_q_value_of_taken_action(spark):
    state = [0.5, 0.75, 0.0, 0.0]
    next_state = [2.0, 4.0, 0.0, 0.0]
    rows = [(state, 0, 1.0, next_state, False), (state, 1, 1.0, None, True)]
    transitions_df = create_local_dataframe(spark, rows, EXPERIENCE_SCHEMA)
    assert bellman_target(transitions_df, IDENTITY_NETWORK).select(
        "best_next_q", "target"
    ).collect() == [(4, 4.8), (None, -10)]
    assert [
        row.targets
        for row in q_target_vector(transitions_df, IDENTITY_NETWORK).collect()
    ] == [[4.8, 0.75], [0.5, -10]]


def test_schema_inference_selects_narrowest_compatible_types(spark, make_data):
    records = calls(
        {"age": 2**31, "balance": "1.5", "job": None},
        {"age": None, "duration": "1e3", "job": None},
    )
    raw_lines = [awkward.HEADER, *map(awkward.csv_line, records), awkward.HEADER, "x,y"]
    lines = [
        {"file_id": 1, "line_no": line_no, "line": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]
    actual = {
        row[2]: row[3:]
        for row in csv_schema_inference(
            spark, make_data(bank_csv_lines=lines)
        ).collect()
    }
    expected = {
        "id": ("int", 2),
        "age": ("bigint", 1),
        "balance": ("double", 2),
        "duration": ("string", 2),
    }
    assert (
        len(actual) == 18
        and (expected | {"job": ("string", 0)}).items() <= actual.items()
    )


def test_network_sizing_counts_one_hot_and_numeric_inputs(spark, make_data):
    contacts = calls(
        {},
        {"job": "Cook", "deposit": "yes"},
        {"job": "cook ", "loan": "?"},
        {"job": "x", "age": None},
    )
    assert network_sizing(spark, make_data(bank_contacts=contacts)).collect() == [
        (3, 2, 9, 2560 + 65792 + 514)
    ]


def test_categories_absent_from_complete_contacts_are_unseen(spark, make_data):
    corrected = {"id": 2, "job": "", "updated_at": awkward.at(1)}
    prospects = calls(
        {"job": "pilot"},
        {"job": "pilot", "loan": None},
        {"job": "typo"},
        corrected,
        corrected,
        {},
    )
    data_dir = make_data(
        bank_contacts=calls({}, {"job": "pilot", "deposit": None}),
        bank_prospects=prospects,
    )
    assert sorted(unseen_categories(spark, data_dir).collect()) == [
        ("job", "", 1),
        ("job", "pilot", 2),
    ]


def test_state_widths_deduplicates_steps(spark, make_data):
    step_log = steps(
        {"state": []},
        {"state": None},
        {"state": [None] * 5},
        {"agent_id": 2},
        {"agent_id": 3, "state": None},
    )
    actual = state_widths(spark, make_data(agent_steps=step_log * 2)).collect()
    assert sorted(actual) == [
        (1, 3, 1, 0, 5, True),
        (2, 1, 0, 4, 4, False),
        (3, 1, 1, None, None, False),
    ]


def test_image_label_pairing_assigns_first_matching_status(spark, make_data):
    images = [{"image_id": image_id, "split": "odd"} for image_id in range(4)]
    labels = [
        {"image_id": image_id, "label": label}
        for image_id, label in [(0, 9), (0, 9), (1, None), (2, 10), (4, -1)]
    ]
    assert sorted(
        image_label_pairing(
            spark, make_data(digit_images=images, digit_labels=labels)
        ).collect()
    ) == [
        (0, "odd", 9, "paired"),
        (1, "odd", None, "bad_label"),
        (2, "odd", 10, "bad_label"),
        (3, "odd", None, "no_label"),
        (4, None, -1, "no_image"),
    ]


@pytest.mark.parametrize("n_jobs", [1, 20_000])
def test_deposit_report_metrics_for_job_indicator_model(spark, make_data, n_jobs):
    slots = [
        {
            "slot": n,
            "source_column": "job",
            "kind": "indicator",
            "category": f"pilot {n}",
        }
        for n in range(n_jobs)
    ]
    layer = {
        "model_name": "deposit",
        "layer": 0,
        "n_in": n_jobs,
        "n_out": 2,
        "activation": "sigmoid",
    }
    layer |= {"weights": [-1.0, 1.0] * n_jobs, "bias": [0.0, 0.0]}
    pilot = {"job": f"pilot {n_jobs - 1}"}
    positive = {"deposit": "yes"}
    contacts = calls(
        pilot | positive,
        pilot | positive,
        pilot,
        positive,
        positive,
        {},
        {},
        {},
        {"deposit": "Yes"},
        pilot | {"age": None},
    )
    report_df = deposit_model_report(
        spark,
        make_data(bank_contacts=contacts, model_inputs=slots, model_layers=[layer]),
    )
    expected_loss = (
        2 * math.log(1 + 1 / math.e) + math.log(1 + math.e) + 5 * math.log(2)
    ) / 8
    assert report_df.first() == pytest.approx(
        (2, 1, 2, 3, 5 / 8, 2 / 3, 1 / 2, expected_loss)
    )


def test_policy_agreement_uses_latest_valid_checkpoint(spark, make_data):
    checkpoints = [
        make_constant_checkpoint(0, 9, 5, 1),
        make_constant_checkpoint(50, 0, 1, 3),
        make_constant_checkpoint(100, 1, 7),
    ]
    step_log = steps(
        {"action": 1}, {"action": 1}, {}, {"action": 2}, {"action": 1, "state": None}
    )
    agreement_df = agent_policy_agreement(
        spark, make_data(agent_steps=step_log * 2, agent_checkpoints=checkpoints)
    )
    assert agreement_df.collect() == [(1, 50, 3, 2, 2 / 3, 3.0)]


def test_bellman_error_uses_checkpoint_active_at_each_step(spark, make_data):
    checkpoints = [
        make_constant_checkpoint(0, 1, 2, 20),
        make_constant_checkpoint(50, 3, -9, 0),
        make_constant_checkpoint(100, 9, 0, 0),
    ]
    step_log = steps(
        *({"logged_at": awkward.at(second), "done": second >= 2} for second in range(4))
    )
    errors_df = checkpoint_bellman_error(
        spark, make_data(agent_steps=step_log, agent_checkpoints=checkpoints)
    ).orderBy("episode")
    # The first checkpoint's error is 2 - (1 + 0.95 * 20) on a non-terminal step and 2 + 10 on a terminal step.
    assert [row[2:] for row in errors_df.collect()] == [
        (0, 2, (18**2 + 12**2) / 2),
        (50, 1, 1.0),
        (100, 0, None),
    ]
