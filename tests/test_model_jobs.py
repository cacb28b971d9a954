"""Tests for deposit classifier hyperparameter selection and scoring with the saved model."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.operators.classifiers import TabularModel
from shardlearn.plans.bank.models import (
    HyperparameterCandidate,
    deposit_model_selection_job,
    deposit_train_save_score_job,
)
from shardlearn.plans.bank.records import CONTACT_ROLES, LABELED_COLUMNS
from shardlearn.plans.bank.training import deposit_fit_predict
from shardlearn.settings import TABULAR_CLASSIFIER
from shardlearn.sources.storage import quarantined, read_published
from tests.support import read_rows, collect_rows


def test_selects_and_tests_only_candidate_with_lowest_validation_loss(
    spark, small_dir, tmp_path
):
    results = (
        deposit_model_selection_job(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index(["batch_size", "epochs"])
    )
    [best] = results[results.chosen].itertuples()
    assert len(results) == 4 and best.validation_loss == results.validation_loss.min()
    assert all(
        results.validation_loss[size, 25] < results.validation_loss[size, 10]
        for size in (32, 64)
    )
    assert best.n_fit + best.n_validation + best.n_test == best.n_records
    assert abs(best.n_validation - 0.08 * best.n_records) < 1 + 1.5 * math.sqrt(
        best.n_records
    )
    assert (
        best.test_accuracy > 0.7 and (results.test_loss.notna() == results.chosen).all()
    )
    saved_spec = TabularModel.load(
        spark, f"{tmp_path}/model"
    ).classifier.training_spec()
    assert (saved_spec.batch_size, saved_spec.epochs) == best.Index


def test_empty_validation_set_selects_cheapest_candidate_without_retraining(
    spark, awkward_dir, tmp_path
):
    spec = replace(TABULAR_CLASSIFIER, validation_fraction=0.0, epochs=1)
    candidates = [
        HyperparameterCandidate(64, 2),
        HyperparameterCandidate(64, 1),
        HyperparameterCandidate(48, 1),
    ]
    results = deposit_model_selection_job(
        spark, awkward_dir, str(tmp_path), candidates, spec
    )
    [best] = results.where("chosen").collect()
    assert (best.batch_size, best.epochs, best.validation_loss) == (64, 1, None)
    assert len(list(tmp_path.glob("checkpoints/*/epoch=*/version=0"))) == 3

    baseline_df = deposit_fit_predict(spark, awkward_dir, spec=spec).where(
        "split = 'test'"
    )
    n_test, n_correct = baseline_df.agg(
        F.count("*"), F.count_if(F.col("prediction") == F.col("deposit"))
    ).first()
    assert (best.n_test, best.test_accuracy) == pytest.approx(
        (n_test, n_correct / n_test)
    )


@pytest.mark.parametrize(
    ("data", "epochs", "floor"), [("small_dir", 25, 0.7), ("awkward_dir", 1, 0.0)]
)
def test_loaded_model_scores_all_valid_records(
    spark, request, tmp_path, data, epochs, floor
):
    data_dir = request.getfixturevalue(data)
    result = deposit_train_save_score_job(
        spark, data_dir, str(tmp_path), replace(TABULAR_CLASSIFIER, epochs=epochs)
    )
    records = {
        ("contacts", row["id"]): row for row in read_rows(data_dir, "bank_contacts")
    }
    complete_rows = [
        row for row in records.values() if None not in map(row.get, LABELED_COLUMNS)
    ]
    prospect_updates = sorted(
        read_rows(data_dir, "bank_prospects"), key=lambda row: row["updated_at"]
    )
    records |= {("prospects", row["id"]): row for row in prospect_updates}
    known_categories = {
        (column, row[column])
        for row in complete_rows
        for column in CONTACT_ROLES.categorical
    }
    labels = [row["deposit"] for row in complete_rows]
    classes = sorted(set(labels), key=lambda label: (-labels.count(label), label))

    rows = {(row["source"], row["id"]): row for row in collect_rows(result)}
    assert rows.keys() == records.keys() and result.count() == len(rows)
    for key, row in rows.items():
        is_known = all(
            (column, records[key][column]) in known_categories
            for column in CONTACT_ROLES.categorical
        )
        is_complete = all(
            records[key].get(column, "") is not None for column in LABELED_COLUMNS
        )
        assert row["status"] == (
            "incomplete" if not is_complete else "scored" if is_known else "unseen"
        )
        assert (row["scores"] is not None) == (row["status"] == "scored")
        assert row["prediction"] == (
            row["scores"] and classes[np.argmax(row["scores"])]
        )

    holdout_keys = [key for key, row in rows.items() if row["held_out"]]
    assert abs(len(holdout_keys) - len(complete_rows) / 10) < 1 + 1.5 * math.sqrt(
        len(complete_rows)
    )
    scores = np.clip([rows[key]["scores"] for key in holdout_keys], 1e-7, 1 - 1e-7)
    y_true = np.array(
        [
            [records[key]["deposit"] == label for label in classes]
            for key in holdout_keys
        ]
    )
    loss = -np.log(np.where(y_true, scores, 1 - scores)).mean()
    accuracy = np.mean(
        [rows[key]["prediction"] == records[key]["deposit"] for key in holdout_keys]
    )
    [metrics] = (
        result.select("validation_loss", "validation_accuracy").distinct().collect()
    )
    assert metrics == pytest.approx((loss, accuracy)) and accuracy > floor
    for row in collect_rows(
        quarantined(read_published(spark, f"{tmp_path}/predictions"))
    ):
        assert all(
            row["raw"][column] == records[row["source"], row["id"]][column]
            for column in CONTACT_ROLES.inputs
        )


def test_empty_contacts_table_selects_no_model_and_scores_no_prospects(
    spark, tiny_dir, make_data
):
    data_dir = make_data(bank_prospects=read_rows(tiny_dir, "bank_prospects"))
    assert deposit_model_selection_job(spark, data_dir).isEmpty()
    result = deposit_train_save_score_job(
        spark, data_dir, spec=replace(TABULAR_CLASSIFIER, epochs=1)
    )
    assert set(result.select("status", "validation_loss").collect()) == {
        ("unseen", None),
        ("incomplete", None),
    }
