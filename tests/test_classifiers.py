"""Tests for randomly initialised networks, evaluated by their accuracy on held-out data."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shardlearn.operators import wide_networks
from shardlearn.operators.classifiers import (
    NetworkClassifier,
    TabularModel,
    fit_array_classifier,
    fit_tabular_classifier,
)
from shardlearn.operators.features import ColumnRoles, FeatureEncoder
from shardlearn.operators.qvalues import fit_q_network
from shardlearn.operators.transitions import EXPERIENCE_SCHEMA
from shardlearn.operators.wide_networks import WideNetwork
from shardlearn.plans.agents.learning import shared_q_network_fit
from shardlearn.plans.agents.sql import VALID_TRANSITIONS
from shardlearn.plans.bank import training as bank
from shardlearn.plans.bank.sql import DEPOSIT_FEATURE_TABLE, IS_COMPLETE
from shardlearn.plans.digits import training as digits
from shardlearn.plans.digits.sql import DIGIT_EXAMPLE_TABLE
from shardlearn.settings import (
    ARRAY_CLASSIFIER,
    Q_NETWORK,
    TABULAR_CLASSIFIER,
    TrainingSpec,
)
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.networks import load_network
from shardlearn.sources.storage import quarantined, read_published
from shardlearn.sources.tables import read_table
from tests import awkward
from tests.support import assert_same_rows, read_rows, collect_rows, run_duckdb_query

FAST_SPEC = TrainingSpec(
    hidden=(16,), output="softmax", epochs=4, batch_size=8, rate=0.2, min_shards=3
)


def test_deposit_job_learns_and_reports_consistent_confusion_matrix(
    spark, small_dir, tmp_path
):
    report = bank.deposit_classifier_job(spark, small_dir, str(tmp_path)).toPandas()
    labels = run_duckdb_query(
        small_dir,
        f"SELECT DISTINCT file_id, line_no, label_index FROM ({DEPOSIT_FEATURE_TABLE})",
    )
    assert len(report) == 8
    assert report.groupby("label_index").n.sum().to_dict() == Counter(
        row["label_index"] for row in labels
    )
    for _, matrix in report.groupby("split"):
        correct = matrix.label_index == matrix.prediction
        positive = matrix.label_index == 1
        assert matrix.accuracy.tolist() == pytest.approx(
            [matrix.n[correct].sum() / matrix.n.sum()] * 4
        )
        assert matrix.recall_class1.tolist() == pytest.approx(
            [matrix.n[correct & positive].sum() / matrix.n[positive].sum()] * 4
        )
    test_pdf = report[report.split == "test"]
    assert abs(test_pdf.n.sum() / len(labels) - 0.2) < 2 / math.sqrt(len(labels))
    assert test_pdf.accuracy.min() > 0.7

    scaled_columns = read_published(spark, f"{tmp_path}/columns").where(
        "treatment = 'scaled'"
    )
    assert {row.column_name for row in scaled_columns.collect()} >= {
        "balance",
        "duration",
        "pdays",
    }
    [line_count] = run_duckdb_query(
        small_dir, "SELECT count(*) AS n FROM bank_csv_lines WHERE line_no > 1"
    )
    assert quarantined(
        read_published(spark, f"{tmp_path}/records")
    ).count() == line_count["n"] - len(labels)


def test_deposit_model_learns_and_predictions_match_after_reload(
    spark, small_dir, tmp_path
):
    predictions = bank.deposit_fit_predict(spark, small_dir, str(tmp_path))
    complete_rows = run_duckdb_query(
        small_dir, f"SELECT id, deposit FROM bank_contacts WHERE {IS_COMPLETE}"
    )
    assert_same_rows(predictions.select("id", "deposit"), complete_rows)
    test_pdf = predictions.where("split = 'test'").toPandas()
    assert (test_pdf.prediction == test_pdf.deposit).mean() > 0.7
    assert test_pdf.score.between(0, 1).all()

    model = TabularModel.load(spark, f"{tmp_path}/model")
    unlabelled_df = read_table(spark, small_dir, "bank_contacts").drop("deposit")
    rescored = {
        row["id"]: row
        for row in collect_rows(
            model.transform(unlabelled_df).select("id", "prediction", "score")
        )
    }
    assert_same_rows(
        [rescored[row["id"]] for row in complete_rows],
        predictions.select("id", "prediction", "score"),
    )
    for record in read_rows(small_dir, "bank_contacts"):
        has_null_input = any(
            record[column] is None for column in model.encoder.roles.inputs
        )
        assert (rescored[record["id"]]["prediction"] is None) == has_null_input


def test_deposit_loss_decreases_with_distributed_training(spark, large_dir):
    history = collect_rows(
        bank.deposit_training_history(spark, large_dir).orderBy("epoch")
    )
    [complete_count] = run_duckdb_query(
        large_dir, f"SELECT count(*) AS n FROM bank_contacts WHERE {IS_COMPLETE}"
    )
    assert [(row["epoch"], row["n_records"]) for row in history] == [
        (n, complete_count["n"]) for n in range(1, 26)
    ]
    for split in ("train", "validation"):
        assert 0 < history[-1][f"{split}_loss"] < history[0][f"{split}_loss"]
        assert history[-1][f"{split}_accuracy"] > 0.78


def test_training_on_large_unscaled_inputs_stays_finite_and_reports_recovery(
    spark, make_data, tmp_path
):
    rng = random.Random(0)
    contacts = [
        awkward.make_call(rng, i, nulls=0) | {"balance": rng.randrange(2**31)}
        for i in range(2000)
    ]
    spec = replace(TABULAR_CLASSIFIER, epochs=3)
    history = bank.deposit_training_history(
        spark, make_data(bank_contacts=contacts), str(tmp_path), spec
    )
    assert np.isfinite(history.toPandas().to_numpy()).all()
    assert TabularModel.load(spark, f"{tmp_path}/model").classifier.getOrDefault(
        "rescued_epochs"
    ) == [1, 2, 3]


def test_deposit_jobs_reach_target_accuracy_on_large_tables_without_diverging(
    spark, large_dir, tmp_path
):
    assert (
        bank.deposit_classifier_job(spark, large_dir, str(tmp_path))
        .where("split = 'test'")
        .first()
        .accuracy
        > 0.78
    )
    validation = (
        read_published(spark, f"{tmp_path}/validation").orderBy("epoch").toPandas()
    )
    assert validation.validation_accuracy[25] > 0.76 and not validation.rescued.any()
    assert len(list(tmp_path.glob("checkpoints/epoch=*"))) == 25
    assert (
        TabularModel.load(spark, f"{tmp_path}/model").classifier.getOrDefault(
            "n_shards"
        )
        == 2
    )

    test_pdf = (
        bank.deposit_fit_predict(spark, large_dir).where("split = 'test'").toPandas()
    )
    assert (test_pdf.prediction == test_pdf.deposit).mean() > 0.78


def test_resumed_wide_network_matches_broadcast_network(spark, monkeypatch, tmp_path):
    df = spark.range(600).selectExpr(
        "id", "string(id % 111) AS kind", "id / 600 AS size", "string(id % 3) AS y"
    )
    roles = ColumnRoles(["id"], ["kind"], ["size"], "y")
    spec = replace(FAST_SPEC, precision="float64", dropout=0.2)
    spec = replace(spec, epochs=2, validation_fraction=0.2)
    scoring_df = df.withColumn("size", F.expr("nullif(size, 0)"))
    broadcast_model = fit_tabular_classifier(df, roles, spec, measured=["validation"])

    monkeypatch.setattr(wide_networks, "BROADCAST_WEIGHTS", 0)
    monkeypatch.setattr(wide_networks, "PAGE_SLOTS", 25)
    params = {"checkpoint_dir": f"{tmp_path}/checkpoints", "measured": ["validation"]}
    fit_tabular_classifier(df, roles, spec, epochs=1, **params)
    wide_model = fit_tabular_classifier(df, roles, spec, **params)
    assert isinstance(wide_model.classifier.network, WideNetwork) and not list(
        tmp_path.rglob("version=1")
    )
    assert_same_rows(wide_model.classifier.history, broadcast_model.classifier.history)
    wide_model.save(f"{tmp_path}/model")
    assert_same_rows(
        TabularModel.load(spark, f"{tmp_path}/model").transform(scoring_df),
        broadcast_model.transform(scoring_df),
    )


def test_deposit_classifier_trains_on_high_cardinality_job_column(
    spark, large_dir, tmp_path
):
    replicated_df = (
        read_table(spark, large_dir, "bank_contacts")
        .dropna()
        .withColumn("copy", F.explode(F.lit([0, 1, 2])))
    )
    contacts = replicated_df.withColumn("id", F.expr("3 * id + copy")).withColumn(
        "job", F.col("id").cast("string")
    )
    contacts.write.parquet(f"{tmp_path}/bank_contacts.parquet")
    spec = replace(TABULAR_CLASSIFIER, epochs=1)
    predictions = bank.deposit_fit_predict(
        spark, str(tmp_path), f"{tmp_path}/out", spec
    )
    assert predictions.where("score BETWEEN 0 AND 1").count() == contacts.count()
    assert (
        TabularModel.load(spark, f"{tmp_path}/out/model").classifier.network.sizes[0]
        > 100_000
    )


def test_digit_job_classifies_test_images(spark, large_dir, tmp_path):
    predictions = digits.digit_classifier_job(spark, large_dir, str(tmp_path))
    examples = run_duckdb_query(
        large_dir, f"SELECT image_id, label, split FROM ({DIGIT_EXAMPLE_TABLE})"
    )
    expected = [row for row in examples if row.pop("split") == "test"]
    assert_same_rows(predictions.select("image_id", "label"), expected)
    test_pdf = predictions.toPandas()
    correct = test_pdf.label == test_pdf.prediction
    assert correct.mean() > 0.88
    assert correct[test_pdf.label_score > 0.5].all()
    report = {"n_train": len(examples) - len(test_pdf), "n_test": len(test_pdf)}
    report |= {
        "test_loss": float(-np.log(test_pdf.label_score.clip(1e-7)).mean()),
        "test_accuracy": float(correct.mean()),
    }
    assert_same_rows(read_published(spark, f"{tmp_path}/report"), [report])
    assert (
        read_published(spark, f"{tmp_path}/validation")
        .where("epoch = 10")
        .first()
        .validation_accuracy
        > 0.86
    )
    assert len(list(tmp_path.glob("checkpoints/epoch=*"))) == 10


def test_test_images_do_not_leak_into_training(spark, tiny_dir, make_data, tmp_path):
    train_images = [
        row for row in read_rows(tiny_dir, "digit_images") if row["split"] == "train"
    ]
    train_only_dir = make_data(
        digit_images=train_images[::-1],
        digit_labels=read_rows(tiny_dir, "digit_labels"),
    )
    for name, data_dir in (("all", tiny_dir), ("train", train_only_dir)):
        digits.digit_classifier_job(
            spark, data_dir, f"{tmp_path}/{name}", replace(ARRAY_CLASSIFIER, epochs=2)
        )
    networks = [
        load_network(spark, f"{tmp_path}/{name}/network") for name in ("all", "train")
    ]
    np.testing.assert_array_equal(networks[0].params, networks[1].params)


def test_restarted_run_matches_uninterrupted_run_without_repeating_epochs(
    spark, large_dir, tmp_path
):
    history = digits.digit_training_restart(spark, large_dir, str(tmp_path)).orderBy(
        "epoch"
    )
    baseline, restarted = (
        collect_rows(history.where(history.run == run).drop("run"))
        for run in ("straight", "restarted")
    )
    assert baseline == restarted and baseline[9]["validation_accuracy"] > 0.86
    assert (
        baseline[9]["train_loss"]
        < baseline[4]["train_loss"]
        < baseline[0]["train_loss"]
    )
    assert (
        len(list(tmp_path.glob("restarted/epoch=*/version=*"))) == len(baseline) == 10
    )


def test_async_workers_push_updates_every_epoch_and_reach_target_accuracy(
    spark, large_dir
):
    updates = (
        digits.digit_async_training(spark, large_dir).orderBy("version").toPandas()
    )
    assert updates.version.tolist() == list(range(1, 21))
    assert updates.groupby("worker").epoch.agg(list).to_dict() == dict.fromkeys(
        (0, 1), list(range(1, 11))
    )
    assert updates.staleness.max() > 0
    assert updates.final_test_accuracy.min() > 0.88


def test_shared_q_network_assigns_lower_values_to_terminal_steps(spark, small_dir):
    q_values = shared_q_network_fit(spark, small_dir)
    valid_transitions = run_duckdb_query(
        small_dir, f"SELECT agent_id, seq, action, done FROM ({VALID_TRANSITIONS})"
    )
    assert_same_rows(
        q_values.select("agent_id", "seq", "action", "done"), valid_transitions
    )
    pdf = q_values.toPandas()
    assert (pdf.greedy_action == (pdf.q1 > pdf.q0)).all()
    action_values = np.where(pdf.action == 1, pdf.q1, pdf.q0)
    assert np.mean(action_values[pdf.done][:, None] < action_values[~pdf.done]) > 0.85


def test_shared_q_network_resumes_only_on_same_transitions(
    spark, tiny_dir, small_dir, tmp_path
):
    spec = replace(Q_NETWORK, epochs=4)
    shared_q_network_fit(spark, tiny_dir, str(tmp_path), replace(spec, epochs=2))
    resumed = shared_q_network_fit(spark, tiny_dir, str(tmp_path), spec)
    assert_same_rows(resumed, shared_q_network_fit(spark, tiny_dir, spec=spec))
    assert not list(tmp_path.glob("checkpoints/*/version=1"))
    with pytest.raises(ValueError, match="other examples"):
        shared_q_network_fit(spark, small_dir, str(tmp_path), spec)


def test_q_iteration_converges_to_known_chain_mdp_values(spark):
    # Action 0 in state A leads to state B; all other transitions are terminal.
    state_a = [1.0, 0.0, 0.0, 0.0]
    state_b = [0.0, 1.0, 0.0, 0.0]
    steps = [
        (state, action, 1.0, None, True)
        for state, action in ((state_a, 1), (state_b, 0), (state_b, 1))
    ]
    steps.append((state_a, 0, 5.0, state_b, False))
    rows = [(0, seq, *step) for seq, step in enumerate(steps * 1200)]
    transitions = create_local_dataframe(
        spark, rows, f"agent_id bigint, seq bigint, {EXPERIENCE_SCHEMA}"
    )
    network = fit_q_network(
        transitions, replace(Q_NETWORK, epochs=10, rate=0.01)
    ).network
    np.testing.assert_allclose(
        network.predict(np.array([state_a, state_b])),
        [[-4.5, -10], [-10, -10]],
        atol=0.05,
    )


def test_encoder_and_classifier_work_as_spark_pipeline_stages(spark, tmp_path):
    df = spark.range(1500).selectExpr(
        "id",
        "string(id % 2) AS colour",
        "(id % 7 - 3) / 3 AS size",
        "string((id % 2 = 0) = (id % 7 > 3)) AS answer",
    )
    roles = ColumnRoles(["id"], ["colour"], ["size"], "answer")
    stages = [
        FeatureEncoder(roles),
        NetworkClassifier(replace(FAST_SPEC, epochs=8), ["id"], "label_index"),
    ]
    Pipeline(stages=stages).fit(df.where("id < 1200")).save(f"{tmp_path}/model")
    predictions = PipelineModel.load(f"{tmp_path}/model").transform(
        df.where("id >= 1200")
    )
    assert (
        predictions.agg(
            F.avg((F.col("prediction") == F.col("label_index")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_vector_assembler_pipeline_save_load_round_trip(spark, tmp_path):
    feature_exprs = [
        f"if(id % 2 = 0 OR {n} = 0, sin(id * {n + 1}), 0) AS x{n}" for n in range(8)
    ]
    df = spark.range(1200).selectExpr("id", *feature_exprs, "double(x0 > 0) AS answer")
    column_params = {
        "featuresCol": "vector",
        "labelCol": "answer",
        "predictionCol": "guess",
    }
    classifier = NetworkClassifier(FAST_SPEC, n_shards=2, batch_size=4, **column_params)
    assembler = VectorAssembler(inputCols=df.columns[1:-1], outputCol="vector")
    Pipeline(stages=[assembler, classifier]).save(f"{tmp_path}/pipeline")
    pipeline = Pipeline.load(f"{tmp_path}/pipeline")
    fitted = pipeline.fit(df, {pipeline.getStages()[1].epochs: 3})
    fitted.save(f"{tmp_path}/model")

    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert loaded.stages[1].training_spec() == replace(
        FAST_SPEC, n_shards=2, batch_size=4, epochs=3
    )
    rows = loaded.transform(df).collect()
    assert rows == fitted.transform(df).collect()
    assert {type(row.vector).__name__ for row in rows} == {
        "DenseVector",
        "SparseVector",
    }
    assert np.mean([row.guess == row.answer for row in rows]) > 0.95


def test_rejects_ragged_features(spark):
    ragged_df = spark.range(4).selectExpr(
        "id", "array_repeat(1.0D, int(id % 2) + 1) AS features", "id % 2 AS label"
    )
    with pytest.raises(ValueError, match="one width"):
        fit_array_classifier(ragged_df, ["id"], FAST_SPEC)


@pytest.mark.parametrize(
    ("job", "preset", "n_rows"),
    [
        (bank.deposit_classifier_job, TABULAR_CLASSIFIER, 0),
        (bank.deposit_fit_predict, TABULAR_CLASSIFIER, 0),
        (bank.deposit_training_history, TABULAR_CLASSIFIER, 2),
        (digits.digit_classifier_job, ARRAY_CLASSIFIER, 0),
        (digits.digit_training_restart, ARRAY_CLASSIFIER, 4),
        (digits.digit_async_training, ARRAY_CLASSIFIER, 4),
        (shared_q_network_fit, Q_NETWORK, 0),
    ],
)
def test_training_handles_edge_case_and_empty_inputs(
    spark, awkward_dir, empty_dir, job, preset, n_rows
):
    spec = replace(preset, epochs=2)
    numeric_pdf = job(spark, awkward_dir, spec=spec).toPandas().select_dtypes("number")
    assert len(numeric_pdf) and np.isfinite(numeric_pdf.to_numpy()).all()
    assert len(collect_rows(job(spark, empty_dir, spec=spec))) == n_rows
