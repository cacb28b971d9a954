"""Training the network that predicts whether a call ends in a deposit."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.kernels.training import Classification
from shardlearn.operators.classifiers import (
    TabularModel,
    build_classifier,
    fit_score_report,
    fit_tabular_classifier,
)
from shardlearn.operators.features import FeatureEncoderModel, feature_pipeline
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.operators.sampling import train_test_split
from shardlearn.operators.shards import repartition_evenly, keep_existing_partitions
from shardlearn.operators.training import ROLES, train
from shardlearn.plans.bank.records import (
    CONTACT_ROLES,
    EXPORT_ROLES,
    read_complete_contacts,
    ingest_complete_exports,
    read_export_lines,
    get_export_schema,
)
from shardlearn.plans.bank.scoring import SavedDepositModel
from shardlearn.settings import TABULAR_CLASSIFIER, TrainingSpec
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.networks import save_network
from shardlearn.sources.storage import resolve_output_dir, publish

FULL_BATCH_DESCENT = replace(
    TABULAR_CLASSIFIER, batch_size=None, dropout=0.0, precision="float64"
)


@job
def deposit_classifier_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
) -> DataFrame:
    """Train a deposit classifier from raw CSV exports and report its confusion matrix on both splits.

    Writes ``records`` with its quarantine, ``columns`` (the schema and each column's preprocessing),
    ``model``, per-epoch ``validation`` metrics, ``report``, and ``checkpoints`` for resuming an
    interrupted run. The encoders are fitted on all records; for an estimate without leakage from
    the test split, run ``deposit_fit_predict``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    key = EXPORT_ROLES.key
    records = ingest_complete_exports(
        read_export_lines(spark, data_dir, csv_dir), f"{out_dir}/records"
    )
    encoder, encoded = feature_pipeline(records, EXPORT_ROLES)
    publish(_build_column_report(spark, encoder), f"{out_dir}/columns")
    classifier = build_classifier(
        encoder, spec, checkpoint_dir=f"{out_dir}/checkpoints", measured=["validation"]
    )
    model, report = fit_score_report(
        classifier, train_test_split(encoded, key, seed=spec.seed)
    )
    TabularModel(encoder, model).save(f"{out_dir}/model")
    publish(model.history.coalesce(1), f"{out_dir}/validation")
    report = report.filter(F.col("label_index") < encoder.n_classes)
    return publish(report, f"{out_dir}/report").drop("precision_class1")


@job
def deposit_fit_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
) -> DataFrame:
    """Fit the encoders and classifier on the training split only, then score every record in both splits.

    Writes ``model``, which can be loaded with ``TabularModel.load`` to score other tables.
    """
    records = train_test_split(
        read_complete_contacts(spark, data_dir), CONTACT_ROLES.key, seed=spec.seed
    )
    model = fit_tabular_classifier(
        records.filter(F.col("split") == "train"), CONTACT_ROLES, spec
    )
    model.save(f"{resolve_output_dir(spark, out_dir)}/model")
    return model.transform(repartition_if_few_splits(records, "id")).select(
        "id", "split", "deposit", "prediction", "score"
    )


@job
def deposit_training_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
) -> DataFrame:
    """Train on all labelled records and report loss and accuracy after each epoch. Writes ``model``."""
    model = fit_tabular_classifier(
        read_complete_contacts(spark, data_dir), CONTACT_ROLES, spec, measured=ROLES
    )
    model.save(f"{resolve_output_dir(spark, out_dir)}/model")
    return model.classifier.history.filter(F.col("epoch") > 0).select(
        "epoch",
        (F.col("n_train") + F.col("n_validation")).alias("n_records"),
        "train_loss",
        "train_accuracy",
        "validation_loss",
        "validation_accuracy",
    )


@job
def deposit_gradient_descent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = FULL_BATCH_DESCENT,
) -> DataFrame:
    """Fine-tune the saved network with full-batch gradient descent over all labelled records.

    Writes the final ``network``. Returns the loss and the activity regularisation penalty after each update.
    """
    saved_model = SavedDepositModel.load(spark, data_dir)
    examples = keep_existing_partitions(
        saved_model.examples(
            repartition_evenly(
                read_complete_contacts(spark, data_dir), CONTACT_ROLES.key
            )
        )
    )
    run = train(examples, saved_model.network, Classification(), spec)
    save_network(spark, run.network, f"{resolve_output_dir(spark, out_dir)}/network")
    return run.history.filter(F.col("n_train") > 0).selectExpr(
        "epoch AS round", "train_loss AS loss", "train_penalty AS penalty"
    )


def _build_column_report(
    spark: SparkSession, encoder: FeatureEncoderModel
) -> DataFrame:
    treatments = {
        **dict.fromkeys(encoder.divisors, "scaled"),
        **dict.fromkeys(encoder.category_sizes, "one_hot"),
        **dict.fromkeys(encoder.plain, "plain"),
        encoder.roles.label: "label",
    }
    rows = [
        (
            field.name,
            field.dataType.simpleString(),
            treatments.get(field.name, "unused"),
        )
        for field in get_export_schema()
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, data_type string, treatment string"
    )
