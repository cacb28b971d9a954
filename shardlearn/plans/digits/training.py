"""Distributed training jobs for the digit classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.kernels.network import Network, seeded_rng
from shardlearn.kernels.training import Classification
from shardlearn.operators.async_training import train_asynchronously
from shardlearn.operators.classifiers import NetworkModel, fit_array_classifier
from shardlearn.operators.site_training import train_by_site
from shardlearn.operators.training import ROLES
from shardlearn.plans.digits.examples import N_DIGITS, N_PIXELS, ingest_examples
from shardlearn.plans.digits.scoring import compute_metrics_by_split
from shardlearn.settings import ARRAY_CLASSIFIER, TrainingSpec
from shardlearn.sources.networks import read_saved_network, save_network
from shardlearn.sources.storage import resolve_output_dir, publish

SITE_AVERAGING = replace(
    ARRAY_CLASSIFIER, dropout=0.0, reshuffle=False, precision="float64"
)


def _filter_by_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def _fit(examples: DataFrame, spec: TrainingSpec, **options) -> NetworkModel:
    train_df = _filter_by_split(examples, "train")
    return fit_array_classifier(
        train_df, ["image_id"], spec, width=N_PIXELS, n_classes=N_DIGITS, **options
    )


@job
def digit_classifier_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = ARRAY_CLASSIFIER,
) -> DataFrame:
    """Train a classifier from raw images and labels, and return its prediction for each test image.

    Writes ``examples`` (with quarantined rows), ``network``, per-epoch ``validation`` metrics,
    ``predictions`` and a one-row ``report`` with the train and test counts, test loss and test
    accuracy. Each epoch is saved to ``checkpoints`` so that an interrupted run can resume.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    examples = ingest_examples(spark, data_dir, f"{out_dir}/examples")
    model = _fit(
        examples, spec, checkpoint_dir=f"{out_dir}/checkpoints", measured=["validation"]
    )
    save_network(spark, model.network, f"{out_dir}/network")
    publish(model.history.coalesce(1), f"{out_dir}/validation")
    predictions = publish(
        model.transform(_filter_by_split(examples, "test")).drop("features"),
        f"{out_dir}/predictions",
    )
    counts = _filter_by_split(examples, "train").agg(F.count("*").alias("n_train"))
    report = counts.unionByName(
        compute_metrics_by_split(predictions), allowMissingColumns=True
    ).selectExpr(
        "max(n_train) AS n_train",
        "zeroifnull(max(n)) AS n_test",
        "max(loss) AS test_loss",
        "max(accuracy) AS test_accuracy",
    )
    publish(report, f"{out_dir}/report")
    return predictions.selectExpr(
        "image_id",
        "bigint(label) AS label",
        "prediction",
        "scores[label] AS label_score",
    )


@job
def digit_training_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = ARRAY_CLASSIFIER,
) -> DataFrame:
    """Exercise checkpoint recovery: train with and without a restart halfway, and return both histories.

    The restarted run resumes using only the checkpoints in ``restarted`` and must match the uninterrupted run.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    examples = ingest_examples(spark, data_dir, f"{out_dir}/examples")

    def run_training(run_name: str, epochs: int) -> DataFrame:
        model = _fit(
            examples,
            replace(spec, epochs=epochs),
            checkpoint_dir=f"{out_dir}/{run_name}",
            measured=ROLES,
        )
        return model.history.filter(F.col("epoch") > 0).select(
            F.lit(run_name).alias("run"),
            "epoch",
            (F.col("n_train") + F.col("n_validation")).alias("n_examples"),
            "train_loss",
            "validation_loss",
            "validation_accuracy",
        )

    baseline_history = run_training("straight", spec.epochs)
    run_training("restarted", spec.epochs // 2)
    return baseline_history.unionByName(run_training("restarted", spec.epochs))


@job
def digit_model_averaging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = SITE_AVERAGING,
) -> DataFrame:
    """Fine-tune the saved network by training a replica per site and averaging the weights after each epoch.

    Writes ``examples`` and the final ``network``. Each epoch's merged weights are saved to ``checkpoints``
    so that an interrupted run can resume. Returns test loss and accuracy per epoch, starting at epoch 0.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    examples = ingest_examples(spark, data_dir, f"{out_dir}/examples").withColumn(
        "held_out", F.col("split") == "test"
    )
    network = read_saved_network(spark, data_dir, "digits")
    run = train_by_site(
        examples,
        "site_id",
        "image_id",
        network,
        Classification(),
        spec,
        f"{out_dir}/checkpoints",
    )
    save_network(spark, run.network, f"{out_dir}/network")
    return run.history.selectExpr(
        "epoch", "validation_loss AS test_loss", "validation_accuracy AS test_accuracy"
    )


@job
def digit_async_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = ARRAY_CLASSIFIER,
) -> DataFrame:
    """Train asynchronously: workers push their weights after each epoch without synchronizing.

    Writes ``examples`` and the final ``network``. Returns one row per worker update, each including the
    final network's test loss and accuracy.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    examples = ingest_examples(spark, data_dir, f"{out_dir}/examples")
    initial_network = Network.random(
        spec.sizes(N_PIXELS, N_DIGITS), spec.output, seeded_rng(spec.seed)
    )
    run = train_asynchronously(
        _filter_by_split(examples, "train"),
        ["image_id"],
        initial_network,
        Classification(),
        spec,
    )
    save_network(spark, run.network, f"{out_dir}/network")
    metrics = compute_metrics_by_split(
        NetworkModel(run.network).transform(_filter_by_split(examples, "test"))
    ).first()
    metric_cols = {
        f"final_test_{name}": F.lit(metrics and metrics[name]).cast("double")
        for name in ("loss", "accuracy")
    }
    return run.history.withColumns(metric_cols)
