"""Hyperparameter selection for the deposit classifier, and saving the model to score new calls."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.losses import binary_cross_entropy
from shardlearn.operators.classifiers import (
    NetworkModel,
    TabularModel,
    build_classifier,
    fit_tabular_classifier,
)
from shardlearn.operators.columns import is_complete
from shardlearn.operators.features import FeatureEncoder
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.operators.sampling import train_test_split, validation_split
from shardlearn.plans.bank.records import (
    CONTACT_ROLES,
    LABELED_COLUMNS,
    read_complete_contacts,
    get_latest_prospects,
)
from shardlearn.settings import TABULAR_CLASSIFIER, TrainingSpec
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import (
    materialize,
    resolve_output_dir,
    publish,
    publish_with_quarantine,
    raw_if_quarantined,
)
from shardlearn.sources.tables import read_table


class HyperparameterCandidate(NamedTuple):
    """One combination of hyperparameters in the search grid."""

    batch_size: int
    epochs: int


CANDIDATES = tuple(
    HyperparameterCandidate(batch_size, epochs)
    for batch_size in (32, 64)
    for epochs in (10, 25)
)

_CANDIDATES_SCHEMA = (
    "batch_size bigint, epochs bigint, n_records bigint, n_fit bigint, n_validation bigint, n_test bigint, "
    "validation_loss double, validation_accuracy double, chosen boolean, test_loss double, test_accuracy double"
)


@job
def deposit_model_selection_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[HyperparameterCandidate] = CANDIDATES,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
) -> DataFrame:
    """Tune the deposit classifier on the validation set and evaluate only the best candidate on the test set.

    Selects the lowest validation loss, breaking ties by fewer epochs, then larger batch size. Candidates
    that differ only in epochs share one training run, and runs train concurrently. Writes ``candidates``,
    the best ``model`` with its encoders and settings, and each run's ``checkpoints``.
    """
    out_dir, key = resolve_output_dir(spark, out_dir), CONTACT_ROLES.key
    records = train_test_split(
        read_complete_contacts(spark, data_dir), key, seed=spec.seed
    )
    split_records = validation_split(records, key, spec.validation_fraction, spec.seed)
    is_train = F.col("split") == "train"
    is_held_out = F.col("held_out")
    counts = split_records.agg(
        F.count("*"),
        *map(F.count_if, (is_train & ~is_held_out, is_train & is_held_out, ~is_train)),
    ).first()
    if not counts[0]:
        return publish(
            create_local_dataframe(spark, [], _CANDIDATES_SCHEMA),
            f"{out_dir}/candidates",
        )

    encoder = FeatureEncoder(CONTACT_ROLES, handle_invalid="keep").fit(
        records.filter(is_train)
    )
    examples = materialize(
        encoder.transform(records.filter(is_train)).select(
            *key, "features", "label_index"
        )
    )

    def fit_candidate(candidate: HyperparameterCandidate) -> NetworkModel:
        checkpoint_options = {
            "checkpoint_dir": f"{out_dir}/checkpoints/batch_size={candidate.batch_size}"
        }
        return build_classifier(
            encoder,
            spec,
            measured=["validation"],
            **checkpoint_options,
            **candidate._asdict(),
        ).fit(examples)

    longest_runs = [
        HyperparameterCandidate(*run) for run in dict(sorted(candidates)).items()
    ]
    with ThreadPoolExecutor(len(longest_runs)) as pool:
        futures = {
            run: pool.submit(inheritable_thread_target(spark)(fit_candidate), run)
            for run in longest_runs
        }
    validation_metrics = {
        HyperparameterCandidate(run.batch_size, row.epoch): (
            row.validation_loss,
            row.validation_accuracy,
        )
        for run, future in futures.items()
        for row in future.result().history.collect()
    }
    best = min(
        candidates,
        key=lambda c: (validation_metrics[c][0] or 0.0, c.epochs, -c.batch_size),
    )
    # Fitting a candidate with fewer epochs than its run only loads that epoch's checkpoint.
    model = TabularModel(
        encoder, futures[best].result() if best in futures else fit_candidate(best)
    )
    model.save(f"{out_dir}/model")
    test_metrics = (
        model.transform(repartition_if_few_splits(records.filter(~is_train), *key))
        .agg(*_build_metric_columns("test"))
        .first()
    )
    results = dict.fromkeys(candidates, (False, None, None)) | {
        best: (True, *test_metrics)
    }
    rows = [
        (*candidate, *counts, *validation_metrics[candidate], *result)
        for candidate, result in results.items()
    ]
    return publish(
        create_local_dataframe(spark, rows, _CANDIDATES_SCHEMA).coalesce(1),
        f"{out_dir}/candidates",
    )


@job
def deposit_train_save_score_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TrainingSpec = TABULAR_CLASSIFIER,
) -> DataFrame:
    """Fit the encoders and classifier as one model, save and reload it, and score all contacts and prospects.

    Writes ``model``, a one-row ``validation`` table, and ``predictions`` partitioned by source.
    A record that is incomplete or has an unseen category is quarantined there with its ``raw`` fields.
    The job fails if the loaded model scores a validation record differently from the fitted one.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    key = CONTACT_ROLES.key
    fitted_model = fit_tabular_classifier(
        read_complete_contacts(spark, data_dir),
        CONTACT_ROLES,
        spec,
        handle_invalid="flag",
    )
    fitted_model.save(f"{out_dir}/model")
    loaded_model = TabularModel.load(spark, f"{out_dir}/model")

    contacts = validation_split(
        read_table(spark, data_dir, "bank_contacts"),
        key,
        spec.validation_fraction,
        spec.seed,
    )
    contacts = repartition_if_few_splits(
        contacts.withColumn(
            "held_out", F.col("held_out") & is_complete(LABELED_COLUMNS)
        ),
        *key,
    )
    prospects = get_latest_prospects(
        read_table(spark, data_dir, "bank_prospects")
    ).withColumn("held_out", F.lit(False))
    calls = contacts.withColumn("source", F.lit("contacts")).unionByName(
        prospects.withColumn("source", F.lit("prospects")), allowMissingColumns=True
    )
    predictions = publish_with_quarantine(
        _predict_calls(loaded_model, calls), f"{out_dir}/predictions", ["source"]
    )

    validation_predictions = predictions.filter("held_out AND source = 'contacts'")
    comparison = fitted_model.transform(contacts.filter("held_out")).join(
        validation_predictions.selectExpr(*key, "scores AS loaded"), key
    )
    max_diff_expr = F.max(
        F.array_max(
            F.zip_with(
                "scores", "loaded", lambda fitted, loaded: F.abs(fitted - loaded)
            )
        )
    )
    *metrics, max_diff = comparison.agg(
        *_build_metric_columns("validation"), max_diff_expr
    ).first()
    if (max_diff or 0) > 1e-9:
        raise RuntimeError(
            f"the loaded model's scores differ from the fitted model's by {max_diff}"
        )
    validation = create_local_dataframe(
        spark, [metrics], "validation_loss double, validation_accuracy double"
    )
    publish(validation, f"{out_dir}/validation")

    status = F.coalesce(F.substring_index("reason", "_", 1), F.lit("scored")).alias(
        "status"
    )
    metric_columns = (
        F.lit(value).cast("double").alias(name)
        for name, value in zip(validation.columns, metrics, strict=True)
    )
    return predictions.select(
        "source", "id", status, "held_out", "scores", "prediction", *metric_columns
    )


def _predict_calls(model: TabularModel, calls: DataFrame) -> DataFrame:
    """Return each call's ``scores`` and ``prediction``, or a rejection ``reason``. Unlabelled contacts are rejected."""
    is_unlabelled = (F.col("source") == "contacts") & F.col(
        CONTACT_ROLES.label
    ).isNull()
    predictions = model.transform(calls).withColumn(
        "reason", F.when(is_unlabelled, "incomplete").otherwise(F.col("reason"))
    )
    output_columns = (
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in ("scores", "prediction")
    )
    raw = raw_if_quarantined(*calls.drop("source", "held_out").columns)
    return predictions.select(
        "source", "id", "held_out", *output_columns, "reason", raw
    )


def _build_metric_columns(prefix: str) -> list[Column]:
    """Build loss and accuracy aggregates for scored records. A label unseen by the encoder matches no class."""
    loss = binary_cross_entropy(F.col("scores"), F.coalesce("label_index", F.lit(-1)))
    is_correct = F.col("prediction").eqNullSafe(F.col(CONTACT_ROLES.label))
    return [
        F.avg(loss).alias(f"{prefix}_loss"),
        F.avg(is_correct.cast("double")).alias(f"{prefix}_accuracy"),
    ]
