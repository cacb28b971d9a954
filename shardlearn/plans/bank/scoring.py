"""Scoring bank records with the saved deposit network and its encoder."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.functions.losses import binary_cross_entropy
from shardlearn.functions.vectors import argmax
from shardlearn.kernels.network import Network
from shardlearn.operators.columns import is_complete
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.operators.saved_encoder import SlotEncoder
from shardlearn.operators.scoring import predict_class, predict_scores
from shardlearn.plans.bank.records import (
    CONTACT_ROLES,
    read_complete_contacts,
    get_latest_prospects,
)
from shardlearn.sources.incremental import UpsertTable
from shardlearn.sources.networks import read_saved_network
from shardlearn.sources.storage import resolve_output_dir, with_intake_status
from shardlearn.sources.tables import read_table

# The saved network's classes, in the order of its outputs.
CLASSES = ["no", "yes"]

_PREDICTIONS_SCHEMA = (
    "id bigint, updated_at timestamp_ntz, model string, scored boolean, "
    "score_no double, score_yes double, prediction string, reason string, intake string"
)


@dataclass(frozen=True)
class SavedDepositModel:
    """The ``deposit`` network from ``model_layers`` and its feature encoder from ``model_inputs``."""

    network: Network
    encoder: SlotEncoder

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SavedDepositModel":
        """Load the network and encoder, and validate that their dimensions match."""
        network = read_saved_network(spark, data_dir, "deposit")
        return cls(
            network,
            SlotEncoder.for_network(
                read_table(spark, data_dir, "model_inputs"), network
            ),
        )

    @property
    def fingerprint(self) -> str:
        """Hash of the weights and feature slots, used to detect stale predictions."""
        content = self.network.params.tobytes() + repr(self.encoder.slots).encode()
        return hashlib.sha256(content).hexdigest()[:16]

    def examples(self, contacts: DataFrame) -> DataFrame:
        """Encode complete records as ``features`` and ``label``, keeping those whose label is in ``CLASSES``."""
        label_index = F.array_position(F.lit(CLASSES), F.col(CONTACT_ROLES.label)) - 1
        valid_contacts = repartition_if_few_splits(
            contacts.filter(F.col(CONTACT_ROLES.label).isin(CLASSES)), "id"
        )
        return valid_contacts.select(
            self.encoder.features().alias("features"), label_index.alias("label")
        )

    def predictions(self, prospects: DataFrame) -> DataFrame:
        """Build rows for the predictions table. Incomplete prospects are quarantined with ``scored`` set to false."""
        has_all_inputs = is_complete(CONTACT_ROLES.inputs)
        rejection_reasons = (
            F.expr(f"if({column} IS NULL, 'missing_{column}', NULL)")
            for column in CONTACT_ROLES.inputs
        )
        predictions = predict_scores(
            prospects, self.network, F.when(has_all_inputs, self.encoder.features())
        ).select(
            "id",
            "updated_at",
            F.lit(self.fingerprint).alias("model"),
            has_all_inputs.alias("scored"),
            *(
                F.get("scores", index).alias(f"score_{name}")
                for index, name in enumerate(CLASSES)
            ),
            F.get(F.lit(CLASSES), argmax(F.col("scores")).cast("int")).alias(
                "prediction"
            ),
            F.coalesce(*rejection_reasons).alias("reason"),
        )
        return with_intake_status(predictions)


def get_predictions_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the upsert table holding each prospect's current prediction or rejection reason."""
    return UpsertTable(
        spark,
        f"{out_dir}/predictions",
        _PREDICTIONS_SCHEMA,
        ["id"],
        partition_by=["intake"],
    )


@job
def deposit_scoring_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally score the latest version of each prospect and maintain a table of current predictions.

    Upserts ``predictions`` by id, quarantining incomplete prospects. Only prospects whose version or
    model has changed since the last run are scored, so a rerun with unchanged inputs writes nothing.
    """
    model = SavedDepositModel.load(spark, data_dir)
    table = get_predictions_table(spark, resolve_output_dir(spark, out_dir))
    pending = get_latest_prospects(read_table(spark, data_dir, "bank_prospects"))
    batch_id = table.next_batch()
    if batch_id:
        existing = table.read().select(
            "id", F.col("updated_at").alias("scored_version"), "model"
        )
        version = F.col("updated_at")
        scored_version = F.col("scored_version")
        is_stale = (version == scored_version) & (F.col("model") != model.fingerprint)
        needs_scoring = scored_version.isNull() | (version > scored_version) | is_stale
        pending = (
            pending.join(existing, "id", "left")
            .filter(needs_scoring)
            .select(*pending.columns)
        )
    if not batch_id or not pending.isEmpty():
        table.write(model.predictions(pending), batch_id)
    return table.read().select("id", "scored", "score_no", "score_yes", "prediction")


@job
def deposit_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's confusion counts, accuracy, precision, recall and loss on the labelled records."""
    model = SavedDepositModel.load(spark, data_dir)
    scored = predict_class(
        predict_scores(
            model.examples(read_complete_contacts(spark, data_dir)), model.network
        )
    )
    actual_positive, predicted_positive = (
        F.col(column) == CLASSES.index("yes") for column in ("label", "prediction")
    )
    true_positives = F.count_if(actual_positive & predicted_positive)
    return scored.agg(
        true_positives.alias("tp"),
        F.count_if(~actual_positive & predicted_positive).alias("fp"),
        F.count_if(actual_positive & ~predicted_positive).alias("fn"),
        F.count_if(~actual_positive & ~predicted_positive).alias("tn"),
        F.try_divide(
            F.count_if(actual_positive == predicted_positive), F.count("*")
        ).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted_positive)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual_positive)).alias("recall"),
        F.avg(binary_cross_entropy(F.col("scores"), F.col("label"))).alias("loss"),
    )
