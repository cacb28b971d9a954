"""Streaming jobs for the bank's CSV exports, labelled records and prospects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.columns import is_complete
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.operators.profiling import is_heavy_tailed, kurtosis_profile
from shardlearn.plans.bank.records import (
    CONTACT_ROLES,
    LABELED_COLUMNS,
    get_latest_prospects,
    parse_exports,
)
from shardlearn.plans.bank.scoring import SavedDepositModel, get_predictions_table
from shardlearn.sources.incremental import AppendTable, UpsertTable
from shardlearn.sources.storage import resolve_output_dir, with_intake_status
from shardlearn.sources.tables import SCHEMAS
from shardlearn.streaming.runner import AVAILABLE_NOW, Pace, run_stream

LINES_SCHEMA = f"{SCHEMAS['bank_csv_lines']}, {SCHEMAS['bank_contacts']}, reason string, intake string"
_FILE_COUNTS_SCHEMA = "file_id bigint, n_lines bigint, n_records bigint, n_rejected bigint, n_complete bigint"


@job
def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV lines into a typed table as they arrive and track row counts per file.

    Appends to ``lines``, where rejected lines are quarantined with their raw text, and appends each
    micro-batch's counts to ``tallies``. The query itself is stateless.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    raw_lines = pace.read(spark, data_dir, "bank_csv_lines")
    lines_table = AppendTable(
        spark, f"{out_dir}/lines", LINES_SCHEMA, partition_by=["intake"]
    )
    counts_table = AppendTable(spark, f"{out_dir}/tallies", _FILE_COUNTS_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = lines_table.write(
            with_intake_status(
                parse_exports(repartition_if_few_splits(batch_df, "file_id", "line_no"))
            ),
            batch_id,
        )
        headers = batch_df.filter(F.col("line_no") <= 1).select("file_id")
        counts = (
            parsed_lines.unionByName(headers, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.count("intake").alias("n_lines"),
                F.count_if(F.col("intake") == "accepted").alias("n_records"),
                F.count("reason").alias("n_rejected"),
                F.count_if(is_complete(LABELED_COLUMNS)).alias("n_complete"),
            )
        )
        counts_table.write(counts, batch_id)

    run_stream(raw_lines, "append", ingest_batch, out_dir, pace)
    batch_counts = counts_table.read()
    return batch_counts.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
    )


@job
def stream_feature_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each numeric column's standard deviation and kurtosis as labelled records arrive.

    The state holds a few central moments per column, so no record is read twice. Upserts ``statistics``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    profile = kurtosis_profile(
        pace.read(spark, data_dir, "bank_contacts"), CONTACT_ROLES.numeric
    )
    statistics = profile.withColumn("needs_scaling", is_heavy_tailed(F.col("kurtosis")))
    table = UpsertTable(
        spark, f"{out_dir}/statistics", statistics.schema.toDDL(), ["column_name"]
    )
    run_stream(statistics, "complete", table.write, out_dir, pace)
    return table.read()


@job
def stream_prospect_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score prospects as they arrive and upsert ``predictions`` by id.

    The state holds the latest version of each id, so duplicates and stale versions have no effect.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = SavedDepositModel.load(spark, data_dir)
    table = get_predictions_table(spark, out_dir)
    latest_prospects = get_latest_prospects(
        pace.read(spark, data_dir, "bank_prospects")
    )
    run_stream(
        model.predictions(latest_prospects), "update", table.write, out_dir, pace
    )
    return table.read().select("id", "updated_at", "score_yes", "prediction")
