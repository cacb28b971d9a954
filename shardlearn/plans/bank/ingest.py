"""Ingestion jobs for the bank's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators.columns import drop_columns
from shardlearn.operators.csv_records import infer_column_types
from shardlearn.plans.bank.records import (
    CALENDAR_COLUMNS,
    read_export_lines,
    get_export_schema,
    parse_exports,
)
from shardlearn.sources.csv_files import read_csv
from shardlearn.sources.storage import resolve_output_dir, publish_with_quarantine


def scan_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a directory of well-formed CSV exports with schema inference and drop the calendar columns."""
    calls = drop_columns(read_csv(spark, csv_dir, multi_line=True), CALENDAR_COLUMNS)
    # Small IDs are inferred as int; cast to bigint to keep the schema stable at any data size.
    return calls.withColumn("id", F.col("id").cast("bigint"))


@job
def csv_typed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports into a typed table and quarantine malformed lines.

    Writes ``lines``, where quarantined lines keep their raw text. Returns one row per line after
    the header, with null fields where ``is_record`` is false.
    """
    parsed = parse_exports(read_export_lines(spark, data_dir, csv_dir))
    published = publish_with_quarantine(
        parsed, f"{resolve_output_dir(spark, out_dir)}/lines"
    )
    return published.select(
        "file_id",
        "line_no",
        F.col("reason").isNull().alias("is_record"),
        *get_export_schema().names,
    )


@job
def csv_schema_inference(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Infer each export's column types from all its values to help detect files with schema mismatches."""
    return infer_column_types(
        read_export_lines(spark, data_dir, csv_dir), get_export_schema().names
    )
