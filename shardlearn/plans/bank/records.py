"""Column roles and input readers shared by the bank jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardlearn.operators.columns import drop_columns, is_complete
from shardlearn.operators.csv_records import parse_csv_lines
from shardlearn.operators.features import ColumnRoles
from shardlearn.operators.ordering import newest
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.sources.csv_files import read_csv_lines
from shardlearn.sources.storage import accepted, publish_with_quarantine
from shardlearn.sources.tables import SCHEMAS, read_table

# The deposit classifier's feature columns, in slot order, and its label.
CONTACT_ROLES = ColumnRoles(
    key=["id"],
    categorical=[
        "job",
        "marital",
        "education",
        "in_default",
        "housing",
        "loan",
        "contact",
        "poutcome",
    ],
    numeric=["age", "balance", "duration", "campaign", "pdays", "previous"],
    label="deposit",
)
# Exports may contain duplicate ids, so their records are keyed by file and line number.
EXPORT_ROLES = replace(CONTACT_ROLES, key=["file_id", "line_no"])

# The date of a call is not predictive of future calls, so these are excluded from the features.
CALENDAR_COLUMNS = ["call_day", "call_month"]

# A labelled record is complete if none of these is null.
LABELED_COLUMNS = [*CONTACT_ROLES.inputs, CONTACT_ROLES.label]


def get_export_schema() -> StructType:
    """Return the schema of a CSV export, with fields in file order."""
    return StructType.fromDDL(SCHEMAS["bank_contacts"])


def read_export_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read raw CSV export lines from ``csv_dir`` if given, otherwise from the input table."""
    if csv_dir is not None:
        return read_csv_lines(spark, csv_dir)
    return repartition_if_few_splits(
        read_table(spark, data_dir, "bank_csv_lines"), *EXPORT_ROLES.key
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed records, with a rejection ``reason`` for invalid lines."""
    return parse_csv_lines(lines, get_export_schema(), required=["id"])


def ingest_complete_exports(lines: DataFrame, path: str) -> DataFrame:
    """Write the complete export records to ``path`` and return them, quarantining all other lines."""
    parsed = parse_csv_lines(
        lines, get_export_schema(), required=["id", *LABELED_COLUMNS]
    )
    return accepted(
        publish_with_quarantine(drop_columns(parsed, CALENDAR_COLUMNS), path)
    ).drop("line")


def read_complete_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts whose feature columns and label are all non-null."""
    return read_table(spark, data_dir, "bank_contacts").filter(
        is_complete(LABELED_COLUMNS)
    )


def get_latest_prospects(prospects: DataFrame) -> DataFrame:
    """Return the latest record for each prospect by ``updated_at``."""
    return newest(drop_columns(prospects, CALENDAR_COLUMNS), ["id"], ["updated_at"])
