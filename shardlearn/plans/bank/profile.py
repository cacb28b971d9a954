"""Data profiling of the bank records before any encoder is fitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.kernels.network import parameter_count
from shardlearn.operators import profiling
from shardlearn.operators.columns import drop_columns, preview, select_by_type
from shardlearn.plans.bank.records import (
    CALENDAR_COLUMNS,
    CONTACT_ROLES,
    read_complete_contacts,
)
from shardlearn.settings import TABULAR_CLASSIFIER
from shardlearn.sources.tables import read_table


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_columns(read_table(spark, data_dir, "bank_contacts"), CALENDAR_COLUMNS)


@job
def record_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records by id, before feature preparation."""
    return preview(_read_contacts(spark, data_dir), CONTACT_ROLES.key)


@job
def integer_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 32-bit integer columns from the schema as candidates for scaling."""
    return select_by_type(
        _read_contacts(spark, data_dir), ["int"], exclude=CONTACT_ROLES.key
    )


@job
def kurtosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kurtosis of each numeric column."""
    return profiling.kurtosis_profile(
        _read_contacts(spark, data_dir), CONTACT_ROLES.numeric
    ).drop("stddev")


@job
def features_to_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns whose kurtosis is out of bounds, and index them in schema order."""
    return profiling.select_features_to_scale(
        _read_contacts(spark, data_dir), exclude=CONTACT_ROLES.key
    )


@job
def network_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class count, input width and parameter count of the deposit network without fitting it."""
    roles = CONTACT_ROLES
    counts = profiling.class_count(
        read_complete_contacts(spark, data_dir), roles.label, roles.categorical
    )
    n_indicators = sum(F.col(column) - 1 for column in roles.categorical)
    input_width = F.when(F.col("n_rows") > 0, len(roles.numeric) + n_indicators)
    return counts.select(
        F.col("n_rows").alias("n_records"),
        "n_classes",
        input_width.alias("input_width"),
        parameter_count(
            TABULAR_CLASSIFIER.sizes(input_width, F.col("n_classes"))
        ).alias("n_parameters"),
    )


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate cardinality of every column to estimate class counts and one-hot widths."""
    contacts = read_table(spark, data_dir, "bank_contacts")
    return profiling.approx_cardinality(contacts, contacts.columns)


@job
def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each numeric column."""
    quantiles = profiling.approx_quantiles(
        _read_contacts(spark, data_dir), CONTACT_ROLES.numeric, [1, 25, 50, 75, 99]
    )
    return quantiles.withColumn("value", F.col("value").cast("bigint"))
