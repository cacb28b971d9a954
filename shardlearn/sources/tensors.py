"""Reading and validating tables of fixed-shape nested arrays."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.vectors import has_shape


def read_tensors(
    spark: SparkSession,
    path: str,
    column: str,
    shape: Sequence[int],
    on_invalid: Literal["fail", "skip", "flag"] = "fail",
    schema: str | None = None,
) -> DataFrame:
    """Read a Parquet table and validate that ``column`` has the given shape.

    Depending on ``on_invalid``, invalid rows fail the job, are skipped, or are flagged by ``with_shape_reason``.
    """
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    if on_invalid == "flag":
        return with_shape_reason(df, column, shape)
    has_valid_shape = has_shape(F.col(column), shape)
    if on_invalid == "skip":
        return df.filter(has_valid_shape)
    shape_error = F.raise_error(f"{column} must have shape {tuple(shape)}")
    return df.withColumn(
        column, F.when(has_valid_shape, F.col(column)).otherwise(shape_error)
    )


def with_shape_reason(df: DataFrame, column: str, shape: Sequence[int]) -> DataFrame:
    """Add ``reason``: ``missing`` if ``column`` is null, ``bad_shape`` on a shape mismatch, otherwise null."""
    tensor = F.col(column)
    return df.withColumn(
        "reason",
        F.when(tensor.isNull(), "missing").when(~has_shape(tensor, shape), "bad_shape"),
    )
