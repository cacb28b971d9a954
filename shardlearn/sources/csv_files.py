"""I/O for CSV files with a header row, read as a typed DataFrame or as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardlearn.operators.ordering import with_running_aggregates


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files. Without ``schema``, types are inferred from all values.

    With ``multi_line``, quoted fields may contain line breaks; each file is then read by a single task.
    A malformed line fails the read. To quarantine such lines, parse the output of ``read_csv_lines`` instead.
    """
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "multiLine": multi_line,
    }
    return spark.read.csv(path, schema, inferSchema=schema is None, **options)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Strings round-trip via ``read_csv``, but empty ones become null."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` as ``(file_id, line_no, line, file_path)``.

    ``file_id`` is a hash of the path and line numbers start at 1. Large files are read and numbered
    per input split, so no single task has to process the whole file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered = with_running_aggregates(
        lines,
        ["file_path"],
        ["split_start"],
        ["read_order"],
        sums={"earlier": F.lit(1)},
    )
    return numbered.select(
        F.xxhash64("file_path").alias("file_id"),
        (F.col("earlier") + 1).alias("line_no"),
        "line",
        "file_path",
    )
