"""Parse numbered lines ``(file_id, line_no, line)`` from CSV files with headers into typed records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shardlearn.functions.csv_text import (
    INFERRED_TYPES,
    narrowest_type,
    split_fields,
    try_cast_field,
)
from shardlearn.operators.columns import is_complete

# Number of hash buckets for header lines, which bounds the size of the broadcast fingerprint set.
_HEADER_FINGERPRINTS = 1 << 20


def parse_csv_lines(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Parse every line after the header, without a shuffle.

    Valid records get the schema's columns and a null ``reason``. Invalid lines get null columns, keep
    their raw text in ``line``, and have the reason ``broken_quoting``, ``wrong_field_count``,
    ``bad_value`` or ``missing_value`` (a null in a ``required`` column).
    """
    fields = F.col("_fields")
    raw_values = {
        field.name: F.get(fields, position) for position, field in enumerate(schema)
    }
    cast_failures = (
        (raw_values[field.name] != "") & F.col(field.name).isNull()
        for field in schema
        if not isinstance(field.dataType, StringType)
    )
    reason = (
        F.when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) != len(schema), "wrong_field_count")
        .when(reduce(or_, cast_failures, F.lit(False)), "bad_value")
        .when(~is_complete(required), "missing_value")
    )
    is_valid = F.col("reason").isNull()
    return (
        lines.filter(F.col("line_no") > 1)
        .withColumn("_fields", split_fields(F.col("line")))
        .withColumns(
            {
                field.name: try_cast_field(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("reason", reason)
        .withColumns({name: F.when(is_valid, F.col(name)) for name in schema.names})
        .withColumn("line", F.when(~is_valid, F.col("line")))
        .drop("_fields")
    )


def infer_column_types(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each file and field, and count those values.

    Malformed lines and duplicates of a file's own header are ignored. To avoid joining every line to
    its header, lines are first aggregated by their pattern of field types. Only lines whose hash matches
    a header's keep their text, which is compared with the headers on the much smaller aggregate.
    """
    fingerprint = F.pmod(F.xxhash64("line"), F.lit(_HEADER_FINGERPRINTS))
    headers = lines.filter(F.col("line_no") == 1).select("file_id", "line")
    header_fingerprints = headers.select(fingerprint.alias("suspect")).distinct()
    is_data_row = (F.col("line_no") > 1) & (F.size("fields") == len(column_names))
    null_types = F.array_repeat(F.lit(None).cast("int"), len(column_names))
    pattern_counts = (
        lines.join(
            F.broadcast(header_fingerprints), fingerprint == F.col("suspect"), "left"
        )
        .withColumn("fields", split_fields(F.col("line")))
        .groupBy(
            "file_id",
            F.when(is_data_row & F.col("suspect").isNotNull(), F.col("line")).alias(
                "line"
            ),
            F.when(is_data_row, F.transform("fields", narrowest_type))
            .otherwise(null_types)
            .alias("types"),
        )
        .count()
        .join(headers, ["file_id", "line"], "left_anti")
    )
    widest_type = F.coalesce(F.max("type"), F.lit(INFERRED_TYPES.index("string")))
    # The outer explode keeps Spark from inferring a filter that would parse every line again.
    return (
        pattern_counts.select(
            "file_id", "count", F.posexplode_outer("types").alias("field_no", "type")
        )
        .groupBy("file_id", "field_no")
        .agg(
            F.get(F.lit(list(column_names)), F.col("field_no")).alias("column_name"),
            F.get(F.lit(list(INFERRED_TYPES)), widest_type).alias("inferred_type"),
            F.sum(F.when(F.col("type").isNotNull(), F.col("count")).otherwise(0)).alias(
                "n_values"
            ),
        )
        .withColumn("field_no", F.col("field_no").cast("bigint"))
    )
