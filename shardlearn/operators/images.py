"""Validate 8-bit images, pack them into binary and join them to their labels.

Inputs include the ``reason`` column from ``sources.tensors``, which is null for images with the expected shape.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.vectors import flatten_tensor
from shardlearn.kernels.arrow import (
    BYTE_MAX,
    max_dense_rows,
    to_bytes,
    to_list_array,
    to_matrix,
)

# Maximum pixels per chunk. Limits memory use, since packing copies the data several times.
_PACKED_PIXELS = 1 << 19


def flatten_images(
    df: DataFrame, shape: Sequence[int], pixels_col: str = "pixels"
) -> DataFrame:
    """Add row-major pixels as ``values``, flagging null or out-of-range pixels with the ``reason`` ``bad_value``."""
    values = F.col("values")
    # array_contains returns null when there is no match and the array contains a null.
    has_null = F.array_contains(values, -1).isNull()
    is_invalid = (F.array_min(values) < 0) | (F.array_max(values) > BYTE_MAX) | has_null
    flattened_df = df.withColumn(
        "values", flatten_tensor(F.col(pixels_col), len(shape))
    )
    return flattened_df.withColumn(
        "reason", F.coalesce("reason", F.when(is_invalid, "bad_value"))
    )


def pack_images(
    df: DataFrame, shape: Sequence[int], pixels_col: str = "pixels"
) -> DataFrame:
    """Pack nested pixel arrays into row-major bytes, setting ``reason`` as in ``flatten_images``.

    Networks divide the byte values by 255 on read. Packed images are a fifth the size of nested
    arrays in downstream shuffles, caches and files. For invalid images, the packed value is null
    and the original arrays are preserved in ``raw_pixels``.
    """
    width = math.prod(shape)

    def pack_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        packed = to_bytes(
            _null_where_present(chunk[pixels_col], chunk["reason"]), width
        )
        raw = _null_where_present(chunk[pixels_col], packed)
        return chunk.set_column(
            chunk.schema.get_field_index(pixels_col), pixels_col, packed
        ).append_column("raw_pixels", raw)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max_dense_rows(width, _PACKED_PIXELS)
        for batch in filter(len, batches):
            yield pa.concat_batches(
                [
                    pack_chunk(batch.slice(start, step))
                    for start in range(0, len(batch), step)
                ]
            )

    schema = (
        df.withColumn("raw_pixels", F.col(pixels_col))
        .withColumn(pixels_col, F.lit(None).cast("binary"))
        .schema
    )
    reason = F.coalesce("reason", F.when(F.col(pixels_col).isNull(), "bad_value"))
    return df.mapInArrow(pack_batches, schema).withColumn("reason", reason)


def _null_where_present(values: pa.Array, other: pa.Array) -> pa.Array:
    """Return ``values`` with nulls wherever ``other`` is non-null."""
    return values.take(
        pa.array(np.arange(len(values)), mask=other.is_valid().to_numpy(False))
    )


def unpack_pixels(packed: Column, width: int) -> Column:
    """Unpack binary pixels into an array of integers from 0 to 255, preserving nulls."""

    @F.arrow_udf("array<smallint>")
    def unpack(images: pa.Array) -> pa.Array:
        values = np.rint(to_matrix(images.drop_null(), width, "float32") * BYTE_MAX)
        return to_list_array(values.astype(np.int16), images.is_valid().to_numpy(False))

    return unpack(packed)


def join_labels(
    features_df: DataFrame, labels_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate the labels and join them to the features by key rather than by position.

    In an outer join, ``has_label`` distinguishes a null ``label`` from a missing label row.
    """
    deduplicated_df = (
        labels_df.select(join_key, "label")
        .distinct()
        .withColumn("has_label", F.lit(True))
    )
    return features_df.join(deduplicated_df, join_key, how).withColumn(
        "has_label", F.col("has_label").isNotNull()
    )
