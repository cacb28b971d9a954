"""Transformations that encode columns as sparse feature vectors; see ``sparse_vector``."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shardlearn.functions.vectors import sparse_vector
from shardlearn.operators.profiling import sample_deviation
from shardlearn.operators.vocabulary import Vocabulary


def index_categories(
    df: DataFrame, columns: Sequence[str], vocabulary: Vocabulary, key: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` for each column. Null and unseen values get a null index."""
    return vocabulary.encode(df, {column: f"{column}_index" for column in columns}, key)


def index_label(
    df: DataFrame, label: str, vocabulary: Vocabulary, key: Sequence[str]
) -> DataFrame:
    """Add ``label_index``. For binary labels, the minority class gets index 1 regardless of its meaning."""
    return vocabulary.encode(df, {label: "label_index"}, key)


def indicator_width(n_values: int) -> int:
    """Return the one-hot vector width. The last category is dropped and encodes as all zeros."""
    return max(n_values - 1, 0)


def one_hot_encode(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """One-hot encode ``<column>_index`` into ``<column>_class_vec``, given each column's cardinality."""

    def encode_index(index: Column, width: int) -> Column:
        is_hot = index < width
        return sparse_vector(
            width,
            F.array(F.when(is_hot, index.cast("int"))),
            F.array(F.when(is_hot, 1.0)),
        )

    return df.withColumns(
        {
            f"{column}_class_vec": encode_index(
                F.col(f"{column}_index"), indicator_width(cardinality)
            )
            for column, cardinality in cardinalities.items()
        }
    )


def fit_deviations(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the sample standard deviation of each column."""
    return (
        df.agg(*(sample_deviation(F.col(column)).alias(column) for column in columns))
        .first()
        .asDict()
    )


def standard_scale(
    df: DataFrame, stddevs: Mapping[str, float | None], suffix: str = ""
) -> DataFrame:
    """Divide columns by their standard deviations without centring. Zero-variance columns become 0."""
    return df.withColumns(
        {
            column
            + suffix: (
                F.col(column) / stddev
                if stddev
                else F.when(F.col(column).isNotNull(), 0.0)
            )
            for column, stddev in stddevs.items()
        }
    )


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    indexed: Mapping[str, int] | None = None,
    output: str = "features",
) -> DataFrame:
    """Concatenate numeric, array and sparse vector columns into one sparse vector, in the order given.

    ``indexed`` maps category index columns to their cardinalities. These columns are one-hot
    encoded inline, without an intermediate vector.
    """
    schema, indexed = df.schema, indexed or {}
    offset, indices, values = 0, [], []
    for are_vectors, names in groupby(
        columns, lambda name: isinstance(schema[name].dataType, ArrayType | StructType)
    ):
        if are_vectors:
            for name in names:
                width, entry_indices, entry_values = _vector_entries(
                    F.col(name), schema[name].dataType
                )
                indices.append(
                    F.zip_with(
                        entry_values, entry_indices, partial(_index_if_non_zero, offset)
                    )
                )
                values.append(F.transform(entry_values, _value_if_non_zero))
                offset += width
        else:
            entries = []
            for name in names:
                width, entry_index, entry_value = _scalar_entry(
                    F.col(name), indexed.get(name)
                )
                entries.append(
                    (
                        _index_if_non_zero(offset, entry_value, entry_index),
                        _value_if_non_zero(entry_value),
                    )
                )
                offset += width
            indices.append(F.array(*(index for index, _ in entries)))
            values.append(F.array(*(value for _, value in entries)))
    return df.withColumn(
        output, sparse_vector(offset, F.concat(*indices), F.concat(*values))
    )


def _vector_entries(
    vector: Column, data_type: ArrayType | StructType
) -> tuple[Column, Column, Column]:
    """Return the width, indices and values of a dense or sparse vector."""
    if isinstance(data_type, StructType):
        return vector["size"], vector["indices"], vector["values"]
    return F.size(vector), F.transform(vector, lambda _, place: place), vector


def _scalar_entry(
    scalar: Column, n_values: int | None
) -> tuple[int, Column | int, Column]:
    """Return the width, index and value of a numeric feature, or of a one-hot entry if ``n_values`` is set."""
    if n_values is None:
        return 1, 0, scalar
    width = indicator_width(n_values)
    return width, scalar.cast("int"), (scalar < width).cast("int")


def _index_if_non_zero(
    offset: Column | int, value: Column, place: Column | int
) -> Column:
    return F.when(value != 0, offset + place)


def _value_if_non_zero(value: Column) -> Column:
    return F.when(value != 0, value.cast("double"))
