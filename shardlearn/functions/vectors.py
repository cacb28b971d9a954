"""Column expressions for dense arrays and sparse vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def is_valid_vector(vector: Column, width: Column | int) -> Column:
    """Check that the array has exactly ``width`` finite, non-null elements. Never returns null.

    Avoids lambdas, which would disable whole-stage code generation. ``array_contains``
    returns null when it finds no match in an array that contains a null.
    """
    infinity = F.expr("float('inf')")
    is_valid = (
        (F.size(vector) == width)
        & (F.array_max(vector) < infinity)
        & (F.array_min(vector) > -infinity)
        & ~F.array_contains(vector, infinity)
    )
    return F.coalesce(is_valid, F.lit(False))


def has_shape(tensor: Column, shape: Sequence[int]) -> Column:
    """Check that the nested arrays match ``shape``, outermost dimension first. Never returns null."""
    matches = F.size(tensor) == shape[0]
    if len(shape) > 1:
        matches &= F.forall(tensor, lambda inner: has_shape(inner, shape[1:]))
    return F.coalesce(matches, F.lit(False))


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the maximum element, choosing the lowest index on ties."""
    return F.array_position(vector, F.array_max(vector)) - 1


def flatten_tensor(tensor: Column, dimensions: int = 2) -> Column:
    """Flatten nested arrays in row-major order."""
    for _ in range(dimensions - 1):
        tensor = F.flatten(tensor)
    return tensor


def rescale_tensor(
    vector: Column, divisor: float = 255, element_type: str = "float"
) -> Column:
    """Divide every element by ``divisor`` and cast it to ``element_type``."""
    return F.transform(vector, lambda element: (element / divisor).cast(element_type))


def one_hot_label(label: Column, n_classes: int, element_type: str = "float") -> Column:
    """One-hot encode ``label`` as an array of length ``n_classes``."""
    return F.array(
        *((label == class_index).cast(element_type) for class_index in range(n_classes))
    )


def sparse_vector(size: Column | int, indices: Column, values: Column) -> Column:
    """Build a ``struct<size, indices, values>`` from a vector's non-zero entries, dropping null entries.

    ``array_compact`` also excludes the expression from whole-stage code generation, where a wide table
    would produce code too large for the JVM to compile.
    """
    indices = F.array_compact(indices)
    values = F.array_compact(values)
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


def from_ml_vector(vector: Column | str) -> Column:
    """Convert a dense or sparse ``pyspark.ml`` vector to a ``sparse_vector`` struct, preserving nulls."""
    fields = F.unwrap_udt(vector)
    n_values = F.size(fields["values"])
    indices = F.coalesce(
        fields["indices"], F.slice(F.sequence(F.lit(0), n_values), 1, n_values)
    )
    return F.when(
        fields.isNotNull(),
        sparse_vector(F.coalesce(fields["size"], n_values), indices, fields["values"]),
    )


def empty_if_null(vector: Column) -> Column:
    """Replace null with an empty array. Spark takes quadratic time to send consecutive null arrays to Python."""
    return F.coalesce(vector, F.array())


def to_dense(vector: Column) -> Column:
    """Convert a sparse vector to ``array<double>``, for example as input to ``array_to_vector``."""
    entries = F.map_from_arrays(vector["indices"], vector["values"])
    zeros = F.array_repeat(F.lit(0.0), vector["size"])
    return F.transform(
        zeros, lambda zero, index: F.coalesce(F.try_element_at(entries, index), zero)
    )
