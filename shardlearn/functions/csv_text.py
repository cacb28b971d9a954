"""Strict CSV parsing.

Spark's built-in CSV parser is permissive: it repairs stray quotes and accepts ``+5`` as an integer.
These expressions reject such input, so that it can be quarantined instead of silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Ordered from narrowest to widest: each type can hold every value of the types before it.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, or return null if it is empty or invalid for that type."""
    if isinstance(data_type, StringType):
        return F.nullif(field, F.lit(""))
    if isinstance(data_type, IntegralType):
        return F.when(
            field.rlike(_INTEGER_PATTERN), field.try_cast(data_type.simpleString())
        )
    return field.try_cast(data_type)


def narrowest_type(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the field, or null if it is empty."""
    return (
        F.when(field == "", None)
        .when(~field.rlike(_DECIMAL_PATTERN), INFERRED_TYPES.index("string"))
        .when(field.contains("."), INFERRED_TYPES.index("double"))
        .when(field.try_cast("int").isNotNull(), INFERRED_TYPES.index("int"))
        .when(field.try_cast("bigint").isNotNull(), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )
