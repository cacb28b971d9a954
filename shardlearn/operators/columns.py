"""Choosing columns and complete rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; names that the table lacks are ignored."""
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*columns)


def select_by_type(
    df: DataFrame, types: Collection[str] = ("int",), exclude: Collection[str] = ()
) -> DataFrame:
    """Keep, in table order, the columns whose SQL type is one of ``types``, except ``exclude``."""
    return select_columns(
        df, [name for name, kind in df.dtypes if kind in types and name not in exclude]
    )


def is_complete(columns: Sequence[str]) -> Column:
    """True where none of the columns is null."""
    return F.expr(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true"
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows. Each partition offers only its own first ``n``, so nothing is sorted whole."""
    return df.orderBy(*order_by).limit(n)
