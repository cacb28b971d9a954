"""Encode categorical columns of any cardinality as integer indices."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardlearn.operators.ordering import with_rank
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import materialize, publish, read_published

VOCABULARY_SCHEMA = (
    "column_name string, category string, n bigint, category_index bigint"
)

# Maximum number of frequent categories per column to hold in memory and look up without a join.
MAX_FREQUENT_CATEGORIES = 256


@dataclass(frozen=True)
class Vocabulary:
    """Each column's values, numbered from 0: most frequent first, ties in code-point order.

    ``table`` has them all and ``sizes`` counts them. ``frequent`` repeats each column's first few,
    which are compiled into the plan. Only a column with more than those needs a join, and as no
    frequent value takes part in it, that join has no hot keys.
    """

    table: DataFrame
    sizes: dict[str, int]
    frequent: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        frequent_limit: int = MAX_FREQUENT_CATEGORIES,
    ) -> "Vocabulary":
        """Count and index the non-null values of all ``columns`` at once."""
        order = [F.desc("n"), F.asc("category")]
        # Spark pushes the rank limit below this window's shuffle, keeping only each partition's top rows.
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
        top_categories = (
            count_categories(df, columns)
            .withColumn("place", rank)
            .filter(F.col("place") <= frequent_limit + 1)
        )
        rows = sorted(top_categories.collect(), key=attrgetter("place"))
        high_cardinality_cols = [
            row.column_name for row in rows if row.place > frequent_limit
        ]
        local_rows = [
            (row.column_name, row.category, row.n, row.place - 1)
            for row in rows
            if row.column_name not in high_cardinality_cols
        ]
        table = create_local_dataframe(df.sparkSession, local_rows, VOCABULARY_SCHEMA)
        if high_cardinality_cols:
            ranked = with_rank(
                count_categories(df, high_cardinality_cols),
                ["column_name"],
                order,
                "category_index",
            )
            return cls.from_table(
                materialize(table.unionByName(ranked)), columns, frequent_limit
            )
        frequent = {
            column: [row.category for row in rows if row.column_name == column]
            for column in columns
        }
        return cls(
            table,
            {column: len(values) for column, values in frequent.items()},
            frequent,
        )

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        columns: Sequence[str],
        frequent_limit: int = MAX_FREQUENT_CATEGORIES,
    ) -> "Vocabulary":
        """Create a vocabulary from a table of indexed categories."""
        entry = F.when(
            F.col("category_index") < frequent_limit,
            F.struct("category_index", "category"),
        )
        summary = table.groupBy("column_name").agg(
            F.count("*"), F.sort_array(F.collect_list(entry))["category"]
        )
        sizes = dict.fromkeys(columns, 0)
        frequent = {column: [] for column in columns}
        for column, size, values in summary.filter(
            F.col("column_name").isin(*columns)
        ).collect():
            sizes[column], frequent[column] = size, values
        return cls(table, sizes, frequent)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "Vocabulary":
        """Read a vocabulary written by ``save``."""
        return cls.from_table(read_published(spark, path, VOCABULARY_SCHEMA), columns)

    def save(self, path: str) -> DataFrame:
        """Write the vocabulary for reuse on other datasets and return the stored table."""
        return publish(self.table, path)

    def encode(
        self, df: DataFrame, output_cols: dict[str, str], key: Sequence[str]
    ) -> DataFrame:
        """Add each column's category index under its name in ``output_cols``. Null and unseen values map to null."""
        frequent_indices = {
            output_col: F.nullif(
                F.array_position(self._frequent(column), F.col(column).cast("string")),
                F.lit(0),
            )
            - 1
            for column, output_col in output_cols.items()
        }
        df = df.withColumns(frequent_indices)
        for column, output_col in output_cols.items():
            df = self._look_up_rare(
                df, column, (column, "category"), (output_col, "category_index"), key
            )
        return df

    def decode(
        self,
        df: DataFrame,
        column: str,
        index_col: str,
        output_col: str,
        key: Sequence[str],
    ) -> DataFrame:
        """Add ``output_col`` by mapping the indices in ``index_col`` back to the categories of ``column``."""
        df = df.withColumn(
            output_col, F.get(self._frequent(column), F.col(index_col).try_cast("int"))
        )
        return self._look_up_rare(
            df, column, (index_col, "category_index"), (output_col, "category"), key
        )

    def _frequent(self, column: str) -> Column:
        return F.lit(self.frequent[column]).cast("array<string>")

    def _look_up_rare(
        self,
        df: DataFrame,
        column: str,
        join_cols: tuple[str, str],
        value_cols: tuple[str, str],
        key: Sequence[str],
    ) -> DataFrame:
        """Fill nulls in ``value_cols`` by joining on ``join_cols``; each is a (``df``, vocabulary) column pair."""
        if self.sizes[column] == len(self.frequent[column]):
            return df
        (source_col, source_field), (output_col, output_field) = join_cols, value_cols
        rare_categories = self.table.filter(
            (F.col("column_name") == column)
            & (F.col("category_index") >= len(self.frequent[column]))
        ).select(
            F.col(source_field).cast("string").alias("_known"),
            F.col(output_field).alias("_wanted"),
        )
        needs_lookup = F.col(output_col).isNull() & F.col(source_col).isNotNull()
        # To avoid skew, rows that need no lookup join on a hash of their key. Accidental matches are ignored.
        join_key = F.when(needs_lookup, F.col(source_col).cast("string")).otherwise(
            F.xxhash64(*key).cast("string")
        )
        return (
            df.join(rare_categories, join_key == F.col("_known"), "left")
            .withColumn(
                output_col,
                F.when(needs_lookup, F.col("_wanted")).otherwise(F.col(output_col)),
            )
            .drop("_known", "_wanted")
        )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of ``columns`` in a single scan, returning ``(column_name, category, n)`` rows."""
    values = F.array(*(F.col(column).cast("string") for column in columns))
    counts = (
        df.select(F.posexplode(values))
        .filter(F.col("col").isNotNull())
        .groupBy("pos", "col")
        .count()
    )
    return counts.select(
        F.get(F.lit(list(columns)), F.col("pos")).alias("column_name"),
        F.col("col").alias("category"),
        F.col("count").alias("n"),
    )
