"""Column statistics. Each operator scans its input once and shuffles only partial aggregates."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.columns import select_by_type

# Excess kurtosis outside these bounds marks a column for scaling.
KURTOSIS_BOUNDS = (-2.0, 2.0)


def _agg_per_column(
    columns: Sequence[str], stats_fn: Callable[[Column], Mapping[str, Column]]
) -> Column:
    """Build an aggregate expression that returns an array with one struct of statistics per column."""

    def build_stats_struct(column: str) -> Column:
        fields = (value.alias(name) for name, value in stats_fn(F.col(column)).items())
        return F.struct(F.lit(column).alias("column_name"), *fields)

    return F.array(*map(build_stats_struct, columns))


def sample_deviation(value: Column) -> Column:
    """Return the sample standard deviation, forced to exactly 0 for a constant column.

    Merging partial aggregates can otherwise produce a nonzero result due to floating-point error.
    """
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("double")


def _moments(value: Column) -> dict[str, Column]:
    # Spark computes population kurtosis; apply the sample bias correction from Joanes and Gill 1998.
    count = F.count(value)
    stddev = sample_deviation(value)
    n = count.cast("double")
    sample_kurtosis = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return {
        "n": count,
        "stddev": stddev,
        "kurtosis": F.when((count >= 4) & (stddev > 0), sample_kurtosis),
    }


def kurtosis_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``n``, sample ``stddev`` and bias-corrected excess ``kurtosis``.

    Kurtosis is null for columns that are constant or have fewer than four values. Supports streaming DataFrames.
    """
    return df.agg(_agg_per_column(columns, _moments).alias("profile")).select(
        F.inline("profile")
    )


def is_heavy_tailed(
    kurtosis: Column, bounds: tuple[float, float] = KURTOSIS_BOUNDS
) -> Column:
    """Return whether the kurtosis is strictly outside ``bounds``, or false if it is null.

    The value is rounded first so that floating-point error from row order cannot flip the result at a boundary.
    """
    return F.coalesce(~F.round(kurtosis, 10).between(*bounds), F.lit(False))


def select_features_to_scale(
    df: DataFrame,
    bounds: tuple[float, float] = KURTOSIS_BOUNDS,
    types: Collection[str] = ("int",),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Return the heavy-tailed columns of the given types as ``(column_name, slot)`` rows in schema order."""
    candidate_cols = select_by_type(df, types, exclude).columns
    if not candidate_cols:
        raise ValueError(f"the table has no candidate columns of type {list(types)}")
    heavy_tailed = F.filter(
        "profile", lambda stats: is_heavy_tailed(stats["kurtosis"], bounds)
    )
    return (
        df.agg(_agg_per_column(candidate_cols, _moments).alias("profile"))
        .select(F.posexplode(heavy_tailed["column_name"]).alias("slot", "column_name"))
        .select("column_name", F.col("slot").cast("bigint"))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and each column's exact distinct count, counting null as a value."""
    unpivoted_df = df.select(
        F.posexplode(F.array(*(F.col(column).cast("string") for column in columns)))
    )
    column_index = F.col("pos")
    return (
        unpivoted_df.groupBy("pos", "col")
        .count()
        .agg(
            F.zeroifnull(F.sum(F.when(column_index == 0, F.col("count")))).alias(
                "n_rows"
            ),
            *(
                F.count_if(column_index == i).alias(column)
                for i, column in enumerate(columns)
            ),
        )
    )


def class_count(df: DataFrame, label: str, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row with ``n_classes`` (the output layer size) and the ``distinct_counts`` of ``extra_cols``."""
    return distinct_counts(df, [label, *extra_cols]).withColumnRenamed(
        label, "n_classes"
    )


def feature_dimension(
    df: DataFrame, width: Column, by: Sequence[str] = (), row_weight: Column | int = 1
) -> DataFrame:
    """Return the minimum and maximum vector ``width``, used to size an input layer, and whether they differ.

    Row counts are weighted by ``row_weight``.
    """
    min_width = F.min(width).cast("bigint")
    max_width = F.max(width).cast("bigint")
    return df.groupBy(*by).agg(
        F.zeroifnull(F.sum(F.lit(row_weight))).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(width.isNull(), row_weight))).alias("n_missing"),
        min_width.alias("min_width"),
        max_width.alias("max_width"),
        (~min_width.eqNullSafe(max_width)).alias("ragged"),
    )


def dataset_shape(df: DataFrame, by: Sequence[str], label: Column) -> DataFrame:
    """Count the rows (``n_rows``), labeled rows (``n_labeled``) and classes (``n_classes``) in each group."""
    class_counts_df = df.groupBy(*by, label.alias("_label")).count()
    return class_counts_df.groupBy(*by).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("_label").isNotNull(), F.col("count")).otherwise(0)).alias(
            "n_labeled"
        ),
        F.count("_label").alias("n_classes"),
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's exact ``n_null`` and its HyperLogLog estimate ``approx_distinct``.

    The default precision uses 16 KB per column and has a standard error of 0.8%.
    """

    def build_stats(value: Column) -> dict[str, Column]:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision
        )
        return {
            "n_null": F.count_if(value.isNull()),
            "approx_distinct": F.hll_sketch_estimate(sketch),
        }

    return df.agg(_agg_per_column(columns, build_stats).alias("profile")).select(
        F.inline("profile")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate quantiles as ``(*by, column_name, percent, n, value)`` rows.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_stats(value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "values": F.percentile_approx(value, probabilities, accuracy),
        }

    return (
        df.groupBy(*by)
        .agg(_agg_per_column(columns, build_stats).alias("profile"))
        .select(*by, F.inline("profile"))
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles)).cast("array<bigint>")).alias(
                "position", "percent"
            ),
        )
        .select(
            *by,
            "column_name",
            "percent",
            "n",
            F.get("values", F.col("position")).alias("value"),
        )
    )
