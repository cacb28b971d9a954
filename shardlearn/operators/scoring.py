"""Run inference on a DataFrame with a single network."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.vectors import argmax
from shardlearn.kernels.arrow import to_list_array
from shardlearn.kernels.network import Network
from shardlearn.operators.wide_networks import WideNetwork


def make_scoring_udf(
    spark: SparkSession, network: Network
) -> Callable[[Column | str], Column]:
    """Create a UDF that maps a vector column to the network's outputs, preserving nulls.

    Inference runs in double precision with dropout disabled. The weights, whose count is capped by
    ``Network``, are broadcast once, and each Arrow batch takes one matrix multiplication per layer.
    """
    layer_sizes = network.sizes
    output = network.output
    broadcast_params = spark.sparkContext.broadcast(network.params.astype(np.float64))

    @F.arrow_udf("array<double>")
    def network_outputs(vectors: pa.Array) -> pa.Array:
        outputs = Network(layer_sizes, output, broadcast_params.value).predict_column(
            vectors.drop_null()
        )
        return to_list_array(outputs, vectors.is_valid().to_numpy(False))

    return network_outputs


def predict_scores(
    df: DataFrame,
    network: Network | WideNetwork,
    features: Column | str = "features",
    output: str = "scores",
) -> DataFrame:
    """Add the network's outputs for each row."""
    if isinstance(network, WideNetwork):
        return network.with_outputs(df, features, output)
    return df.withColumn(output, make_scoring_udf(df.sparkSession, network)(features))


def predict_class(
    df: DataFrame, scores: str = "scores", output: str = "prediction"
) -> DataFrame:
    """Add the class with the highest score, breaking ties by lowest class index."""
    return df.withColumn(output, argmax(F.col(scores)))
