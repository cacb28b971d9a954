"""Serialization of a network's architecture and weights as a table with one row per layer."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.kernels.network import MAX_PARAMETERS, Network
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import publish, read_published
from shardlearn.sources.tables import read_table

LAYERS_SCHEMA = "layer int, n_in int, n_out int, activation string, weights array<double>, bias array<double>"


def network_from_layers(layers: DataFrame) -> Network:
    """Collect a network to the driver, validating its parameter count and layer structure."""
    n_params = layers.agg(
        F.sum(F.greatest(F.size("weights"), F.lit(1)) + F.zeroifnull(F.size("bias")))
    ).first()[0]
    if (n_params or 0) > MAX_PARAMETERS:
        raise ValueError(
            f"{n_params} parameters are too many to broadcast; the limit is {MAX_PARAMETERS}"
        )
    table = layers.toArrow().sort_by("layer")
    layer_indices = table["layer"].to_pylist()
    activations = table["activation"].to_pylist()
    if not layer_indices or layer_indices != list(range(len(layer_indices))):
        raise ValueError(f"a network has layers numbered from 0, found {layer_indices}")
    if any(activation != "relu" for activation in activations[:-1]):
        raise ValueError(f"hidden layers must use relu, found {activations[:-1]}")
    sizes = [table["n_in"][0].as_py(), *table["n_out"].to_pylist()]
    blocks = []
    for i, (n_in, n_out) in enumerate(pairwise(sizes)):
        weights = table["weights"][i].values
        bias = table["bias"][i].values
        if (
            weights is None
            or bias is None
            or (len(weights), len(bias)) != (n_in * n_out, n_out)
        ):
            raise ValueError(f"layer {i} does not map {n_in} values to {n_out}")
        blocks += [weights.to_numpy(False), bias.to_numpy(False)]
    return Network(sizes, activations[-1], np.concatenate(blocks, dtype=np.float64))


def network_to_layers(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to one row per layer; the inverse of ``network_from_layers``."""
    activations = ["relu"] * (len(network.weights) - 1) + [network.output]
    layers = enumerate(zip(network.weights, network.biases, activations, strict=True))
    rows = [
        (i, *weights.shape, activation, weights.ravel(), bias)
        for i, (weights, bias, activation) in layers
    ]
    return create_local_dataframe(spark, rows, LAYERS_SCHEMA)


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Write a network's architecture and weights."""
    publish(network_to_layers(spark, network), path)


def load_network(spark: SparkSession, path: str) -> Network:
    """Read a network written by ``save_network``."""
    return network_from_layers(read_published(spark, path, LAYERS_SCHEMA))


def read_saved_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Read the named network from the ``model_layers`` input table."""
    return network_from_layers(
        read_table(spark, data_dir, "model_layers").filter(F.col("model_name") == name)
    )
