"""SQL fragments shared by the ``sql`` modules, which define the jobs' DuckDB reference queries.

The queries favor readability over scalability. The tests compare each job with its reference query.
"""


def valid_vector_sql(vector: str, width: int | str) -> str:
    """Build a predicate that checks that a list has ``width`` elements, all finite."""
    finite = f"list_filter({vector}, lambda x: isfinite(x))"
    return f"coalesce(len({vector}) = {width} AND len({finite}) = {width}, false)"


def argmax(scores: str) -> str:
    """Build an expression for the zero-based index of a list's maximum, taking the first on ties."""
    return f"(list_position({scores}, list_max({scores})) - 1)::BIGINT"


def clip_score_sql(score: str) -> str:
    """Build an expression that clips a score to ``[1e-7, 1 - 1e-7]``."""
    return f"least(greatest({score}::DOUBLE, 1e-7), 1 - 1e-7)"


def saved_layers_sql(model_name: str) -> str:
    """Build a one-row query with the weight columns ``w<layer>`` and biases ``b<layer>`` of a saved network."""
    columns = "list_transform(range(n_out), lambda j: weights[j + 1:len(weights):n_out]::DOUBLE[])"
    layer_exprs = (
        f"any_value({columns}) FILTER (layer = {n}) AS w{n}, any_value(bias::DOUBLE[]) FILTER (layer = {n}) AS b{n}"
        for n in range(3)
    )
    return f"SELECT {', '.join(layer_exprs)} FROM model_layers WHERE model_name = '{model_name}'"


def dense_layer_sql(
    inputs: str, layer: int, activation: str = "greatest({}, 0)"
) -> str:
    """Build the output expression for one layer of ``saved_layers_sql``; ``activation`` is a per-unit template."""
    unit_expr = activation.format(f"(list_inner_product({inputs}, w) + b{layer}[j])")
    return f"list_transform(w{layer}, lambda w, j: {unit_expr})"


def forward(
    source: str, input_col: str, output_col: str, activation: str = "{}"
) -> str:
    """Build a three-layer forward pass that adds ``output_col`` to ``source``, which must include the layer columns."""
    first_layer = (
        f"SELECT *, {dense_layer_sql(f'{input_col}::DOUBLE[]', 0)} AS h0 FROM {source}"
    )
    second_layer = f"SELECT *, {dense_layer_sql('h0', 1)} AS h1 FROM ({first_layer})"
    return f"SELECT * EXCLUDE (h0, h1), {dense_layer_sql('h1', 2, activation)} AS {output_col} FROM ({second_layer})"


# Offset and length of each weight and bias block in the 770-parameter vector of a 4-24-24-2 network.
Q_NETWORK_BLOCKS = """
    (VALUES (0, 'W', 0, 96), (0, 'b', 96, 24), (1, 'W', 120, 576), (1, 'b', 696, 24),
            (2, 'W', 720, 48), (2, 'b', 768, 2)) AS blocks(layer, param, start, size)
"""
