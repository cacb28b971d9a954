"""Tests for profiling and encoding operators, using handwritten rows and comparisons with Spark ML stages."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shardlearn.functions.vectors import to_dense
from shardlearn.operators.columns import drop_columns, select_by_type
from shardlearn.operators.encoding import (
    assemble_features,
    fit_deviations,
    one_hot_encode,
    standard_scale,
)
from shardlearn.operators.features import (
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
    feature_pipeline,
)
from shardlearn.operators.profiling import (
    class_count,
    kurtosis_profile,
    select_features_to_scale,
)
from shardlearn.operators.vocabulary import Vocabulary
from shardlearn.plans.bank.records import CONTACT_ROLES, read_complete_contacts
from shardlearn.sources.local import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

ROLES = ColumnRoles(key=["id"], categorical=["kind"], numeric=["size"], label="answer")
SCHEMA = "id int, kind string, size int, answer string"
FITTED_ROWS = [
    (0, "b", 0, "no"),
    (1, "a", 1, "no"),
    (2, "c", 2, "yes"),
    (3, "c", 3, "no"),
]
NEW_ROWS = [(0, "a", 5, None), (1, "new", 5, None), (2, "a", None, None)]


def test_kurtosis_is_bias_corrected_and_determines_scaled_features(spark):
    columns = {
        "spike": [1, 2, 3, 4, 100],
        "even": [1, 2, 3, 4, 5],
        "two_points": [0, 0, 1, 1, None],
        "constant": [7] * 5,
        "three_values": [1, 2, 900, None, None],
        "shifted_spike": [2_000_000_000 + value for value in (1, 2, 3, 4, 100)],
    }
    df = create_local_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} int" for name in columns),
    )
    kurtosis = [row.kurtosis for row in kurtosis_profile(df, list(columns)).collect()]
    spike_kurtosis = pd.Series(columns["spike"]).kurtosis()
    assert kurtosis == pytest.approx(
        [spike_kurtosis, -1.2, -6, None, None, spike_kurtosis]
    )
    selected_df = select_features_to_scale(
        df, exclude=["shifted_spike", "no_such_column"]
    )
    assert selected_df.collect() == [("spike", 0), ("two_points", 1)]
    assert select_features_to_scale(df, bounds=(-1, 5)).collect() == [
        ("even", 0),
        ("two_points", 1),
    ]


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(4 * 49, numPartitions=4).selectExpr("1 AS constant")
    assert kurtosis_profile(df, ["constant"]).collect() == [
        ("constant", 196, 0.0, None)
    ]
    assert fit_deviations(df, ["constant"]) == {"constant": 0.0}


def test_kurtosis_at_threshold_does_not_trigger_scaling_in_any_row_order(spark):
    orderings = sorted(set(permutations([0, 3, 3, 3, 6])))
    df = create_local_dataframe(
        spark,
        zip(*orderings, strict=True),
        ", ".join(f"c{i} int" for i in range(len(orderings))),
    )
    assert select_features_to_scale(df).isEmpty()


def test_selects_columns_by_type_and_ignores_unknown_names(spark):
    df = create_local_dataframe(
        spark, [], "id int, wide bigint, name string, day int, age int"
    )
    assert select_by_type(
        drop_columns(df, ["day", "absent"]), ["int"], ["id", "absent"]
    ).columns == ["age"]


def test_null_label_counts_as_class(spark):
    labels = create_local_dataframe(
        spark, [("a",), ("a",), ("",), (None,)], "label string"
    )
    assert class_count(labels, "label").first().n_classes == 3


def test_scaling_does_not_centre_and_zeroes_constant_columns(spark):
    df = create_local_dataframe(
        spark,
        [(1, 7, 4), (2, 7, None), (3, 7, None), (6, None, None)],
        "a int, b int, c int",
    )
    scaled = standard_scale(df, fit_deviations(df, df.columns)).toArrow().to_pydict()
    assert scaled["a"] == pytest.approx([0.462910, 0.925820, 1.388730, 2.777460])
    assert (scaled["b"], scaled["c"]) == ([0, 0, 0, None], [0, None, None, None])


def test_one_hot_encoding_drops_last_category(spark):
    df = create_local_dataframe(spark, FITTED_ROWS, SCHEMA)
    vocabulary = Vocabulary.fit(df, ["kind"])
    encoded_df = one_hot_encode(
        vocabulary.encode(df, {"kind": "kind_index"}, ["id"]), vocabulary.sizes
    )
    vectors = dict(
        encoded_df.select("kind", to_dense(F.col("kind_class_vec"))).collect()
    )
    assert vectors == {"c": [1, 0], "a": [0, 1], "b": [0, 0]}


def test_assembles_scalars_arrays_and_sparse_vectors_in_order(spark):
    df = spark.range(1).selectExpr(
        "2 AS number",
        "array(0, 3, 4) AS dense",
        "named_struct('size', 3, 'indices', array(1), 'values', array(5D)) AS sparse",
        "0 AS zero",
        "1L AS category",
    )
    assembled_df = assemble_features(df, df.columns, indexed={"category": 3})
    assert assembled_df.select(to_dense(F.col("features"))).first()[0] == [
        2,
        0,
        3,
        4,
        0,
        5,
        0,
        0,
        0,
        1,
    ]
    assert assembled_df.first().features.indices == [0, 2, 3, 5, 9]


@pytest.mark.parametrize("frequent_limit", [1, 5, 200])
def test_vocabulary_encoding_is_independent_of_in_memory_limit(spark, frequent_limit):
    rng = random.Random(0)
    values = [rng.choice(["hot", None, str(rng.randrange(150))]) for _ in range(600)]
    counts = Counter(value for value in values if value is not None)
    value_to_index = {
        value: i
        for i, value in enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))
        )
    }
    df = create_local_dataframe(spark, enumerate(values), "id int, word string")

    vocabulary = Vocabulary.fit(df, ["word"], frequent_limit)
    assert vocabulary.sizes == {"word": len(value_to_index)}
    assert len(vocabulary.frequent["word"]) == min(frequent_limit, len(value_to_index))
    encoded_df = vocabulary.encode(df, {"word": "number"}, ["id"]).drop("word")
    expected = [
        {"id": i, "number": value_to_index.get(value), "word": value}
        for i, value in enumerate(values)
    ]
    assert_same_rows(
        vocabulary.decode(encoded_df, "word", "number", "word", ["id"]), expected
    )


def test_feature_vectors_match_spark_ml_pipeline(spark, small_dir):
    contacts = read_complete_contacts(spark, small_dir)
    roles = CONTACT_ROLES
    kurtosis = contacts.select(*roles.numeric).toPandas().kurtosis()
    scaled_cols = [column for column in roles.numeric if abs(kurtosis[column]) > 2]
    index_cols, vector_cols = (
        [f"{column}_{suffix}" for column in roles.categorical] for suffix in ("i", "v")
    )
    stages = [
        StringIndexer(
            inputCols=[*roles.categorical, roles.label],
            outputCols=[*index_cols, "label_index"],
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=scaled_cols, outputCol="heavy"),
        StandardScaler(inputCol="heavy", outputCol="scaled"),
        VectorAssembler(
            inputCols=[
                "scaled",
                *vector_cols,
                *(c for c in roles.numeric if c not in scaled_cols),
            ],
            outputCol="all",
        ),
    ]
    reference_df = Pipeline(stages=stages).fit(contacts).transform(contacts)
    expected = reference_df.select(
        "id",
        vector_to_array(F.col("all")).alias("vector"),
        F.col("label_index").cast("bigint"),
    )
    _, encoded_df = feature_pipeline(contacts, roles)
    assert_same_rows(
        encoded_df.select(
            "id", to_dense(F.col("features")).alias("vector"), "label_index"
        ),
        expected,
    )


def test_encoder_keeps_flags_or_rejects_invalid_rows_by_policy(spark):
    train_df, new_df = (
        create_local_dataframe(spark, rows, SCHEMA) for rows in (FITTED_ROWS, NEW_ROWS)
    )

    def encode(policy: str):
        encoded_df = FeatureEncoder(ROLES, policy).fit(train_df).transform(new_df)
        return (
            encoded_df.withColumn("features", to_dense(F.col("features")))
            .orderBy("id")
            .collect()
        )

    assert [row.features for row in encode("keep")] == [[0, 1, 5], [0, 0, 5], None]
    flagged = [(row.features, row.reason) for row in encode("flag")]
    assert flagged == [([0, 1, 5], None), (None, "unseen_kind"), (None, "incomplete")]
    with pytest.raises(SparkRuntimeException, match="cannot encode a row"):
        encode("error")


def test_large_vocabulary_encoder_save_load_round_trip(spark, awkward_dir, tmp_path):
    contacts = read_complete_contacts(spark, awkward_dir)
    encoder, encoded_df = feature_pipeline(contacts, CONTACT_ROLES)
    assert encoder.vocabulary.sizes["job"] > len(encoder.vocabulary.frequent["job"])
    encoder.save(f"{tmp_path}/encoder")
    loaded = FeatureEncoderModel.load(f"{tmp_path}/encoder")
    assert collect_rows(loaded.transform(contacts).orderBy("id")) == collect_rows(
        encoded_df.orderBy("id")
    )
    np.testing.assert_array_equal(
        np.sort(loaded.layout().toPandas().slot), np.arange(encoder.width)
    )
