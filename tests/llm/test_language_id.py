"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.llm import jobs
from shardlearn.llm.kernels.byte_cnn import ByteCnn, CnnSettings
from shardlearn.llm.language_id import LanguageModel
from shardlearn.sources.local import create_local_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)

FAST_SETTINGS = CnnSettings(steps=80)


def make_labeled_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(rng, 9, lang), lang)
        for doc_id, lang in enumerate(["north"] * 400 + ["south", "east"] * 10)
    ]
    return [
        *rows,
        rows[-1],
        (None, "Skor ul.", "north"),
        (900, None, "west"),
        (901, "12", "west"),
        (902, "Ab", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows) -> LanguageModel:
    return LanguageModel.fit(
        make_labeled_df(spark, training_rows), sample_size=60, settings=FAST_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(rng.normal(0, 0.5, shape) for shape in [(257, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(8, size=(5, 12))
    classes = rng.integers(3, size=5)
    for weights, gradient in zip(
        network, network.gradients(windows, classes)[1], strict=True
    ):
        for index in list(np.ndindex(weights.shape))[:24]:
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(network.gradients(windows, classes)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_fit_learns_rare_languages_and_preserves_filter_widths(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    predictions = model.identify(
        documents(spark, [generate_prose(rng, 2, language) for language in languages])
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == languages
    assert model.languages == ("east", "north", "south")
    assert (
        np.count_nonzero(model.network.filters, axis=0).tolist()
        == [16] * 16 + [24] * 16 + [40] * 16
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, model, training_rows):
    retrained_model = LanguageModel.fit(
        make_labeled_df(spark, training_rows[::-1]).repartition(7),
        sample_size=60,
        settings=FAST_SETTINGS,
    )
    np.testing.assert_array_equal(
        retrained_model.network.filters, model.network.filters
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(2)
    mixed_language_text = generate_prose(rng, 2000, "north") + generate_prose(
        rng, 30_000, "south"
    )
    rows = [(1, None), (2, ""), (3, "12 € ² \U0001f527"), (4, mixed_language_text)]
    docs = documents(spark, [*rows, (5, "жина"), (5, "жина"), (None, "жина")])
    predictions = model.identify(docs).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in predictions[3:]] == [
        "south",
        "east",
        "east",
        "east",
    ] and 0.8 < predictions[3].score < 0.96
    assert model.keep(docs).collect() == docs.collect()[3:]
    assert [row.doc_id for row in model.keep(docs, wanted=["south"]).collect()] == [4]
    assert model.identify(documents(spark, [])).collect() == []


def test_empty_training_set_yields_undetermined_predictions(spark):
    model = LanguageModel.fit(make_labeled_df(spark, []))
    docs = documents(spark, ["Words", "123"])
    assert model.identify(docs).collect() == [(0, "und", 0.0), (1, "und", 0.0)]
    assert [row.text for row in model.keep(docs).collect()] == ["Words"]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = jobs.read_table(spark, small_dir, "documents")
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "hidden"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        jobs.document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all() and "hidden" not in set(
        predictions.lang_pred
    )
