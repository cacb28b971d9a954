"""Test each stage of the corpus pipeline on documents with injected defects."""

import random

import pytest

import corpus_pipeline
from shardlearn.llm import frames
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.storage import read_published
from tests.llm.corpus import generate_junk, generate_prose, with_conflicting_columns

CLEAN, JUNK = set(range(80)), set(range(100, 130))
WITHOUT_LETTERS = {200, 201}
COPIES = {300, 301}
LEAKS = {400}
ODD_BUT_CLEAN = {500, 501}


def write_tables(
    spark, data_dir: str, docs: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> list[str]:
    docs_df = with_conflicting_columns(
        create_local_dataframe(
            spark, docs, "doc_id long, text string, lang string, source string"
        )
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_each_stage_removes_only_its_target_defects(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    languages = ["north", "south"]
    benchmark_text = generate_prose(rng, 4)
    texts = {
        doc_id: generate_prose(rng, rng.randint(15, 60), languages[doc_id % 2])
        for doc_id in sorted(CLEAN)
    }
    texts |= {
        doc_id: generate_junk(rng, languages[doc_id % 2]) for doc_id in sorted(JUNK)
    }
    texts |= {
        200: None,
        201: "",
        300: texts[0],
        301: texts[1] + " Lami.",
        400: f"{generate_prose(rng, 30)} {benchmark_text}",
    }
    docs = [
        (doc_id, text, languages[doc_id % 2], f"site{doc_id % 3}")
        for doc_id, text in texts.items()
    ]
    docs += [
        docs[2],
        (None, texts[3], None, None),
        (500, generate_prose(rng, 20), None, None),
    ]
    docs += [(501, generate_prose(rng, 400), "north", "site0")]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK if doc_id % 5]
    columns = write_tables(spark, str(tmp_path), docs, labels, [(1, benchmark_text)])

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        read_published(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == columns for df in stage_dfs)
    quality_ids, language_ids, deduped_ids, clean_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        set(quality_ids) - WITHOUT_LETTERS
        == set(language_ids)
        == CLEAN | ODD_BUT_CLEAN | COPIES | LEAKS
    )
    assert deduped_ids == sorted(CLEAN | ODD_BUT_CLEAN | LEAKS)
    assert (
        clean_ids
        == sorted(CLEAN | ODD_BUT_CLEAN)
        == sorted(row.doc_id for row in pieces.filter("start = 0").collect())
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
