"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. The first four filter ``docs`` and preserve all of its columns, regardless of
their names. Every stage processes the full text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shardlearn.cli import main
from shardlearn.llm import jobs
from shardlearn.llm.decontamination import drop_contaminated
from shardlearn.llm.jaccard_join import drop_near_duplicates
from shardlearn.llm.language_id import LanguageModel
from shardlearn.llm.quality import drop_low_quality
from shardlearn.sources.storage import resolve_output_dir, publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality, and rows with a null id.

    Null text is scored as empty, and a null source or language is treated as a separate site. Rows that
    share an id are kept or dropped together. Without labels, no document is classified as low quality.
    """
    return drop_low_quality(
        docs,
        jobs.read_table(spark, sf_dir, "labels"),
        jobs.HOST_COLUMN,
        jobs.PATH_COLUMN,
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in the ``lang`` column.

    Rows whose text is null or has no letters are dropped. Each row is classified by its text alone, so a null
    ``lang`` or a duplicate row has no effect. If no row has a language, all texts containing a letter are kept.
    """
    return LanguageModel.fit(docs).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact and near duplicates.

    Null and blank texts are never treated as duplicates and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and rows with a null id.

    Null and empty texts are kept. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each segment with its position and token ids.

    Null or empty text yields only the end token. Duplicate rows and rows with a null id are each packed.
    """
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written under ``out_dir`` and read by the next."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
