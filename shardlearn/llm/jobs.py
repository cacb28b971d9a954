"""Jobs that run the corpus operators on a directory of tables, each stored as ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm.decontamination import find_overlaps
from shardlearn.llm.jaccard_join import near_duplicate_groups
from shardlearn.llm.language_id import LanguageModel
from shardlearn.llm.lattice_scoring import SubwordModel
from shardlearn.llm.packing import pack_documents
from shardlearn.llm.pivot_search import PivotIndex
from shardlearn.llm.quality import score_quality
from shardlearn.llm.quotations import format_dialogues
from shardlearn.llm.token_counts import length_histogram
from shardlearn.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shardlearn.llm.word_counts import WordCounts

TOKENIZER_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"
END_ID = 1

# Documents have no URL, so the source is used as the host and the language as the path.
HOST_COLUMN, PATH_COLUMN = "source", "lang"

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product matches for every 50th embedding, after quantizing to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    matches = PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5, skip_own=True
    )
    return matches.drop("share_scored")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document from its text and its source's reputation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_quality(docs, labels, HOST_COLUMN, PATH_COLUMN)


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword lattice model and a word-count baseline, both trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    counts = WordCounts.of(docs.filter(~held_out))
    model = SubwordModel.from_sentencepiece(
        tokenizer_path(SUBWORD_FILE, tokenizer_dir)
    ).adapt(counts)
    train_tokens = F.lit(counts.n_tokens).cast("bigint").alias("train_tokens")
    return model.score_beside(counts, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and near-exact matches of benchmark passages in the documents."""
    return find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def reply_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as chat transcripts in reply order, with quoted text removed."""
    return format_dialogues(read_table(spark, data_dir, "conversations"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to character models when no rule matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, along with the tokens retained at that context length."""
    return length_histogram(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the chunks from ``pack_documents``, adding an ``ids_crc32`` checksum of their ``ids``."""
    chunks = pack_documents(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``. A null id yields null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
