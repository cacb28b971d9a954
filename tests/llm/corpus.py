"""Helpers for building small test corpora. All texts, names and addresses in these tests are synthetic."""

import os
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.sources.local import create_local_dataframe

SYLLABLES = {
    "north": ["sk", "or", "ul", "fj", "ek", "vi", "ngr", "å"],
    "south": ["la", "mi", "co", "ña", "te", "so", "pu", "í"],
    "east": ["жи", "на", "ко", "ст", "ра", "ев"],
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "set_id signature anchor block team root node row score keep label host path good word count common start length "
    "ids offset n_tokens n_shingles component_id unwanted_id found ticket rate rank distances message digest parent "
    "position rule verdict gram fit url_key item_id lang_pred held_out"
).split()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_words(
    rng: random.Random, count: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, n_sentences: int, language: str = "north"
) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 12), language))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_junk(rng: random.Random, language: str = "north") -> str:
    words = generate_words(rng, rng.randint(20, 60), language)
    return rng.choice(
        [" | ".join(words), " ".join(words[:1] * len(words)), "!! ".join(words).upper()]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, adding columns that collide with internal column names."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )
