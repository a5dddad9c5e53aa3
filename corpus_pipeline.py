"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it wrote. Documents of unrecognised language go, then exact
copies, then near copies; the rest is mixed to the sources' target weights and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.common import read_table
from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.language import keep_known_languages
from starload.llm.mixing import apply_mix
from starload.llm.near_dedup import drop_near_duplicates
from starload.llm.packing import pack_documents
from starload.llm.tokens import default_vocabulary
from starload.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is recognised."""
    return keep_known_languages(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, repeated or left out as the sources' weights ask."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
