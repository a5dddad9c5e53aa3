"""Token counts per document by a two-tier lookup.

Most of a text consists of few pieces (a word with the space before it). Their token counts
are worked out once on the driver and broadcast; a worker encodes any other piece the
first time it meets it and remembers it. Texts stay where they are read: nothing is shuffled.

The broadcast table is fitted on a bounded sample, which affects speed alone; every count is
exactly what the tokenizer gives for the whole text. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread, text_of
from starload.llm.tokens import (
    TokenLengths,
    default_vocabulary,
    encoding_of,
    read_vocabulary,
    token_lengths,
)

SAMPLE_DOCUMENTS = 4_000
FREQUENT_PIECES = 50_000
LONGEST_FREQUENT = 32
TOKEN_LIMIT = 512


def frequent_lengths(docs: DataFrame, vocabulary: str) -> dict[str, int]:
    """Token counts of the pieces most frequent in a sample of the documents.

    Holds at most ``FREQUENT_PIECES`` entries of ``LONGEST_FREQUENT`` characters.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    pieces = docs.select(text_of().alias("text")).sample(share, seed=1).select(
        F.explode(F.slice(F.split("text", " "), 2, 2**31 - 1)).alias("piece")
    )
    top = (
        pieces.where((F.length("piece") <= LONGEST_FREQUENT) & F.col("piece").rlike(r"^\S"))
        .groupBy("piece")
        .count()
        .orderBy(F.desc("count"), "piece")
        .limit(FREQUENT_PIECES)
        .collect()
    )
    lengths = TokenLengths(encoding_of(vocabulary), {})
    return {row.piece: lengths[row.piece] for row in top}


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document."""
    spark = docs.sparkSession
    on_workers(spark)
    vocabulary = read_vocabulary(vocabulary_path)
    shared = spark.sparkContext.broadcast((vocabulary, frequent_lengths(docs, vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_lengths(*shared.value)
        for batch in batches:
            tokens = pa.array([lengths.count(text) for text in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"]
            )

    texts = spread(docs.select("doc_id", text_of().alias("text"))).select(
        "doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents`` with the byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_vocabulary())
