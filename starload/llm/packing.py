"""Packing documents into sequences without padding and without mixing documents.

A document of ``n`` tokens is cut into full sequences and, for the rest, one piece for each
binary digit of its length: 1,300 tokens become pieces of 1,024, 256, 16 and 4. Each piece is
a sequence of its own whose length is a power of two. Sequences of equal length form a bucket,
from which training takes batches of one shape, so no sequence needs padding and none crosses
from one document to another.

A NULL text counts as empty; it still has its closing token. Rows are packed independently:
repeated rows are packed repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread, text_of
from starload.llm.tokens import default_vocabulary, encode_ids, encoding_of, read_vocabulary

LONGEST_SEQUENCE = 2_048
CLOSING_TOKEN = 1


def binary_pieces(tokens: int, longest: int = LONGEST_SEQUENCE) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, longest)
    pieces = [(k * longest, longest) for k in range(full)]
    start = full * longest
    while rest:
        length = 1 << (rest.bit_length() - 1)
        pieces.append((start, length))
        start += length
        rest -= length
    return pieces


def pack_documents(
    docs: DataFrame, vocabulary_path: str, longest: int = LONGEST_SEQUENCE, closing: int = CLOSING_TOKEN
) -> DataFrame:
    """Every document's pieces, one row each, with their token ids.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. ``ids`` holds
    little-endian 32-bit ids. ``longest`` must be a power of two. ``length`` is the bucket:
    see :func:`write_buckets`.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(shared.value)
        end = closing.to_bytes(4, "little")
        for batch in batches:
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                encoded = encode_ids(encoding, text) + end
                tokens = len(encoded) // 4
                for start, length in binary_pieces(tokens, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(tokens)
                    ids.append(encoded[4 * start : 4 * (start + length)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(totals, pa.int64()),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    texts = spread(docs.select("doc_id", text_of().alias("text")))
    pieces = texts.mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, ready for batches of one shape."""
    pieces.write.partitionBy("length").parquet(path)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all ``documents`` and where they lie."""
    return with_checksums(pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary()))
