"""Document fingerprints from spot signatures.

Common words ("the", "der", "les") stand all over running text. Each one found anchors a
signature: the chain of the next content words after it. Templates, menus and lists have few
such spots, so two documents share most of their signatures if they share prose. One content word
in eight, chosen by its hash, is an anchor too, so that lists have a fingerprint at all. A
fingerprint is a document's set of signatures; likeness is the Jaccard similarity of two sets.

Two ways to compare:

* given pairs, such as a document with its edit, get their exact likeness;
* a whole collection is joined with itself. Sets are partitioned by their length in such a way that two
  sets alike enough are in the same partition or in neighbouring ones. There they meet at their
  rarest signatures, are pruned by their lengths and compared exactly.

A text without anchors has the chains from its every word, one with fewer content words than a
chain needs has what there is. NULL and wordless texts have an empty fingerprint; two
empty ones are alike (1), an empty one and another are not (0). Texts are read whole, and a table without
documents gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread, text_of
from starload.llm.near_dedup import SIMILAR_PERCENT, links_between, place_in_blocks, rare_hashes, shared_hashes
from starload.llm.shingles import LETTERS, mix, text_bytes, word_hashes
from starload.operators.graph import connected_components
from starload.session import cut_lineage

# Frequent in prose, rare elsewhere: English, German, French and Spanish.
COMMON_WORDS = (
    "a", "an", "the", "is", "was", "of", "to", "and", "in", "that",
    "der", "die", "das", "ein", "eine", "ist", "war", "und", "zu", "nicht",
    "le", "la", "les", "un", "une", "est", "et", "des", "dans", "que",
    "el", "los", "las", "una", "es", "era", "de", "en", "y", "se",
)
ANCHOR_SHARE = 8
CHAIN_WORDS = 3

FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _common_hashes() -> np.ndarray:
    words = pa.array(COMMON_WORDS)
    return np.sort(word_hashes(*text_bytes(words), LETTERS)[0])


_COMMON = _common_hashes()
_FACTOR = mix(np.arange(1, CHAIN_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's signatures: distinct 32-bit hashes, ascending."""
    words, first = word_hashes(*text_bytes(texts), LETTERS)
    at = np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)
    common = _COMMON[at] == words
    out = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own, frequent = words[start:end], common[start:end]
        if not len(own):
            out.append(np.zeros(0, np.uint32))
            continue
        if frequent.all():
            frequent = np.zeros(len(own), bool)
        content = own[~frequent]
        anchor = frequent | (own % np.uint64(ANCHOR_SHARE) == 0)
        # The content words up to a spot say where its chain begins.
        spots = np.cumsum(~frequent)[anchor] if anchor.any() else np.arange(len(content))
        spots = np.unique(np.minimum(spots, max(0, len(content) - CHAIN_WORDS)))
        padded = np.append(content, np.zeros(CHAIN_WORDS, np.uint64))
        chains = np.zeros(len(spots), np.uint64)
        for k in range(CHAIN_WORDS):
            chains += padded[spots + k] * _FACTOR[k]
        out.append(np.unique((mix(chains) >> np.uint64(32)).astype(np.uint32)))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def written(signatures: np.ndarray) -> str:
    """A fingerprint as text: its hashes in ascending order, base64."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def read_fingerprint(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to documents, in place of a column of that name."""
    on_workers(docs.sparkSession)
    docs = docs.drop("fingerprint")
    at = docs.columns.index("text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).fill_null("")
            found = pa.array([written(s) for s in signature_sets(texts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(sign, docs.select("*", F.lit("").alias("fingerprint")).schema)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = [s.astype(np.int64) for s in signature_sets(batch["text"])]
        ends = np.cumsum([0, *map(len, signed)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signed) if signed else [], pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists], [*batch.schema.names[1:], "signatures"])


def length_partition(size: str) -> Column:
    """Number of a set's partition. Lengths of sets alike by ``SIMILAR_PERCENT`` differ by one at most."""
    return F.floor(F.log(F.col(size)) / -math.log(SIMILAR_PERCENT / 100))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_signatures, group_id``.

    Documents whose fingerprints are alike by ``SIMILAR_PERCENT`` or more are linked; ``group_id`` is the
    smallest ``doc_id`` that links lead to. Empty fingerprints are linked with nothing.
    """
    on_workers(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = spread(docs.select(text_of().alias("text"), "doc_id"))
    rows = cut_lineage(texts.mapInArrow(_signature_batches, f"doc_id {id_type}, signatures array<long>"))
    # Equal fingerprints are one set.
    sets = cut_lineage(
        rows.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("first_id"))
        .withColumns({"node": F.monotonically_increasing_id(), "size": F.size("signatures").cast("long")})
    )
    rare = rare_hashes(shared_hashes(sets, "signatures", 2**31 - 1))
    own = length_partition("size")
    by_length = rare.withColumn("near", F.explode(F.array(own, own + 1))).withColumn("token", F.xxhash64("near", "token")).drop("near")
    full = sets.select("node", F.col("signatures").alias("shingles"))
    links = cut_lineage(links_between(cut_lineage(place_in_blocks(by_length)), full))
    groups = cut_lineage(connected_components(sets.select("node"), links))
    named = sets.join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    return rows.join(named.join(smallest, "component").select("signatures", "group_id"), "signatures", "left").select(
        "doc_id", F.size("signatures").cast("long").alias("n_signatures"), F.coalesce("group_id", "doc_id").alias("group_id")
    )


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in ranges of ascending id, each followed by the first row of the next range.

    Returns ``part, borrowed, doc_id, text`` sorted within partitions; the last range borrows
    from the first. Only one id per range reaches the driver.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("at"))
    cuts = ids.approxQuantile("at", [k / parts for k in range(1, parts)], 0.1 / parts)
    # Ranges are numbered from 1: below the first split lies nothing.
    below = -sys.float_info.max
    splits = [-math.inf, below, *sorted(set(cuts)), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="at", outputCol="range")
    starts = sorted(r.at for r in ranges.transform(ids).groupBy("range").agg(F.min("at").alias("at")).collect())
    if not starts:
        return docs.select(F.lit(0).alias("part"), F.lit(False).alias("borrowed"), "doc_id", "text")
    ranges = Bucketizer(splits=[-math.inf, below, *starts[1:], math.inf], inputCol="at", outputCol="range")
    placed = ranges.transform(docs.withColumn("at", F.col("doc_id").cast("double")))
    own = F.col("range").cast("int") - 1
    first = F.col("at") == F.element_at(F.array(*map(F.lit, starts)), own + 1)
    before = F.pmod(own - 1, F.lit(len(starts)))
    here = F.struct(own.alias("part"), F.lit(False).alias("borrowed"))
    there = F.struct(before.alias("part"), F.lit(True).alias("borrowed"))
    copies = F.explode(F.when(first, F.array(here, there)).otherwise(F.array(here)))
    return (
        placed.select(copies.alias("to"), "doc_id", "text")
        .select("to.*", "doc_id", "text")
        .repartition("part")
        .sortWithinPartitions("part", "borrowed", "doc_id", "text")
    )


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in FINGERPRINTS.split(", ")]
    last: tuple | None = None  # the row that still waits for the next one
    for batch in batches:
        signed = signature_sets(batch["text"])
        rows = list(zip(*(batch[c].to_pylist() for c in ("part", "borrowed", "doc_id", "text")), signed, strict=True))
        rows = rows if last is None else [last, *rows]
        pairs = [(row, following) for row, following in zip(rows, rows[1:], strict=False) if not row[1]]
        last = rows[-1] if rows else None
        edited = []
        for (_, _, _, text, _), (_, _, _, following, _) in pairs:
            half = len(text) // 2
            edited.append(text[: len(text) - half] + following[:half])
        columns: list[list] = [[] for _ in names]
        for (row, following), text, own in zip(pairs, edited, signature_sets(pa.array(edited, pa.string())), strict=True):
            values = (
                row[2], len(row[3]), hashlib.sha256(text.encode()).hexdigest(), written(row[4]), written(own),
                likeness(row[4], own), likeness(row[4], following[4]),
            )
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, compare it with an edit of it and with the next document.

    The edit replaces the second half with the start of the next document by ``doc_id``; the
    first follows the last. Rows with equal ids follow each other in order of their text. A NULL
    ``doc_id`` comes first.
    """
    spark = docs.sparkSession
    on_workers(spark)
    lowest = F.lit(-(2**53))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), text_of().alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = in_order(texts, parts).mapInArrow(_compare_batches, FINGERPRINTS)
    return compared.withColumn("doc_id", F.nullif("doc_id", lowest))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
