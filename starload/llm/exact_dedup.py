"""Exact deduplication against an already published collection.

The digests of the published (historical) texts are indexed by minimal perfect hash
functions, one per bucket of digests. Slot ``i`` of a bucket holds the full 32-byte digest
and the locator of the row that stays for it, so a lookup costs a few bit tests and one byte
comparison. Incoming texts found in the index are repeats of published ones; the others
are grouped among themselves.

Buckets hold some 20,000 digests whatever the size of the collection, their number grows
instead. Copies are combined before anything is shuffled, so a text holding a third of all
rows is one entry per map task.

NULL texts count as empty, and all empty texts are equal. A NULL ``doc_id`` ranks lowest.
Rows equal in text and ``doc_id`` are separate rows of which one stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, text_of
from starload.session import cut_lineage

BUCKET_DIGESTS = 20_000
BITS_PER_DIGEST = 2
NO_ID = -(2**63)

INDEX_SCHEMA = "bucket int, level_bits array<int>, bits binary, digests binary, winners binary, copies binary"
GROUP_SCHEMA = "digest binary, keep_id long, keep_row long, copies long, historical boolean"


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit position of each digest (rows of four 64-bit words) on one level."""
    mixed = words[:, 0] + np.uint64(2 * level + 1) * words[:, 1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(size)).astype(np.int64)


def build_perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash over distinct digests (``n x 32`` bytes).

    On each level every remaining digest claims one bit; digests that are alone on theirs
    stay there and the others go on to the next level. A digest's slot is the number of set
    bits before its own. Returns the level sizes, all bits, and each digest's slot.
    """
    words = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
    left = np.arange(len(words))
    sizes: list[int] = []
    levels: list[np.ndarray] = []
    place = np.zeros(len(words), np.int64)
    start = 0
    while len(left):
        size = max(64, BITS_PER_DIGEST * len(left))
        at = _positions(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        place[left[settled]] = start + at[settled]
        left = left[~settled]
        sizes.append(size)
        levels.append(alone)
        start += size
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[place] if len(words) else place


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot each digest would have; -1 for those that meet no set bit.

    A digest outside the indexed set may land on a slot, so the caller compares the bytes.
    """
    words = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
    rank = np.cumsum(bits) - 1
    slots = np.full(len(words), -1, np.int64)
    left = np.arange(len(words))
    start = 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[left], level, size)
        hit = bits[at]
        slots[left[hit]] = rank[at[hit]]
        left = left[~hit]
        start += size
    return slots


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _index_bucket(key: tuple, rows: pa.Table) -> pa.Table:
    digests = _digest_rows(rows["digest"])
    sizes, bits, slots = build_perfect_hash(digests)
    order = np.argsort(slots)
    winners = np.column_stack([rows["top_id"].to_numpy(), rows["top_row"].to_numpy()])
    return pa.table(
        {
            "bucket": pa.array([key[0].as_py()], pa.int32()),
            "level_bits": pa.array([sizes], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "winners": pa.array([winners[order].astype("<i8").tobytes()], pa.binary()),
            "copies": pa.array([rows["copies"].to_numpy()[order].astype("<i8").tobytes()], pa.binary()),
        }
    )


def _match_bucket(incoming: pa.Table, index: pa.Table) -> pa.Table:
    """Merge a bucket's incoming digests into its index: repeats join their slot."""
    digests = _digest_rows(incoming["digest"])
    winners = np.column_stack([incoming["top_id"].to_numpy(), incoming["top_row"].to_numpy()])
    copies = incoming["copies"].to_numpy()
    historical = np.zeros(len(digests), bool)
    if index.num_rows:
        entry = index.to_pylist()[0]
        sizes = entry["level_bits"]
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8))[: sum(sizes)].astype(bool)
        known = np.frombuffer(entry["digests"], np.uint8).reshape(-1, 32)
        kept = np.frombuffer(entry["winners"], "<i8").reshape(-1, 2).copy()
        total = np.frombuffer(entry["copies"], "<i8").copy()
        slots = find_slots(digests, sizes, bits)
        same = slots >= 0
        same[same] = (known[slots[same]] == digests[same]).all(axis=1)
        at, new = slots[same], winners[same]
        later = (new[:, 0] > kept[at, 0]) | ((new[:, 0] == kept[at, 0]) & (new[:, 1] > kept[at, 1]))
        kept[at[later]] = new[later]
        total[at] += copies[same]
        digests = np.concatenate([known, digests[~same]])
        winners = np.concatenate([kept, winners[~same]])
        copies = np.concatenate([total, copies[~same]])
        historical = np.arange(len(digests)) < len(known)
    return pa.table(
        {
            "digest": pa.array([d.tobytes() for d in digests], pa.binary()),
            "keep_id": pa.array(winners[:, 0], pa.int64()),
            "keep_row": pa.array(winners[:, 1], pa.int64()),
            "copies": pa.array(copies, pa.int64()),
            "historical": pa.array(historical, pa.bool_()),
        }
    )


def _distinct_digests(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per digest with its copies and last row; copies are combined map-side."""
    return (
        rows.groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("top"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"),
            "digest",
            F.col("top.id").alias("top_id"),
            F.col("top.row").alias("top_row"),
            "copies",
        )
    )


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """The perfect-hash index of ``history`` (``digest, id, row``), one row per bucket."""
    distinct = _distinct_digests(history, buckets)
    return distinct.groupBy("bucket").applyInArrow(_index_bucket, INDEX_SCHEMA)


def match_index(incoming: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Every distinct digest of the index and of ``incoming`` with its winner and copies."""
    distinct = _distinct_digests(incoming, buckets)
    return (
        distinct.groupBy("bucket")
        .cogroup(index.groupBy("bucket"))
        .applyInArrow(_match_bucket, GROUP_SCHEMA)
    )


def exact_duplicates(docs: DataFrame, published: Column) -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    ``published`` marks the rows that form the historical index. Of equal texts the row with
    the largest ``doc_id`` stays, published or not. Returns ``doc_id, keep_id, group_size,
    kept, text_sha256, repeats_published``; the last is true for incoming rows whose text
    was already published.
    """
    on_workers(docs.sparkSession)
    rows = cut_lineage(
        docs.select(
            F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(text_of().cast("binary"), 256)).alias("digest"),
            F.coalesce(published, F.lit(False)).alias("published"),
        )
    )
    buckets = rows.count() // BUCKET_DIGESTS + 1
    index = build_index(rows.where("published"), buckets)
    groups = cut_lineage(match_index(rows.where("NOT published"), index, buckets))
    return rows.join(groups, "digest").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        (F.col("historical") & ~F.col("published")).alias("repeats_published"),
    )


def older_half(docs: DataFrame) -> Column:
    """Marks the documents in the lower half of the range of ids as already published."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= F.lit(0 if low is None else low + (high - low) // 2)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, its older half taken as published."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs, older_half(docs))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row for each distinct text, with all their columns."""
    keys = ["_kept_id", "_kept_digest"]
    kept = exact_duplicates(docs, older_half(docs)).where("kept").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias(keys[0]), F.unhex("text_sha256").alias(keys[1])
    )
    keyed = docs.withColumns(
        {
            keys[0]: F.coalesce("doc_id", F.lit(NO_ID)),
            keys[1]: F.unhex(F.sha2(text_of().cast("binary"), 256)),
        }
    )
    # Rows equal in id and text meet here; the join has already brought them together.
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
