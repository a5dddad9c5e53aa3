"""Removal of repeated passages, exact to the byte, with a distributed sparse suffix array.

A byte is removed if it lies in a 100-byte string that also starts earlier: in a document with a
smaller id, or earlier in the same one. All texts are judged as they came in.

Sorting a suffix for every byte would move the corpus a hundredfold. Instead, each 100-byte
string elects one *anchor*: the start of its 32-byte gram with the smallest hash. Equal strings
elect the same anchor, so only suffixes that start at anchors (one byte in 35) are needed:

1. Grams found once in the corpus are set aside. They are compared by short hashes; a rare
   false match only lets one suffix more go on.
2. The other suffixes, with the bytes before them, are range-partitioned by their grams. The
   splitters come from a bounded sample. They fall between different grams, so suffixes that could
   match never lie on two sides of a boundary, and those that only start alike can be spread.
3. Each bucket sorts its suffixes, and the bytes before them read backwards, by multikey
   quicksort: eight bytes at a time, going on only where a tie is left. Common prefixes of
   neighbours then tell which 100-byte strings around the anchors are equal, and all but the
   first are marked.

Exact copies of a whole document never enter the suffix sort. Suffixes repeated within one batch
of documents are settled there and one of them goes on, so a passage in a third of all documents
is a few rows, not a bucket of its own.

NULL texts count as empty. Texts under 100 bytes lose nothing, and very long ones are read whole. Rows
equal in id and text are one document and get the same result; of different texts under one id, the one
with the smaller CRC-32 comes first. Without documents there are no rows, and columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread, text_of
from starload.llm.shingles import _VALUE, _down, _up, mix, text_bytes
from starload.session import cut_lineage

LENGTH = 100
GRAM = 32
# Grams from which a string elects its anchor, and how far before an anchor a string can start.
CHOICES = LENGTH - GRAM + 1
BEFORE = CHOICES - 1
STRETCH = (1 << 20) - 256
BUCKETS_PER_PARTITION = 4
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 2_000

KEY = "doc_id long, tag long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    count = len(values) - width + 1
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:count], least[width - span : width - span + count])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of all anchors of the texts that start at ``offsets``."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    gram_values = _VALUE.copy()
    gram_values[ord("A") : ord("Z") + 1] = mix(np.arange(65, 91, dtype=np.uint64))  # case counts
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[at : at + STRETCH + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(gram_values[part] * _up[: len(part)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * _down[: len(part) - GRAM + 1])
        # The low bits carry the position: of equal grams the first one wins.
        low = np.uint64((1 << 20) - 1)
        marked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        elected = _sliding_min(marked, CHOICES)
        within = np.ones(len(elected), bool)
        for end in offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(part))] - at:
            within[max(0, end - LENGTH + 1) : end] = False
        place = (elected[within] & low).astype(np.int64)
        place = place[np.diff(place, prepend=-1) != 0]
        places.append(place + at)
        hashes.append(grams[place])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _anchor_batches(buckets: int):
    """Anchors of each batch by bucket of their gram hash, as columns packed in binary."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            place, grams = anchors(data, offsets)
            text = np.searchsorted(offsets, place, "right") - 1
            order = np.argsort(grams, kind="stable")
            fresh = np.ones(len(order), bool)
            fresh[1:] = grams[order][1:] != grams[order][:-1]
            again = np.zeros(len(order), bool)
            again[order] = ~fresh | np.append(~fresh[1:], False)
            first = np.zeros(len(order), bool)
            first[order] = fresh
            bucket = ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            # Repeated within this batch: known to go on. One of each still stands for the others.
            rows = [(int(bucket[again][0]), True, np.flatnonzero(again))] if again.any() else []
            by_bucket = np.argsort(np.where(first, bucket, buckets), kind="stable")
            ends = np.searchsorted(np.where(first, bucket, buckets)[by_bucket], np.arange(buckets + 1))
            rows += [
                (b, False, np.sort(by_bucket[ends[b] : ends[b + 1]])) for b in range(buckets) if ends[b] < ends[b + 1]
            ]
            ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
            packed = {
                "bucket": [b for b, _, _ in rows],
                "known": [known for _, known, _ in rows],
                "grams": [grams[i].astype("<u4").tobytes() for _, _, i in rows],
                "ids": [ids[text[i]].astype("<i8").tobytes() for _, _, i in rows],
                "tags": [tags[text[i]].astype("<u4").tobytes() for _, _, i in rows],
                "places": [(place[i] - offsets[text[i]]).astype("<i8").tobytes() for _, _, i in rows],
            }
            yield pa.RecordBatch.from_pydict(packed, PACKED_FIELDS)

    return find


PACKED = "bucket int, known boolean, grams binary, ids binary, tags binary, places binary"
PACKED_FIELDS = pa.schema(
    [("bucket", pa.int32()), ("known", pa.bool_())] + [(c, pa.binary()) for c in ("grams", "ids", "tags", "places")]
)


def _repeated(rows: pa.Table) -> pa.Table:
    """The anchors of a bucket whose gram is found more than once."""

    def column(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

    grams = column("grams", "<u4")
    sizes = [len(g) // 4 for g in rows["grams"].to_pylist()]
    known = np.repeat(rows["known"].to_numpy(), sizes)
    _, which, count = np.unique(grams[~known], return_inverse=True, return_counts=True)
    keep = known.copy()
    keep[~known] = count[which] > 1
    return pa.table(
        {
            "doc_id": column("ids", "<i8")[keep],
            "tag": column("tags", "<u4")[keep].astype(np.int64),
            "place": column("places", "<i8")[keep],
        }
    )


def leading(suffixes: np.ndarray) -> np.ndarray:
    """The gram that each row of bytes starts with, as one value that sorts like its bytes."""
    return np.ascontiguousarray(suffixes[:, :GRAM]).view(f"S{GRAM}")[:, 0]


def _surroundings(data: np.ndarray, start: int, end: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes before (read backwards) and after each anchor; zeros beyond the text."""
    padded = np.zeros(end - start + BEFORE + LENGTH, np.uint8)
    padded[BEFORE : BEFORE + end - start] = data[start:end]
    before = padded[places[:, None] + np.arange(BEFORE - 1, -1, -1)]
    after = padded[places[:, None] + np.arange(BEFORE, BEFORE + LENGTH)]
    return before, after


def _suffix_batches(splitters: np.ndarray):
    """For each anchor that goes on: its bucket, its surroundings and where it stands."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
            before, after, text, place = [], [], [], []
            for i, found in enumerate(batch["places"].to_pylist()):
                at = np.unique(np.array(found, np.int64))
                parts = _surroundings(data, offsets[i], offsets[i + 1], at)
                before.append(parts[0])
                after.append(parts[1])
                text.append(np.full(len(at), i))
                place.append(at)
            if not text:
                continue
            text, place = np.concatenate(text), np.concatenate(place)
            around = np.concatenate([np.concatenate(after), np.concatenate(before)], axis=1)
            size = (offsets[1:] - offsets[:-1])[text]
            room = np.minimum(place, BEFORE) * 256 + np.minimum(size - place, LENGTH)
            # Equal surroundings in this batch: the earliest stands for all, the others are settled.
            order = np.lexsort((place, tags[text], ids[text]))
            whole = np.ascontiguousarray(np.concatenate([around, room.astype("<u4").view(np.uint8).reshape(-1, 4)], 1))
            _, first = np.unique(whole[order].view(f"V{whole.shape[1]}")[:, 0], return_index=True)
            settled = np.ones(len(text), bool)
            settled[order[first]] = False
            bucket = np.searchsorted(splitters, leading(around), "right")
            bucket[settled] = place[settled] % (len(splitters) + 1)
            raw = around.tobytes()
            width = around.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket, pa.int32()),
                    pa.array(
                        [b"" if s else raw[i * width : (i + 1) * width] for i, s in enumerate(settled.tolist())], pa.binary()
                    ),
                    pa.array(room, pa.int64()),
                    pa.array(ids[text], pa.int64()),
                    pa.array(tags[text], pa.int64()),
                    pa.array(place, pa.int64()),
                ],
                ["bucket", "around", "room", "doc_id", "tag", "place"],
            )

    return cut


def multikey_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes; returns their order and each one's common prefix with the last.

    Eight bytes are one key. Rows are sorted by the first key, then runs of equal ones by the
    next, until no ties are left.
    """
    count, width = strings.shape
    padded = np.zeros((count, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    keys = padded.view(">u8").astype(np.uint64)
    order = np.arange(count)
    common = np.zeros(count, np.int64)
    run = np.zeros(count, np.int64)  # start of the run of rows still equal
    tied = np.arange(count)
    for k in range(keys.shape[1]):
        if not len(tied):
            break
        rows = order[tied]
        again = np.lexsort((keys[rows, k], run[tied]))
        order[tied] = rows = rows[again]
        key = keys[rows, k]
        joined = np.zeros(len(tied), bool)
        joined[1:] = run[tied][1:] == run[tied][:-1]
        differ = np.zeros(len(tied), np.uint64)
        differ[1:] = key[1:] ^ key[:-1]
        equal = joined & (differ == 0)
        ends = joined & ~equal
        # Equal leading bytes of two keys: whole zero bytes at the top of their difference.
        spread_ = differ[ends].astype(">u8").view(np.uint8).reshape(-1, 8)
        common[tied[ends]] = 8 * k + (spread_ != 0).argmax(axis=1)
        common[tied[equal]] = width
        start = np.where(equal, 0, tied)
        run[tied] = np.maximum.accumulate(start)
        tied = tied[equal | np.append(equal[1:], False)]
    return order, np.minimum(common, width)


def repeated_stretches(after: np.ndarray, before: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach before and after each anchor (0, 0: none repeats).

    Rows come in the order of the corpus. For each distance a string can start before its
    anchor, strings are equal if their parts on both sides are; all but the first are repeats.
    """
    count = len(after)
    far, near = np.full(count, -1), np.full(count, LENGTH)
    right, right_common = multikey_sort(after)
    left, left_common = multikey_sort(before)
    room_before, room_after = room // 256, room % 256
    right_class, left_class = np.empty(count, np.int64), np.empty(count, np.int64)
    for distance in range(BEFORE + 1):
        right_class[right] = np.cumsum(right_common < LENGTH - distance)
        left_class[left] = np.cumsum(left_common < distance)
        fits = np.flatnonzero((room_before >= distance) & (room_after >= LENGTH - distance))
        _, first = np.unique(right_class[fits] * (count + 1) + left_class[fits], return_index=True)
        repeat = np.ones(len(fits), bool)
        repeat[first] = False
        repeat = fits[repeat]
        far[repeat] = distance
        near[repeat] = np.minimum(near[repeat], distance)
    found = far >= 0
    return np.where(found, far, 0), np.where(found, LENGTH - near, 0)


def _match_bucket(rows: pa.Table) -> pa.Table:
    """Stretches of a bucket's documents that repeat earlier text."""
    rows = rows.sort_by([("doc_id", "ascending"), ("tag", "ascending"), ("place", "ascending")])
    place, room = rows["place"].to_numpy(), rows["room"].to_numpy()
    around = rows["around"].to_pylist()
    settled = np.array([not a for a in around], bool)
    whole = np.minimum(room // 256, BEFORE), room % 256
    fits = settled & (whole[0] + whole[1] >= LENGTH)
    far, near = np.where(fits, whole[0], 0), np.where(fits, whole[1], 0)
    if not settled.all():
        strings = np.frombuffer(b"".join(around), np.uint8).reshape(-1, LENGTH + BEFORE)
        far[~settled], near[~settled] = repeated_stretches(strings[:, :LENGTH], strings[:, LENGTH:], room[~settled])
    found = near > 0
    return pa.table(
        {
            "doc_id": rows["doc_id"].filter(pa.array(found)),
            "tag": rows["tag"].filter(pa.array(found)),
            "start": (place - far)[found],
            "end": (place + near)[found],
        }
    )


def choose_splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Grams that divide a sample of the anchors evenly."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    texts = docs.sample(share, seed=1).select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).toArrow()
    if not len(texts):
        return np.zeros(0, f"S{GRAM}")
    data, offsets = text_bytes(texts["text"].combine_chunks())
    place, _ = anchors(data, offsets)
    if not len(place):
        return np.zeros(0, f"S{GRAM}")
    grams = np.sort(leading(data[place[:, None] + np.arange(GRAM)]))
    return np.unique(grams[np.arange(1, buckets) * len(grams) // buckets])


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans put together where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, spans``: the byte ranges of each document that repeat earlier text.

    ``docs`` has ``doc_id, tag, text`` without NULLs; ``tag`` tells documents with equal ids apart.
    """
    spark = docs.sparkSession
    on_workers(spark)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = docs.select(
        "doc_id", "tag", F.octet_length("text").cast("long").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    )
    # Read back, so that the join can split a text with very many copies over tasks.
    firsts = cut_lineage(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )
    copies = cut_lineage(
        digests.where(F.col("size") >= LENGTH).join(firsts, "digest").where("doc_id > first").select("doc_id", "tag", "size").distinct()
    )
    places = (
        spread(docs).mapInArrow(_anchor_batches(buckets), PACKED)
        .groupBy("bucket").applyInArrow(_repeated, f"{KEY}, place long")
        .join(copies, ["doc_id", "tag"], "left_anti")
        .groupBy("doc_id", "tag").agg(F.collect_list("place").alias("places"))
    )
    splitters = choose_splitters(docs, buckets)
    suffixes = (
        docs.join(cut_lineage(places), ["doc_id", "tag"])
        .dropDuplicates(["doc_id", "tag"])  # repeated rows, which the join has brought together
        .mapInArrow(_suffix_batches(splitters), f"bucket int, around binary, room long, {KEY}, place long")
    )
    spans = suffixes.groupBy("bucket").applyInArrow(_match_bucket, f"{KEY}, start long, end long")
    whole = copies.select("doc_id", "tag", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    return spans.unionByName(whole).groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _removal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, counts, digests, kept = [], [], [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            raw = text.encode()
            ranges = merged(spans or [])
            at, parts = 0, []
            for start, end in ranges:
                parts.append(raw[at:start])
                at = end
            rest = b"".join([*parts, raw[at:]])
            sizes.append(len(raw))
            removed.append(len(raw) - len(rest))
            counts.append(len(ranges))
            digests.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``. ``kept`` holds the
    remaining bytes; a cut may fall inside a character. A NULL ``doc_id`` comes before all others.
    """
    lowest = F.lit(-(2**63))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"),
        F.crc32(text_of().cast("binary")).alias("tag"),
        text_of().alias("text"),
    )
    # Not cut here: finding the spans and removing them then share one shuffle of the texts.
    spans = repeated_spans(texts)
    cleaned = texts.join(spans, ["doc_id", "tag"], "left").mapInArrow(
        _removal_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return cleaned.withColumn("doc_id", F.nullif("doc_id", lowest))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of all ``documents``: sizes and digests."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
