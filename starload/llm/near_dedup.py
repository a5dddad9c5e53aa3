"""Near duplicates: all documents whose word shingles have a Jaccard similarity of 0.8 or more.

The join works on distinct shingle sets, so copies cost one entry, and on a token-group matrix:

1. *Sketches.* Each set is represented by its smallest hashes. Of two sets this similar, the
   sketches share a certain number of hashes except with odds below one in 10^10 (sets smaller
   than a sketch are compared exactly). A short sketch of every set finds those without any
   partner, which go no further; the others get a longer one.
2. *Groups.* Hashes are ordered by how many sets have them. The rarest of each set are enough to
   meet every similar set in one. Each set joins the group of the most typical set that it meets
   there, so a text and all that was made from it form one group.
3. *Matrix.* Groups are divided into blocks of bounded size, and the matrix says which blocks have a
   set with which of the rarest hashes. A set visits the blocks whose row it shares a hash with.
4. *Verification.* Members and visitors of a block come together in one task. The overlap of a set
   with the union of the block's shingles bounds what it can share with any member; only where that
   reaches the least number, the block is opened and the set compared with every member, on complete
   sets. A block answers with a tree of links, never with pairs.

So a group of thousands of near copies costs one row for each set and block, and every link between two
texts counts. Very long texts are read whole. Without documents there are no rows, and columns other than
``doc_id`` and ``text`` are ignored by the join. NULL, empty and wordless texts have no shingles and no links. Rows with equal
ids are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table, spread, text_of
from starload.llm.shingles import shingle_sets
from starload.operators.graph import connected_components
from starload.session import cut_lineage

SIMILAR_PERCENT = 80
# Hashes in a sketch, and how many of them two similar sets share at least.
SHORT_SKETCH, SHORT_SHARED = 32, 8
LONG_SKETCH, LONG_SHARED = 1024, 717
# Shingles of a block's members, and of the visitors that they are compared with in one task.
BLOCK_SHINGLES, VISITOR_SHINGLES = 1 << 18, 1 << 20

FEATURES = "n_shingles long, digest long, digest2 long, sketch array<long>"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(values))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(batch.column(0)):
            sizes.append(len(shingles))
            odd = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            digests.append((shingles.sum(dtype=np.uint64), (odd ^ (odd >> np.uint64(32))).sum(dtype=np.uint64)))
            sketches.append(shingles[:SHORT_SKETCH])
        digest = np.array(digests, np.uint64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[1:], pa.array(sizes, pa.int64()),
                _signed(np.ascontiguousarray(digest[:, 0])), _signed(np.ascontiguousarray(digest[:, 1])),
                _lists(sketches),
            ],
            [*batch.schema.names[1:], "n_shingles", "digest", "digest2", "sketch"],
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the one time that they are shuffled."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = pa.array([compress(text.encode()) for text in batch.column(0).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([packed, *batch.columns[1:]], ["packed", *batch.schema.names[1:]])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and the complete shingle set of each packed text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), 256):
            part = batch.slice(at, 256)
            texts = pa.array([unpack(packed).decode() for packed in part.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part["node"], _lists(list(shingle_sets(texts)))], ["node", "shingles"])


def shared_hashes(sets: DataFrame, sketch: str, shared: int) -> DataFrame:
    """``node, size, least, tokens``: each set's hashes found in other sketches too, rarest first.

    Only sets with at least ``least`` of them, which they share with every similar set.
    ``sets`` has ``node, size`` and the array ``sketch``.
    """
    tokens = sets.select("node", F.explode(sketch).alias("token"))
    frequent = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    found = (
        tokens.join(frequent, "token")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("t"))
    )
    least = F.least(F.lit(shared), F.ceil(F.col("size") * SIMILAR_PERCENT / 100)).cast("int")
    return (
        found.join(sets.select("node", "size", least.alias("least")), "node")
        .where(F.size("t") >= F.col("least"))
        .select("node", "size", "least", F.col("t.token").alias("tokens"))
    )


def rare_hashes(sketches: DataFrame) -> DataFrame:
    """``node, size, common, token``: the rarest hashes, at one of which all similar sets meet.

    ``common`` is the number of a set's hashes that other sketches have too, for sets longer than
    a sketch their size.
    """
    rarest = F.slice("tokens", F.lit(1), F.size("tokens") - F.col("least") + 1)
    common = F.when(F.col("size") <= LONG_SKETCH, F.size("tokens").cast("long")).otherwise(F.col("size").cast("long"))
    return sketches.select("node", "size", common.alias("common"), F.explode(rarest).alias("token"))


def place_in_blocks(prefixes: DataFrame) -> DataFrame:
    """The rows of ``prefixes`` with the ``leader`` and ``block`` of their set.

    The leader is the most typical set met. Edits make hashes that no other set has; the text that many
    copies were made from has the fewest of them.
    """
    own = (1 - F.col("common") / F.col("size")).alias("own")
    firsts = cut_lineage(prefixes.groupBy("token").agg(F.min(F.struct(own, "node")).alias("first")))
    led = cut_lineage(
        prefixes.join(firsts, "token").groupBy("node", "size").agg(F.min("first")["node"].alias("leader"))
    )
    blocks = cut_lineage(led.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    return prefixes.join(led.join(blocks, "leader").select("node", "leader", block), "node")


def _visits(placed: DataFrame) -> DataFrame:
    """``leader, block, node, size``: the blocks in which a set may find similar ones, its own left out.

    Of two blocks only one is visited from the other.
    """
    matrix = cut_lineage(
        placed.groupBy("token", "leader", "block").agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest"), F.max("common").alias("most")
        )
    )
    sets = placed.select("token", "node", "size", "common", F.struct("leader", "block").alias("home"))
    fitting = F.greatest("smallest", F.least("size", "largest"))
    # What a set shares with one longer than a sketch may lie beyond that sketch, so there only the
    # sizes count.
    enough = (F.greatest("size", "largest") > LONG_SKETCH) | (
        (100 + SIMILAR_PERCENT) * F.least("common", "most") >= SIMILAR_PERCENT * (F.col("size") + F.col("smallest"))
    )
    return (
        sets.join(matrix, "token")
        .where(F.col("home") < F.struct("leader", "block"))
        .where((100 * F.least("size", fitting) >= SIMILAR_PERCENT * F.greatest("size", fitting)) & enough)
        .select("leader", "block", "node", "size")
        .distinct()
    )


def _block_links(rows: pa.Table) -> pa.Table:
    """Links ``src, dst`` that connect the similar sets of a block and its visitors, as trees."""
    rows = rows.sort_by([("member", "descending"), ("node", "ascending")])
    nodes, members = np.asarray(rows["node"]), int(np.count_nonzero(rows["member"]))
    shingles = rows["shingles"].combine_chunks()
    ends = np.asarray(shingles.offsets)
    values = np.asarray(shingles.values)[: ends[-1]]
    sizes = np.diff(ends)
    least = -(-sizes * SIMILAR_PERCENT // 100)
    inside = values[ends[0] : ends[members]]
    order = np.argsort(inside, kind="stable")
    union, owner = inside[order], np.repeat(np.arange(members), sizes[:members])[order]
    group = np.arange(len(nodes))
    for at in range(len(nodes)):
        own = values[ends[at] : ends[at + 1]]
        first, last = np.searchsorted(union, own), np.searchsorted(union, own, "right")
        found = last - first
        # A member's shingles are in the union anyway: only those of others count.
        if np.count_nonzero(found > (at < members)) < least[at]:
            continue
        places = np.repeat(last - np.cumsum(found), found) + np.arange(found.sum())
        shared = np.bincount(owner[places], minlength=members)
        alike = 100 * shared >= SIMILAR_PERCENT * (sizes[at] + sizes[:members] - shared)
        joined = np.unique(np.append(group[:members][alike], group[at]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    linked = group != np.arange(len(nodes))
    return pa.table([pa.array(nodes[linked]), pa.array(nodes[group[linked]])], names=["src", "dst"])


def links_between(placed: DataFrame, full: DataFrame) -> DataFrame:
    """Links ``src, dst`` that connect all similar sets."""
    block = ["leader", "block"]
    members = placed.select(*block, "node", "size").distinct().withColumn("member", F.lit(True))
    present = cut_lineage(members.unionByName(_visits(placed).withColumn("member", F.lit(False))))
    # A block with many visitors is compared with them part by part.
    traffic = cut_lineage(
        present.groupBy(*block)
        .agg(F.count(F.lit(1)).alias("sets"), F.sum(F.when(~F.col("member"), F.col("size"))).alias("visiting"))
        .where("sets > 1")
        .select(*block, F.greatest(F.ceil(F.col("visiting") / VISITOR_SHINGLES), F.lit(1)).cast("int").alias("parts"))
    )
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    one = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = present.join(traffic, block).select(*block, "node", "member", F.explode(F.when(F.col("member"), every).otherwise(one)).alias("part"))
    return dealt.join(full, "node").groupBy(*block, "part").applyInArrow(_block_links, "src long, dst long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, text_hash``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included;
    ``text_hash`` tells rows with equal ids apart.
    """
    on_workers(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keys = ["doc_id", F.xxhash64(text_of()).alias("text_hash")]
    texts = spread(docs.select("doc_id", "text")).select(text_of().alias("text"), *keys)
    rows = cut_lineage(texts.mapInArrow(_sketch_batches, f"doc_id {id_type}, text_hash long, {FEATURES}"))
    same_set = ["n_shingles", "digest", "digest2"]
    sets = cut_lineage(
        rows.where("n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("of"), F.first("sketch").alias("sketch"))
        .withColumns({"node": F.monotonically_increasing_id(), "size": F.col("n_shingles")})
    )
    possible = shared_hashes(sets, "sketch", SHORT_SHARED).select("node")
    # Ids are joined by their hashes, which a NULL has too.
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    chosen = cut_lineage(sets.join(possible, "node").select("node", "of.*").select("node", id_hash, "text_hash"))
    full = cut_lineage(
        texts.select("text", id_hash, "text_hash")
        .mapInArrow(_pack_batches, "packed binary, id_hash long, text_hash long")
        .join(chosen, ["id_hash", "text_hash"])
        .dropDuplicates(["id_hash", "text_hash"])  # repeated rows, which the join has brought together
        .select("packed", "node")
        .mapInArrow(_set_batches, "node long, shingles array<long>")
    )
    long = full.select("node", F.size("shingles").alias("size"), F.slice("shingles", 1, LONG_SKETCH).alias("sketch"))
    sketches = cut_lineage(shared_hashes(long, "sketch", LONG_SHARED))
    links = cut_lineage(links_between(cut_lineage(place_in_blocks(rare_hashes(sketches))), full))
    groups = cut_lineage(connected_components(sketches.select("node"), links))

    labelled = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.select(*same_set, "component").join(smallest, "component").drop("component")
    return rows.join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    grouped = near_duplicates(docs)
    kept = grouped.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("text_hash")).alias("_empty")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("kept")
    )
    keys = ["_kept_id", "_kept_hash"]
    lowest = F.lit(-(2**63))
    kept = kept.select(F.coalesce("kept.doc_id", lowest).alias(keys[0]), F.col("kept.text_hash").alias(keys[1]))
    keyed = docs.withColumns({keys[0]: F.coalesce("doc_id", lowest), keys[1]: F.xxhash64(text_of())})
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
