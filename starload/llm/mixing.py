"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. A document is repeated ``target / source size``
times on average: the whole part of that ratio is certain, the fraction is an inclusion
probability. Drawing those fractions independently would miss the targets, so the cube method
moves the probabilities of a few documents at a time along directions that change neither
the expected number of documents nor the expected number of words, until each is 0 or 1. At
most two documents per block stay undecided. They go through the same steps in fewer, merged
blocks, until a source has a single block whose last two are settled by what comes closest.

Blocks hold a few thousand documents of one source, so a source with a third of all rows is
worked on by as many tasks as it needs. The draw depends on ids and sizes only: reruns agree.

NULL or wordless texts have size 0 and are never taken more than others of their source. A
NULL source is a source of its own, in the last place.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.common import WORD, on_workers, read_table, text_of
from starload.operators.ranking import global_positions
from starload.session import cut_lineage

SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 4_000
EDGE = 1e-9


def fly(chances: list[float], sizes: list[float], draw: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by ``sizes``.

    Three undecided documents always leave one free direction. The step along it goes as far
    as the unit cube allows, forwards or backwards with the odds that keep every document's
    expected chance. At most two stay undecided.
    """
    chances = list(chances)
    open_ = []
    for i, chance in enumerate(chances):
        if not EDGE < chance < 1 - EDGE:
            chances[i] = float(round(chance))
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        step = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if step == (0, 0, 0):
            step = (1.0, -1.0, 0.0)
        forth = back = float("inf")
        for j, u in zip(open_, step, strict=True):
            if u > 0:
                forth, back = min(forth, (1 - chances[j]) / u), min(back, chances[j] / u)
            elif u < 0:
                forth, back = min(forth, chances[j] / -u), min(back, (1 - chances[j]) / -u)
        move = forth if draw.random() * (forth + back) < back else -back
        for j, u in zip(open_, step, strict=True):
            chances[j] += move * u
            if not EDGE < chances[j] < 1 - EDGE:
                chances[j] = float(round(chances[j]))
        open_ = [j for j in open_ if 0 < chances[j] < 1]
    return chances


def land(chances: list[float], sizes: list[float]) -> list[float]:
    """Settle the last undecided documents: the choice whose words come closest to expected.

    A very long document among them can leave a gap; single documents of the block then change
    sides as long as that narrows it.
    """
    chances = list(chances)
    open_ = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    wanted = sum(chances[i] * sizes[i] for i in open_)
    count = sum(chances[i] for i in open_)
    options = [[(pick >> k) & 1 for k in range(len(open_))] for pick in range(1 << len(open_))]
    best = min(
        options,
        key=lambda taken: (
            abs(sum(t * sizes[i] for t, i in zip(taken, open_, strict=True)) - wanted),
            abs(sum(taken) - count),
            taken,
        ),
    )
    for taken, i in zip(best, open_, strict=True):
        chances[i] = float(taken)
        wanted -= taken * sizes[i]
    taken, words = np.array(chances), np.array(sizes)
    while len(taken):
        gaps = np.abs(wanted - words * (1 - 2 * taken))
        i = int(gaps.argmin())
        if gaps[i] >= abs(wanted):
            break
        wanted -= words[i] * (1 - 2 * taken[i])
        taken[i] = 1 - taken[i]
    return taken.tolist()


def _settle(last: bool):
    def block(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("shuffled", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        sizes = rows["size"].to_numpy().astype(np.float64).tolist()
        draw = random.Random(f"{key[0].as_py()}/{key[1].as_py()}")
        chances = fly(rows["chance"].to_pylist(), sizes, draw)
        if last:
            chances = land(chances, sizes)
        at = rows.schema.get_field_index("chance")
        return rows.set_column(at, "chance", pa.array(chances, pa.float64()))

    return block


def balanced_sample(docs: DataFrame, most_in_source: int) -> DataFrame:
    """Settle ``chance`` (0 to 1) to 0 or 1 per row, balanced on rows and sizes by ``rank``.

    ``docs`` has ``rank`` (its source's number), ``doc_id``, ``size``, ``chance``; other
    columns are carried along. ``most_in_source`` is the largest number of rows of a source.
    """
    on_workers(docs.sparkSession)
    open_ = docs.withColumn("shuffled", F.xxhash64("doc_id", "size"))
    settled = None
    while True:
        blocks = most_in_source // BLOCK_DOCUMENTS + 1
        block = F.pmod(F.xxhash64("shuffled", F.lit(blocks)), F.lit(blocks))
        moved = cut_lineage(
            open_.withColumn("block", block)
            .groupBy("rank", "block")
            .applyInArrow(_settle(last=blocks == 1), open_.withColumn("block", block).schema)
            .drop("block")
        )
        done = moved.where("chance IN (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        if blocks == 1:
            return settled.drop("shuffled")
        open_ = moved.where("chance NOT IN (0, 1)")
        most_in_source = 2 * blocks


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, rank, source_size, documents, target`` from each source's size.

    Sources in order of code point, NULL last, have the weights 5, 2, 1 and again. They share
    all words by weight; none gets over three times its own size, and what that leaves goes
    to the others by weight. Only sums over all sources reach the driver.
    """
    ranked = cut_lineage(
        global_positions(sizes, [F.col("source").asc_nulls_last()], "rank").withColumn(
            "weight",
            F.element_at(
                F.array(*map(F.lit, SOURCE_WEIGHTS)),
                (F.col("rank") % len(SOURCE_WEIGHTS) + 1).cast("int"),
            ),
        )
    )
    most = F.col("source_size") * MOST_REPEATS
    share, before = 0.0, -1.0
    while share > before:
        full = most <= F.lit(share) * F.col("weight")
        words, filled, weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before = share
        if weight and words:
            share = (words - (filled or 0)) / weight
    return ranked.withColumn("target", F.least(most, F.lit(share) * F.col("weight")).cast("double")).drop("weight")


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document: how often the mix repeats it and its source's target.

    Returns ``doc_id, source, size, source_size, target, copies, taken``; ``taken`` counts the
    words of all copies.
    """
    sized = cut_lineage(
        docs.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"))
    )
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    targets = cut_lineage(source_targets(totals))
    most = targets.agg(F.max("documents")).first()[0] or 0
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.col("source").eqNullSafe(F.col("_source"))
    planned = (
        sized.join(targets.withColumnRenamed("source", "_source"), same)
        .withColumn("certain", F.floor(ratio))
        .withColumn("chance", ratio - F.floor(ratio))
        .drop("_source", "documents")
    )
    copies = F.col("certain") + F.col("chance").cast("long")
    return balanced_sample(planned, most).select(
        "doc_id", "source", "size", "source_size", "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: words taken of each, against its source's target."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix repeats them: each row as often as its copies say.

    Rows equal in id, source and size share one decision.
    """
    mix = (
        mix_sources(docs)
        .where("copies > 0")
        .groupBy("doc_id", "source", "size")
        .agg(F.max("copies").alias("_copies"))
        .select(
            F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"),
            F.col("size").alias("_size"), "_copies",
        )
    )
    size = F.regexp_count(text_of(), F.lit(WORD)).cast("long")
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (size == F.col("_size"))
    )
    taken = docs.join(mix, same)
    return taken.select(
        *[taken[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    ).drop("_copy")
