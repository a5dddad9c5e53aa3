"""How quality filters interact: what each removes, in whatever order the filters run.

A document is described by the set of filters that it fails. The sets of filters already applied
form a lattice, and every order of the filters is a path through it, from the empty set to the
full one. An edge (these filters were applied, this one comes next) removes the same documents in
every order that takes it. So the documents are counted once per set of failed filters, each edge
once, and the rest is arithmetic on the lattice:

* paths are counted forwards from the empty set and backwards from the full one; their product is
  the number of orders that take an edge, and weights its removals in the Shapley total;
* the steps of each order are read from the same edges.

NULL texts are empty. A document without a label is neither good nor toxic. Very long texts are
read whole. Of equal texts the one with the smallest ``doc_id`` is the original (a NULL id comes
first; rows repeated under one id are ordered by their part and labels). Tables without documents
give no rows. Columns other than the ones named are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.common import read_table, text_of
from starload.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_failures() -> dict[str, Column]:
    """The filters that judge a text by itself, as the condition for failing.

    They read the columns ``text`` and ``words``.
    """
    return {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


COPY_FILTER = "E"


def _bits(conditions: list[Column]) -> Column:
    return reduce(Column.bitwiseOR, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)])


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents by the set of filters that they fail.

    Bit ``i`` of ``failed`` stands for the ``i``-th filter of ``failures``, the last bit for
    being a copy of an earlier document. ``part`` is the language, empty if NULL.
    """
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE_SPACE}]+"))
    judged = (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_of().alias("text"))
        .withColumn("words", words)
        .select("doc_id", "part", _bits(list(failures.values())).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["part", "failed", "good", "toxic"]
    rows = cut_lineage(judged.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # Every document counts as a copy, then the first of each text is moved to the originals. Both
    # aggregates combine before the shuffle, so a text with many copies is no burden.
    copy = 1 << len(failures)
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *kinds)).alias("first")).select("first.*")
    originals = first.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    counted = (
        rows.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n")).withColumn("failed", F.col("failed") + copy)
        .unionByName(originals)
        .unionByName(originals.withColumns({"failed": F.col("failed") + copy, "n": -F.col("n")}))
    )
    return counted.groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def count_paths(filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters (a bit mask), the orders leading to it and those going on from it."""
    full = (1 << filters) - 1
    steps = [[state | 1 << f for f in range(filters) if not state >> f & 1] for state in range(full + 1)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for after in steps[state]:
            reaching[after] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[after] for after in steps[state])
    return reaching, leaving


def edge_counts(counts: DataFrame, filters: int) -> DataFrame:
    """What happens on each edge of the lattice: one row per ``part, before, filter``.

    ``before`` is the set of filters applied so far, ``filter`` the number of the next one, and
    ``shapley`` its removals summed over all orders, at whatever step they come.
    """
    before, bit = F.col("before"), F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails, reached = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(before) == 0

    def total(column: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    edges = (
        counts.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(filters - 1))))
        .where(before.bitwiseAND(bit) == 0)
        .groupBy("part", "before", "filter")
        .agg(
            total("docs", reached & ~fails).alias("kept"),
            total("docs", reached & fails).alias("removed"),
            total("docs", ~reached & fails).alias("redundant"),
            total("docs", F.col("failed") == bit).alias("unique_fails"),
            total("good", reached & fails).alias("good_lost"),
            total("toxic", reached & fails).alias("toxic_lost"),
        )
    )
    reaching, leaving = (F.array(*map(F.lit, paths)) for paths in count_paths(filters))
    orders = F.get(reaching, before) * F.get(leaving, before.bitwiseOR(bit))
    everywhere = Window.partitionBy("part", "filter")
    return edges.withColumn("shapley", F.sum(F.col("removed") * orders).over(everywhere))


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``: what that filter does at that step.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``. ``kept`` is what
    passes this step, ``removed`` what it takes out, ``redundant`` what fails the filter but is
    gone already, ``unique_fails`` what no other filter finds; ``good_lost`` and ``toxic_lost`` are the
    labelled documents among the removed.
    """
    failures = text_failures() if failures is None else failures
    names = [*failures, COPY_FILTER]
    edges = edge_counts(failure_counts(docs, labels, failures), len(names))
    steps = [
        ("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
        for order in permutations(range(len(names)))
        for step, f in enumerate(order)
    ]
    # A fixed table: its size depends on the number of filters alone.
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return edges.join(F.broadcast(orders), ["before", "filter"]).select("part", "filter_order", "step", *measures)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all ``documents`` and their ``labels``."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
