"""Ranking within groups without putting a whole group on one task.

A window ``partitionBy(group)`` sends every row of a group to one task, which stalls when
one category holds a third of the rows. These operators avoid that:

* :func:`positions_within_groups` sorts globally (range partitioning spreads a hot group
  over many tasks), numbers rows with ``monotonically_increasing_id`` and converts the ids
  to positions using per-partition counts (one row per partition) and each group's first
  position (one row per group).
* :func:`top_k_per_group` keeps the first ``k`` rows per group in two steps: a local top-k
  per (group, salt) bucket, then a final top-k over at most ``k * salts`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import cut_lineage

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "_gpos") -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (no ties) for the positions to be repeatable.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Count and numbering must see the same sampled bounds and row order.
    ordered = cut_lineage(ordered)
    part = F.shiftrightunsigned(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    # One row per partition: a bounded broadcast.
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(pos_col, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
        .drop("_mid", "_part", "_off")
    )


def positions_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], pos_col: str = "position"
) -> DataFrame:
    """Add ``pos_col``: 0-based row number within each group under ``order`` (a total order).

    NULL group values form their own group.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    numbered = global_positions(df, [*keys, *order])
    starts = numbered.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
    starts = starts.select(
        *[F.col(g).alias(f"_s{i}") for i, g in enumerate(groups)], "_start"
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_s{i}")) for i, g in enumerate(groups)]
    joined = numbered.join(starts, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_gpos") - F.col("_start")).alias(pos_col)
    )


def dense_rank_within_groups(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = True, rank_col: str = "rank"
) -> DataFrame:
    """Add ``rank_col``: dense rank (1-based) of ``value`` within each group; NULL value -> NULL.

    Ranks are computed over the distinct (group, value) pairs and joined back on them.
    """
    pairs = df.select(*groups, value).where(F.col(value).isNotNull()).distinct()
    v = F.col(value).desc() if descending else F.col(value).asc()
    ranked = positions_within_groups(pairs, groups, [v], "_dr").select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col(value).alias("_v"),
        (F.col("_dr") + 1).cast("int").alias(rank_col),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    cond.append(F.col(value) == F.col("_v"))
    return df.join(ranked, cond, "left").select(*df.columns, rank_col)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    salts: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """First ``k`` rows per group under ``order`` (a total order), with 1-based ``rank_col``.

    ``salt_of`` is a column spreading a group's rows over ``salts`` buckets (a hash of a
    unique id); each bucket keeps its own top ``k`` first, so a hot group's rows are cut
    down in parallel before the final per-group ranking.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        pre.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )


def with_neighbor(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    offset: int = -1,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><col>`` from the row ``offset`` places away within the same group.

    ``offset=-1`` is the previous row (like ``lag``), ``+1`` the next (like ``lead``);
    values are NULL when that row is in another group or does not exist, and
    ``<prefix>exists`` tells the two apart. Rows are numbered by one global sort and
    neighbours are found by joining on the row number, a unique key, so a group holding
    most of the rows is still spread evenly over the tasks. ``order`` must be a total order.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    numbered = global_positions(df, [*keys, *order], "_gpos")
    shifted = numbered.select(
        (F.col("_gpos") - F.lit(offset)).alias("_gpos"),
        *[F.col(g).alias(f"_ng{i}") for i, g in enumerate(groups)],
        *[F.col(c).alias(f"_nc{i}") for i, c in enumerate(columns)],
        F.lit(True).alias("_nx"),
    )
    joined = numbered.join(shifted, "_gpos", "left")
    same = F.coalesce(F.col("_nx"), F.lit(False))
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_ng{i}"))
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"_nc{i}")).alias(f"{prefix}{c}") for i, c in enumerate(columns)],
        same.alias(f"{prefix}exists"),
    )
