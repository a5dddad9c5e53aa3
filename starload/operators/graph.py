"""Connected components of large graphs with DataFrame joins and aggregates.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds. Each round is a
grouped ``min`` (map-side combined, so a hub node with millions of edges is reduced in
parallel) and a join back onto the edges. Every round's edge table is checkpointed to the
shared folder so lineage stays short and a lost executor costs one round.

Groups that must be linked (every contact sharing an email, every contact of a company)
are turned into *star* edges to the group's smallest member, never into all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import cut_lineage

MAX_ROUNDS = 100


def _settled(per_key: DataFrame) -> DataFrame:
    """Materialise one row per key before it is joined back to all rows.

    A join straight on the aggregate would keep its partitioning by key, and a hub's rows could
    not be split over tasks. Read back, both sides are shuffled for the join alone, which
    adaptive execution splits where a key is hot.
    """
    return cut_lineage(per_key)


def star_edges(membership: DataFrame, group: str, node: str) -> DataFrame:
    """Edges ``src, dst`` linking each member of a group to the group's smallest member."""
    members = membership.select(group, node).where(
        F.col(group).isNotNull() & F.col(node).isNotNull()
    ).distinct()
    hubs = _settled(members.groupBy(group).agg(F.min(node).alias("_hub")))
    return (
        members.join(hubs, group)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self-loops and duplicates removed."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = _settled(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )
    return _normalise(out)


def _small_star(e: DataFrame) -> DataFrame:
    # Each node u receives its neighbours v <= u (stored as hi=u, lo=v).
    mins = _settled(e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m")))
    linked = e.join(mins, e["hi"] == mins["u"]).select(
        F.col("lo").alias("src"), F.col("m").alias("dst")
    )
    hubs = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _normalise(linked.unionByName(hubs))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node's component, named by its smallest node.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst``. Isolated nodes are their own
    component. Node values must be orderable and non-NULL.
    """
    e = cut_lineage(_normalise(edges))
    size = e.count()
    for _ in range(MAX_ROUNDS):
        nxt = cut_lineage(_small_star(_large_star(e)))
        nxt_size = nxt.count()
        if nxt_size == size and nxt.exceptAll(e).isEmpty():
            e = nxt
            break
        e, size = nxt, nxt_size
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    # Converged edges form stars (leaf -> component minimum).
    labels = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
