"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starload.operators.graph import connected_components, star_edges
from starload.operators.latest import last_per_key
from starload.operators.ranking import dense_rank_within_groups, positions_within_groups, top_k_per_group


def test_last_per_key_nulls_lowest(spark):
    rows = [(1, None, "x"), (1, 5, "a"), (2, None, None), (2, None, "y"), (3, 1, "p")]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    got = {r.k: (r.v, r.s) for r in last_per_key(df, ["k"], ["v", "s"]).collect()}
    assert got == {1: (5, "a"), 2: (None, "y"), 3: (1, "p")}


def _skewed(spark, n=3000):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None, "c"])
        rows.append((i, g, float(rnd.randint(0, 50))))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_positions_within_groups_match_row_number(spark):
    df = _skewed(spark)
    got = positions_within_groups(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_dense_rank_matches_window(spark):
    df = _skewed(spark).union(spark.createDataFrame([(99999, "a", None)], "id long, g string, v double"))
    got = dense_rank_within_groups(df, ["g"], "v", True, "r")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.withColumn("r", F.when(F.col("v").isNotNull(), F.dense_rank().over(w)).cast("int"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_top_k_matches_window(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 7, F.xxhash64("id"), salts=5)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 7")
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(400))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(300, 399)]  # a long chain
    edges += [(0, k) for k in range(150, 200)]  # a hub
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_star_edges_link_groups(spark):
    rows = [("e1", 5), ("e1", 3), ("e1", 9), ("e2", 9), ("e2", 11), (None, 4), ("e3", None)]
    edges = star_edges(spark.createDataFrame(rows, "g string, n long"), "g", "n")
    assert sorted(tuple(r) for r in edges.collect()) == [(5, 3), (9, 3), (11, 9)]


def test_with_neighbor_matches_lag_and_lead(spark):
    from starload.operators.ranking import with_neighbor

    df = _skewed(spark)
    order = [F.col("v").asc(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("id").over(w).alias("n")).collect()
    prev = with_neighbor(df, ["g"], order, ["v"], -1, "prev_").select("id", "prev_v")
    nxt = with_neighbor(df, ["g"], order, ["id"], 1, "next_").select(F.col("id").alias("k"), "next_id")
    got = prev.join(nxt, prev["id"] == nxt["k"]).select("id", "prev_v", "next_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
