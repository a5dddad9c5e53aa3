"""Approximate nearest neighbours by a robust-pruned directed graph (Vamana).

Vectors are dealt over shards of bounded size by their ids. Each shard gets a graph: a vector is
added by a greedy search for its surroundings in the graph built so far; of what the search finds, it
keeps edges to neighbours that point in different directions (a candidate goes if a kept
neighbour is several times nearer to it, see ``RELAX``), and its neighbours get an edge back, pruned
alike. A query runs a beam search through the graph of every shard, and the best of all shards are its
answer. Index and queries meet in groups of one shard and one block of queries, so that no task
holds more than that.

Nearness is the largest inner product. Inside the graph vectors get one more component that
makes all of them equally long, which turns it into a distance; the scores returned are computed
on the original vectors in double precision. Equal vectors are one node that knows their smallest ids, as
many as an answer can hold, so that copies neither crowd the graph nor hide each other.

NULL, zero and empty vectors and those with NULL or non-finite components take no part. Of rows
repeated under one id the smallest vector counts. Vectors of another length are compared among
themselves. Ties go to the smaller id. Without vectors or queries there are no rows, and columns other than the
two named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.common import on_workers, read_table
from starload.session import cut_lineage

NEAREST = 20
SHARD_VECTORS = 8192
QUERY_BLOCK = 8192

# Edges of a node, candidates kept while searching and nodes expanded at a time.
DEGREE, BUILD_BEAM, SEARCH_BEAM, EXPANDED = 32, 48, 80, 4
# How many times nearer to a candidate than the node itself a kept neighbour must be to rule it out.
# Edges that are still free are given by the laxer second value.
RELAX = 1.1, 1.5
ENTRIES = 32
# Vectors that search or join the graph together.
TOGETHER = 512

INDEX = "length int, shard int, node int, vector array<double>, ids array<long>, neighbours array<int>"


def _rows(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=kind).reshape(len(column), -1)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), kind))


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors with one more component, whose distances order the inner products."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(axis=1)
    last = np.sqrt(np.maximum(squares.max() - squares, 0))
    return (np.column_stack([scaled, last]) / np.sqrt(squares.max())).astype(np.float32)


def beam_search(
    points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest nodes met, nearest first, and their inner products.

    Missing ones are the number of points.
    """
    none, many = len(points), len(queries)
    seen = np.zeros((many, none + 1), bool)
    seen[:, none] = True
    beam = np.full((many, width), none)
    near = np.full((many, width), -np.inf, np.float32)
    done = np.ones((many, width), bool)
    rows, found = np.repeat(np.arange(many), len(entries)), np.tile(entries, many)
    while len(rows):
        seen[rows, found] = True
        # New nodes side by side, one row per query, then merged with the beam.
        counts = np.bincount(rows, minlength=many)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        new = np.full((many, counts.max()), none)
        score = np.full(new.shape, -np.inf, np.float32)
        new[rows, place] = found
        score[rows, place] = np.einsum("ij,ij->i", queries[rows], points[found])
        beam, near = np.hstack([beam, new]), np.hstack([near, score])
        done = np.hstack([done, new == none])
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        beam, near, done = (np.take_along_axis(x, best, 1) for x in (beam, near, done))
        # The nearest nodes not expanded yet.
        turn = ~done & (np.cumsum(~done, axis=1) <= EXPANDED)
        done |= turn
        rows, at = np.nonzero(turn)
        met = graph[beam[rows, at]]
        rows = np.repeat(rows, met.shape[1])
        fresh = ~seen[rows, met.ravel()]
        keys = np.unique(rows[fresh] * (none + 1) + met.ravel()[fresh])
        rows, found = np.divmod(keys, none + 1)
    return beam, near


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours in different directions for each node of ``own``.

    ``candidates`` has a row per node; ``len(points)`` stands for none.
    """
    none = len(points)
    padded = np.vstack([points, np.zeros((1, points.shape[1]), np.float32)])
    distance = 2 - 2 * np.einsum("ij,ikj->ik", points[own], padded[candidates])
    distance[(candidates == none) | (candidates == own[:, None])] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    vectors = padded[candidates]
    between = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)
    taken, every = ~np.isfinite(distance), np.arange(len(own))
    # How many times nearer a kept neighbour is to each candidate, squared.
    shade = np.zeros(distance.shape, np.float32)
    chosen, kept = np.full((len(own), DEGREE), none), np.zeros(len(own), int)
    for relax in RELAX:
        while True:
            open_ = ~taken & (shade < relax**2)
            first = open_.argmax(axis=1)
            rows = every[open_[every, first] & (kept < DEGREE)]
            if not len(rows):
                break
            first = first[rows]
            chosen[rows, kept[rows]] = candidates[rows, first]
            kept[rows] += 1
            taken[rows, first] = True
            shade[rows] = np.maximum(shade[rows], distance[rows] / np.maximum(between[rows, first], 1e-9))
    return chosen


def _add_edges_back(points: np.ndarray, graph: np.ndarray, new: np.ndarray) -> None:
    """An edge to each new node from the neighbours that it has chosen."""
    none = len(points)
    sources, targets = np.repeat(new, DEGREE), graph[new].ravel()
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    sources, targets = sources[targets != none], targets[targets != none]
    place = np.arange(len(targets)) - np.searchsorted(targets, targets)
    # A node that many have chosen takes them in turns, so that its candidates stay few.
    for turn in range(int(place.max(initial=-1)) // DEGREE + 1):
        now = place // DEGREE == turn
        nodes, row = np.unique(targets[now], return_inverse=True)
        candidates = np.full((len(nodes), 2 * DEGREE), none)
        candidates[:, :DEGREE] = graph[nodes]
        candidates[row, DEGREE + place[now] % DEGREE] = sources[now]
        for at in range(0, len(nodes), TOGETHER):
            part = slice(at, at + TOGETHER)
            graph[nodes[part]] = robust_prune(points, nodes[part], candidates[part])


def build_graph(points: np.ndarray) -> np.ndarray:
    """The neighbours of each point; ``len(points)`` stands for none. The first points are entries."""
    count = len(points)
    graph = np.full((count, DEGREE), count)
    at = min(count, ENTRIES)
    first = np.arange(at)
    graph[:at] = robust_prune(points, first, np.tile(first, (at, 1)))
    while at < count:
        new = np.arange(at, min(count, 2 * at, at + TOGETHER))
        met, _ = beam_search(points, graph, first, points[new], BUILD_BEAM)
        graph[new] = robust_prune(points, new, met)
        _add_edges_back(points, graph, new)
        at = new[-1] + 1
    return graph


def _index_shard(keep: int):
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        vectors, ids = _rows(rows["vector"], np.float64), np.asarray(rows["id"])
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
        node, ids = node.ravel(), ids[order]
        # Points enter the graph in an order that has nothing to do with their values.
        entering = np.random.default_rng(len(distinct)).permutation(len(distinct))
        by_node = np.argsort(node, kind="stable")
        copies = np.split(ids[by_node], np.cumsum(np.bincount(node))[:-1])
        graph = build_graph(equally_long(distinct[entering]))
        many = len(distinct)
        return pa.table(
            [
                pa.array([key[0].as_py()] * many, pa.int32()), pa.array([key[1].as_py()] * many, pa.int32()),
                pa.array(np.arange(many), pa.int32()), _lists(list(distinct[entering]), pa.float64()),
                _lists([copies[i][:keep] for i in entering], pa.int64()), _lists(list(graph), pa.int32()),
            ],
            names=["length", "shard", "node", "vector", "ids", "neighbours"],
        )

    return build


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id, vector, length``: the vectors of ``vec_id, embedding`` that can be compared."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .withColumn("length", F.size("vector"))
    )


def build_index(vectors: DataFrame, nearest: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The graphs of all shards, one row per distinct vector; see ``INDEX`` for the columns.

    ``vectors`` has ``vec_id, embedding``. An index serves searches for up to ``nearest`` neighbours and
    can be written and read again.
    """
    on_workers(vectors.sparkSession)
    usable = usable_vectors(vectors)
    shards = -(-usable.count() // shard_vectors) or 1
    placed = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return placed.groupBy("length", "shard").applyInArrow(_index_shard(nearest + 1), INDEX)


def _search_group(nearest: int):
    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        asking = np.asarray(rows["query"].is_valid())
        index, queries = rows.filter(~asking), rows.filter(asking)
        if not len(index) or not len(queries):
            return
        index = index.take(pa.array(np.argsort(np.asarray(index["node"]))))
        vectors, graph = _rows(index["vector"], np.float64), _rows(index["neighbours"], np.int64)
        ids = index["ids"].to_pylist()
        points = equally_long(vectors)
        asked, their = _rows(queries["vector"], np.float64), np.asarray(queries["query"])
        aimed = np.column_stack([asked / np.linalg.norm(asked, axis=1)[:, None], np.zeros(len(asked))]).astype(np.float32)
        for at in range(0, len(asked), TOGETHER):
            met, _ = beam_search(points, graph, np.arange(min(len(points), ENTRIES)), aimed[at : at + TOGETHER], max(SEARCH_BEAM, nearest + 1))
            row, place = np.nonzero(met < len(points))
            nodes = met[row, place]
            score = (asked[at + row] * vectors[nodes]).sum(axis=1)
            found = [
                (-s, i, q)
                for s, node, q in zip(score.tolist(), nodes.tolist(), their[at + row].tolist(), strict=True)
                for i in ids[node]
                if i != q
            ]
            found.sort(key=lambda f: (f[2], f))
            best, last, rank = [], None, 0
            for s, i, q in found:
                rank = rank + 1 if q == last else 1
                last = q
                if rank <= nearest:
                    best.append((q, i, -s))
            columns = zip(*best, strict=True) if best else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["query_id", "vec_id", "score"],
            )

    return lambda rows: pa.Table.from_batches(
        search(rows), pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    )


def search_index(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest indexed vectors of each of ``queries``.

    ``queries`` has ``vec_id, embedding``; a query's own id is never among its neighbours. ``index`` is
    read twice, so it should be stored.
    """
    on_workers(index.sparkSession)
    asked = usable_vectors(queries).groupBy("id", "length").agg(F.min("vector").alias("vector"))
    asked = asked.groupBy("id").agg(F.min(F.struct("vector", "length")).alias("q")).select("id", "q.*")
    blocks = -(-asked.count() // block) or 1
    shards = index.select("length", "shard").distinct()
    columns = ["length", "shard", "block", "node", "vector", "ids", "neighbours", "query"]
    placed = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .join(shards, "length")
        .withColumns({"node": F.lit(None).cast("int"), "ids": F.lit(None).cast("array<long>"), "neighbours": F.lit(None).cast("array<int>")})
        .withColumnRenamed("id", "query")
    )
    repeated = index.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "query": F.lit(None).cast("long")})
    found = (
        repeated.select(*columns).unionByName(placed.select(*columns))
        .groupBy("length", "shard", "block")
        .applyInArrow(_search_group(nearest), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = cut_lineage(build_index(vectors))
    return search_index(index, vectors.where(F.col("vec_id") % 20 == 0))
