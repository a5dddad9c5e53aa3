"""The graph search against comparing every pair of vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from starload.llm.neighbours import build_index, nearest_vectors, search_index

SCHEMA = "vec_id long, embedding array<float>, score double, shard string"


def table(spark, vectors: dict | list):
    rows = vectors.items() if isinstance(vectors, dict) else vectors
    return spark.createDataFrame([(i, v, 1.0, "x") for i, v in rows], SCHEMA)


def exact(vectors: dict, queries: list, nearest: int) -> dict:
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids], np.float32).astype(float)
    found = {}
    for q in queries:
        scores = (rows * rows[ids.index(q)]).sum(axis=1)
        found[q] = sorted((-s, i) for s, i in zip(scores.tolist(), ids, strict=True) if i != q)[:nearest]
    return found


def answers(found) -> dict:
    result = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        of_query = result.setdefault(r.query_id, [])
        of_query.append((-r.score, r.vec_id))
        assert r.rank == len(of_query)
    return result


def test_recall_on_all_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    best = exact(vectors, [i for i in vectors if i % 20 == 0], 20)
    found = answers(nearest_vectors(spark, folder))
    assert found.keys() == best.keys() and all(len(f) == 20 for f in found.values())
    shared = [len({i for _, i in found[q]} & {i for _, i in best[q]}) / 20 for q in best]
    assert sum(shared) / len(shared) >= 0.97


def test_several_shards_and_blocks(spark):
    draw = np.random.default_rng(3)
    # Of different lengths, so that the largest inner product isn't the smallest angle.
    vectors = {i: (draw.normal(size=8) * draw.uniform(0.1, 5)).tolist() for i in range(900)}
    index = build_index(table(spark, vectors), 5, 200).cache()
    assert index.select("shard").distinct().count() == 5
    queries = list(range(0, 900, 3))
    found = answers(search_index(index, table(spark, {q: vectors[q] for q in queries}), 5, 100))
    best = exact(vectors, queries, 5)
    shared = [len({i for _, i in found[q]} & {i for _, i in best[q]}) / 5 for q in queries]
    assert sum(shared) / len(shared) >= 0.97


def test_copies_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = {i: [1.0, 0.5] for i in range(60)} | {100: [0.0, 2.0], 101: [2.0, 0.0], 102: [-1.0, 0.0]}
    odd = [(200, None), (201, []), (202, [0.0, 0.0]), (203, [1.0, None]), (204, [nan, 1.0]), (205, [inf, 1.0])]
    odd += [(None, [1.0, 1.0]), (300, [1.0, 2.0, 3.0]), (100, [0.0, 2.0]), (100, [5.0, 5.0])]
    vectors = table(spark, [*good.items(), *odd])
    index = build_index(vectors, 3).cache()
    found = answers(search_index(index, vectors, 3))
    assert found == exact(good, list(good), 3)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_hardly_any_vectors(spark, count):
    vectors = {i: [1.0, float(i)] for i in range(count)}
    rows = table(spark, vectors)
    assert answers(search_index(build_index(rows).cache(), rows)) == (exact(vectors, list(vectors), 20) if count > 1 else {})
