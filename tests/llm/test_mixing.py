"""The balanced mix: targets, totals, limits and repeatability."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starload.llm import mixing


def test_fly_keeps_both_totals_and_leaves_at_most_two():
    draw = random.Random(4)
    sizes = [float(draw.randint(1, 500)) for _ in range(1_000)]
    chances = [draw.random() for _ in sizes]
    moved = mixing.fly(chances, sizes, random.Random(1))
    assert sum(0 < c < 1 for c in moved) <= 2
    assert sum(moved) == pytest.approx(sum(chances))
    assert sum(c * s for c, s in zip(moved, sizes)) == pytest.approx(sum(c * s for c, s in zip(chances, sizes)))


def test_every_document_keeps_its_chance():
    sizes = [1.0, 5.0, 5.0, 9.0, 2.0, 2.0, 7.0, 3.0]
    taken = [0.0] * len(sizes)
    for seed in range(4_000):
        moved = mixing.fly([0.3] * len(sizes), sizes, random.Random(seed))
        taken = [t + m for t, m in zip(taken, moved)]
    assert all(t / 4_000 == pytest.approx(0.3, abs=0.04) for t in taken)


def _targets(sizes):
    """The same sharing, one step at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in capped]
        share = (total - sum(capped.values())) / (sum(weight[s] for s in rest) or 1)
        over = [s for s in rest if share * weight[s] > 3 * sizes[s]]
        if not over:
            return capped | {s: share * weight[s] for s in rest}
        capped |= {s: 3 * sizes[s] for s in over}


def test_targets_and_takings(documents):
    draw = random.Random(2)
    rows = [
        (i, "w " * draw.randint(0, 60), "en", draw.choice(["a", "b", "b", "b", "b", "c", None, "é"]))
        for i in range(2_500)
    ]
    rows += [(9_000, "w " * 4, "en", "tiny"), (9_001, None, "en", "empty")]
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    got = mixing.mix_sources(documents(rows)).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
    expected = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert words == pytest.approx(expected[source], abs=5)


def test_reruns_agree_whatever_the_partitions(odd_documents, no_documents):
    first = sorted(map(str, mixing.mix_sources(odd_documents.repartition(1)).collect()))
    assert first == sorted(map(str, mixing.mix_sources(odd_documents.repartition(5)).collect()))
    mixed = mixing.apply_mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixing.apply_mix(no_documents).count() == 0


def test_many_blocks_settle(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 20)
    got = mixing.mix_sources(documents([(i, "w " * (i % 40), "en", "ab"[i % 2]) for i in range(1_200)])).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
