"""Spot signatures: edited texts, neighbours and likeness."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from starload.llm import spot_signatures as spots

from tests.llm.conftest import PROSE, ROWS, edited


def test_prose_is_told_from_other_prose():
    other = "Der Wagen ist in der Nacht durch die Stadt gefahren und das Licht war aus"
    sets = spots.signature_sets(pa.array([PROSE, edited(PROSE, 20, "herring"), PROSE.upper(), other, "", "one"]))
    assert spots.likeness(sets[0], sets[1]) > 0.7
    assert spots.likeness(sets[0], sets[2]) == 1
    assert spots.likeness(sets[0], sets[3]) == 0
    assert spots.likeness(sets[4], sets[4]) == 1 and spots.likeness(sets[4], sets[5]) == 0
    assert (spots.read_fingerprint(spots.written(sets[0])) == sets[0]).all()


def test_groups_equal_comparing_every_pair(documents, odd_documents, no_documents):
    draw = np.random.default_rng(5)
    words = [f"{c}{i}" for i in range(40) for c in "xyz"] + ["the", "of", "and"] * 20
    # Made-up texts of all lengths, and versions of each with a few words changed.
    texts = [list(draw.choice(words, draw.integers(5, 300))) for _ in range(40)]
    for text in texts[:40]:
        for changes in (1, 2, 4, 8):
            version = list(text)
            for at in draw.integers(0, len(text), changes):
                version[at] = f"new{draw.integers(1000)}"
            texts.append(version)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = spots.signature_sets(pa.array([t for _, t in rows]))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a) and spots.likeness(a, b) >= 0.8 and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    assert 60 < len(set(group)) < 190
    assert {r.doc_id: r.group_id for r in spots.similar_documents(documents(rows)).collect()} == dict(enumerate(group))
    assert spots.similar_documents(no_documents).count() == 0
    assert spots.similar_documents(odd_documents).count() == odd_documents.count()


def test_likeness_is_exact():
    assert spots.likeness(np.arange(30, dtype=np.uint32), np.arange(1, dtype=np.uint32)) == 1 / 30


def test_edits_take_from_the_next_document(odd_documents, no_documents):
    got = spots.compare_with_edits(odd_documents.repartition(3)).collect()
    ordered = sorted(((i is not None, i or 0), text or "", i) for i, text, *_ in ROWS)
    expected = []
    for k, (_, text, doc_id) in enumerate(ordered):
        following = ordered[(k + 1) % len(ordered)][1]
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        expected.append(str((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest())))
    assert sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in got) == sorted(expected)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert spots.compare_with_edits(no_documents).count() == 0


def test_fingerprints_of_equal_texts_are_equal(odd_documents):
    got = spots.fingerprints(odd_documents).where("doc_id IN (1, 3, 9)").collect()
    assert len({r.fingerprint for r in got if r.text and r.text.lower() == PROSE.lower()}) == 1


def test_one_document_follows_itself(documents):
    (row,) = spots.compare_with_edits(documents([(5, "abcd")])).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
