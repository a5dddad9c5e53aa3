"""Repeated passages against a scan of every 100-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starload.llm import repeats
from starload.llm.shingles import text_bytes

from tests.llm.conftest import ROWS


def scanned(rows):
    """``(doc_id, bytes, removed, runs, digest)`` per row; equal rows are one document."""
    seen, out = set(), {}
    for doc_id, text in sorted({(-(2**63) if i is None else i, t or "") for i, t, *_ in rows}):
        data = text.encode()
        covered = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                covered[start : start + 100] = True
            seen.add(string)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        out[doc_id, text] = (len(data), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest())
    return sorted(str((i, *out[-(2**63) if i is None else i, t or ""])) for i, t, *_ in rows)


def found(docs):
    rows = repeats.remove_repeats(docs).collect()
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    return sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)) for r in rows)


def test_odd_documents(odd_documents, no_documents):
    # Rows that share an id but not a text are ordered by neither; leave one of them out.
    rows = [row for row in ROWS if row[1] != "Another text under an id that is taken."]
    assert found(odd_documents.where("text IS NULL OR NOT startswith(text, 'Another')")) == scanned(rows)
    assert found(no_documents) == []


def test_repeated_rows_keep_what_is_nowhere_else(documents):
    alone = " ".join(f"alone{i}" for i in range(40))
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(1, f"{passage} first"), (2, alone), (2, alone), (3, f"{alone[:90]} {passage}"), (3, f"{alone[:90]} {passage}")]
    assert found(documents(rows)) == scanned(rows)
    assert found(documents(rows).repartition(5)) == scanned(rows)


def test_passages_of_all_lengths_and_places(documents):
    draw = random.Random(8)

    def word():
        return "".join(draw.choices("abcdeé", k=draw.randint(1, 9)))

    passages = [" ".join(word() for _ in range(draw.randint(15, 60))) for _ in range(6)]
    rows = []
    for doc_id in range(80):
        parts = [" ".join(word() for _ in range(draw.randint(0, 40))) for _ in range(4)]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            parts.insert(draw.randint(0, 4), passage[draw.randint(0, 60) : len(passage) - draw.randint(0, 60)])
        rows.append((doc_id, " ".join(parts)))
    rows += [(100, "ab" * 300), (101, "x" + "ab" * 120), (102, "y" * 99), (103, "y" * 100), (104, "y" * 250)]
    assert found(documents(rows)) == scanned(rows)


def test_suffixes_that_start_alike_are_spread(documents):
    draw = random.Random(4)
    docs = documents([(i, "".join(f"{draw.randrange(10**6):032d}" for _ in range(40))) for i in range(60)])
    data, offsets = text_bytes(docs.select("text").toArrow()["text"].combine_chunks())
    place, _ = repeats.anchors(data, offsets)
    grams = repeats.leading(data[place[:, None] + np.arange(repeats.GRAM)])
    assert sum(g.startswith(b"0" * 8) for g in grams.tolist()) > len(grams) / 3
    buckets = np.bincount(np.searchsorted(repeats.choose_splitters(docs, 16), grams, "right"))
    assert len(buckets) == 16 and buckets.max() < len(grams) / 8


def test_multikey_sort():
    draw = np.random.default_rng(3)
    strings = draw.integers(0, 2, (400, 21)).astype(np.uint8)
    strings[200:] = strings[:200]
    order, common = repeats.multikey_sort(strings)
    rows = [bytes(strings[i]) for i in order]
    assert rows == sorted(rows)
    for k in range(1, len(rows)):
        exact = next((i for i in range(21) if rows[k][i] != rows[k - 1][i]), 21)
        assert common[k] == exact
