"""Exact deduplication against direct grouping, and the perfect hash on its own."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from starload.llm.exact_dedup import build_perfect_hash, drop_exact_duplicates, exact_duplicates, find_slots

from tests.llm.conftest import ROWS


def test_perfect_hash_is_minimal_and_finds_every_digest():
    digests = np.stack([np.frombuffer(hashlib.sha256(str(i).encode()).digest(), np.uint8) for i in range(5_000)])
    known, others = digests[:4_000], digests[4_000:]
    sizes, bits, slots = build_perfect_hash(known)
    assert sorted(slots) == list(range(4_000))
    assert (find_slots(known, sizes, bits) == slots).all()
    stored = known[np.argsort(slots)]
    guessed = find_slots(others, sizes, bits)
    hit = guessed >= 0
    assert not (stored[guessed[hit]] == others[hit]).all(axis=1).any()


def _expected():
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    return groups


def test_groups_match_direct_grouping(odd_documents):
    groups = _expected()
    for published in (F.col("doc_id") < 4, F.lit(True), F.lit(False)):
        got = exact_duplicates(odd_documents, published).collect()
        assert len(got) == len(ROWS)
        assert sum(r.kept for r in got) == len(groups)
        by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
        for r in got:
            ids = by_digest[r.text_sha256]
            assert r.group_size == len(ids)
            assert r.keep_id == max((i for i in ids if i is not None), default=None)
            assert not r.kept or r.doc_id == r.keep_id


def test_one_row_of_each_text_stays(odd_documents, no_documents):
    kept = drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted(_expected())
    assert drop_exact_duplicates(no_documents).count() == 0


def test_a_text_in_a_third_of_the_rows(documents):
    docs = documents([(i, "same" if i % 3 == 0 else f"text {i}") for i in range(900)])
    got = exact_duplicates(docs, F.col("doc_id") < 450).where("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(897, 300)} and len(got) == 300
