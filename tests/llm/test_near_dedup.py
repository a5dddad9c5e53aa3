"""Near duplicates against a brute-force join of all documents."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from starload.llm import near_dedup, shingles

from tests.llm.conftest import PROSE, ROWS, edited


def word_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def groups_of(rows):
    sets = [word_shingles(text) for _, text, *_ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    first = {}
    for (doc_id, *_), x in zip(rows, label):
        first[x] = min((i for i in (first.get(x), doc_id) if i is not None), default=None)
    return sorted(str((row[0], len(s), first[x])) for row, s, x in zip(rows, sets, label))


def found(docs):
    return sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in near_dedup.near_duplicates(docs).collect())


def test_odd_documents(odd_documents, no_documents):
    assert found(odd_documents) == groups_of(ROWS)
    assert found(no_documents) == []


def test_chains_and_borderline_pairs(documents):
    """Copies edited step by step, so that only neighbours are linked."""
    draw = random.Random(5)
    rows = []
    for family in range(12):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.choice([6, 9, 40, 150]))]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            for _ in range(draw.choice([0, 1, 1, 2])):
                words[draw.randrange(len(words))] = f"x{draw.randint(0, 10**6)}"
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [(1000 + i, f"{passage} " + " ".join(f"q{i}_{k}" for k in range(i))) for i in range(0, 40, 4)]
    assert found(documents(rows)) == groups_of(rows)


def test_pairs_around_the_length_of_a_sketch(documents):
    """Each text with a longer one that holds it, and with nothing else in common with any."""
    sizes = [
        (820, 1025), (900, 1100), (1000, 1024), (1000, 1200), (1000, 1250), (1000, 1251),
        (1024, 1280), (1024, 1281), (1025, 1281), (1500, 1875), (1500, 1876),
    ]
    rows = []
    for family, pair in enumerate(sizes):
        for size in pair:
            rows.append((len(rows), " ".join(f"w{family}_{k}" for k in range(size + 4))))
    assert found(documents(rows)) == groups_of(rows)


def test_copies_of_a_row_without_an_id(documents):
    rows = [(None, PROSE), (4, PROSE), (5, edited(PROSE, 20, "herring")), (6, "Nothing like the others at all.")]
    assert found(documents(rows)) == groups_of(rows)
    assert near_dedup.drop_near_duplicates(documents(rows)).count() == 2


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = near_dedup.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0, (r.text or "")[:7]) for r in kept.collect())
    assert [i[1] for i in ids] == [1, 3, 4, 5, 6, 7, 10, 11, 0]
    assert near_dedup.drop_near_duplicates(no_documents).count() == 0


def test_words_are_found_across_pieces(monkeypatch):
    texts = ["a bc  def", "", "gh" * 40, " i j\tk\n", "lm"]
    whole = shingles.word_hashes(*shingles.text_bytes(pa.array(texts)))
    monkeypatch.setattr(shingles, "PIECE_BYTES", 5)
    pieces = shingles.word_hashes(*shingles.text_bytes(pa.array(texts)))
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()
    assert whole[1].tolist() == [0, 3, 3, 4, 7, 8]
