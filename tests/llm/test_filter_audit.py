"""The filter audit against running every order of the filters, document by document."""

from __future__ import annotations

import re
from itertools import permutations

from starload.llm.filter_audit import audit_filters, count_paths


def failed(rows) -> list[tuple[str, set[str], bool, bool]]:
    """Part, failed filters, good and toxic of each ``doc_id, text, lang, quality, toxic``."""
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, lang, quality, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > first[text],
        }
        out.append((lang or "", {f for f, fail in fails.items() if fail}, quality == 1, toxic == 1))
    return out


def by_hand(rows) -> dict:
    docs, result, shapley = failed(rows), {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left, gone = [d for d in docs if d[0] == part], []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                redundant = sum(f in d[1] for d in gone)
                gone += out
                alone = sum(d[0] == part and d[1] == {f} for d in docs)
                result[part, "".join(order), step] = (
                    len(left), len(out), redundant, alone, sum(d[2] for d in out), sum(d[3] for d in out)
                )
                shapley[part, f] = shapley.get((part, f), 0) + len(out)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in result.items()}


def audited(spark, rows) -> dict:
    docs = spark.createDataFrame(
        [(i, t, lang, "x", 0) for i, t, lang, *_ in rows], "doc_id long, text string, lang string, part string, failed int"
    )
    labels = spark.createDataFrame(
        [(i, q, t) for i, _, _, q, t in rows if (q, t) != (None, None)], "doc_id long, quality int, toxic int"
    )
    found = audit_filters(docs, labels).collect()
    assert len(found) == len({r[:3] for r in found})
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


# Made up for the tests, one text for each way to fail.
DISTINCT = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, DISTINCT, "en", 1, 0),
    (2, DISTINCT, "de", 1, 1),
    (3, DISTINCT, "en", None, None),
    (4, None, None, 0, 1),
    (5, "", "en", 1, None),
    (6, "SHOUTING & more", "en", 0, 1),
    (7, "same " * 50_000, "en", None, 1),
    (8, DISTINCT + " #tag", "", 1, 0),
    (9, "\t" + DISTINCT.upper() + "\n", "fr", 0, 0),
    (10, "Été\x0b" + DISTINCT, "fr", None, None),
    (-3, "same " * 50_000, "de", None, None),
]


def test_every_order_equals_running_it(spark):
    assert audited(spark, ROWS) == by_hand(ROWS)


def test_no_documents_give_no_rows(spark):
    assert audited(spark, []) == {}


def test_of_rows_under_one_id_one_is_the_original(spark):
    found = audited(spark, [ROWS[0], ROWS[0], ROWS[0]])
    assert found["en", "EABCD", 1][:2] == (1, 2)


def test_paths_through_the_lattice():
    reaching, leaving = count_paths(5)
    assert reaching[-1] == leaving[0] == 120
    assert all(
        sum(reaching[s] * leaving[s] for s in range(32) if s.bit_count() == size) == 120 for size in range(6)
    )
