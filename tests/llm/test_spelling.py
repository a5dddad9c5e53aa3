"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from starload.llm.spelling import near_words, spelling_forms, words_of


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def by_hand(counts: dict[str, int], ratio: int = 5) -> dict:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        if near[word] and -near[word][0][0] >= ratio * n:
            forms[word] = near[word][0][1]
    result = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result[word] = (form, root, n, len(near[word]), counts.get(form))
    return result


def grouped(spark, words: list[str]) -> dict:
    found = spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(7)
    # Made-up words over few letters, so that halves repeat inside and between them.
    words = {"".join(draw.choice("aabé") for _ in range(draw.randint(6, 9))) for _ in range(500)}
    counts = {w: int(5 * 3 ** draw.randint(0, 5)) for w in sorted(words)}
    counts["aaaaaa"], counts["aaaaaaa"], counts["baaaaaaa"] = 5, 25, 125
    assert grouped(spark, [w for w, n in counts.items() for _ in range(n)]) == by_hand(counts)


def test_every_single_edit_is_found(spark):
    word = "harbours"
    edits = {word[:i] + word[i + 1 :] for i in range(8)} | {word[:i] + "x" + word[i:] for i in range(9)}
    edits |= {word[:i] + "é" + word[i + 1 :] for i in range(8)}
    table = spark.createDataFrame([(w, 1) for w in [word, *edits]], "word string, n long")
    assert {r.near for r in near_words(table).where(f"word = '{word}'").collect()} == edits


def test_words_and_odd_texts(spark):
    texts = ["Harbour HARBOUR's harböur ÉTÉS_étés", None, "", "a b c", "word" * 50_000, "shorty short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter(r.word for r in words_of(docs).collect())
    assert found == Counter(["harbour", "harbour", "harböur", "word" * 50_000, "shorty"])


def test_ties_rare_words_and_none_at_all(spark):
    words = ["harbour"] * 5 + ["harbout"] * 25 + ["harboud"] * 25 + ["harbous"] * 4
    found = grouped(spark, words)
    assert found["harbour"] == ("harboud", "harboud", 5, 2, 25)
    assert found["harboud"] == (None, "harboud", 25, 2, None)
    assert "harbous" not in found
    assert grouped(spark, []) == {}
