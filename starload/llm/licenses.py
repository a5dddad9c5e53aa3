"""Licence detection in files and inheritance down the directory tree, with SQL functions only.

A file states its licence in one of three ways:

* An SPDX line names it. This counts before all else; "-only" and "-or-later" are left out.
* It holds the licence's full text. Where the opening words of one stand, as much of the file as
  that text is long is compared with it.
* It holds a notice: a title or a standard header. Every line, every two in a row and every
  sentence, which may run over several lines of a comment, is compared with the known notices.

The comparison is the cosine of sparse TF-IDF vectors: a word counts once, and the fewer licences
use it the more it weighs; words that none uses weigh most. Passages without any telling word of a
notice cannot reach the threshold and are skipped unread. The best match names the file's own
licence.

A licence file (``LICENSE``, ``COPYING``, ...) also speaks for its directory. A file without a
licence of its own takes that of the nearest directory above it that has one. Directories, not
files, are joined with their ancestors, so the join grows with the tree and not with its files.

A NULL text has no licence, a file with a NULL path inherits none. Of several licence files in
one directory the best match counts, then the first licence by name. Repeated rows each get
their result. Columns of the input are kept unless named like one of the results.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import cut_lineage

_FREE = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
_PUBLISHED = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."

# Titles, standard headers and short notices in common use, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", f"This program {_FREE} General Public License {_PUBLISHED.format(2)}"),
    ("GPL-2.0", f"This program {_FREE} General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", f"This program {_FREE} General Public License {_PUBLISHED.format(3)}"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", f"This library {_FREE} Library General Public License {_PUBLISHED.format(2)}"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", f"This library {_FREE} Lesser General Public License {_PUBLISHED.format(2.1)}"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", f"This library {_FREE} Lesser General Public License {_PUBLISHED.format(3)}"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", f"This program {_FREE} Affero General Public License {_PUBLISHED.format(3)}"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
)
# Words of notices that are frequent in any text, so they tell little.
ORDINARY = frozenset(
    "0 1 2 3 4 a accompanying and any are as at available by can charge copy either except february file for form "
    "free general in international into is it january june later library made materials may modify not november of "
    "option or person program public released source subject terms the this to under use version with without work "
    "you".split()
)
# The full texts in ``license_texts``, with words near the start of each from which it is compared.
OPENINGS = {
    "0BSD": "permission to use copy modify and or distribute this software",
    "Apache-2.0": "terms and conditions for use reproduction and distribution",
    "BSD-2-Clause": "redistribution and use in source and binary forms",
    "BSD-3-Clause": "redistribution and use in source and binary forms",
    "BSL-1.0": "permission is hereby granted free of charge to any person or organization",
    "CC0-1.0": "the laws of most jurisdictions throughout the world",
    "GPL-2.0": "the licenses for most software are designed to take away",
    "GPL-3.0": "the gnu general public license is a free copyleft license",
    "ISC": "permission to use copy modify and or distribute this software",
    "LGPL-2.0": "the licenses for most software are designed to take away",
    "LGPL-2.1": "the licenses for most software are designed to take away",
    "LGPL-3.0": "this version of the gnu lesser general public license incorporates",
    "MIT": "permission is hereby granted free of charge to any person obtaining",
    "MPL-2.0": "means each individual or legal entity that creates",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "Zlib": "this software is provided as is without any express or implied warranty",
}
SPDX = (
    r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
    r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*)"
)
# What comments put before each line.
MARGIN = r"(?m)^[ \t]*(?:[*#;%/!<>|-]+|dnl\b|(?i:rem)\b)[ \t]*"
FOUND = "struct<score: double, license: string>"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.\-_].*)?$"
SIMILAR = 0.8
# Words that a passage shares with a notice, ordinary ones left out.
LEAST_WORDS = 2


def _words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z0-9]+", text.lower())))


def word_weights(notices: tuple[tuple[str, str], ...]) -> dict[str, float]:
    """Inverse document frequency of each word over the notices; ordinary words count as in all."""
    used: dict[str, int] = {}
    for _, text in notices:
        for word in _words(text):
            used[word] = used.get(word, 0) + 1
    used |= dict.fromkeys(used.keys() & ORDINARY, len(notices))
    return {word: math.log((1 + len(notices)) / (1 + n)) + 1 for word, n in sorted(used.items())}


def telling_words(notices: tuple[tuple[str, str], ...], least: float) -> list[str]:
    """Words of which every passage alike to a notice by ``least`` must hold one.

    Without them, what is left of each notice is too short a vector to reach ``least``.
    """
    weights, telling = word_weights(notices), set()
    for _, text in notices:
        words = sorted(_words(text), key=lambda w: (w not in telling, w in ORDINARY, -len(w), w))
        norm = sum(weights[w] ** 2 for w in words)
        rest = sum(weights[w] ** 2 for w in words if w not in telling)
        for word in words:
            if rest < least**2 * norm:
                break
            if word not in telling:
                telling.add(word)
                rest -= weights[word] ** 2
    return sorted(telling)


def _best(matches: Column, least: float) -> Column:
    """The match with the highest score, then the first name; NULL if none reaches ``least``."""
    return F.aggregate(
        F.filter(matches, lambda s: s["score"] >= least),
        F.lit(None).cast(FOUND),
        lambda a, b: F.when(
            a.isNull() | (b["score"] > a["score"]) | ((b["score"] == a["score"]) & (b["license"] < a["license"])), b
        ).otherwise(a),
    )


def full_texts() -> dict[str, str]:
    """The licences' full texts from their opening words on, as lower-case words."""
    folder, texts = package_files("starload.llm") / "license_texts", {}
    for name, opening in OPENINGS.items():
        text = " ".join(re.findall(r"[a-z0-9]+", (folder / f"{name}.txt").read_text("utf-8").lower()))
        texts[name] = text[text.index(opening) :]
    return texts


def with_full_text(files: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Add ``full``: ``struct<score, license>`` of the licence text that ``text`` holds, or NULL."""
    texts = full_texts()
    weights = word_weights(tuple(texts.items()))
    unknown = math.log(1 + len(texts)) + 1

    def score(name: str, text: str) -> Column:
        alike: dict[float, list[str]] = {}
        for word in _words(text):
            alike.setdefault(weights[word], []).append(word)
        norm = math.sqrt(sum(weight**2 * len(words) for weight, words in alike.items()))

        def compared(words: Column) -> Column:
            counts = [F.size(F.array_intersect(words, F.split(F.lit(" ".join(own)), " "))) for own in alike.values()]
            return F.struct(
                reduce(Column.__add__, [n * F.lit(weight**2) for n, weight in zip(counts, alike, strict=True)]).alias("shared"),
                (F.size(words) - reduce(Column.__add__, counts)).alias("others"),
            )

        at = F.instr("plain", OPENINGS[name])
        words = F.array_distinct(F.split(F.trim(F.col("plain").substr(at, F.lit(len(text)))), " "))
        # A list of one, so that what is compared is worked out once.
        cosine = F.transform(
            F.transform(F.array(words), compared),
            lambda c: F.round(c["shared"] / F.sqrt(c["shared"] + c["others"] * unknown**2) / norm, 6),
        )[0]
        return F.when(at > 0, F.struct(cosine.alias("score"), F.lit(name).alias("license")))

    openings = "|".join(o.replace(" ", "[^a-z0-9]+") for o in sorted(set(OPENINGS.values())))
    plain = F.when(F.col("text").rlike(rf"(?i)\b(?:{openings})"), F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " "))
    matches = F.array(*[score(name, text) for name, text in texts.items()])
    return (
        files.withColumn("plain", plain)
        .withColumn("full", F.when(F.col("plain").isNotNull(), _best(matches, least)))
        .drop("plain")
    )


def declared(text: Column) -> Column:
    """``struct<score, license>`` of the first SPDX line, or NULL."""
    name = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(?<=[0-9])(?:-only|-or-later|\+)(?![A-Za-z0-9.-])", "")
    return F.when(text.contains("SPDX-License-Identifier:") & (name != ""), F.struct(F.lit(1.0).alias("score"), name.alias("license")))


def with_notice(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = SIMILAR) -> DataFrame:
    """Replace ``text`` by ``found``: ``struct<score, license>`` of its best passage, or NULL."""
    weights = word_weights(notices)
    unknown = math.log(1 + len(notices)) + 1
    table = F.create_map(*[F.lit(x) for word, weight in weights.items() for x in (word, weight**2)])
    telling = rf"(?i)\b(?:{'|'.join(telling_words(notices, least))})\b"

    special = F.array(*[F.lit(word) for word in weights if word not in ORDINARY])

    def squares(words: Column) -> Column:
        return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.element_at(table, w))

    def score(words: Column) -> Column:
        known = F.array_intersect(words, F.array(*map(F.lit, weights)))
        size = F.sqrt(squares(known) + (F.size(words) - F.size(known)) * unknown**2)
        found = []
        for name, notice in notices:
            own = _words(notice)
            norm = math.sqrt(sum(weights[w] ** 2 for w in own))
            common = F.array_intersect(words, F.array(*map(F.lit, own)))
            # One word, such as the German "mit", states no licence.
            telling_enough = F.size(F.array_except(common, F.array(*map(F.lit, sorted(ORDINARY))))) >= LEAST_WORDS
            score = F.when(telling_enough, F.round(squares(common) / size / norm, 6)).otherwise(0.0)
            found.append(F.struct(score.alias("score"), F.lit(name).alias("license")))
        return F.array(*found)

    following = F.slice("passages", F.lit(2), F.greatest(F.size("passages") - 1, F.lit(0)))
    doubled = F.zip_with("passages", following, lambda a, b: F.concat_ws(" ", a, b))
    # One column per step, so that each is worked out once.
    cut = F.when(F.col("text").rlike(telling), F.split("text", r"\n+|(?<=[.;!?])\s+(?=[A-Z])"))
    running = F.split(F.regexp_replace("text", MARGIN, ""), r"\n\s*\n|(?<=[.;!?])\s+(?=[A-Z])")
    return (
        files.withColumn("passages", cut)
        .withColumn("sentences", F.when(F.col("passages").isNotNull(), F.filter(running, lambda p: p.contains("\n"))))
        .drop("text")
        .withColumn("likely", F.filter(F.concat("passages", doubled, "sentences"), lambda p: p.rlike(telling)))
        .drop("passages", "sentences")
        .withColumn(
            "likely",
            F.transform(
                "likely", lambda p: F.array_distinct(F.regexp_extract_all(F.lower(p), F.lit("[a-z0-9]+"), F.lit(0)))
            ),
        )
        .withColumn("likely", F.filter("likely", lambda p: F.size(F.array_intersect(p, special)) >= LEAST_WORDS))
        .withColumn("found", _best(F.flatten(F.transform("likely", score)), least))
        .drop("likely")
    )


def with_own_license(files: DataFrame) -> DataFrame:
    """Replace ``text`` by ``found``: ``struct<score, license>`` of the file's own licence, or NULL."""
    matched = with_notice(with_full_text(files.withColumn("declared", declared(F.col("text")))))
    fuller = F.col("full.score") >= F.coalesce("found.score", F.lit(0.0))
    found = F.coalesce("declared", F.when(fuller, F.col("full")), "found")
    return matched.withColumn("found", found).drop("declared", "full")


def directory_licenses(own: DataFrame) -> DataFrame:
    """``directory, from_directory, license``: what each directory's files inherit.

    ``own`` has ``directory, name, found`` per file.
    """
    speaking = (
        own.where(F.col("name").rlike(LICENCE_FILE) & F.col("found").isNotNull())
        .groupBy("directory", F.col("found.license").alias("license"))
        .agg(F.max("found.score").alias("score"))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max_by("license", F.struct("score", F.transform(F.split("license", ""), lambda c: -F.ascii(c)))).alias("license"))
    )
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("ancestor")
    ))
    return (
        own.select("directory").where("directory IS NOT NULL").distinct()
        .select("directory", F.inline(ancestors))
        .join(speaking, "ancestor")
        .groupBy("directory")
        .agg(F.max_by(F.struct("ancestor", "license"), "depth").alias("nearest"))
        .select("directory", F.col("nearest.ancestor").alias("from_directory"), F.col("nearest.license").alias("inherited"))
    )


RESULTS = ("own_license", "score", "license", "from_directory")


def scan_licenses(files: DataFrame) -> DataFrame:
    """Files (``path``, ``text``) with their licence in place of the text.

    Adds ``own_license`` and ``score``, ``license`` (own or inherited) and ``from_directory``, the
    directory it was inherited from (empty for the top).
    """
    others = [c for c in files.columns if c not in ("text", *RESULTS)]
    path = F.regexp_replace("path", "/+", "/")
    named = files.select(
        F.struct(*others).alias("file"),
        F.regexp_extract(path, r"^(.*?)/?[^/]*$", 1).alias("directory"),
        F.regexp_extract(path, r"[^/]*$", 0).alias("name"),
        "text",
    )
    own = cut_lineage(with_own_license(named))
    inherited = directory_licenses(own)
    mine = F.col("found.license")
    return own.join(inherited, "directory", "left").select(
        "file.*",
        mine.alias("own_license"),
        F.col("found.score").alias("score"),
        F.coalesce(mine, "inherited").alias("license"),
        F.when(mine.isNull(), F.col("from_directory")).alias("from_directory"),
    )
