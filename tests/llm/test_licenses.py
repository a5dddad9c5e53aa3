"""Licence notices in files of a made-up source tree."""

from __future__ import annotations

import math

from starload.llm import licenses

FILES = [
    ("app/LICENSE", "Our project.\nReleased under the MIT License."),
    ("app/main.py", "print('hello')"),
    ("app/web/view.py", "# Licensed under the Apache License, Version 2.0 (the License);\n# you may not use this"),
    ("app/web/deep/a/b.py", "nothing to see here"),
    ("app/vendor/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("app/vendor/x/y.c", None),
    ("app/vendorless/y.c", ""),
    ("other/z.c", "A text about a licence that the public may read under a tree."),
    ("LICENSES.md", "Licensed under CC BY-NC 4.0."),
    (None, "Released under the MIT License."),
    (None, "no path"),
    ("app/main.py", "print('hello')"),
]


def test_own_and_inherited(spark):
    files = spark.createDataFrame(
        [(i, *row, "x", "y") for i, row in enumerate(FILES)], "id int, path string, text string, license string, passages string"
    )
    got = {r.id: (r.own_license, r.license, r.from_directory) for r in licenses.scan_licenses(files).collect()}
    assert got == {
        0: ("MIT", "MIT", None),
        1: (None, "MIT", "app"),
        2: ("Apache-2.0", "Apache-2.0", None),
        3: (None, "MIT", "app"),
        4: ("GPL-3.0", "GPL-3.0", None),
        5: (None, "GPL-3.0", "app/vendor"),
        6: (None, "MIT", "app"),
        7: (None, None, None),
        8: ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None),
        9: ("MIT", "MIT", None),
        10: (None, None, None),
        11: (None, "MIT", "app"),
    }
    assert licenses.scan_licenses(files.limit(0)).count() == 0


GNU_HEADER = """/* frob.c - made up for the test
 *
 * Copyright (C) 2011 A. Nobody
 *
 * This {0} is free software{3} you can redistribute it and/or
 * modify it under the terms of the GNU {1} as published by
 * the Free Software Foundation{4} either version {2} of the License, or
 * (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */
int main(void) {{ return 0; }}
"""
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", 2, ";", ";")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", 3, ":", ",")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", 2.1, ";", ";")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", 3, ":", ",")),
    (
        "Apache-2.0",
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in '
        "compliance with the License.\n# You may obtain a copy of the License at\n",
    ),
    (
        "MPL-2.0",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
        "MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n",
    ),
    ("GPL-2.0", "\t\t    GNU GENERAL PUBLIC LICENSE\n\t\t       Version 2, June 1991\n\n Copyright (C) 1989, 1991"),
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */"),
    ("GPL-2.0 WITH Linux-syscall-note", "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */"),
    ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\n"),
    (None, "The general public was free to use the library, version or no version."),
]


def test_headers_titles_and_full_texts(spark):
    folder = licenses.package_files("starload.llm") / "license_texts"
    cases = list(HEADERS)
    for name in licenses.OPENINGS:
        text = (folder / f"{name}.txt").read_text("utf-8")
        cases.append((name, text))
        commented = "".join(f" * {line}\n" for line in text.splitlines())
        cases.append((name, f"/* Copyright 2011 A. Nobody\n{commented} */\n" + "int value = other(value);\n" * 50))
    rows = [(i, f"d{i}/f.c", text) for i, (_, text) in enumerate(cases)]
    got = {r.id: r.own_license for r in licenses.scan_licenses(spark.createDataFrame(rows, "id int, path string, text string")).collect()}
    assert [(i, got[i]) for i in range(len(cases))] == [(i, name) for i, (name, _) in enumerate(cases)]


def test_no_passage_without_a_telling_word_is_alike():
    """Whatever is left of a notice without its telling words is too far from it."""
    weights = licenses.word_weights(licenses.NOTICES)
    telling = set(licenses.telling_words(licenses.NOTICES, licenses.SIMILAR))
    for _, notice in licenses.NOTICES:
        words = licenses._words(notice)
        norm = math.sqrt(sum(weights[w] ** 2 for w in words))
        rest = math.sqrt(sum(weights[w] ** 2 for w in words if w not in telling))
        assert rest / norm < licenses.SIMILAR


def test_one_word_is_no_licence(spark):
    texts = ["mit", "Er kam mit.", "mit\nund ohne", "Isc", "The MIT License", "MIT License"]
    files = spark.createDataFrame([(f"d{i}/LICENSE", t) for i, t in enumerate(texts)], "path string, text string")
    got = {r.path: r.own_license for r in licenses.scan_licenses(files).collect()}
    assert [got[f"d{i}/LICENSE"] for i in range(len(texts))] == [None, None, None, None, "MIT", "MIT"]
