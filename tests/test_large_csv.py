"""A CSV file read in small blocks against Python's csv module reading it as a whole."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from starload.session import session_conf
from starload.sources.large_csv import scan_large_csv
from starload.sources.tables import schema_of

SCHEMA = schema_of("a string, n bigint, b string")


def read(spark, folder: str, text: str, block: int) -> list:
    os.makedirs(folder)
    with open(f"{folder}/export.csv", "w", newline="", encoding="utf-8") as file:
        file.write(text)
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", str(block)):
        return sorted(map(tuple, scan_large_csv(spark, folder, SCHEMA, {"the b": "b"}).collect()), key=str)


@pytest.mark.parametrize(("block", "ending"), [(7, "\n"), (64, "\r\n"), (1000, "\n"), (1 << 20, "\r\n")])
def test_any_division_gives_the_same_records(spark, scratch_dir, block, ending):
    draw = random.Random(block)
    # Made up for the test: values full of quotes, commas and line breaks, some longer than many blocks.
    parts = ["x", "é", ",", '"', "\n", "\r\n", "\r", '""', " ", "\n\n", '",\n"']
    values = ["".join(draw.choices(parts, k=draw.choice([0, 1, 3, 10, 60]))) for _ in range(60)]
    rows = [(v, str(i) if i % 7 else "many", values[-i]) for i, v in enumerate(values)]
    out = io.StringIO(newline="")
    out.write("﻿ \n")
    writer = csv.writer(out, lineterminator=ending)
    writer.writerow(["other", "the b", "n", "a"])
    for a, n, b in rows:
        writer.writerow(["-", b, n, a])
        out.write("\n" if n.endswith("3") else "")
    expected = sorted(((a or None, int(n) if n.isdigit() else None, b or None) for a, n, b in rows), key=str)
    assert read(spark, f"{scratch_dir}/x", out.getvalue(), block) == expected


def test_a_file_without_records(spark, scratch_dir):
    assert read(spark, f"{scratch_dir}/header", "a,n,the b\n", 4) == []
    assert read(spark, f"{scratch_dir}/blank", "\n \n", 4) == []
