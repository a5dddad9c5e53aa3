"""Readers and writers: landed CSV parsing, storage listings and the distributed copy."""

from __future__ import annotations

import os

from starload.sources.files import land_bodies, scan_file_content, scan_file_listing, scan_lines
from starload.sources.landed_csv import parse_export, parse_landed_exports
from starload.sources.tables import BODIES_SCHEMA
from tests.plans import plan_text

# Made-up export bodies covering the CSV rules.
HEADER = "cf_id,contact_id,company_name,blurb,goal,pledged,outcome,backers_count,country,currency,launched_at,deadline,staff_pick,spotlight,category & sub-category"
BODY_A = (
    "﻿" + HEADER + "\r\n"
    '1,7,"Acme, Inc.","Says ""hi""\r\nover two lines",100,5.5,live,3,US,USD,1700000000,1700086400,TRUE,FALSE,food/food trucks\r\n'
    '2,,,"",,,failed,,,,,,,,\r\n'
)
BODY_B = (  # columns in another order, one unknown column, one missing column
    "goal,cf_id,extra,category & sub-category,blurb\n"
    "9,3,x,art/painting,plain\n"
    "\n"
)


def test_parse_export_rules():
    rows = list(parse_export(BODY_A))
    assert rows[0][:8] == ["1", "7", "Acme, Inc.", 'Says "hi"\r\nover two lines', "100", "5.5", "live", "3"]
    assert rows[0][14] == "food/food trucks"
    assert rows[1] == ["2", None, None, None, None, None, "failed"] + [None] * 8
    assert len(rows) == 2
    b = list(parse_export(BODY_B))
    assert len(b) == 1
    assert b[0][0] == "3" and b[0][3] == "plain" and b[0][4] == "9" and b[0][14] == "art/painting"
    assert b[0][1] is None


def test_records_end_at_line_feeds_only():
    long = "x" * 200_000
    text = f'cf_id,blurb,company_name\r\n1,one\rtwo,"a\rb\r\nc"\n\n  \n2,{long},\r\n'
    got = [(r[0], r[3], r[2]) for r in parse_export(text)]
    assert got == [("1", "one\rtwo", "a\rb\r\nc"), ("2", long, None)]


def test_parse_landed_exports_on_spark(spark):
    bodies = spark.createDataFrame(
        [("a", bytearray(BODY_A.encode())), ("b", bytearray(BODY_B.encode())), ("bad", bytearray(b"\xe9,x"))],
        BODIES_SCHEMA,
    )
    out = parse_landed_exports(bodies).orderBy("id", "record_no").collect()
    assert [(r.id, r.record_no) for r in out] == [("a", 1), ("a", 2), ("b", 1)]
    assert out[0].company_name == "Acme, Inc." and out[0].category_subcategory == "food/food trucks"
    assert out[2].cf_id == "3" and out[2].goal == "9" and out[2].contact_id is None


def test_listing_and_copy_round_trip(spark, scratch_dir):
    files = spark.createDataFrame(
        [
            ("f1", "feed/a.csv", bytearray(b"x,y\n1,2\n")),
            ("f2", "feed/sub.txt", bytearray("é\n".encode())),
            ("f3", "other/b.csv", bytearray(b"z\n")),
        ],
        "id string, object_key string, content binary",
    )
    root = f"{scratch_dir}/landing"
    written = {r.id: r.bytes_written for r in land_bodies(files.repartition(2), root).collect()}
    assert written == {"f1": 8, "f2": 3, "f3": 2}
    assert sorted(os.listdir(f"{root}/feed")) == ["a.csv", "sub.txt"]

    listing = scan_file_listing(spark, root)
    read_schema = [line for line in plan_text(listing).splitlines() if "ReadSchema" in line]
    assert read_schema and all("content" not in line for line in read_schema)
    got = {(r.name, r.folder, r.mimeType) for r in listing.collect()}
    assert got == {("a.csv", "feed", "text/csv"), ("sub.txt", "feed", "text/plain"), ("b.csv", "other", "text/csv")}
    bodies = {os.path.basename(r.id): bytes(r.content) for r in scan_file_content(spark, root).collect()}
    assert bodies["sub.txt"] == "é\n".encode()
    lines = scan_lines(spark, f"{root}/feed/a.csv").collect()
    assert [r.line for r in lines] == ["x,y", "1,2"]


def test_scan_delimited_keeps_comma_lines_whole(spark, scratch_dir):
    from starload.sources.files import scan_delimited

    path = f"{scratch_dir}/lines.txt"
    with open(path, "w") as fh:
        fh.write('Contact export\n"{""a"": 1, ""b"": 2}"\n')
    rows = [r._c0 for r in scan_delimited(spark, path).collect()]
    assert rows == ["Contact export", '"{""a"": 1, ""b"": 2}"']


def test_scan_csv_reads_quoted_values(spark, scratch_dir):
    from starload.sources.files import scan_csv

    path = f"{scratch_dir}/export.csv"
    with open(path, "w", newline="") as fh:  # made-up export with the awkward cases
        fh.write('cf_id,blurb,goal\r\n1,"Says ""hi""\nagain",100\r\n2,"a, b",\r\n')
    rows = scan_csv(spark, path, "cf_id bigint, blurb string, goal string").orderBy("cf_id").collect()
    assert [tuple(r) for r in rows] == [(1, 'Says "hi"\nagain', "100"), (2, "a, b", None)]
