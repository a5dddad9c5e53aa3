"""Column helpers on hand-written edge cases."""

from __future__ import annotations

import datetime

import pytest
from starload import functions as sf

SPLITS = [
    ("food/food trucks", "/", "food", "food trucks"),
    ("a/b/c", "/", "a/b", "b/c"),
    ("solo", "/", "", ""),
    ("/", "/", "", ""),
    ("", "/", "", ""),
    ("/x", "/", "", "x"),
    ("x/", "/", "x", ""),
    ("//", "/", "/", "/"),
    (" a / b ", "/", " a ", " b "),
    ("line\nbreak/sub\nitem", "/", "line\nbreak", "sub\nitem"),
    ("Ana Silva", " ", "Ana", "Silva"),
    ("Ana Maria Silva", " ", "Ana Maria", "Maria Silva"),
    ("Ana", " ", "", ""),
    (None, "/", None, None),
    (None, " ", None, None),
]


@pytest.mark.parametrize("text,sep,left,right", SPLITS)
def test_split_rules(spark, text, sep, left, right):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(sf.before_last("t", sep).alias("l"), sf.after_first("t", sep).alias("r")).first()
    assert (row.l, row.r) == (left, right)


def test_amounts(spark):
    df = spark.createDataFrame(
        [("16777217",), ("1234.56",), ("n/a",), ("15,000",), ("",), (" 15000 ",), ("15000.0",), (None,), ("1e5",)],
        "g string",
    )
    got = [r[0] for r in df.select(sf.amount_float32("g")).collect()]
    assert got[0] == 16777216.0
    assert got[1] == pytest.approx(1234.56005859375)
    assert got[2:5] == [None, None, None]
    assert got[5] == 15000.0 and got[6] == 15000.0
    assert got[7] is None and got[8] is None


def test_epoch_text(spark):
    df = spark.createDataFrame([(-1,), (1700000000,), (4102444800,), (None,)], "s bigint")
    got = [r[0] for r in df.select(sf.epoch_to_text("s")).collect()]
    assert got == ["1969-12-31 23:59:59", "2023-11-14 22:13:20", "2100-01-01 00:00:00", None]


def test_instants_and_offset_cutoff(spark):
    df = spark.createDataFrame([("2024-05-01T12:00:00.750Z",), ("2024-05-01T12:00:00Z",)], "t string")
    rows = df.select(sf.instant("t").alias("i"), sf.cutoff_at_offset(sf.instant("t")).alias("c")).collect()
    assert rows[0].i == datetime.datetime(2024, 5, 1, 12, 0, 0, 750000)
    assert rows[0].c == datetime.datetime(2024, 5, 1, 15, 0, 0)
    assert rows[1].i == datetime.datetime(2024, 5, 1, 12, 0, 0)


def test_utf8_checks(spark):
    df = spark.createDataFrame(
        [(bytearray(b"\xc3\xa9"),), (bytearray(b"\xe9"),), (bytearray(b""),), (bytearray(b"\xef\xbb\xbfa"),)],
        "c binary",
    )
    rows = df.select(sf.valid_utf8("c").alias("ok"), sf.has_bom("c").alias("bom")).collect()
    assert [r.ok for r in rows] == [True, False, True, True]
    assert [r.bom for r in rows] == [False, False, False, True]


# Made-up contact export lines for the parser's edge cases.
CONTACT_LINES = [
    ('"{""contact_id"": 1, ""name"": ""Ana Silva"", ""email"": ""ana@example.com""}"', (1, "Ana", "Silva", "ana@example.com")),
    ('"{""contact_id"": 2, ""name"": ""Ana""}"', (2, "", "", None)),
    ('"{""contact_id"": ""3"", ""name"": ""Bo Li""}"', (None, "Bo", "Li", None)),
    ('"{""contact_id"": 3000000000, ""name"": ""Bo Li""}"', (None, "Bo", "Li", None)),
    ('"{""Contact_ID"": 4, ""name"": ""Bo Li""}"', (None, "Bo", "Li", None)),
    ('"{""contact_id"": 5, ""name"": ""Cy | Po"", ""email"": ""{x}""}"', (5, "Cy |", "| Po", "{x}")),
    ('{"contact_id": 6, "name": "", "email": ""}', (6, "", "", "")),
    ('"{""contact_id"": 7, ""name"": ""Dee', (None, None, None, None)),
    ("{'contact_id': 1, \"name\": \"Single Quotes\"}", (None, None, None, None)),
    ('{"contact_id": NaN, "name": "Not Number"}', (None, None, None, None)),
    ('{"contact_id": 1, "name": "Text After"} x', (None, None, None, None)),
    ('{"contact_id": 1, "name": "Two Objects"}, {"contact_id": 2}', (None, None, None, None)),
    ('[{"contact_id": 1, "name": "A List"}]', (None, None, None, None)),
    ('{"contact_id": 1, "contact_id": 9, "name": "Repeated Key"}', (9, "Repeated", "Key", None)),
    ('"{""contact_id"": 8, ""phone"": ""1"", ""email"": ""e@x""}"', (8, None, None, "e@x")),
]


def test_contact_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in CONTACT_LINES], "line string")
    got = [tuple(r) for r in sf.with_contact_fields(df).select(*sf.CONTACT_COLUMNS).collect()]
    assert got == [want for _, want in CONTACT_LINES]


def test_quarantine_and_contacts_read_json_alike(spark):
    from starload.plans.quality import contact_line_problems

    df = spark.createDataFrame([(line, "f") for line, _ in CONTACT_LINES], "line string, source_file string")
    reasons = {r.line: r.reasons for r in contact_line_problems(df).collect()}
    for line, (contact_id, first, _, email) in CONTACT_LINES:
        nothing = (contact_id, first, email) == (None, None, None)
        expected = ["not_json"] if nothing else ["bad_contact_id"] * (contact_id is None) + ["no_email"] * (email is None)
        assert reasons.get(line, []) == expected


def test_record_line_filter(spark):
    df = spark.createDataFrame([("Contact export",), ("",), ('say "hi"',), (None,)], "line string")
    assert df.where(sf.is_record_line("line")).count() == 1


def test_email_helpers(spark):
    df = spark.createDataFrame([(" A@Example.COM ",), ("no-at",), (None,), ("x@y@Z.org",)], "e string")
    rows = df.select(sf.email_key("e").alias("k"), sf.email_domain("e").alias("d")).collect()
    assert [r.k for r in rows] == ["a@example.com", "no-at", None, "x@y@z.org"]
    assert [r.d for r in rows] == ["example.com", None, None, "z.org"]


def test_normalized_path(spark):
    df = spark.createDataFrame([(" Food / Food Trucks ",), ("food/food trucks",)], "p string")
    got = {r[0] for r in df.select(sf.normalized_path("p")).collect()}
    assert got == {"food/food trucks"}


def test_object_key(spark):
    df = spark.createDataFrame([("a", "b.csv"), (None, "c")], "f string, n string")
    assert [r[0] for r in df.select(sf.object_key("f", "n")).collect()] == ["a/b.csv", "c"]


def test_decode_utf8(spark):
    df = spark.createDataFrame([(bytearray("é".encode()),), (bytearray(b"\xe9"),)], "c binary")
    assert [r[0] for r in df.select(sf.decode_utf8("c", strict=False)).collect()] == ["é", None]
    with pytest.raises(Exception):
        df.select(sf.decode_utf8("c")).collect()
