"""Ingestion rules on small hand-built listings: selection, statuses, copies and manifests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starload.plans.ingest import execute_ingest, plan_ingest
from starload.sources.files import read_manifest
from starload.sources.tables import BODIES_SCHEMA, FEEDS_SCHEMA, LISTING_SCHEMA

# The manifest's mark is 12:00:00 UTC on 2024-05-01 (all rows below are made up).
HISTORY = [
    ("m1", "a.csv", "2024-05-01T12:00:00.000Z", "text/csv", "feed"),
    ("m2", "e.csv", "2024-05-01T11:30:00Z", "text/csv", "feed"),
]
LISTING = [
    ("m1", "a.csv", "2024-05-01T12:00:00.000Z", "text/csv", "feed"),
    ("n13", "n13.csv", "2024-05-01T13:00:00Z", "text/csv", "feed"),
    ("n13", "n13.csv", "2024-05-01T13:00:00Z", "text/csv", "feed"),  # paging repeat
    ("n12", "b.csv", "2024-05-01T12:00:00Z", "text/csv", "feed"),
    ("n11", "c.csv", "2024-05-01T11:00:00Z", "text/csv", "feed"),
    ("d1", "d.csv", "2024-05-01T14:00:00Z", "text/csv", "feed"),
    ("d2", "d.csv", "2024-05-01T15:00:00Z", "text/csv", "feed"),
    ("ne", "e.csv", "2024-05-01T10:00:00Z", "text/csv", "feed"),
    ("bad", "bad.csv", "2024-05-01T16:00:00Z", "text/csv", "feed"),
    ("nobody", "nobody.csv", "2024-05-01T16:30:00Z", "text/csv", "feed"),
    ("o1", "o.csv", "2024-05-01T09:00:00Z", "text/csv", "other"),
]
BODIES = {
    "m1": b"a", "n13": b"\xef\xbb\xbfx,y\r\n1,2\r\n", "n12": b"b", "n11": b"c", "d1": b"old d",
    "d2": b"new d", "ne": b"late e", "bad": b"\xe9", "o1": b"",
}


@pytest.fixture()
def tables(spark):
    listing = spark.createDataFrame(LISTING, LISTING_SCHEMA)
    bodies = spark.createDataFrame([(k, bytearray(v)) for k, v in BODIES.items()], BODIES_SCHEMA)
    history = spark.createDataFrame(HISTORY, LISTING_SCHEMA)
    return listing, bodies, history


def _statuses(df):
    return {r.id: r.status for r in df.collect()}


def test_mark_selection(tables):
    listing, bodies, history = tables
    got = _statuses(plan_ingest(listing, bodies, history, ["feed"], "mark"))
    assert got == {
        "n13": "landed", "d1": "superseded", "d2": "landed", "bad": "failed", "nobody": "failed",
    }


def test_unseen_selection(tables):
    listing, bodies, history = tables
    got = _statuses(plan_ingest(listing, bodies, history, ["feed"], "unseen"))
    assert got == {
        "n13": "landed", "n12": "landed", "n11": "landed", "d1": "superseded", "d2": "landed",
        "ne": "superseded", "bad": "failed", "nobody": "failed",
    }


def test_folders_are_independent(tables):
    listing, bodies, history = tables
    got = _statuses(plan_ingest(listing, bodies, history, None, "mark"))
    assert got["o1"] == "landed"  # 'other' has no history: everything is selected


def test_copy_then_record_and_rerun(spark, tables, scratch_dir):
    listing, bodies, history = tables
    manifest = f"{scratch_dir}/manifest"
    landing = f"{scratch_dir}/landing"
    plan = plan_ingest(listing, bodies, history, ["feed"], "mark")
    execute_ingest(plan, bodies, landing, {"feed": manifest})
    with open(f"{landing}/feed/d.csv", "rb") as fh:
        assert fh.read() == b"new d"
    with open(f"{landing}/feed/n13.csv", "rb") as fh:
        assert fh.read() == BODIES["n13"]
    assert not os.path.exists(f"{landing}/feed/bad.csv")
    recorded = spark.read.parquet(manifest)
    assert sorted(r.id for r in recorded.collect()) == ["d1", "d2", "n13"]

    # A rerun reads the appended manifest too and selects only the failed files again.
    again = read_manifest(spark, [manifest]).unionByName(history)
    second = plan_ingest(listing, bodies, again, ["feed"], "mark")
    assert _statuses(second) == {"bad": "failed", "nobody": "failed"}
    execute_ingest(second, bodies, landing, {"feed": manifest})
    assert spark.read.parquet(manifest).count() == 3


def test_cold_start_lands_everything(spark, tables, scratch_dir):
    listing, bodies, _ = tables
    history = read_manifest(spark, [f"{scratch_dir}/missing"])
    got = _statuses(plan_ingest(listing, bodies, history, ["feed"], "mark"))
    assert {k for k, v in got.items() if v == "landed"} == {"m1", "n13", "n12", "n11", "d2", "ne"}


def test_nothing_new_writes_nothing(spark, tables, scratch_dir):
    listing, bodies, history = tables
    only_old = listing.where(F.col("id") == "m1")
    manifest = f"{scratch_dir}/manifest"
    out = execute_ingest(
        plan_ingest(only_old, bodies, history, ["feed"], "mark"), bodies, f"{scratch_dir}/landing", {"feed": manifest}
    )
    assert out.count() == 0
    assert not os.path.exists(manifest)
    assert not os.path.exists(f"{scratch_dir}/landing")


def test_corrupt_manifest_is_an_error(spark, tables, scratch_dir):
    listing, bodies, _ = tables
    manifest = f"{scratch_dir}/manifest"
    os.makedirs(manifest)
    with open(f"{manifest}/part-0.parquet", "wb") as fh:
        fh.write(b"this is not parquet")  # deliberately corrupted file for the test
    history = read_manifest(spark, [manifest])
    with pytest.raises(Exception):
        execute_ingest(
            plan_ingest(listing, bodies, history, ["feed"], "mark"),
            bodies,
            f"{scratch_dir}/landing",
            {"feed": f"{scratch_dir}/other"},
        )
    assert not os.path.exists(f"{scratch_dir}/landing")
    assert not os.path.exists(f"{scratch_dir}/other")


def test_failed_copy_leaves_manifest(spark, tables, scratch_dir):
    listing, bodies, history = tables
    manifest = f"{scratch_dir}/manifest"
    blocked = f"{scratch_dir}/landing"
    with open(blocked, "w") as fh:  # a file where the landing folder should be
        fh.write("x")
    plan = plan_ingest(listing, bodies, history, ["feed"], "mark")
    with pytest.raises(Exception):
        execute_ingest(plan, bodies, blocked, {"feed": manifest})
    assert not os.path.exists(manifest)


def test_filter_files(tables, spark):
    from starload.operators.files import filter_files

    listing, _, history = tables
    marks = spark.createDataFrame([("feed", "2024-05-01T12:00:00Z")], "folder string, mark string").select(
        "folder", F.col("mark").cast("timestamp").alias("mark")
    )
    assert filter_files(listing).count() == listing.count()
    assert {r.id for r in filter_files(listing, folder="other").collect()} == {"o1"}
    newer = {r.id for r in filter_files(listing, folder="feed", after=marks).collect()}
    assert newer == {"n13", "d1", "d2", "bad", "nobody"}


def test_failed_files_are_not_forgotten(spark, scratch_dir):
    """A file that failed before a newer one landed is selected until its body is good."""
    from starload.plans.ingest import incremental_ingest

    data, work = f"{scratch_dir}/data", f"{scratch_dir}/work"

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{data}/{name}.parquet")

    put("feeds", [("feed", "src", "feed/", "feed.parquet", True)], FEEDS_SCHEMA)
    put("drive_files", LISTING, LISTING_SCHEMA)
    put("landed_manifest", HISTORY, LISTING_SCHEMA)
    bodies = BODIES | {"nobody": b"newest"}
    put("file_bodies", [(k, bytearray(v)) for k, v in bodies.items()], BODIES_SCHEMA)
    first = _statuses(incremental_ingest(spark, data, "feed", work))
    assert first["nobody"] == "landed" and first["bad"] == "failed"
    assert _statuses(incremental_ingest(spark, data, "feed", work)) == {"bad": "failed"}
    put("file_bodies", [(k, bytearray(v)) for k, v in (bodies | {"bad": b"good now"}).items()], BODIES_SCHEMA)
    assert _statuses(incremental_ingest(spark, data, "feed", work)) == {"bad": "landed"}
    assert _statuses(incremental_ingest(spark, data, "feed", work)) == {}
    recorded = [r.id for r in read_manifest(spark, [f"{work}/manifests/feed.parquet"]).collect()]
    assert sorted(recorded) == ["bad", "d1", "d2", "n13", "nobody"]
