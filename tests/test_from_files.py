"""The star schema from the export files themselves, and ingestion from a storage folder."""

from __future__ import annotations

import csv
import hashlib
import io
import os

import pytest
from starload.plans.storage import ingest_storage
from starload.sources.objects import list_objects, object_digests

LISTING = "id string, name string, createdTime string, mimeType string, folder string"


def files_in_force(spark, folder) -> dict:
    """Object key -> text, worked out file by file."""
    bodies = {r.id: bytes(r.content) for r in spark.read.parquet(f"{folder}/file_bodies.parquet").collect()}
    found = {}
    for r in spark.read.parquet(f"{folder}/drive_files.parquet").distinct().collect():
        try:
            text = bodies[r.id].decode()
        except (KeyError, UnicodeDecodeError):
            continue
        at = r.createdTime.removesuffix("Z")
        key, entry = (r.folder, r.name), (at if "." in at else f"{at}.000", r.id, text.removeprefix("﻿"))
        found[key] = max(found.get(key, entry), entry)
    return {key: text for key, (_, _, text) in found.items()}


def write(root, objects: dict) -> None:
    for key, content in objects.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as file:
            file.write(content)


def test_storage_runs(spark, scratch_dir):
    source, landing, manifest = (f"{scratch_dir}/{name}" for name in ("source", "landing", "manifest"))

    def run(n: int) -> dict:
        return {r.object_key: r.copied for r in ingest_storage(spark, source, landing, manifest, n).collect()}

    assert run(1) == {} and not os.path.exists(manifest)
    first = {"top.txt": b"at the top", "a/empty": b"", "a/b/deep": "é".encode() * 5_000_000, "a/bad": b"ok \xff", "a/cut": b"\xc3"}
    write(source, first)
    assert run(1) == {"top.txt": True, "a/empty": True, "a/b/deep": True, "a/bad": False, "a/cut": False}
    write(source, {"a/cut": b"\xc3\xa9", "c/new": b"\xef\xbb\xbfmark"})
    assert run(2) == {"a/bad": False, "a/cut": True, "c/new": True}
    assert run(3) == {"a/bad": False}
    landed = {r.object_key: r.sha256 for r in object_digests(spark, landing).collect()}
    expected = first | {"a/cut": b"\xc3\xa9", "c/new": b"\xef\xbb\xbfmark"}
    assert landed == {k: hashlib.sha256(v).hexdigest() for k, v in expected.items() if k != "a/bad"}
    assert {(r.object_key, r.byte_length) for r in list_objects(spark, landing).collect()} == {
        (k, len(v)) for k, v in expected.items() if k != "a/bad"
    }
    assert {r.object_key: r.run for r in spark.read.parquet(manifest).collect()} == {
        "top.txt": 1, "a/empty": 1, "a/b/deep": 1, "a/cut": 2, "c/new": 2
    }


def test_an_unreadable_manifest_is_an_error(spark, scratch_dir):
    write(scratch_dir, {"source/a": b"x", "manifest/part-0.parquet": b"not a table"})
    with pytest.raises(Exception, match="(?i)parquet"):
        ingest_storage(spark, f"{scratch_dir}/source", f"{scratch_dir}/landing", f"{scratch_dir}/manifest", 1)
    assert not os.path.exists(f"{scratch_dir}/landing")
