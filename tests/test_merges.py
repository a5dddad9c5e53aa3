"""Merges and incremental loads on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.plans.merges import merge_campaigns, merge_contacts


def _row(cf_id, path, source="crowdfunding/a.csv"):
    return (cf_id, 1, "Co", "text", "100", 5.0, "live", 1, "US", "USD", 1700000000, 1700086400, True, False, path, source)


def test_contact_merge_is_idempotent(spark):
    cols = "contact_id int, first_name string, last_name string, email string, line_time timestamp, source_file string, line string"
    old = spark.createDataFrame([(1, "Ana", "Silva", "a@x", None, "a", "l1"), (2, "Bo", "Li", None, None, "a", "l2")], cols)
    new = spark.createDataFrame([(2, "Bo", "Li", "b@x", None, "b", "l3"), (3, "Cy", "Po", None, None, "b", "l4")], cols)
    merged = merge_contacts(old, new)
    assert {r.contact_id: r.action for r in merged.collect()} == {1: "unchanged", 2: "updated", 3: "inserted"}
    again = merge_contacts(merged.drop("action"), new)
    assert {r.action for r in again.collect()} == {"unchanged"}
    assert again.drop("action").exceptAll(merged.drop("action")).isEmpty()


def test_campaign_merge_actions(spark):
    cols = "cf_id bigint, source_file string, snapshot_time timestamp, pledged double, backers_count bigint, outcome string"
    existing = spark.createDataFrame(
        [(1, "a", None, 1.0, 1, "live"), (2, "a", None, 2.0, 1, "live")], cols
    ).withColumn("snapshot_time", F.to_timestamp(F.lit("2024-01-01 00:00:00")))
    incoming = spark.createDataFrame(
        [(2, "b", None, 9.0, 3, "successful"), (3, "b", None, 4.0, 1, "live")], cols
    ).withColumn("snapshot_time", F.to_timestamp(F.lit("2024-02-01 00:00:00")))
    merged = merge_campaigns(existing, incoming)
    assert {r.cf_id: r.action for r in merged.collect()} == {1: "unchanged", 2: "updated", 3: "inserted"}
    again = merge_campaigns(merged.drop("action"), incoming)
    assert {r.action for r in again.collect()} == {"unchanged"}
