"""Streaming jobs restarted from their checkpoint as new files arrive.

Each test splits a raw table into two arriving files: the job runs once on the first,
again (same checkpoint) after the second lands, and the final result must equal the
result over the whole table.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starload.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of

SOURCE = data_dir("sf0.01")


def _stage(folder: str, name: str, first_mask_fn):
    """Write ``name`` split in two: return a callable that lands the second part."""
    table = pq.read_table(f"{SOURCE}/{name}.parquet")
    mask = first_mask_fn(table)
    pq.write_table(table.filter(mask), f"{folder}/{name}-0001.parquet")

    def land_second():
        pq.write_table(table.filter(pc.invert(mask)), f"{folder}/{name}-0002.parquet")

    return land_second


@pytest.fixture()
def arrivals(scratch_dir):
    folder = f"{scratch_dir}/data"
    os.makedirs(folder)
    for static in ("drive_files", "feeds"):
        shutil.copy(f"{SOURCE}/{static}.parquet", f"{folder}/{static}.parquet")
    return folder


def _by_source(table):
    # Files from the first half of the year arrive first.
    return pc.less(table["source_file"], "crowdfunding/crowdfunding_20240701")


def _whole(sql: str):
    return rows_of(duck(SOURCE).execute(sql).df())


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_ingest_campaigns, jobs.STREAM_INGEST_CAMPAIGNS_SQL),
        (jobs.stream_campaign_dedup, jobs.STREAM_CAMPAIGN_DEDUP_SQL),
        (jobs.stream_category_pledge_totals, jobs.STREAM_CATEGORY_PLEDGE_TOTALS_SQL),
    ],
)
def test_campaign_streams_restart(spark, arrivals, scratch_dir, job, sql):
    land_second = _stage(arrivals, "campaign_rows", _by_source)
    work = f"{scratch_dir}/work"
    first = job(spark, arrivals, work).count()
    land_second()
    final = job(spark, arrivals, work)
    assert final.count() >= first
    assert_same(final, sql, SOURCE)
    # A third run with nothing new changes nothing.
    again = job(spark, arrivals, work)
    assert rows_of(again.toPandas()) == rows_of(final.toPandas())


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_ingest_contacts, jobs.STREAM_INGEST_CONTACTS_SQL),
        (jobs.stream_contacts_latest, jobs.STREAM_CONTACTS_LATEST_SQL),
    ],
)
def test_contact_streams_restart(spark, arrivals, scratch_dir, job, sql):
    land_second = _stage(
        arrivals, "contact_lines", lambda t: pc.less(t["source_file"], "contacts/contacts_20240701")
    )
    work = f"{scratch_dir}/work"
    job(spark, arrivals, work).count()
    land_second()
    assert_same(job(spark, arrivals, work), sql, SOURCE)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_upload_counts_hourly, jobs.STREAM_UPLOAD_COUNTS_HOURLY_SQL),
        (jobs.stream_upload_sessions, jobs.STREAM_UPLOAD_SESSIONS_SQL),
        (jobs.stream_quiet_feeds, jobs.STREAM_QUIET_FEEDS_SQL),
    ],
)
def test_listing_streams_take_late_files(spark, scratch_dir, job, sql):
    folder = f"{scratch_dir}/data"
    os.makedirs(folder)
    table = pq.read_table(f"{SOURCE}/drive_files.parquet")
    # The second file holds the oldest files of every feed: they arrive late.
    late = pc.less(table["createdTime"], "2024-03")
    pq.write_table(table.filter(pc.invert(late)), f"{folder}/drive_files-0001.parquet")
    work = f"{scratch_dir}/work"
    job(spark, folder, work).count()
    pq.write_table(table.filter(late), f"{folder}/drive_files-0002.parquet")
    assert_same(job(spark, folder, work), sql, SOURCE)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_ingest_campaigns, jobs.STREAM_INGEST_CAMPAIGNS_SQL),
        (jobs.stream_ingest_contacts, jobs.STREAM_INGEST_CONTACTS_SQL),
        (jobs.stream_campaign_dedup, jobs.STREAM_CAMPAIGN_DEDUP_SQL),
        (jobs.stream_upload_counts_hourly, jobs.STREAM_UPLOAD_COUNTS_HOURLY_SQL),
        (jobs.stream_upload_sessions, jobs.STREAM_UPLOAD_SESSIONS_SQL),
        (jobs.stream_quiet_feeds, jobs.STREAM_QUIET_FEEDS_SQL),
        (jobs.stream_contacts_latest, jobs.STREAM_CONTACTS_LATEST_SQL),
        (jobs.stream_category_pledge_totals, jobs.STREAM_CATEGORY_PLEDGE_TOTALS_SQL),
    ],
)
def test_tables_of_several_part_files(spark, scratch_dir, job, sql):
    """Tables written as folders of part files, another part arriving between two runs."""
    data = f"{scratch_dir}/parts"
    late = []
    for name in ("drive_files", "feeds", "campaign_rows", "contact_lines"):
        table = pq.read_table(f"{SOURCE}/{name}.parquet")
        os.makedirs(f"{data}/{name}.parquet")
        third = len(table) // 3
        for k in range(3):
            part = table.slice(k * third, third if k < 2 else None)
            path = f"{data}/{name}.parquet/part-{k}.parquet"
            if k == 2 and name in ("campaign_rows", "contact_lines"):
                late.append((part, path))
            else:
                pq.write_table(part, path)
    job(spark, data, f"{scratch_dir}/work").count()
    for part, path in late:
        pq.write_table(part, path)
    assert_same(job(spark, data, f"{scratch_dir}/work"), sql, SOURCE)
