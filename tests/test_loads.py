"""Committed loads, releases and reads by export day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.plans import loads
from starload.sources.tables import CAMPAIGN_ROWS_SCHEMA, read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

SCHEMA = "source_file string, n int"


def rows_of(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rows_since_match_sql(spark, scratch_dir, name):
    assert_same(loads.campaign_rows_since(spark, data_dir(name), out_dir=scratch_dir), loads.CAMPAIGN_ROWS_SINCE_SQL, data_dir(name))


def test_rows_since_open_no_older_day(spark, scratch_dir):
    files = [(f"crowdfunding/{d}", f"2024-0{d}-01T0{d}:00:00Z") for d in range(1, 6)]
    listing = spark.createDataFrame([(k, k.split("/")[1], t, "text/csv", "crowdfunding") for k, t in files],
                                    "id string, name string, createdTime string, mimeType string, folder string")
    rows = spark.createDataFrame([(i, k) for i, k in enumerate([*[k for k, _ in files], "crowdfunding/unlisted"])], "cf_id long, source_file string")
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CAMPAIGN_ROWS_SCHEMA])
    loads.store_by_export_day(rows, listing, scratch_dir)
    found = loads.rows_since(spark, scratch_dir, "2024-03-01T03:00:00Z")
    assert sorted(r.cf_id for r in found.collect()) == [3, 4]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(export_day" in scan
