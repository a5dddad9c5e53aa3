"""Schema drift, reach by period and the reporting table."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from starload.plans.reach import contact_reach_by_period
from starload.plans.report_table import CAMPAIGN_REPORT_TABLE_SQL, campaign_report_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_table_matches_sql(spark, scratch_dir, name):
    assert_same(campaign_report_table(spark, data_dir(name), scratch_dir), CAMPAIGN_REPORT_TABLE_SQL, data_dir(name))


def test_stored_buckets_are_joined_without_a_shuffle(spark, scratch_dir):
    campaign_report_table(spark, data_dir("sf0.001"), scratch_dir, 4)
    campaigns, contacts = (
        spark.table(next(t.name for t in spark.catalog.listTables() if t.name.startswith(name) and scratch_dir in str(
            spark.sql(f"DESCRIBE EXTENDED {t.name}").where("col_name = 'Location'").first()[1])))
        for name in ("current_campaigns", "current_contacts")
    )
    plan = campaigns.hint("merge").join(contacts, "contact_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reach_is_close_to_the_exact_count(spark, scratch_dir, name):
    rows = duck(data_dir(name)).execute("""
        WITH t AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS seen FROM drive_files GROUP BY 1),
        r AS (SELECT contact_id, date_trunc('month', seen) AS month FROM campaign_rows JOIN t USING (source_file)),
        m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM r)
        SELECT strftime(a.month, '%Y-%m'), strftime(b.month, '%Y-%m'),
               (SELECT count(DISTINCT contact_id) FROM r WHERE r.month BETWEEN a.month AND b.month)
        FROM m a JOIN m b ON a.month <= b.month""").fetchall()
    exact = {(a, b): n for a, b, n in rows}
    found = {(r.from_month, r.to_month): r.distinct_contacts for r in contact_reach_by_period(spark, data_dir(name), scratch_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def drift_by_hand(lines, times) -> dict:
    """Per file and field: records, types and change, file by file."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    files = defaultdict(lambda: (Counter(), defaultdict(set)))
    for line, source in lines:
        text = line[1:-1].replace('""', '"') if len(line) > 1 and line[0] == line[-1] == '"' else line
        try:
            record = json.loads(text) if '"' in line else None
        except ValueError:
            continue
        if isinstance(record, dict):
            for field, value in record.items():
                files[source][0][field] += 1
                files[source][1][field] |= {kinds[type(value)]} if value is not None else set()
    result, known = {}, defaultdict(set)
    for source in sorted(files, key=lambda s: (times.get(s) or "", s)):
        counts, types = files[source]
        for field in {*known, *counts}:
            change = "new" if field not in known else "missing" if not counts[field] else "retyped" if types[field] - known[field] else "same"
            result[source, field] = (counts[field], sorted(types[field]), change)
        for field in counts:
            known[field] |= types[field]
    return result


def drift(df) -> dict:
    rows = df.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(r.source_file, r.field): (r.records, r.types, r.change) for r in rows}
