"""Learned, approximate and sampled queries checked against held-out scores and exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from starload.plans import campaigns
from tests.conftest import data_dir
from tests.oracle import duck

SF = data_dir("sf0.01")


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # Average ranks over ties.
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j + 2) / 2
        i = j + 1
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_approx_distinct_contacts(spark):
    got = {r.category: r.distinct_contacts for r in campaigns.approx_distinct_contacts_per_category(spark, SF).collect()}
    exact = duck(SF).execute(
        "SELECT regexp_extract(category_subcategory, '(?s)(.+)/', 1) AS c, count(DISTINCT contact_id) AS n "
        "FROM campaign_rows GROUP BY 1"
    ).fetchall()
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= 0.05 * n


def test_heavy_contacts(spark):
    got = {r.contact_id: r for r in campaigns.approx_heavy_contacts(spark, SF).collect()}
    counts = duck(SF).execute(
        "SELECT contact_id, count(*) FROM campaign_rows WHERE contact_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in counts)
    for cid, c in counts:
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
        if cid in got:
            assert abs(got[cid].rows - c) <= 0.005 * n
            assert got[cid].share == pytest.approx(got[cid].rows / n)


def test_pledged_quantiles(spark):
    cur = campaigns.current_rows(spark, SF, "category").where(F.col("pledged").isNotNull()).select("category", "pledged").toPandas()
    got = campaigns.approx_pledged_quantiles(spark, SF).toPandas()
    for row in got.itertuples():
        values = np.sort(cur[cur.category.isna()].pledged.values if row.category is None else cur[cur.category == row.category].pledged.values)
        n = len(values)
        assert row.campaigns == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert any(abs(r - target) <= tol for r in ranks)


def test_stratified_sample(spark):
    first = campaigns.stratified_sample_campaigns(spark, SF, seed=3).toPandas()
    again = campaigns.stratified_sample_campaigns(spark, SF, seed=3).toPandas()
    sizes = campaigns.current_rows(spark, SF, "category").groupBy("category").count().toPandas()
    assert sorted(first.cf_id) == sorted(again.cf_id)
    assert first.cf_id.is_unique
    for row in sizes.itertuples():
        picked = first[first.category.isna()] if row.category is None else first[first.category == row.category]
        assert len(picked) == math.ceil(row.count / 100)
