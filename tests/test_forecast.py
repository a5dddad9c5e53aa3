"""The forecast on held-out campaigns, and what it may look at."""

from __future__ import annotations

import os

import pytest

from starload.plans.forecast import live_campaign_forecast, live_states
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_held_out_quality(spark, scratch_dir, name):
    rows = live_campaign_forecast(spark, data_dir(name), f"{scratch_dir}/model").toPandas()
    assert os.path.isdir(f"{scratch_dir}/model") and (rows.cf_id % 5 == 0).all() and rows.cf_id.is_unique
    ranks, good = rows.probability.rank(), rows.label == 1
    auc = (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum()
    brier = ((rows.probability - rows.label) ** 2).mean()
    assert auc >= 0.95 and brier <= 0.08, (auc, brier)


def test_later_snapshots_give_the_outcome_only(spark):
    rows = spark.createDataFrame(
        [(1, 1, "a", 5.0, 1, "live", "10"), (1, 2, "b", 7.0, 2, "live", "10"), (1, 3, "c", 99.0, 9, "failed", "99"),
         (2, 1, "a", 5.0, 1, "failed", "10"), (3, None, "a", None, None, "live", None)],
        "cf_id long, snapshot_time int, source_file string, pledged double, backers_count long, outcome string, goal string",
    ).selectExpr("*", "0L AS launched_at", "1L AS deadline")
    found = {r.cf_id: (r.pledged, r.goal, r.final) for r in live_states(rows).collect()}
    assert found == {1: (7.0, "10", "failed"), 3: (None, None, "live")}
