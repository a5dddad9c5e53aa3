"""The daily run lands new files and rebuilds the four tables in one call."""

from __future__ import annotations

import os

from starload.plans.daily import daily_ingest_and_build
from tests.conftest import data_dir


def test_landing_reconciliation_after_a_run(spark, scratch_dir):
    from starload.plans.ingest import landing_reconciliation

    rows = landing_reconciliation(spark, data_dir("sf0.01"), f"{scratch_dir}/work").collect()
    states = {r.state for r in rows}
    assert states <= {"ok", "empty_not_listed"}
    assert sum(r.state == "ok" for r in rows) > 0
    for r in rows:
        if r.state == "ok":
            assert r.stored_bytes == r.expected_bytes
