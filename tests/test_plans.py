"""Plan shapes that matter at scale: no Python in the loads, pruning, pushdown, broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F
from starload.sources.tables import read_table
from tests.conftest import data_dir
from tests.plans import plan_text

SF = data_dir("sf0.01")


def _no_python(text: str) -> bool:
    return "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_reach_the_scan(spark):
    rows = read_table(spark, SF, "campaign_rows").where(F.col("category_subcategory").isNotNull())
    text = plan_text(rows.select("category_subcategory"))
    assert "PushedFilters: [IsNotNull(category_subcategory)]" in text


def test_histories_shuffle_rows_once(spark):
    from starload.operators.snapshots import contact_versions
    from starload.plans import campaigns, contacts

    versions = contact_versions(read_table(spark, SF, "contact_lines"), read_table(spark, SF, "drive_files"))
    for df, key in (
        (campaigns.campaign_status_history(spark, SF), "cf_id"),
        (campaigns.pledged_delta_between_snapshots(spark, SF), "cf_id"),
        (contacts.contact_history(versions), "contact_id"),
    ):
        assert plan_text(df).count(f"Arguments: hashpartitioning({key}#") == 1


def test_reports_read_only_their_columns(spark):
    from starload.plans import campaigns

    text = plan_text(campaigns.success_rate_by_category(spark, SF))
    (schema,) = [line for line in text.splitlines() if "ReadSchema" in line and "cf_id" in line]
    read = {field.split(":")[0] for field in schema.split("struct<")[1].rstrip(">").split(",")}
    assert read == {"cf_id", "source_file", "pledged", "backers_count", "outcome", "category_subcategory"}


def test_current_snapshot_does_not_shuffle_blurbs(spark):
    from starload.plans import campaigns

    text = plan_text(campaigns.pledged_by_category(spark, SF))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "cf_id" in line]
    assert schemas and all("blurb" not in s for s in schemas)
