"""Data-quality gates in front of the loads: rule checks and quarantine tables.

Each rule is a boolean column; a failing row carries the sorted list of the codes it
breaks. Quarantine rows are written to their own table and only passing rows continue to
the load, so one dirty export never blocks or silently pollutes the star schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import (
    MAX_EPOCH_SECOND,
    amount,
    category_of,
    is_record_line,
    subcategory_of,
    with_contact_fields,
)
from starload.plans.star_schema import load_campaigns
from starload.session import fresh_dir, pin_utc
from starload.sources.sinks import write_and_reload
from starload.sources.tables import read_table


def campaign_rules() -> dict[str, Column]:
    """Rule code -> condition that marks a crowdfunding row as breaking it."""
    path = F.col("category_subcategory")
    launch, deadline = F.col("launched_at"), F.col("deadline")
    return {
        "goal_missing": F.col("goal").isNull(),
        "goal_unreadable": F.col("goal").isNotNull() & amount("goal").isNull(),
        "pledged_missing": F.col("pledged").isNull(),
        "contact_missing": F.col("contact_id").isNull(),
        "launch_missing": launch.isNull(),
        "launch_out_of_range": (launch < 0) | (launch > MAX_EPOCH_SECOND),
        "deadline_missing": deadline.isNull(),
        "deadline_before_launch": deadline < launch,
        "category_missing": path.isNull(),
        "category_unsplit": path.isNotNull()
        & ((category_of(path) == "") | (subcategory_of(path) == "")),
    }


def reasons_of(rules: dict[str, Column]) -> Column:
    """Sorted array of the codes whose condition is true (NULL conditions count as false)."""
    codes = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules.items()]
    return F.array_sort(F.filter(F.array(*codes), lambda c: c.isNotNull()))


def campaign_row_problems(rows: DataFrame) -> DataFrame:
    """Rows with a ``reasons`` array (empty for passing rows)."""
    return rows.withColumn("reasons", reasons_of(campaign_rules()))


def contact_line_problems(lines: DataFrame) -> DataFrame:
    """``source_file, line, reasons`` for record-like lines that give no usable contact.

    'not_json' when the unwrapped text is not a JSON object (no other code then);
    otherwise 'bad_contact_id' when the contacts table would get a NULL id, and 'no_email'
    when email is missing or null.
    """
    records = with_contact_fields(lines.where(is_record_line("line")))
    is_object = F.col("is_object")
    rules = {
        "bad_contact_id": is_object & F.col("contact_id").isNull(),
        "no_email": is_object & F.col("email").isNull(),
        "not_json": ~is_object,
    }
    flagged = records.select("source_file", "line", reasons_of(rules).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def campaign_row_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine failing crowdfunding rows with their reasons and load the passing ones.

    The fact and its dimensions below ``out_dir/star`` hold the passing rows only. Returns the
    quarantine table.
    """
    pin_utc(spark)
    out = (out_dir or fresh_dir(spark, "campaign_quality")).rstrip("/")
    checked = campaign_row_problems(read_table(spark, data_dir, "campaign_rows"))
    load_campaigns(checked.where(F.size("reasons") == 0).drop("reasons"), f"{out}/star")
    failed = checked.where(F.size("reasons") > 0).select("cf_id", "source_file", "reasons")
    return write_and_reload(failed, f"{out}/quarantine")


CAMPAIGN_ROW_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT cf_id, source_file, list_sort(list_filter([
    CASE WHEN goal IS NULL THEN 'goal_missing' END,
    CASE WHEN goal IS NOT NULL AND NOT regexp_full_match(regexp_replace(goal, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'goal_unreadable' END,
    CASE WHEN pledged IS NULL THEN 'pledged_missing' END,
    CASE WHEN contact_id IS NULL THEN 'contact_missing' END,
    CASE WHEN launched_at IS NULL THEN 'launch_missing' END,
    CASE WHEN launched_at < 0 OR launched_at > 253402300799 THEN 'launch_out_of_range' END,
    CASE WHEN deadline IS NULL THEN 'deadline_missing' END,
    CASE WHEN deadline < launched_at THEN 'deadline_before_launch' END,
    CASE WHEN category_subcategory IS NULL THEN 'category_missing' END,
    CASE WHEN category_subcategory IS NOT NULL
          AND (regexp_extract(category_subcategory, '(?s)(.+)/', 1) = ''
               OR regexp_extract(category_subcategory, '(?s)/(.+)', 1) = '') THEN 'category_unsplit' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM campaign_rows)
SELECT * FROM r WHERE len(reasons) > 0
"""
