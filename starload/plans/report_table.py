"""A reporting table of current campaigns with their contacts, from tables stored ready for that join.

Campaigns and contacts are written in buckets of ``contact_id``. This join, and later ones by contact, then read
matching buckets side by side instead of shuffling both tables again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import MAX_EPOCH_SECOND, amount_float32, category_of, epoch_to_text, subcategory_of, to_float32
from starload.operators.snapshots import current_campaigns, current_contacts
from starload.plans.star_schema import CONTACTS_PARSED_SQL, PATH_COLUMN
from starload.session import fresh_dir, pin_utc
from starload.sources.sinks import write_and_reload
from starload.sources.tables import read_table

REPORT_COLUMNS = [
    "cf_id", "company_name", "category", "subcategory", "goal", "pledged", "backers_count", "outcome", "country",
    "currency", "launch_date", "contact_id", "first_name", "last_name", "email",
]


def store_in_buckets(df: DataFrame, key: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``key`` and return it as a table that knows them.

    The table is entered in the session's catalog under a name of its own.
    """
    name = f"{path.rstrip('/').rpartition('/')[2].replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    # Dealt by the key first, so that each bucket is one file.
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def current_campaign_facts(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Each campaign's current row with typed amounts and its category texts."""
    launched = F.when(F.col("launched_at") <= MAX_EPOCH_SECOND, epoch_to_text("launched_at"))
    return current_campaigns(rows, listing, rows.columns).select(
        "cf_id", "company_name", category_of(PATH_COLUMN).alias("category"), subcategory_of(PATH_COLUMN).alias("subcategory"),
        amount_float32("goal").alias("goal"), to_float32("pledged").alias("pledged"), "backers_count", "outcome", "country",
        "currency", launched.alias("launch_date"), "contact_id",
    )


def campaign_report_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store current campaigns and contacts by contact and write the table that joins them."""
    pin_utc(spark)
    out = (out_dir or fresh_dir(spark, "report")).rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    listing = read_table(spark, data_dir, "drive_files")
    campaigns = current_campaign_facts(read_table(spark, data_dir, "campaign_rows"), listing)
    contacts = current_contacts(read_table(spark, data_dir, "contact_lines"), listing)
    contacts = contacts.select(F.col("contact_id").cast("long"), "first_name", "last_name", "email")
    stored = [
        store_in_buckets(df, "contact_id", f"{out}/{name}", buckets)
        for df, name in ((campaigns, "current_campaigns"), (contacts, "current_contacts"))
    ]
    return write_and_reload(stored[0].join(stored[1], "contact_id", "left").select(*REPORT_COLUMNS), f"{out}/report")


_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "file_time", "source_file", "pledged", "backers_count", "outcome", "contact_id", "company_name", "blurb", "goal", "country",
        "currency", "launched_at", "deadline", "staff_pick", "spotlight", "category_subcategory",
    )
)
_GOAL = r"regexp_replace(goal, '^\s+|\s+$', '', 'g')"

CAMPAIGN_REPORT_TABLE_SQL = rf"""
WITH t AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS file_time FROM drive_files GROUP BY 1),
c AS (
  SELECT r.*, t.file_time FROM campaign_rows r LEFT JOIN t USING (source_file)
  QUALIFY row_number() OVER (PARTITION BY cf_id ORDER BY {_ORDER}) = 1
),
p AS (
  SELECT k.*, t.file_time FROM ({CONTACTS_PARSED_SQL}) k LEFT JOIN t USING (source_file) WHERE contact_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY file_time DESC NULLS LAST, source_file DESC, line DESC) = 1
)
SELECT cf_id, company_name, regexp_extract(category_subcategory, '(?s)(.+)/', 1) AS category,
       regexp_extract(category_subcategory, '(?s)/(.+)', 1) AS subcategory,
       CASE WHEN regexp_full_match({_GOAL}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST({_GOAL} AS FLOAT) END AS goal,
       CAST(pledged AS FLOAT) AS pledged, backers_count, outcome, country, currency,
       CASE WHEN launched_at <= 253402300799
            THEN strftime((to_timestamp(launched_at) AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') END AS launch_date,
       c.contact_id, first_name, last_name, email
FROM c LEFT JOIN p ON p.contact_id = c.contact_id
"""
