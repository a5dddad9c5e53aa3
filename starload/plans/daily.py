"""The daily run: ingest every feed's new files, then rebuild the star schema.

Ingestion lands and records new files per feed against each feed's own manifest mark.
The star schema is then fully refreshed from the rows already loaded and from everything in
the landing area, so newly landed files take part at once and a rerun doesn't repeat them. A landed
file replaces the loaded rows of the same source file.
The result summarises both steps as ``step, name, row_count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.ingest import ingest_feeds
from starload.plans.star_schema import build_star_schema
from starload.session import fresh_dir
from starload.sources.landed import landed_campaign_rows, landed_contact_lines
from starload.sources.objects import list_objects
from starload.sources.tables import read_table


def daily_ingest_and_build(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run ingestion for all feeds, then the full star-schema refresh, below ``work_dir``."""
    work = (work_dir or fresh_dir(spark, "daily")).rstrip("/")
    statuses = ingest_feeds(spark, data_dir, work, None, "mark")
    ingested = statuses.groupBy(
        F.lit("ingest").alias("step"),
        F.concat_ws(":", "folder", "status").alias("name"),
    ).agg(F.count(F.lit(1)).alias("row_count"))
    landing = f"{work}/landing"
    landed = list_objects(spark, landing).select(F.col("object_key").alias("source_file"))
    loaded = {name: read_table(spark, data_dir, name).join(landed, "source_file", "left_anti") for name in ("campaign_rows", "contact_lines")}
    tables = build_star_schema(
        loaded["campaign_rows"].unionByName(landed_campaign_rows(spark, landing)),
        loaded["contact_lines"].unionByName(landed_contact_lines(spark, landing)),
        f"{work}/star",
    )
    built = spark.createDataFrame(
        [("build", name, df.count()) for name, df in tables.items()],
        "step string, name string, row_count bigint",
    )
    return ingested.unionByName(built)
