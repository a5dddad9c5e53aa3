"""How many distinct contacts stand behind the exports of a range of months.

Distinct counts of months can't be added up, as a contact may appear in several. So each month is stored as
a mergeable sketch, once; any range is then answered by merging a few small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.snapshots import with_file_time
from starload.session import fresh_dir, pin_utc
from starload.sources.sinks import write_and_reload
from starload.sources.tables import read_table

# 2^14 registers: estimates are off by about 0.8% (one standard deviation).
SKETCH_BITS = 14


def monthly_contacts(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """``month, contacts``: a sketch of the distinct contacts in each month's exports."""
    timed = with_file_time(rows.select("contact_id", "source_file"), listing, "at").where("at IS NOT NULL")
    month = F.trunc("at", "month").alias("month")
    return timed.groupBy(month).agg(F.hll_sketch_agg("contact_id", SKETCH_BITS).alias("contacts"))


def reach_by_period(monthly: DataFrame) -> DataFrame:
    """``from_month, to_month, distinct_contacts`` for every range between the first and the last month."""
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    step = F.expr("INTERVAL 1 MONTH")
    months = span.select("first", "last", F.explode(F.sequence("first", "last", step)).alias("month"))
    ranges = (
        months.join(monthly, "month", "left")
        .withColumn("from", F.explode(F.sequence("first", "month", step)))
        .withColumn("to", F.explode(F.sequence("month", "last", step)))
    )
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("contacts")), F.lit(0)).cast("long")
    return ranges.groupBy("from", "to").agg(estimate.alias("distinct_contacts")).select(
        F.date_format("from", "yyyy-MM").alias("from_month"), F.date_format("to", "yyyy-MM").alias("to_month"), "distinct_contacts"
    )


def contact_reach_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary per month of exports and answer every range of months from them."""
    pin_utc(spark)
    monthly = monthly_contacts(read_table(spark, data_dir, "campaign_rows"), read_table(spark, data_dir, "drive_files"))
    return reach_by_period(write_and_reload(monthly, out_dir or fresh_dir(spark, "monthly_contacts")))
