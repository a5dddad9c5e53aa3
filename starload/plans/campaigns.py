"""Campaign analytics over each campaign's current snapshot and over its snapshot history.

A campaign appears in several exports. Its *current* row is the snapshot from the most
recently created source file (ties: greater source_file, pledged, backers_count, outcome;
NULL lowest), computed once per job by :func:`starload.operators.snapshots.current_campaigns`.
Reports then aggregate those rows with ordinary grouped aggregates (map-side partial
aggregation, so skewed categories and countries do not concentrate raw rows).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions import (
    amount,
    category_of,
    epoch_in_range,
    epoch_to_instant,
    normalized_path,
    subcategory_of,
)
from starload.operators.latest import last_per_key
from starload.operators.ranking import (
    dense_rank_within_groups,
    positions_within_groups,
    top_k_per_group,
)
from starload.operators.snapshots import SNAPSHOT_ORDER, campaign_snapshots, current_campaigns
from starload.session import fresh_dir, pin_utc
from starload.sources.sinks import write_and_reload
from starload.sources.tables import read_table

PATH_COLUMN = "category_subcategory"
# Ids that the heavy-contact sketch keeps per task.
TRACKED_ITEMS = 10_000
FINISHED = ["successful", "failed", "canceled"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "campaign_rows")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_snapshots(_rows(spark, data_dir), read_table(spark, data_dir, "drive_files"))


def current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current snapshot per campaign with the ``columns`` a report needs.

    ``category`` and ``subcategory`` are split from the category path and may be named too.
    """
    split = {"category": category_of, "subcategory": subcategory_of}
    needed = [PATH_COLUMN if c in split else c for c in columns]
    cur = current_campaigns(_rows(spark, data_dir), read_table(spark, data_dir, "drive_files"), needed)
    return cur.withColumns({c: split[c](PATH_COLUMN) for c in columns if c in split})


# ---------------------------------------------------------------------------------------
# Snapshot history


def campaign_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: its latest snapshot and the number of distinct source files."""
    packed = F.max(F.struct(*SNAPSHOT_ORDER)).alias("last")
    per_file = _snapshots(spark, data_dir).groupBy("cf_id", "source_file").agg(packed)
    latest = per_file.groupBy("cf_id").agg(
        F.max("last").alias("last"), F.count("source_file").alias("snapshots")
    )
    return latest.select(
        "cf_id",
        *[F.col(f"last.{c}") for c in ("source_file", "snapshot_time", "pledged", "backers_count", "outcome")],
        "snapshots",
    )


def _ordered_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot keys per campaign, exact repeats dropped: they cannot change any ordering.

    Partitioned by campaign, so that the windows that follow need no further shuffle. A campaign
    has a handful of snapshots, one per export.
    """
    snaps = _snapshots(spark, data_dir).select("cf_id", *SNAPSHOT_ORDER)
    return snaps.repartition("cf_id").distinct()


def _by_campaign() -> WindowSpec:
    return Window.partitionBy("cf_id").orderBy(*[F.col(c).asc_nulls_first() for c in SNAPSHOT_ORDER])


def campaign_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: the first snapshot and every snapshot whose outcome changed."""
    linked = _ordered_snapshots(spark, data_dir).withColumns(
        {
            "_first": F.row_number().over(_by_campaign()) == 1,
            "_before": F.lag("outcome").over(_by_campaign()),
        }
    )
    changes = linked.where(F.col("_first") | ~F.col("outcome").eqNullSafe(F.col("_before")))
    return changes.select(
        "cf_id",
        F.row_number().over(_by_campaign()).alias("version"),
        "outcome",
        F.col("snapshot_time").alias("changed_at"),
    )


def pledged_delta_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (campaign, source file): pledged and the change since the previous snapshot file."""
    snaps = _ordered_snapshots(spark, data_dir)
    per_file = last_per_key(snaps, ["cf_id", "source_file"], SNAPSHOT_ORDER)
    return per_file.select(
        "cf_id",
        "source_file",
        "snapshot_time",
        "pledged",
        (F.col("pledged") - F.lag("pledged").over(_by_campaign())).alias("pledged_delta"),
    )


def campaign_month_end_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write what each category held at every month's end, as known from the exports by then.

    A campaign's last snapshot of a month stands until the month of its next one, so its rows
    are repeated for the months between and summed up per month and category.
    """
    snaps = campaign_snapshots(
        _rows(spark, data_dir).select("cf_id", *[c for c in SNAPSHOT_ORDER if c != "snapshot_time"], PATH_COLUMN),
        read_table(spark, data_dir, "drive_files"),
    ).where(F.col("snapshot_time").isNotNull())
    start = F.trunc("snapshot_time", "month").alias("start")
    monthly = snaps.groupBy("cf_id", start).agg(F.max(F.struct(*SNAPSHOT_ORDER, PATH_COLUMN)).alias("last"))
    newest = snaps.agg(F.trunc(F.max("snapshot_time"), "month").alias("newest"))  # one row
    following = F.lead("start").over(Window.partitionBy("cf_id").orderBy("start"))
    until = F.coalesce(F.add_months(following, -1), F.col("newest"))
    standing = monthly.crossJoin(F.broadcast(newest)).withColumn("until", until).select(
        F.explode(F.sequence("start", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), "last.*"
    )
    table = standing.groupBy(F.date_format("month", "yyyy-MM").alias("month"), category_of(PATH_COLUMN).alias("category")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(F.col("outcome") == "live").alias("live"),
        F.count_if(F.col("outcome") == "successful").alias("successful"),
        F.sum("pledged").alias("pledged_total"),
    )
    return write_and_reload(table, out_dir or fresh_dir(spark, "month_ends"))


def campaign_conflicting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose snapshots disagree on company, category path or blurb (NULL a value).

    Most campaigns agree, which the least and greatest hash of each column shows; values are
    counted for the others only.
    """
    rows = _rows(spark, data_dir).select("cf_id", "company_name", PATH_COLUMN, "blurb")
    names = {"company_name": "company_names", PATH_COLUMN: "category_paths", "blurb": "blurbs"}
    hashed = rows.select("cf_id", *[F.xxhash64(c, F.col(c).isNull()).alias(c) for c in names])
    spread = hashed.groupBy("cf_id").agg(*[(F.min(c) < F.max(c)).alias(c) for c in names])
    differing = spread.where(reduce(or_, [F.col(c) for c in names])).select("cf_id")
    counts = [(F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint").alias(n) for c, n in names.items()]
    return rows.join(differing, "cf_id", "left_semi").groupBy("cf_id").agg(*counts)


# ---------------------------------------------------------------------------------------
# Current-snapshot reports


def pledged_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, subcategory): campaigns, pledged total, goal total, average pledged."""
    cur = current_rows(spark, data_dir, "category", "subcategory", "goal")
    return cur.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("pledged").alias("pledged_total"),
        F.sum(amount("goal")).alias("goal_total"),
        F.avg("pledged").alias("avg_pledged"),
    )


def success_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: finished campaigns, successful ones and their share."""
    cur = current_rows(spark, data_dir, "category").where(F.col("outcome").isin(FINISHED))
    per = cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("outcome") == "successful", 1)).alias("successful"),
    )
    return per.withColumn("success_rate", F.col("successful") / F.col("finished"))


def campaigns_by_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact (country, currency) pair: campaigns and pledged total."""
    cur = current_rows(spark, data_dir, "country", "currency")
    return cur.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("pledged").alias("pledged_total")
    )


def monthly_launch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC launch month ('yyyy-MM', NULL when unknown or out of range)."""
    cur = current_rows(spark, data_dir, "launched_at")
    month = F.date_format(epoch_to_instant("launched_at"), "yyyy-MM")
    return cur.groupBy(month.alias("launch_month")).agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("pledged").alias("pledged_total")
    )


def campaign_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: campaigns with a valid duration and its average, minimum and maximum."""
    cur = current_rows(spark, data_dir, "category", "launched_at", "deadline").where(
        epoch_in_range("launched_at")
        & F.col("deadline").isNotNull()
        & (F.col("deadline") >= F.col("launched_at"))
    )
    days = (F.col("deadline") - F.col("launched_at")) / F.lit(86400.0)
    return cur.withColumn("_d", days).groupBy("category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.avg("_d").alias("avg_days"),
        F.min("_d").alias("min_days"),
        F.max("_d").alias("max_days"),
    )


def funding_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns per tenth of pledged/goal; every ratio of 3 or more falls in 3.0."""
    cur = current_rows(spark, data_dir, "goal").withColumn("_goal", amount("goal"))
    ratio = F.col("pledged") / F.col("_goal")
    bucket = F.when(ratio >= 3, F.lit(3.0)).otherwise(F.floor(ratio * 10) / F.lit(10.0))
    return (
        cur.where(F.col("pledged").isNotNull() & (F.col("_goal") > 0))
        .groupBy(bucket.alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("campaigns"))
    )


def top_campaigns_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per category: the ``k`` campaigns with the most pledged (ties by cf_id)."""
    cur = current_rows(spark, data_dir, "category").where(F.col("pledged").isNotNull())
    top = top_k_per_group(
        cur.select("category", "cf_id", "pledged"),
        ["category"],
        [F.col("pledged").desc(), F.col("cf_id").asc()],
        k,
        salt_of=F.xxhash64("cf_id"),
    )
    return top.select("category", F.col("rank").cast("int"), "cf_id", "pledged")


def top_contacts_by_pledged(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` contacts with the greatest pledged total (ties by contact_id)."""
    cur = current_rows(spark, data_dir, "contact_id").where(F.col("contact_id").isNotNull())
    per = cur.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.coalesce(F.sum("pledged"), F.lit(0.0)).alias("pledged_total"),
    )
    # orderBy + limit plans as a per-partition top-k merged on one task: k rows move.
    top = per.orderBy(F.col("pledged_total").desc(), F.col("contact_id").asc()).limit(k)
    w = Window.orderBy(F.col("pledged_total").desc(), F.col("contact_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "contact_id", "campaigns", "pledged_total"
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and pledged totals per subcategory, per category and overall."""
    cur = current_rows(spark, data_dir, "category", "subcategory")
    agg = cur.rollup("category", "subcategory").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("pledged").alias("pledged_total"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "subcategory").when(F.col("_g") == 1, "category").otherwise("total")
    )
    return agg.select(level.alias("level"), "category", "subcategory", "campaigns", "pledged_total")


def country_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign counts for every grouping of country and category, with grouping flags."""
    cur = current_rows(spark, data_dir, "country", "category")
    agg = cur.cube("country", "category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.grouping("country").alias("_gc"),
        F.grouping("category").alias("_gk"),
    )
    return agg.select(
        (F.col("_gc") == 0).alias("by_country"),
        (F.col("_gk") == 0).alias("by_category"),
        "country",
        "category",
        "campaigns",
    )


def campaign_rank_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of pledged (descending) within each category; NULL pledged -> NULL rank."""
    cur = current_rows(spark, data_dir, "category").select("cf_id", "category", "pledged")
    return dense_rank_within_groups(cur, ["category"], "pledged", True, "pledged_rank")


def running_pledged_by_launch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pledged per UTC launch day and its running total.

    Days are bounded by the calendar (at most ~2.9 million between 1970 and 9999), so the
    running total runs over one small ordered table.
    """
    cur = current_rows(spark, data_dir, "launched_at").where(epoch_in_range("launched_at"))
    per_day = cur.groupBy(F.to_date(epoch_to_instant("launched_at")).alias("launch_day")).agg(
        F.coalesce(F.sum("pledged"), F.lit(0.0)).alias("day_pledged")
    )
    w = Window.orderBy("launch_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_pledged", F.sum("day_pledged").over(w))


def average_pledge_per_backer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: backers, pledged total and pledged per backer."""
    cur = current_rows(spark, data_dir, "category").where(
        F.col("pledged").isNotNull() & (F.col("backers_count") > 0)
    )
    per = cur.groupBy("category").agg(
        F.sum("backers_count").alias("backers"), F.sum("pledged").alias("pledged_total")
    )
    return per.withColumn("per_backer", F.col("pledged_total") / F.col("backers"))


def staff_pick_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and staff pick flag: finished, successful and success rate."""
    # Equal snapshots can differ in the flag: the columns before it decide which one counts.
    earlier = ["contact_id", "company_name", "goal", "country", "currency", "launched_at", "deadline"]
    cur = current_rows(spark, data_dir, "category", "staff_pick", *earlier).where(
        F.col("outcome").isin(FINISHED) & F.col("staff_pick").isNotNull()
    )
    per = cur.groupBy("category", "staff_pick").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("outcome") == "successful", 1)).alias("successful"),
    )
    return per.withColumn("success_rate", F.col("successful") / F.col("finished"))


def category_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised category paths spelled more than one exact way."""
    rows = _rows(spark, data_dir).where(F.col("category_subcategory").isNotNull())
    per = rows.groupBy(normalized_path("category_subcategory").alias("normalized_path")).agg(
        F.countDistinct("category_subcategory").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.col("spellings") > 1)


# ---------------------------------------------------------------------------------------
# Approximate and sampled reports


def approx_distinct_contacts_per_category(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Per category of all rows: HyperLogLog++ estimate of distinct contact ids."""
    rows = _rows(spark, data_dir)
    return rows.groupBy(category_of("category_subcategory").alias("category")).agg(
        F.approx_count_distinct("contact_id", rsd).alias("distinct_contacts")
    )


def approx_pledged_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Per category: approximate median and 90th percentile of current pledged amounts."""
    cur = current_rows(spark, data_dir, "category").where(F.col("pledged").isNotNull())
    per = cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.percentile_approx("pledged", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select("category", "campaigns", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_contacts(
    spark: SparkSession, data_dir: str, support: float = 0.01, floor_share: float = 0.005
) -> DataFrame:
    """Contacts holding at least ``support`` of the rows, found in one pass with a sketch.

    The sketch tracks a fixed number of ids per task, so its memory does not grow with the
    data. With ``TRACKED_ITEMS`` its counts are off by less than a thousandth of all rows; ids
    half-way between the two shares or above are reported.
    """
    top = F.expr(f"approx_top_k(contact_id, {round(1 / floor_share)}, {TRACKED_ITEMS})")
    found = (
        _rows(spark, data_dir).where(F.col("contact_id").isNotNull())
        .agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
        .select("total", F.inline("top"))
    )
    share = F.col("count") / F.col("total")
    return found.where(share >= (support + floor_share) / 2).select(
        F.col("item").alias("contact_id"), F.col("count").alias("rows"), share.alias("share")
    )


def stratified_sample_campaigns(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` current campaigns per category, drawn uniformly.

    Each campaign gets a seeded pseudo-random key (a hash of its id); a category keeps its
    smallest keys, found with a distributed global sort rather than a per-category window.
    """
    cur = current_rows(spark, data_dir, "category").select("cf_id", "category")
    sizes = cur.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    keyed = cur.withColumn("_key", F.xxhash64("cf_id", F.lit(seed)))
    ranked = positions_within_groups(keyed, ["category"], [F.col("_key"), F.col("cf_id")], "_pos")
    # Exact decimal arithmetic: 0.01 * 300 must give 3, not 3.0000000000000004.
    quota = F.ceil(F.col("_n") * F.lit(str(fraction)).cast("decimal(20,10)"))
    sizes = sizes.withColumnRenamed("category", "_c")
    joined = ranked.join(sizes, F.col("category").eqNullSafe(F.col("_c")))
    return joined.where(F.col("_pos") < quota).select("cf_id", "category")


# ---------------------------------------------------------------------------------------
# The same results stated in SQL over the raw tables (DuckDB dialect), used by the tests.

_CAT = r"regexp_extract(category_subcategory, '(?s)(.+)/', 1)"
_SUB = r"regexp_extract(category_subcategory, '(?s)/(.+)', 1)"
_GOAL = (
    r"CASE WHEN regexp_full_match(regexp_replace(goal, '^\s+|\s+$', '', 'g'), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
    r"THEN CAST(regexp_replace(goal, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
)
_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "snapshot_time", "source_file", "pledged", "backers_count", "outcome", "contact_id",
        "company_name", "goal", "country", "currency", "launched_at", "deadline",
        "staff_pick", "spotlight", "category_subcategory", "blurb",
    ]
)

SNAPSHOTS_CTE = """
ft AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS snapshot_time
       FROM drive_files GROUP BY 1),
snaps AS (SELECT r.*, ft.snapshot_time FROM campaign_rows r LEFT JOIN ft USING (source_file))"""

CURRENT_CTE = f"""{SNAPSHOTS_CTE},
cur AS (SELECT *, {_CAT} AS category, {_SUB} AS subcategory FROM snaps
        QUALIFY row_number() OVER (PARTITION BY cf_id ORDER BY {_ORDER}) = 1)"""

CAMPAIGN_LATEST_SNAPSHOT_SQL = f"""
WITH {CURRENT_CTE}
SELECT cf_id, source_file, snapshot_time, pledged, backers_count, outcome,
       (SELECT count(DISTINCT s.source_file) FROM snaps s WHERE s.cf_id = cur.cf_id) AS snapshots
FROM cur
"""

_SNAP_ORDER = ("snapshot_time ASC NULLS FIRST, source_file ASC NULLS FIRST, pledged ASC NULLS FIRST, "
               "backers_count ASC NULLS FIRST, outcome ASC NULLS FIRST")

CAMPAIGN_STATUS_HISTORY_SQL = f"""
WITH {SNAPSHOTS_CTE},
d AS (SELECT DISTINCT cf_id, snapshot_time, source_file, pledged, backers_count, outcome FROM snaps),
f AS (SELECT *, row_number() OVER (PARTITION BY cf_id ORDER BY {_SNAP_ORDER}) AS rn,
             lag(outcome) OVER (PARTITION BY cf_id ORDER BY {_SNAP_ORDER}) AS prev FROM d)
SELECT cf_id, CAST(row_number() OVER (PARTITION BY cf_id ORDER BY {_SNAP_ORDER}) AS INTEGER) AS version,
       outcome, snapshot_time AS changed_at
FROM f WHERE rn = 1 OR outcome IS DISTINCT FROM prev
"""

PLEDGED_DELTA_BETWEEN_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOTS_CTE},
k AS (SELECT cf_id, source_file, snapshot_time, pledged FROM snaps
      QUALIFY row_number() OVER (PARTITION BY cf_id, source_file
                                 ORDER BY pledged DESC NULLS LAST, backers_count DESC NULLS LAST, outcome DESC NULLS LAST) = 1)
SELECT cf_id, source_file, snapshot_time, pledged,
       pledged - lag(pledged) OVER (PARTITION BY cf_id ORDER BY snapshot_time ASC NULLS FIRST, source_file) AS pledged_delta
FROM k
"""

CAMPAIGN_CONFLICTING_SNAPSHOTS_SQL = """
WITH p AS (
  SELECT cf_id,
         CAST(count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS company_names,
         CAST(count(DISTINCT category_subcategory) + max(CASE WHEN category_subcategory IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS category_paths,
         CAST(count(DISTINCT blurb) + max(CASE WHEN blurb IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS blurbs
  FROM campaign_rows GROUP BY cf_id)
SELECT * FROM p WHERE company_names > 1 OR category_paths > 1 OR blurbs > 1
"""

PLEDGED_BY_CATEGORY_SQL = f"""
WITH {CURRENT_CTE}
SELECT category, subcategory, count(*) AS campaigns, sum(pledged) AS pledged_total,
       sum({_GOAL}) AS goal_total, avg(pledged) AS avg_pledged
FROM cur GROUP BY category, subcategory
"""

SUCCESS_RATE_BY_CATEGORY_SQL = f"""
WITH {CURRENT_CTE}
SELECT category, count(*) AS finished, count(*) FILTER (WHERE outcome = 'successful') AS successful,
       count(*) FILTER (WHERE outcome = 'successful') / count(*) AS success_rate
FROM cur WHERE outcome IN ('successful', 'failed', 'canceled') GROUP BY category
"""

CAMPAIGNS_BY_COUNTRY_CURRENCY_SQL = f"""
WITH {CURRENT_CTE}
SELECT country, currency, count(*) AS campaigns, sum(pledged) AS pledged_total FROM cur GROUP BY ALL
"""

MONTHLY_LAUNCH_COUNTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT CASE WHEN launched_at BETWEEN 0 AND 253402300799 THEN strftime((to_timestamp(launched_at) AT TIME ZONE 'UTC'), '%Y-%m') END
         AS launch_month,
       count(*) AS campaigns, sum(pledged) AS pledged_total
FROM cur GROUP BY 1
"""

CAMPAIGN_DURATION_STATS_SQL = f"""
WITH {CURRENT_CTE}
SELECT category, count(*) AS campaigns, avg((deadline - launched_at) / 86400.0) AS avg_days,
       min((deadline - launched_at) / 86400.0) AS min_days, max((deadline - launched_at) / 86400.0) AS max_days
FROM cur
WHERE launched_at BETWEEN 0 AND 253402300799 AND deadline IS NOT NULL AND deadline >= launched_at
GROUP BY category
"""

FUNDING_RATIO_HISTOGRAM_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT pledged / ({_GOAL}) AS ratio FROM cur WHERE pledged IS NOT NULL AND ({_GOAL}) > 0)
SELECT CASE WHEN ratio >= 3 THEN 3.0 ELSE floor(ratio * 10) / 10.0 END AS bucket_low, count(*) AS campaigns
FROM r GROUP BY 1
"""

TOP_CAMPAIGNS_PER_CATEGORY_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY pledged DESC, cf_id) AS INTEGER) AS rank,
             cf_id, pledged FROM cur WHERE pledged IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

TOP_CONTACTS_BY_PLEDGED_SQL = f"""
WITH {CURRENT_CTE},
p AS (SELECT contact_id, count(*) AS campaigns, coalesce(sum(pledged), 0.0) AS pledged_total
      FROM cur WHERE contact_id IS NOT NULL GROUP BY contact_id)
SELECT CAST(row_number() OVER (ORDER BY pledged_total DESC, contact_id) AS INTEGER) AS rank,
       contact_id, campaigns, pledged_total
FROM p ORDER BY pledged_total DESC, contact_id LIMIT 20
"""

CATEGORY_ROLLUP_SQL = f"""
WITH {CURRENT_CTE}
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
         AS level,
       category, subcategory, count(*) AS campaigns, sum(pledged) AS pledged_total
FROM cur GROUP BY ROLLUP (category, subcategory)
"""

COUNTRY_CATEGORY_CUBE_SQL = f"""
WITH {CURRENT_CTE}
SELECT grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       country, category, count(*) AS campaigns
FROM cur GROUP BY CUBE (country, category)
"""

CAMPAIGN_RANK_WITHIN_CATEGORY_SQL = f"""
WITH {CURRENT_CTE}
SELECT cf_id, category, pledged,
       CASE WHEN pledged IS NOT NULL THEN
         CAST(dense_rank() OVER (PARTITION BY category, pledged IS NULL ORDER BY pledged DESC) AS INTEGER) END
         AS pledged_rank
FROM cur
"""

RUNNING_PLEDGED_BY_LAUNCH_DAY_SQL = f"""
WITH {CURRENT_CTE},
d AS (SELECT CAST((to_timestamp(launched_at) AT TIME ZONE 'UTC') AS DATE) AS launch_day, coalesce(sum(pledged), 0.0) AS day_pledged
      FROM cur WHERE launched_at BETWEEN 0 AND 253402300799 GROUP BY 1)
SELECT launch_day, day_pledged, sum(day_pledged) OVER (ORDER BY launch_day) AS running_pledged FROM d
"""

AVERAGE_PLEDGE_PER_BACKER_SQL = f"""
WITH {CURRENT_CTE}
SELECT category, CAST(sum(backers_count) AS BIGINT) AS backers, sum(pledged) AS pledged_total,
       sum(pledged) / sum(backers_count) AS per_backer
FROM cur WHERE pledged IS NOT NULL AND backers_count > 0 GROUP BY category
"""

STAFF_PICK_LIFT_SQL = f"""
WITH {CURRENT_CTE}
SELECT category, staff_pick, count(*) AS finished, count(*) FILTER (WHERE outcome = 'successful') AS successful,
       count(*) FILTER (WHERE outcome = 'successful') / count(*) AS success_rate
FROM cur WHERE outcome IN ('successful', 'failed', 'canceled') AND staff_pick IS NOT NULL
GROUP BY category, staff_pick
"""

CATEGORY_PATH_VARIANTS_SQL = r"""
WITH n AS (
  SELECT category_subcategory,
         lower(regexp_replace(regexp_replace(category_subcategory, '^\s+|\s+$', '', 'g'), '\s*/\s*', '/', 'g'))
           AS normalized_path
  FROM campaign_rows WHERE category_subcategory IS NOT NULL)
SELECT normalized_path, count(DISTINCT category_subcategory) AS spellings, count(*) AS rows
FROM n GROUP BY normalized_path HAVING count(DISTINCT category_subcategory) > 1
"""

CAMPAIGN_MONTH_END_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOTS_CTE},
timed AS (SELECT * FROM snaps WHERE snapshot_time IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(snapshot_time)), date_trunc('month', max(snapshot_time)),
                                         INTERVAL 1 MONTH)) AS month FROM timed),
held AS (SELECT m.month, t.* FROM months m JOIN timed t ON t.snapshot_time < m.month + INTERVAL 1 MONTH
         QUALIFY row_number() OVER (PARTITION BY m.month, t.cf_id ORDER BY snapshot_time DESC, source_file DESC NULLS LAST,
           pledged DESC NULLS LAST, backers_count DESC NULLS LAST, outcome DESC NULLS LAST,
           category_subcategory DESC NULLS LAST) = 1)
SELECT strftime(month, '%Y-%m') AS month, {_CAT} AS category, count(*) AS campaigns,
       count(*) FILTER (outcome = 'live') AS live, count(*) FILTER (outcome = 'successful') AS successful,
       sum(pledged) AS pledged_total
FROM held GROUP BY ALL
"""
