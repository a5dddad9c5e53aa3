"""Incremental ingestion: land new files of each feed, then record them in its manifest.

A run, for every feed folder:

1. reads the feed's manifest history (missing = first run, unreadable = error);
2. selects listed files that are new, either strictly after the feed's high-water mark
   (``select='mark'``) or never recorded (``select='unseen'``, which also catches late
   arrivals and files tied with the mark);
3. checks each selected file's downloaded body (present and valid UTF-8) and picks, among
   good files sharing a folder and name, the newest one to land (greatest instant, then id);
4. materialises that plan once, copies the landed bodies to ``<landing>/<folder>/<name>``
   from the executors, and only when every copy succeeded
5. appends the landed and superseded rows to the feed's manifest.

Failed files are not recorded. They are listed in the feed's retry table, written before its
manifest, so the next run selects them again even if the mark has passed them. A rerun after a
stop before step 5 copies the same bodies to the same keys and then records them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import object_key, valid_utf8
from starload.operators.files import (
    LISTING_COLUMNS,
    distinct_files,
    filter_files,
    manifest_marks,
    newest_per_name,
    not_recorded,
    with_instant,
)
from starload.session import cut_lineage, fresh_dir, pin_utc, session_conf
from starload.sources.files import land_bodies, read_manifest, scan_file_sizes
from starload.sources.manifests import manifest_in_force
from starload.sources.sinks import append_parquet
from starload.sources.tables import read_table, table_path

# File bodies per Arrow batch sent to a copy task.
BODY_BATCH_ROWS = 64


def plan_ingest(
    listing: DataFrame,
    bodies: DataFrame,
    history: DataFrame,
    folders: list[str] | None = None,
    select: str = "mark",
    retries: DataFrame | None = None,
) -> DataFrame:
    """Status of every selected file: ``id, name, createdTime, mimeType, folder, status``.

    ``status`` is 'landed', 'superseded' (good, but a newer file of the same name wins) or
    'failed' (no body, or a body that is not valid UTF-8). Folders never affect each
    other's marks or name conflicts. ``retries`` (``folder, id``) names files that failed in
    earlier runs: those not recorded since are selected whatever the mark. An older file that
    lands late never replaces a newer one of the same name.
    """
    if select not in ("mark", "unseen"):
        raise ValueError(f"select must be 'mark' or 'unseen', not {select!r}")
    files = distinct_files(listing)
    recorded = with_instant(history)
    if folders is not None:
        files = files.where(F.col("folder").isin(folders))
        recorded = recorded.where(F.col("folder").isin(folders))

    late = select == "unseen" or retries is not None
    if select == "mark":
        selected = filter_files(files, after=manifest_marks(recorded))
        if retries is not None:
            waiting = not_recorded(retries.select("folder", "id").distinct(), recorded)
            selected = selected.unionByName(files.join(waiting, ["folder", "id"], "left_semi")).distinct()
    else:
        selected = not_recorded(files, recorded)

    # Bodies are checked where they are read; only the verdicts are shuffled.
    verdicts = bodies.select("id", valid_utf8("content").alias("_good"))
    checked = selected.join(verdicts, "id", "left").withColumn("_good", F.coalesce("_good", F.lit(False)))

    # Candidates for each landed object: the good selected files, plus, where older files can
    # be selected, the recorded files.
    pool = checked.where("_good").select("folder", "name", "instant", "id")
    if late:
        pool = pool.unionByName(recorded.select("folder", "name", "instant", "id"))
    winners = pool.groupBy("folder", "name").agg(
        F.max(F.struct("instant", "id"))["id"].alias("id")
    ).select("folder", "id", F.lit(True).alias("_wins"))

    status = (
        F.when(~F.col("_good"), "failed")
        .when(F.coalesce(F.col("_wins"), F.lit(False)), "landed")
        .otherwise("superseded")
    )
    return checked.join(winners, ["folder", "id"], "left").select(
        *LISTING_COLUMNS, status.alias("status")
    )


def execute_ingest(
    plan: DataFrame,
    bodies: DataFrame,
    landing_root: str,
    manifest_paths: dict[str, str],
    retry_paths: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the landed bodies of ``plan``, then append recorded rows per feed manifest.

    ``manifest_paths`` maps each folder to the manifest table its rows are appended to,
    ``retry_paths`` to the table that its failed files are appended to.
    Returns the materialised plan. Nothing is written when no file is selected, and no
    manifest changes unless every copy succeeded.
    """
    spark = plan.sparkSession
    plan = cut_lineage(plan)
    if plan.isEmpty():
        return plan

    landed = plan.where(F.col("status") == "landed").join(bodies, "id").select(
        "id", object_key("folder", "name").alias("object_key"), "content"
    )
    copies = land_bodies(landed, landing_root)
    # Any failed copy raises here, before a single manifest row is written. Bodies are
    # whole files, so they go to the copy tasks in small Arrow batches.
    with session_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BODY_BATCH_ROWS)):
        copies.agg(F.count(F.lit(1)), F.sum("bytes_written")).collect()

    failed = plan.where(F.col("status") == "failed").select(*LISTING_COLUMNS)
    recorded = plan.where(F.col("status").isin("landed", "superseded")).select(*LISTING_COLUMNS)
    # The retry tables come first: once a mark moves on, nothing else remembers a failed file.
    for rows, paths in ((failed, retry_paths or {}), (recorded, manifest_paths)):
        for folder, path in paths.items():
            own = rows.where(F.col("folder") == folder)
            if not own.isEmpty():
                append_parquet(own, manifest_in_force(path))
    return plan


def feed_manifest_paths(feeds: DataFrame, manifest_root: str) -> dict[str, str]:
    """Folder -> ``<manifest_root>/<manifest_name>`` for each configured feed.

    The feed configuration is a handful of rows, so it is read on the driver.
    """
    root = manifest_root.rstrip("/")
    rows = feeds.select("folder", "manifest_name").collect()
    return {r["folder"]: f"{root}/{r['manifest_name']}" for r in rows}


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    folders: list[str] | None = None,
    select: str = "mark",
) -> DataFrame:
    """Ingest the given feed folders (all configured feeds when None) of a data folder.

    History is the recorded manifest table of the data folder plus anything earlier runs
    appended below ``work_dir/manifests``; new objects land below ``work_dir/landing``. Files
    that failed are remembered below ``work_dir/retries``.
    """
    pin_utc(spark)
    work = work_dir.rstrip("/")
    feeds = read_table(spark, data_dir, "feeds")
    if folders is not None:
        feeds = feeds.where(F.col("folder").isin(folders))
    manifests = feed_manifest_paths(feeds, f"{work}/manifests")
    history = read_manifest(spark, [table_path(data_dir, "landed_manifest"), *manifests.values()])
    listing = read_table(spark, data_dir, "drive_files")
    bodies = read_table(spark, data_dir, "file_bodies")
    retry_paths = feed_manifest_paths(feeds, f"{work}/retries")
    retries = read_manifest(spark, list(retry_paths.values()))
    waiting = None if retries.isEmpty() else retries
    plan = plan_ingest(listing, bodies, history, list(manifests), select, waiting)
    return execute_ingest(plan, bodies, f"{work}/landing", manifests, retry_paths)


def incremental_ingest(
    spark: SparkSession, data_dir: str, folder: str = "crowdfunding", work_dir: str | None = None
) -> DataFrame:
    """Land one feed's files created after its high-water mark, then record them."""
    return ingest_feeds(spark, data_dir, work_dir or fresh_dir(spark, "ingest"), [folder], "mark")


def incremental_ingest_unseen(
    spark: SparkSession, data_dir: str, folder: str = "crowdfunding", work_dir: str | None = None
) -> DataFrame:
    """Land one feed's files that its manifest never recorded, then record them."""
    return ingest_feeds(spark, data_dir, work_dir or fresh_dir(spark, "ingest"), [folder], "unseen")


def multi_feed_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest every configured feed against its own mark in one run."""
    return ingest_feeds(spark, data_dir, work_dir or fresh_dir(spark, "ingest"), None, "mark")


def union_manifest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The extended manifest after a run: recorded history followed by this run's rows."""
    work = (work_dir or fresh_dir(spark, "ingest")).rstrip("/")
    multi_feed_ingest(spark, data_dir, work)
    feeds = read_table(spark, data_dir, "feeds")
    appended = feed_manifest_paths(feeds, f"{work}/manifests").values()
    return read_manifest(spark, [table_path(data_dir, "landed_manifest"), *appended])


def reconcile_landing(
    spark: SparkSession, landing_root: str, manifest: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Compare the objects in a landing area with what the manifest says landed there.

    The manifest's newest row per folder and name is the file that should be stored (its
    body's size is the expected size). ``state`` is 'ok', 'size_mismatch', 'missing_object'
    (recorded, not stored), 'unrecorded_object' (stored, not recorded) or
    'empty_not_listed' (an expected empty object: Spark's file listing skips empty files).
    """
    expected = newest_per_name(with_instant(manifest)).select(
        "folder", "name", F.col("id").alias("recorded_id")
    )
    sizes = bodies.select(
        F.col("id").alias("recorded_id"), F.octet_length("content").cast("bigint").alias("expected_bytes")
    )
    expected = expected.join(sizes, "recorded_id", "left")
    stored = scan_file_sizes(spark, landing_root).withColumnRenamed("bytes", "stored_bytes")
    joined = expected.join(stored, ["folder", "name"], "full")
    state = (
        F.when(F.col("recorded_id").isNull(), "unrecorded_object")
        .when(F.col("stored_bytes").isNull() & (F.col("expected_bytes") == 0), "empty_not_listed")
        .when(F.col("stored_bytes").isNull(), "missing_object")
        .when(~F.col("stored_bytes").eqNullSafe(F.col("expected_bytes")), "size_mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "folder", "name", "recorded_id", "expected_bytes", "stored_bytes", state.alias("state")
    )


def landing_reconciliation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest every feed, then check the landing area against the rows this run recorded."""
    work = (work_dir or fresh_dir(spark, "ingest")).rstrip("/")
    multi_feed_ingest(spark, data_dir, work)
    feeds = read_table(spark, data_dir, "feeds")
    recorded = read_manifest(spark, list(feed_manifest_paths(feeds, f"{work}/manifests").values()))
    bodies = read_table(spark, data_dir, "file_bodies")
    return reconcile_landing(spark, f"{work}/landing", recorded, bodies)


# ---------------------------------------------------------------------------------------
# SQL statements of the selection and status rules (DuckDB dialect), used by the tests.

_FILES = """
files AS (
  SELECT id, name, createdTime, mimeType, folder, CAST(createdTime AS TIMESTAMP) AS instant
  FROM (SELECT DISTINCT * FROM drive_files)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(createdTime AS TIMESTAMP) DESC, name DESC) = 1
)"""

def ingest_sql(folders_sql: str, select: str) -> str:
    """DuckDB SQL for the statuses of an ingestion run over the given folders."""
    if select == "mark":
        selected = """
selected AS (
  SELECT f.* FROM files f
  LEFT JOIN (SELECT folder, max(CAST(createdTime AS TIMESTAMP)) AS mark FROM landed_manifest GROUP BY folder) m
    USING (folder)
  WHERE f.folder IN ({folders}) AND (m.mark IS NULL OR f.instant > m.mark)
)""".format(folders=folders_sql)
        pool = "SELECT folder, name, instant, id FROM checked WHERE good"
    else:
        selected = """
selected AS (
  SELECT f.* FROM files f
  WHERE f.folder IN ({folders})
    AND NOT EXISTS (SELECT 1 FROM landed_manifest m WHERE m.folder = f.folder AND m.id = f.id)
)""".format(folders=folders_sql)
        pool = """SELECT folder, name, instant, id FROM checked WHERE good
           UNION ALL
           SELECT folder, name, CAST(createdTime AS TIMESTAMP), id FROM landed_manifest
           WHERE folder IN ({folders})""".format(folders=folders_sql)
    return f"""
WITH {_FILES},
bodies AS (SELECT id, try(decode(content)) IS NOT NULL AS utf8_ok FROM file_bodies),
{selected},
checked AS (
  SELECT s.*, coalesce(b.utf8_ok, false) AS good FROM selected s LEFT JOIN bodies b USING (id)
),
winners AS (
  SELECT folder, arg_max(id, (instant, id)) AS id FROM ({pool}) GROUP BY folder, name
)
SELECT c.id, c.name, c.createdTime, c.mimeType, c.folder,
       CASE WHEN NOT c.good THEN 'failed'
            WHEN w.id IS NOT NULL THEN 'landed' ELSE 'superseded' END AS status
FROM checked c LEFT JOIN winners w ON w.folder = c.folder AND w.id = c.id
"""

INCREMENTAL_INGEST_SQL = ingest_sql("'crowdfunding'", "mark")

INCREMENTAL_INGEST_UNSEEN_SQL = ingest_sql("'crowdfunding'", "unseen")

MULTI_FEED_INGEST_SQL = ingest_sql("SELECT folder FROM feeds", "mark")


UNION_MANIFEST_SQL = f"""
SELECT id, name, createdTime, mimeType, folder FROM landed_manifest
UNION ALL
SELECT id, name, createdTime, mimeType, folder
FROM ({MULTI_FEED_INGEST_SQL}) WHERE status IN ('landed', 'superseded')
"""
