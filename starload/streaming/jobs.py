"""Structured Streaming forms of ingestion and of running aggregates.

Every job reads a raw table of a data folder as a file stream with a declared schema (new
files named ``<table>*.parquet`` are picked up as they arrive), keeps its progress and state
in a checkpoint, processes what is available and stops (``trigger(availableNow=True)``).
Restarting with the same checkpoint processes only files that arrived since.

Sinks:

* append-only results go to a Parquet file sink, whose commit log makes each micro-batch
  land exactly once;
* complete-mode aggregates (windowed counts) are written by ``foreachBatch`` as a new
  version of the table per micro-batch, at a path derived from the batch id, so a
  re-executed batch rewrites the same version instead of adding rows;
* per-key current-state tables (upserts, running totals) keep each key's current row in
  the stream's state store and append only the changed keys per micro-batch; readers merge
  the change log (see ``_current_by_key``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import CONTACT_COLUMNS, category_of, instant, is_record_line, with_contact_fields
from starload.operators.latest import last_per_key
from starload.operators.snapshots import LINE_ORDER, file_times
from starload.plans.star_schema import CONTACTS_PARSED_SQL
from starload.session import fresh_dir, pin_utc
from starload.sources.tables import read_table, stream_table
from starload.sources.versions import VersionedTable

# A session ends when the next file comes 30 minutes or more later.
SESSION_GAP = "30 minutes"
# Uploads are first counted by slots shorter than that gap, which never hold a session's end
# and another one's start.
SESSION_SLOT = "15 minutes"


def run_available(writer, checkpoint: str) -> None:
    """Start ``writer`` on everything available now, wait for it and surface failures."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> str:
    pin_utc(spark)
    return (work_dir or fresh_dir(spark, name)).rstrip("/")


# ---------------------------------------------------------------------------------------
# Append-only streams


def stream_ingest_campaigns(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append newly arrived crowdfunding rows, unchanged, to a Parquet table."""
    work = _dirs(spark, "stream_campaigns", work_dir)
    rows = stream_table(spark, data_dir, "campaign_rows")
    run_available(rows.writeStream.format("parquet").option("path", f"{work}/table"), f"{work}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{work}/table")


def parse_contact_stream(lines: DataFrame) -> DataFrame:
    """Contact rows of record lines (as in the contacts table) with their source file."""
    parsed = with_contact_fields(lines.where(is_record_line("line")))
    return parsed.select(*CONTACT_COLUMNS, "source_file")


def stream_ingest_contacts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse newly arrived contact lines and append the contact rows to a Parquet table."""
    work = _dirs(spark, "stream_contacts", work_dir)
    parsed = parse_contact_stream(stream_table(spark, data_dir, "contact_lines"))
    run_available(parsed.writeStream.format("parquet").option("path", f"{work}/table"), f"{work}/checkpoint")
    return spark.read.schema(parsed.schema).parquet(f"{work}/table")


def stream_campaign_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append each distinct crowdfunding row once, across batches and restarts.

    The deduplication state holds every distinct row seen (NULLs equal, text exact); use
    the RocksDB state store provider for large inputs.
    """
    work = _dirs(spark, "stream_dedup", work_dir)
    rows = stream_table(spark, data_dir, "campaign_rows")
    distinct = rows.dropDuplicates()
    run_available(distinct.writeStream.format("parquet").option("path", f"{work}/table"), f"{work}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{work}/table")


# ---------------------------------------------------------------------------------------
# Windowed counts over the listing


def _listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing stream, one row per file id (later copies of an id are dropped)."""
    listing = stream_table(spark, data_dir, "drive_files")
    return listing.withColumn("instant", instant("createdTime")).dropDuplicates(["id"])


def _complete_to_versions(
    agg: DataFrame, table: VersionedTable, checkpoint: str, final: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(final(batch), batch_id)

    run_available(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def stream_upload_counts_hourly(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct files per feed and UTC hour of creation, late files included."""
    work = _dirs(spark, "stream_hourly", work_dir)
    counts = (
        _listing_stream(spark, data_dir)
        .groupBy("folder", F.window("instant", "1 hour"))
        .agg(F.count(F.lit(1)).alias("files"))
        .select(
            "folder",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "files",
        )
    )
    table = VersionedTable(f"{work}/table")
    _complete_to_versions(counts, table, f"{work}/checkpoint")
    return table.read(spark, counts.schema)


def sessions_of_slots(slots: DataFrame) -> DataFrame:
    """Sessions from ``folder, first, last, files`` of time slots: a feed has few slots a day."""
    ordered = Window.partitionBy("folder").orderBy("first")
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    before = F.lag("last").over(ordered)
    starts = F.when(before.isNull() | (F.col("first") >= before + gap), 1).otherwise(0)
    numbered = slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(ordered))
    return (
        numbered.groupBy("folder", "_session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("_last"), F.sum("files").alias("files"))
        .select("folder", "session_start", (F.col("_last") + gap).alias("session_end"), "files")
    )


def stream_upload_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per feed, sessions of uploads separated by at least 30 quiet minutes."""
    work = _dirs(spark, "stream_sessions", work_dir)
    slots = (
        _listing_stream(spark, data_dir)
        .groupBy("folder", F.window("instant", SESSION_SLOT))
        .agg(F.min("instant").alias("first"), F.max("instant").alias("last"), F.count(F.lit(1)).alias("files"))
        .drop("window")
    )
    table = VersionedTable(f"{work}/table")
    _complete_to_versions(slots, table, f"{work}/checkpoint", sessions_of_slots)
    return table.read(spark, "folder string, session_start timestamp, session_end timestamp, files bigint")


def quiet_periods(slots: DataFrame) -> DataFrame:
    """Silences of a day or more from ``folder, first, last`` of hourly slots.

    The last silence of a feed lasts until the newest file of any feed, which stands for now.
    """
    clock = F.broadcast(slots.agg(F.max("last").alias("clock")))  # one row
    resumed = F.lead("first").over(Window.partitionBy("folder").orderBy("first"))
    day = F.expr("INTERVAL 24 HOURS")
    return (
        slots.withColumn("resumed_at", resumed).join(clock)
        .where(F.coalesce("resumed_at", "clock") >= F.col("last") + day)
        .select("folder", F.col("last").alias("quiet_from"), (F.col("last") + day).alias("alert_at"), "resumed_at")
    )


def stream_quiet_feeds(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One alert for every time a feed received no file for a day.

    The state holds the first and last file of each feed and hour, so a file that arrives late and falls into
    a silence splits, shortens or ends it, and repeated rows change nothing. A feed that stays
    quiet is reported as soon as another one is a day ahead.
    """
    work = _dirs(spark, "stream_quiet", work_dir)
    slots = (
        stream_table(spark, data_dir, "drive_files")
        .select("folder", instant("createdTime").alias("instant"))
        .groupBy("folder", F.window("instant", "1 hour"))
        .agg(F.min("instant").alias("first"), F.max("instant").alias("last"))
        .drop("window")
    )
    table = VersionedTable(f"{work}/table")
    _complete_to_versions(slots, table, f"{work}/checkpoint", quiet_periods)
    return table.read(spark, "folder string, quiet_from timestamp, alert_at timestamp, resumed_at timestamp")


# ---------------------------------------------------------------------------------------
# Current-state tables: keyed state in the stream, changes appended, merged on read
#
# A streaming aggregate keeps each key's greatest row (``max`` of a struct, NULL lowest)
# in the state store and, in update mode, emits only the keys a micro-batch touched.
# Those rows are appended to a change log, so a batch writes work proportional to its own
# size. A key's rows in the log only ever grow in the ordering, so the current table is
# the greatest logged row per key; a re-executed batch appends identical rows, which the
# read collapses.


def _current_by_key(updates: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in order + payload])
    return updates.groupBy(key).agg(F.max(packed).alias("_cur")).select(
        key, *[F.col(f"_cur.{c}").alias(c) for c in order + payload]
    )


def _append_changes(current: DataFrame, log_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_path)

    run_available(current.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def _read_current(spark: SparkSession, log_path: str, schema: str, key: str, order: list[str]) -> DataFrame:
    try:
        log = spark.read.parquet(log_path).drop("batch_id")
    except Exception as err:  # nothing appended yet: an empty table
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return last_per_key(log, [key], order)


CONTACT_PAYLOAD = ["first_name", "last_name", "email"]


def stream_contacts_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One current row per contact id, upserted as new contact lines stream in."""
    work = _dirs(spark, "stream_contacts_latest", work_dir)
    times = file_times(read_table(spark, data_dir, "drive_files")).withColumnRenamed(
        "file_time", "line_time"
    )
    lines = stream_table(spark, data_dir, "contact_lines")
    parsed = (
        with_contact_fields(lines.where(is_record_line("line")))
        .select(*CONTACT_COLUMNS, "source_file", "line")
        .where(F.col("contact_id").isNotNull())
        .join(times, "source_file", "left")
    )
    current = _current_by_key(parsed, "contact_id", LINE_ORDER, CONTACT_PAYLOAD)
    _append_changes(current, f"{work}/changes", f"{work}/checkpoint")
    table = _read_current(
        spark,
        f"{work}/changes",
        "contact_id int, line_time timestamp, source_file string, line string, "
        "first_name string, last_name string, email string",
        "contact_id",
        LINE_ORDER,
    )
    return table.select("contact_id", "first_name", "last_name", "email", "source_file")


# Current snapshot of a campaign for the running totals (NULL lowest in each position);
# the category and pledged amount ride along and break remaining ties.
TOTALS_ORDER = ["snapshot_time", "source_file", "pledged", "backers_count", "outcome"]


def stream_category_pledge_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Per category, campaigns and pledged total over each campaign's current snapshot.

    Each campaign's current snapshot lives in the stream's state store; every micro-batch
    appends the snapshots that became current. The totals are read from the current
    snapshots, so a campaign whose newer snapshot changes category moves to the new group.
    """
    work = _dirs(spark, "stream_category_totals", work_dir)
    times = file_times(read_table(spark, data_dir, "drive_files")).withColumnRenamed(
        "file_time", "snapshot_time"
    )
    rows = stream_table(spark, data_dir, "campaign_rows")
    keyed = rows.join(times, "source_file", "left").select(
        "cf_id", *TOTALS_ORDER, category_of("category_subcategory").alias("category")
    )
    current = _current_by_key(keyed, "cf_id", TOTALS_ORDER, ["category"])
    _append_changes(current, f"{work}/changes", f"{work}/checkpoint")
    state = _read_current(
        spark,
        f"{work}/changes",
        "cf_id bigint, snapshot_time timestamp, source_file string, pledged double, "
        "backers_count bigint, outcome string, category string",
        "cf_id",
        TOTALS_ORDER,
    )
    return state.groupBy("category").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("pledged").alias("pledged_total")
    )


# ---------------------------------------------------------------------------------------
# The final results stated in SQL over the raw tables (DuckDB dialect), used by the tests.

STREAM_INGEST_CAMPAIGNS_SQL = "SELECT * FROM campaign_rows"

STREAM_CAMPAIGN_DEDUP_SQL = "SELECT DISTINCT * FROM campaign_rows"


def _contacts_parsed_sql() -> str:
    return CONTACTS_PARSED_SQL


STREAM_INGEST_CONTACTS_SQL = f"""
SELECT contact_id, first_name, last_name, email, source_file FROM ({_contacts_parsed_sql()})
"""

STREAM_CONTACTS_LATEST_SQL = f"""
WITH p AS ({_contacts_parsed_sql()}),
ft AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS t
       FROM drive_files GROUP BY 1)
SELECT contact_id, first_name, last_name, email, source_file
FROM p LEFT JOIN ft USING (source_file) WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY t DESC NULLS LAST, source_file DESC, line DESC) = 1
"""

_DISTINCT_LISTING = """
l AS (SELECT DISTINCT ON (id) id, folder, CAST(createdTime AS TIMESTAMP) AS instant FROM drive_files ORDER BY id)"""

STREAM_UPLOAD_COUNTS_HOURLY_SQL = f"""
WITH {_DISTINCT_LISTING}
SELECT folder, date_trunc('hour', instant) AS window_start,
       date_trunc('hour', instant) + INTERVAL 1 HOUR AS window_end, count(*) AS files
FROM l GROUP BY ALL
"""

STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH {_DISTINCT_LISTING},
g AS (SELECT *, CASE WHEN lag(instant) OVER (PARTITION BY folder ORDER BY instant) IS NULL
                       OR instant >= lag(instant) OVER (PARTITION BY folder ORDER BY instant) + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM l),
s AS (SELECT *, sum(starts) OVER (PARTITION BY folder ORDER BY instant ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT folder, min(instant) AS session_start, max(instant) + INTERVAL 30 MINUTE AS session_end, count(*) AS files
FROM s GROUP BY folder, sid
"""

STREAM_QUIET_FEEDS_SQL = """
WITH l AS (SELECT DISTINCT folder, CAST(createdTime AS TIMESTAMP) AS instant FROM drive_files),
n AS (SELECT *, lead(instant) OVER (PARTITION BY folder ORDER BY instant) AS following, max(instant) OVER () AS clock FROM l)
SELECT folder, instant AS quiet_from, instant + INTERVAL 24 HOUR AS alert_at, following AS resumed_at
FROM n WHERE coalesce(following, clock) >= instant + INTERVAL 24 HOUR
"""

STREAM_CATEGORY_PLEDGE_TOTALS_SQL = """
WITH ft AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS t
            FROM drive_files GROUP BY 1),
cur AS (SELECT r.*, regexp_extract(category_subcategory, '(?s)(.+)/', 1) AS category
        FROM campaign_rows r LEFT JOIN ft USING (source_file)
        QUALIFY row_number() OVER (PARTITION BY cf_id ORDER BY t DESC NULLS LAST, source_file DESC NULLS LAST,
                                   pledged DESC NULLS LAST, backers_count DESC NULLS LAST,
                                   outcome DESC NULLS LAST, category DESC NULLS LAST) = 1)
SELECT category, count(*) AS campaigns, sum(pledged) AS pledged_total FROM cur GROUP BY category
"""
