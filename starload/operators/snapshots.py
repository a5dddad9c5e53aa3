"""Snapshot time of exported rows and the current snapshot of each campaign or contact.

An export row's time is the creation instant of the listed file it came from: the greatest
``createdTime`` among listing rows whose ``folder/name`` equals the row's ``source_file``.
The file-time table has one row per listed file, so it is far smaller than the rows it
annotates; Spark's size-checked (adaptive) join selection broadcasts it while it is small
and falls back to a shuffle join when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import CONTACT_COLUMNS, instant, is_record_line, object_key, with_contact_fields
from starload.operators.latest import last_per_key

# Order of a campaign's snapshots; NULL is lowest in each position.
SNAPSHOT_ORDER = ["snapshot_time", "source_file", "pledged", "backers_count", "outcome"]

# Order of a contact's export lines.
LINE_ORDER = ["line_time", "source_file", "line"]


def file_times(listing: DataFrame) -> DataFrame:
    """``source_file, file_time``: creation instant per landed object key."""
    return listing.groupBy(object_key("folder", "name").alias("source_file")).agg(
        F.max(instant("createdTime")).alias("file_time")
    )


def with_file_time(rows: DataFrame, listing: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: the creation instant of each row's source file (NULL if unlisted)."""
    times = file_times(listing).withColumnRenamed("file_time", name)
    return rows.join(times, "source_file", "left")


def campaign_snapshots(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Export rows with ``snapshot_time``."""
    return with_file_time(rows, listing, "snapshot_time")


def current_campaigns(rows: DataFrame, listing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``cf_id``: ``columns`` of its latest snapshot, and the snapshot order.

    Only the named columns are read and shuffled. Rows tying on the snapshot order are told
    apart by them, in table order.
    """
    snaps = campaign_snapshots(rows, listing)
    wanted = [c for c in rows.columns if c in columns and c not in ("cf_id", *SNAPSHOT_ORDER)]
    return last_per_key(snaps.select("cf_id", *SNAPSHOT_ORDER, *wanted), ["cf_id"], SNAPSHOT_ORDER)


def parsed_contact_lines(lines: DataFrame) -> DataFrame:
    """Record lines parsed into contact fields, keeping ``line`` and ``source_file``."""
    records = lines.where(is_record_line("line")).select("line", "source_file")
    return with_contact_fields(records).select("line", "source_file", *CONTACT_COLUMNS)


def contact_versions(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Parsed record lines with a non-NULL id and their ``line_time``."""
    parsed = parsed_contact_lines(lines).where(F.col("contact_id").isNotNull())
    return with_file_time(parsed, listing, "line_time")


def current_contacts(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per ``contact_id`` from its last line (time, then source_file, then text)."""
    return last_per_key(contact_versions(lines, listing), ["contact_id"], LINE_ORDER)
