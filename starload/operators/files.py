"""Operators over file listings and manifests (rows of ``id, name, createdTime, mimeType, folder``).

Creation times are compared as instants parsed from the ISO-8601 text, never as text,
so '...:00Z' and '...:00.000Z' tie and milliseconds order correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import instant, object_key
from starload.operators.latest import last_per_key

LISTING_COLUMNS = ["id", "name", "createdTime", "mimeType", "folder"]


def with_instant(listing: DataFrame) -> DataFrame:
    """Add ``instant``: ``createdTime`` parsed as a UTC timestamp."""
    return listing.withColumn("instant", instant("createdTime"))


def distinct_files(listing: DataFrame) -> DataFrame:
    """One listing row per id (greatest instant, then name, wins), with ``instant``."""
    return last_per_key(
        with_instant(listing).select(*LISTING_COLUMNS, "instant"), ["id"], ["instant", "name"]
    )


def manifest_marks(manifest: DataFrame) -> DataFrame:
    """``folder, mark, recorded_files``: greatest recorded instant and distinct ids per folder."""
    return with_instant(manifest).groupBy("folder").agg(
        F.max("instant").alias("mark"), F.countDistinct("id").alias("recorded_files")
    )


def after_mark(files: DataFrame, marks: DataFrame) -> DataFrame:
    """Files strictly newer than their folder's mark; a folder without a mark keeps all."""
    return (
        files.join(marks.select("folder", "mark"), "folder", "left")
        .where(F.col("mark").isNull() | (F.col("instant") > F.col("mark")))
        .drop("mark")
    )


def filter_files(
    files: DataFrame, folder: str | None = None, after: DataFrame | None = None
) -> DataFrame:
    """Listing rows in ``folder`` and strictly newer than their folder's mark in ``after``
    (``folder, mark``); either condition may be left out, and neither keeps every row."""
    out = files if "instant" in files.columns else with_instant(files)
    if folder is not None:
        out = out.where(F.col("folder") == folder)
    if after is not None:
        out = after_mark(out, after)
    return out


def not_recorded(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files whose id no manifest row of the same folder holds, whatever their instant."""
    return files.join(manifest.select("folder", "id"), ["folder", "id"], "left_anti")


def newest_per_name(files: DataFrame) -> DataFrame:
    """``folder, name, id, instant, createdTime, copies`` of the newest file per object name.

    Newest is the greatest instant, then the greatest id; ``copies`` counts distinct ids.
    """
    return files.groupBy("folder", "name").agg(
        F.max(F.struct("instant", "id", "createdTime")).alias("_w"),
        F.countDistinct("id").alias("copies"),
    ).select(
        "folder",
        "name",
        F.col("_w.id").alias("id"),
        F.col("_w.instant").alias("instant"),
        F.col("_w.createdTime").alias("createdTime"),
        "copies",
    )


def keys_of(listing: DataFrame) -> DataFrame:
    """Distinct landed object keys ``folder/name`` of a listing, as ``source_file``."""
    return listing.select(object_key("folder", "name").alias("source_file")).distinct()
