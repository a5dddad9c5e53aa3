"""Erasing contacts who ask for it, from every stored table that names them.

The export lines, the contacts table and the star schema are kept as one release. An erasure writes the
next release without the requested contacts, switches readers to it, and then deletes the release before.
A stop at any moment leaves one complete release in force, and running the erasure again finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.star_schema import build_contacts, build_star_schema
from starload.session import pin_utc
from starload.sources.commits import Releases
from starload.sources.sinks import write_and_reload

ERASED_FROM = ("contact_lines", "contacts", "campaign")


def release_with_lines(rows: DataFrame, lines: DataFrame, releases: Releases) -> None:
    """Release the star schema of export rows together with the contact lines that it was built from."""
    folder = releases.new_folder()
    stored = write_and_reload(lines, f"{folder}/contact_lines")
    build_star_schema(rows, stored, folder)
    releases.commit(folder)


def lines_without(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The lines in which no requested ``contact_id`` stands as a whole run of digits.

    What surrounds the digits doesn't matter, so ids written as text, in broken JSON and in notes count.
    A negative id is looked for with its sign.
    """
    runs = F.array_union(F.regexp_extract_all("line", F.lit("[0-9]+"), 0), F.regexp_extract_all("line", F.lit("-[0-9]+"), 0))
    wanted = requests.select(F.col("contact_id").cast("string").alias("run")).distinct()
    named = lines.select("line", F.explode(runs).alias("run")).join(wanted, "run").select("line").distinct()
    return lines.join(named, "line", "left_anti").select(*lines.columns)


def campaigns_without(campaign: DataFrame, requests: DataFrame) -> DataFrame:
    """All campaign rows, with ``contact_id`` NULL where it was requested."""
    asked = requests.select(F.col("contact_id").cast("long").alias("contact_id"), F.lit(True).alias("_asked")).distinct()
    kept = F.when(F.col("_asked").isNull(), F.col("contact_id")).alias("contact_id")
    return campaign.join(asked, "contact_id", "left").select(*[kept if c == "contact_id" else c for c in campaign.columns])


def erase_contacts(requests: DataFrame, releases: Releases) -> tuple[DataFrame, list[str]]:
    """Erase every ``contact_id`` of ``requests`` from the release in force.

    Returns ``table_name, rows_before, rows_removed, rows_changed, rows_after`` and the folders of earlier
    runs that are no longer in force but may still name the contacts. This function deletes only what the same
    ``releases`` object wrote: the erasure is complete once the owner of the storage has deleted those too.
    No checkpoint is made of rows that name contacts.
    """
    spark = requests.sparkSession
    pin_utc(spark)
    old, new = releases.current(), releases.new_folder()
    before = {name: spark.read.parquet(f"{old}/{name}") for name in (*ERASED_FROM, "category", "subcategory")}
    lines = write_and_reload(lines_without(before["contact_lines"], requests), f"{new}/contact_lines")
    after = {
        "contact_lines": lines,
        "contacts": write_and_reload(build_contacts(lines), f"{new}/contacts"),
        "campaign": write_and_reload(campaigns_without(before["campaign"], requests), f"{new}/campaign"),
    }
    for name in ("category", "subcategory"):
        before[name].write.parquet(f"{new}/{name}")
    report = []
    for name in ERASED_FROM:
        had, has = before[name].count(), after[name].count()
        changed = 0
        if name == "campaign":
            changed = before[name].where("contact_id IS NOT NULL").count() - after[name].where("contact_id IS NOT NULL").count()
        report.append((name, had, had - has, changed, has))
    releases.commit(new)
    left = releases.remove_superseded()
    schema = "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long"
    return spark.createDataFrame(report, schema), left
