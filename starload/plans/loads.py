"""Loads that survive a stop at any moment, and reads that open only what they need.

* :func:`load_new_files` appends the rows of files not loaded yet. Rows and the record of their files
  are committed in one step, so a rerun neither loses nor doubles a file.
* :func:`release_star_schema` builds the four star-schema tables aside, checks their keys and releases
  them together. Readers stay on the last good release until then.
* :func:`store_by_export_day` and :func:`rows_since` keep campaign rows by the day of their export, so that
  a consumer asking for what is new opens no older file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.snapshots import with_file_time
from starload.plans.star_schema import build_star_schema
from starload.session import fresh_dir, pin_utc
from starload.sources.commits import CommittedFolders
from starload.sources.tables import read_table

STAR_TABLES = ("category", "subcategory", "campaign", "contacts")
FILES = "source_file string"


def _read_all(spark: SparkSession, table: CommittedFolders, part: str, schema) -> DataFrame:
    paths = [f"{folder}/{part}" for folder in table.committed()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def loaded_rows(spark: SparkSession, table: CommittedFolders, schema) -> DataFrame:
    """What readers of the table find: the rows of all committed loads."""
    return _read_all(spark, table, "rows", schema)


def loaded_files(spark: SparkSession, table: CommittedFolders) -> DataFrame:
    """``source_file`` of every file recorded as loaded."""
    return _read_all(spark, table, "files", FILES)


def stage_new_files(rows: DataFrame, table: CommittedFolders) -> str | None:
    """Write the rows of files that ``table`` has not recorded, and the files' names, for a commit.

    Returns the folder to commit, or None if there is nothing new.
    """
    spark = rows.sparkSession
    new = rows.join(loaded_files(spark, table), "source_file", "left_anti").select(rows.columns)
    folder = table.new_folder()
    new.write.parquet(f"{folder}/rows")
    written = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    written.select("source_file").distinct().write.parquet(f"{folder}/files")
    return None if written.isEmpty() else folder


def load_new_files(rows: DataFrame, table: CommittedFolders) -> int | None:
    """Load the rows of files (column ``source_file``) not loaded yet; the load's number, if any."""
    folder = stage_new_files(rows, table)
    return None if folder is None else table.commit(folder)


def unresolved_keys(campaign: DataFrame, category: DataFrame, subcategory: DataFrame) -> DataFrame:
    """Rows of ``campaign`` with a category or subcategory id that its own dimensions don't hold."""
    missing = [
        campaign.where(F.col(key).isNotNull()).join(dim, key, "left_anti").select(F.lit(key).alias("key"), F.col(key).alias("value"))
        for key, dim in (("category_id", category), ("subcategory_id", subcategory))
    ]
    return missing[0].unionByName(missing[1])


def release_folder(spark: SparkSession, folder: str, releases: CommittedFolders) -> bool:
    """Release the four tables in ``folder`` if all keys of the campaign table resolve."""
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES}
    sound = unresolved_keys(tables["campaign"], tables["category"], tables["subcategory"]).isEmpty()
    if sound:
        releases.commit(folder)
    return sound


def release_star_schema(rows: DataFrame, lines: DataFrame, releases: CommittedFolders) -> bool:
    """Build the star schema of export rows and contact lines and release it if it is sound."""
    folder = releases.new_folder()
    build_star_schema(rows, lines, folder)
    return release_folder(rows.sparkSession, folder, releases)


def released_table(spark: SparkSession, releases: CommittedFolders, name: str) -> DataFrame:
    """A star-schema table of the last release. To read several of one release, resolve it once."""
    return spark.read.parquet(f"{releases.committed()[-1]}/{name}")


def store_by_export_day(rows: DataFrame, listing: DataFrame, path: str) -> None:
    """Write campaign rows with their ``export_time``, in one folder per day of export.

    Rows are dealt by export time, so a busy day is written by several tasks and a file holds few days.
    """
    timed = with_file_time(rows, listing, "export_time").select(*rows.columns, "export_time")
    dealt = timed.withColumn("export_day", F.to_date("export_time")).repartitionByRange("export_time", "cf_id")
    dealt.write.mode("overwrite").partitionBy("export_day").parquet(path)


def rows_since(spark: SparkSession, path: str, mark: str) -> DataFrame:
    """The stored rows exported strictly after ``mark`` (ISO-8601 text, UTC).

    Only the folders of the mark's day and later ones are opened.
    """
    pin_utc(spark)
    after = F.lit(mark).cast("timestamp")
    stored = spark.read.parquet(path)
    return stored.where((F.col("export_day") >= F.to_date(after)) & (F.col("export_time") > after)).drop("export_day")


def campaign_rows_since(
    spark: SparkSession, data_dir: str, mark: str = "2024-10-01T12:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Store all campaign rows by export day and return those exported since the last visit."""
    pin_utc(spark)
    path = out_dir or fresh_dir(spark, "rows_by_day")
    store_by_export_day(read_table(spark, data_dir, "campaign_rows"), read_table(spark, data_dir, "drive_files"), path)
    return rows_since(spark, path, mark)


CAMPAIGN_ROWS_SINCE_SQL = """
SELECT r.*, t.export_time
FROM campaign_rows r JOIN (
  SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS export_time
  FROM drive_files GROUP BY 1
) t USING (source_file)
WHERE t.export_time > TIMESTAMP '2024-10-01 12:00:00'
"""
