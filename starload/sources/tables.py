"""Declared schemas and readers for the raw tables the pipeline consumes.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``). Declaring the
schema instead of inferring it keeps batch and streaming readers identical and lets the
streaming file source start without a listing pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
}


def schema_of(ddl: str) -> StructType:
    """A nullable schema from ``"name type, ..."`` text (types: string, bigint, double,
    boolean, binary); usable before any Spark session exists."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

FEEDS_SCHEMA = schema_of(
    "folder string, source_folder_id string, landing_prefix string, "
    "manifest_name string, has_history boolean"
)

LISTING_SCHEMA = schema_of(
    "id string, name string, createdTime string, mimeType string, folder string"
)

BODIES_SCHEMA = schema_of("id string, content binary")

CAMPAIGN_ROWS_SCHEMA = schema_of(
    "cf_id bigint, contact_id bigint, company_name string, blurb string, goal string, "
    "pledged double, outcome string, backers_count bigint, country string, currency string, "
    "launched_at bigint, deadline bigint, staff_pick boolean, spotlight boolean, "
    "category_subcategory string, source_file string"
)

CONTACT_LINES_SCHEMA = schema_of("line string, source_file string")

SCHEMAS: dict[str, StructType] = {
    "feeds": FEEDS_SCHEMA,
    "drive_files": LISTING_SCHEMA,
    "landed_manifest": LISTING_SCHEMA,
    "file_bodies": BODIES_SCHEMA,
    "campaign_rows": CAMPAIGN_ROWS_SCHEMA,
    "contact_lines": CONTACT_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its declared schema (if it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one raw table of a data folder as a file stream with its declared schema.

    ``<name>.parquet`` may be a file or a folder of part files, as Spark writes it. Files and
    folders named ``<name>*.parquet`` and part files that appear later are picked up by later
    runs; the streaming checkpoint remembers which files were already processed, so a restart
    adds only new input.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
