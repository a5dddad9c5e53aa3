"""File-level sources and sinks: listings, manifests, landed text and the distributed copy.

* :func:`scan_file_listing` lists a storage folder as listing rows without reading bodies.
* :func:`read_manifest` loads ingestion history; a missing manifest is a first run, an
  unreadable one is an error.
* :func:`land_bodies` copies file bodies to ``<root>/<folder>/<name>`` from the executors,
  each task streaming its own files, so the copy scales with the cluster instead of
  passing through the driver.
* :func:`scan_lines` and :func:`scan_csv` read landed text files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.session import pin_utc
from starload.sources.manifests import manifest_in_force, missing_path
from starload.sources.tables import LISTING_SCHEMA, schema_of
from starload.sources.versions import storage_opener

LANDED_SCHEMA = schema_of("id string, object_key string, bytes_written bigint")

# File extension -> MIME type recorded for files found by a storage listing.
MIME_BY_EXTENSION = {
    "csv": "text/csv",
    "txt": "text/plain",
    "json": "application/json",
    "parquet": "application/vnd.apache.parquet",
    "xls": "application/vnd.ms-excel",
}


def scan_file_listing(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """List the files below ``path`` as ``id, name, createdTime, mimeType, folder``.

    The file path is the id, the modification time the creation time and the parent
    folder's name the folder. Only file metadata is projected, so no body is read.
    Note that the listing skips empty files and names starting with '_' or '.'.
    """
    pin_utc(spark)
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "modificationTime")
    )
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    ext = F.lower(F.substring_index(name, ".", -1))
    mime = F.coalesce(
        F.create_map(*[x for kv in MIME_BY_EXTENSION.items() for x in map(F.lit, kv)])[ext],
        F.lit("application/octet-stream"),
    )
    return raw.select(
        F.col("path").alias("id"),
        name.alias("name"),
        F.date_format(F.col("modificationTime"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias(
            "createdTime"
        ),
        mime.alias("mimeType"),
        F.element_at(parts, -2).alias("folder"),
    )


def scan_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``folder, name, bytes`` of the files below ``path`` (metadata only, no body read)."""
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    parts = F.split(F.col("path"), "/")
    return raw.select(
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("name"),
        F.col("length").alias("bytes"),
    )


def scan_file_content(spark: SparkSession, path: str) -> DataFrame:
    """``id, content``: the bytes of each file below ``path`` (for files under 2 GiB)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path").alias("id"), "content")
    )


def read_manifest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union of the manifest tables at ``paths``; missing paths hold no history.

    Any other read failure (a corrupt or foreign file) propagates, so a run never mistakes
    a damaged history for a first run.
    """
    parts = []
    for path in paths:
        try:
            parts.append(spark.read.schema(LISTING_SCHEMA).parquet(manifest_in_force(path)))
        except AnalysisException as err:
            if not missing_path(err):
                raise
    if not parts:
        return spark.createDataFrame([], LISTING_SCHEMA)
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def _copy_partition(root_uri: str):
    storage = storage_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = storage(root_uri)
        for pdf in batches:
            written = []
            for key, content in zip(pdf["object_key"], pdf["content"]):
                final = f"{root}/{key}"
                parent, _, base = final.rpartition("/")
                filesystem.create_dir(parent, recursive=True)
                # Write to a hidden name, then rename: a retried or concurrent task never
                # leaves a half-written object under the final name.
                tmp = f"{parent}/.{base}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(content)
                filesystem.move(tmp, final)
                written.append(len(content))
            yield pd.DataFrame(
                {"id": pdf["id"], "object_key": pdf["object_key"], "bytes_written": written}
            )

    return run


def land_bodies(files: DataFrame, root_uri: str) -> DataFrame:
    """Copy ``files[id, object_key, content]`` to ``<root_uri>/<object_key>``.

    Returns ``id, object_key, bytes_written`` (lazily; run an action to copy). Object keys
    must be unique. Bodies are copied by the tasks that hold them.
    """
    staged = files.select("id", "object_key", "content")
    return staged.mapInPandas(_copy_partition(root_uri.rstrip("/")), LANDED_SCHEMA)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, source_file``: each line of the text files below ``path``, whole."""
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.input_file_name().alias("source_file")
    )


def scan_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Headerless text split on ``sep`` into ``_c0, _c1, ...`` (no quote handling).

    With a separator that never occurs, each line stays whole in ``_c0``; prefer
    :func:`scan_lines` when the whole line is what is wanted.
    """
    return spark.read.options(header="false", sep=sep, quote="\u0000", inferSchema="false").csv(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header; doubled quotes are escapes and values may span lines.

    Without a schema the column types are inferred (an extra pass over the data). ``options``
    override the defaults: with ``multiLine="false"`` large files are split over tasks, which
    needs values without line breaks.
    """
    defaults = {"header": "true", "escape": '"', "multiLine": "true", "enforceSchema": "false"}
    reader = spark.read.options(**(defaults | options))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
