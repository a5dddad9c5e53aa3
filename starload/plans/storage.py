"""Ingestion straight from a storage folder, for sources without a listing table.

Each run lists the source, copies every object that the manifest doesn't record to the landing area and
records those whose copy succeeded. What failed isn't recorded, so every later run tries it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import cut_lineage
from starload.sources.objects import copy_text_objects, list_objects
from starload.sources.sinks import append_parquet, read_or_empty

STORAGE_MANIFEST = "object_key string, byte_length bigint, run int"


def ingest_storage(spark: SparkSession, source: str, landing: str, manifest: str, run: int) -> DataFrame:
    """One run over the storage area ``source``: ``object_key, byte_length, copied`` of what it selected.

    ``run`` is the number under which the landed objects are recorded in the table at ``manifest``. A
    missing manifest means that this is the first run; one that can't be read is an error. Nothing is
    written when no object is selected.
    """
    recorded = read_or_empty(spark, manifest, STORAGE_MANIFEST)
    selected = cut_lineage(list_objects(spark, source).join(recorded, "object_key", "left_anti"))
    if selected.isEmpty():
        return selected.withColumn("copied", F.lit(False))
    results = cut_lineage(copy_text_objects(selected, source, landing))
    landed = results.where("copied").select("object_key", "byte_length", F.lit(run).alias("run"))
    if not landed.isEmpty():
        append_parquet(landed, manifest)
    return results
