"""Parquet sinks.

Writes always go to a path the writing plan does not read: overwriting a folder that the
same plan reads empties it before the read happens. Jobs that keep history (manifests)
append; jobs that rebuild (dimension and fact tables) overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starload.sources.manifests import missing_path


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite"
) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what is there by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first use)."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def write_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, which later steps read instead of the plan."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
