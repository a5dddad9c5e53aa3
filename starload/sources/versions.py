"""A Parquet table kept as numbered versions, such as one per streaming micro-batch.

Version ``n`` lives at ``<root>/version=<n>`` and is complete once Spark's commit marker
(``_SUCCESS``) is there. Writing version ``n`` again (a micro-batch re-executed after a
failure) replaces it with identical content, so readers never see a batch applied twice.
Readers take the highest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def storage_opener():
    """A function from a URI to ``(file system, path)`` that also knows Hadoop's ``s3a://``.

    Built inside a factory so Spark ships it to the Python workers by value.
    """

    def storage(uri: str):
        from pyarrow import fs as pafs

        scheme, found, rest = uri.partition("://")
        return pafs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else uri)

    return storage


class VersionedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """Complete versions, ascending (a listing of version folders, one per batch)."""
        from pyarrow import fs as pafs

        filesystem, base = storage_opener()(self.root)
        info = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        found = []
        for entry in info:
            name = entry.base_name
            if entry.type == pafs.FileType.Directory and name.startswith("version="):
                marker = filesystem.get_file_info(f"{entry.path}/_SUCCESS")
                if marker.type == pafs.FileType.File:
                    found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing a partial or earlier copy) and return it."""
        df.write.mode("overwrite").parquet(self.path(version))
        return df.sparkSession.read.parquet(self.path(version))

    def latest_before(self, spark: SparkSession, version: int) -> DataFrame | None:
        """The newest complete version below ``version``, or None."""
        older = [v for v in self.versions() if v < version]
        return spark.read.parquet(self.path(older[-1])) if older else None

    def read(self, spark: SparkSession, schema: StructType | str | None = None) -> DataFrame:
        """The newest complete version (empty with ``schema`` when nothing was written)."""
        found = self.versions()
        if found:
            return spark.read.parquet(self.path(found[-1]))
        if schema is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return spark.createDataFrame([], schema)
