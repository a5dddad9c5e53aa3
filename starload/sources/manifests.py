"""Ingestion manifests: append-only tables that can be replaced safely.

A manifest starts as the Parquet table at its path. Replacing it writes the next numbered
version below ``<path>.versions``, and a version counts once it is complete. Readers and
later ingestion runs take the newest complete version, so a stop at any moment leaves one
complete manifest in force, the old one or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.sources.versions import VersionedTable


def manifest_versions(path: str) -> VersionedTable:
    return VersionedTable(f"{path.rstrip('/')}.versions")


def manifest_in_force(path: str) -> str:
    """The table that readers of the manifest at ``path`` read and runs append to."""
    versions = manifest_versions(path)
    found = versions.versions()
    return versions.path(found[-1]) if found else path


def replace_manifest(path: str, rows: DataFrame) -> None:
    """Put ``rows`` in force as the next version of the manifest at ``path``."""
    versions = manifest_versions(path)
    found = versions.versions()
    versions.write(rows, found[-1] + 1 if found else 1)


def missing_path(error: Exception) -> bool:
    """Whether reading failed because nothing has been written at the path yet."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)
