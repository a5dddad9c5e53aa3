"""Readers and writers: raw tables, landed files, listings, manifests and Parquet sinks."""
