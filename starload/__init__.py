"""starload: turn raw crowdfunding file drops into an analytics-ready star schema on Spark.

The package is organised by role:

* ``functions``  Column -> Column helpers (path splitting, amount parsing, time conversion,
  contact JSON parsing).
* ``sources``    readers and writers: project tables, landed CSV exports, file listings,
  manifests, Parquet sinks and the distributed file copy.
* ``operators``  DataFrame -> DataFrame building blocks (repeatable surrogate keys, lookup
  joins, latest-row selection, snapshots, connected components, similarity).
* ``plans``      the jobs a data team runs: dimension and fact builds, ingestion, data
  quality checks, reports, merges and learned models.
* ``streaming``  Structured Streaming forms of ingestion and of the running aggregates.

Every job takes the caller's ``SparkSession`` and explicit paths; nothing is read from
or written to a fixed location.
"""

__version__ = "0.1.0"
