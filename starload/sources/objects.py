"""Objects of a storage area: listing, copying and checking them from the executors.

A storage area is a URI that pyarrow can open (``file://``, ``s3://``, ``s3a://``, ``gs://``, ``hdfs://``) or a local path.
An object's key is its path below that URI. Spark's own file listing leaves out empty files; this one
doesn't, so an empty export is an object like any other. Names that start with a dot are unfinished
copies and not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starload.sources.tables import schema_of
from starload.sources.versions import storage_opener

OBJECT_SCHEMA = schema_of("object_key string, byte_length bigint")
COPY_SCHEMA = schema_of("object_key string, byte_length bigint, copied boolean")
DIGEST_SCHEMA = schema_of("object_key string, sha256 string")


def _lister(root: str):
    storage = storage_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = storage(root)
        base = base.rstrip("/")
        for pdf in batches:
            for folder in pdf["folder"]:
                # The empty folder stands for the objects directly below the root.
                selector = pafs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=bool(folder))
                files = [
                    (info.path[len(base) + 1 :], info.size)
                    for info in filesystem.get_file_info(selector)
                    if info.type == pafs.FileType.File and not info.base_name.startswith(".")
                ]
                yield pd.DataFrame(files, columns=["object_key", "byte_length"])

    return run


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``object_key, byte_length`` of every object below ``root``; none if it doesn't exist.

    Each top-level folder is listed by a task of its own.
    """
    from pyarrow import fs as pafs

    filesystem, base = storage_opener()(root)
    if filesystem.get_file_info(base).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], OBJECT_SCHEMA)
    top = filesystem.get_file_info(pafs.FileSelector(base))
    folders = ["", *[info.base_name for info in top if info.type == pafs.FileType.Directory]]
    listed = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(len(folders), "folder")
    return listed.mapInPandas(_lister(root), OBJECT_SCHEMA)


def _copier(source: str, target: str, chunk_bytes: int):
    storage = storage_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import codecs
        import uuid

        (reading, source_base), (writing, target_base) = storage(source), storage(target)

        def copy(key: str) -> tuple[int, bool]:
            final = f"{target_base}/{key}"
            parent, _, name = final.rpartition("/")
            writing.create_dir(parent, recursive=True)
            part = f"{parent}/.{name}.{uuid.uuid4().hex}"
            decoder, length, valid = codecs.getincrementaldecoder("utf-8")(), 0, True
            with reading.open_input_stream(f"{source_base}/{key}") as stream, writing.open_output_stream(part) as out:
                while chunk := stream.read(chunk_bytes):
                    length += len(chunk)
                    try:
                        valid = valid and decoder.decode(chunk) is not None
                    except UnicodeDecodeError:
                        valid = False
                    if valid:
                        out.write(chunk)
            try:
                valid = valid and decoder.decode(b"", final=True) is not None
            except UnicodeDecodeError:
                valid = False
            if valid:
                writing.move(part, final)
            else:
                writing.delete_file(part)
            return length, valid

        for pdf in batches:
            done = [(key, *copy(key)) for key in pdf["object_key"]]
            yield pd.DataFrame(done, columns=["object_key", "byte_length", "copied"])

    return run


def copy_text_objects(objects: DataFrame, source: str, target: str, chunk_bytes: int = 1 << 23) -> DataFrame:
    """Copy the objects named by ``object_key`` unchanged, keeping their keys.

    Returns ``object_key, byte_length, copied`` (lazily; run an action to copy). An object that isn't
    valid UTF-8 is not copied. Objects pass through a task in chunks and get their final name when complete, so
    a retried task repeats its copies and no reader sees half of one.
    """
    tasks = objects.sparkSession.sparkContext.defaultParallelism * 4
    dealt = objects.select("object_key").repartition(tasks, "object_key")
    return dealt.mapInPandas(_copier(source.rstrip("/"), target.rstrip("/"), chunk_bytes), COPY_SCHEMA)


def _digester(root: str):
    storage = storage_opener()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        filesystem, base = storage(root)
        for pdf in batches:
            digests = []
            for key in pdf["object_key"]:
                digest = hashlib.sha256()
                with filesystem.open_input_stream(f"{base}/{key}") as stream:
                    while chunk := stream.read(1 << 23):
                        digest.update(chunk)
                digests.append(digest.hexdigest())
            yield pd.DataFrame({"object_key": pdf["object_key"], "sha256": digests})

    return run


def object_digests(spark: SparkSession, root: str) -> DataFrame:
    """``object_key, sha256`` of every object below ``root``, read back from storage."""
    tasks = spark.sparkContext.defaultParallelism * 4
    listed = list_objects(spark, root).select("object_key").repartition(tasks, "object_key")
    return listed.mapInPandas(_digester(root.rstrip("/")), DIGEST_SCHEMA)
