"""One large CSV file read by many tasks, although its quoted values hold line breaks.

Spark divides the file into byte ranges (blocks) and each line into the block where it starts. Whether a line
break ends a record depends on the quotes before it, all the way from the start of the file. So:

1. every block counts its quotes; running over these counts (one row per block) tells whether a block
   starts inside a quoted value;
2. every block cuts its lines into records. Only what is cut by a block's border is shuffled: the pieces
   of such a record are put together, however many blocks it spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.session import cut_lineage

COUNTS = "file string, block bigint, odd boolean, starts_inside boolean"
PIECES = "file string, record bigint, block bigint, text string"
# The record that names the fields is passed on under this number.
HEADER = -1


def _line_reader():
    """A function from Arrow batches to ``(file, block, lines)`` with all lines of each block in turn.

    Built inside a factory, like the functions below, so Spark ships them to the workers by value.
    """
    from itertools import groupby

    def lines(batches: Iterator[pa.RecordBatch]):
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        for (file, block), group in groupby(rows, key=lambda row: row[1:]):
            yield file, block, (row[0] for row in group)

    return lines


def _quote_counter():
    lines_of = _line_reader()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, lines in lines_of(batches):
            odd = starts_inside = False
            for line in lines:
                # Seen from inside a value, an odd number of quotes before a line puts it outside.
                starts_inside = starts_inside or odd
                odd ^= line.count('"') % 2 == 1
            yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "odd": [odd], "starts_inside": [starts_inside]})

    return run


def _record_cutter(plan: dict):
    """Records of each block as ``(file, record, block, text)``; ``record`` is None for complete ones.

    ``plan`` has for each file and block whether it starts inside a value, and the block in which the record open
    there began.
    """
    lines_of = _line_reader()

    def cut(batches: Iterator[pa.RecordBatch]):
        for file, block, lines in lines_of(batches):
            if (file, block) not in plan:
                raise ValueError("the file was divided in another way than before: keep spark.sql.files.* as they were")
            inside, began = plan[file, block]
            parts, head, named = [], inside, block > 0
            for line in lines:
                parts.append(line)
                inside ^= line.count('"') % 2 == 1
                if inside:
                    continue
                text, parts = "\n".join(parts), []
                if head:
                    yield file, began, block, text
                elif text.strip("﻿ \t\r\x0b\x0c"):
                    yield file, None if named else HEADER, block, text
                    named = True
                head = False
            if parts:
                yield file, began if head else block, block, "\n".join(parts)

    return cut


def _piece_sender(plan: dict):
    cut = _record_cutter(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in cut(batches):
            if piece[1] is not None:
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("file", "record", "block", "text"), piece, strict=True)})

    return run


def _field_parser(headers: dict, wanted: Mapping[str, str]):
    """A function from a file and a record's text to the wanted fields, in the order of ``wanted``."""
    import csv

    def fields(text: str) -> list[str]:
        if len(text) > 100_000:  # a field may be as long as its record
            csv.field_size_limit(2**31 - 1)
        text = text.removesuffix("\r")
        if "\r" not in text:
            return next(csv.reader([text]))
        # The csv module would end a record at a lone carriage return.
        lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        return [value.replace(lone, "\r") for value in next(csv.reader([text.replace("\r", lone)]))]

    places = {file: [fields(text.removeprefix("﻿")) for text in [header]][0] for file, header in headers.items()}
    places = {file: [names.index(name) if name in names else None for name in wanted] for file, names in places.items()}

    def parse(file: str, text: str) -> list[str | None]:
        values = fields(text)
        return [(values[at] or None) if at is not None and at < len(values) else None for at in places[file]]

    return parse


def _record_sender(plan: dict, headers: dict, wanted: Mapping[str, str], rows: int = 4096):
    cut, parse, columns = _record_cutter(plan), _field_parser(headers, wanted), list(wanted.values())

    def batch(records: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*records, strict=True)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for file, record, _, text in cut(batches):
            if record is None:
                records.append(parse(file, text))
                if len(records) == rows:
                    yield batch(records)
                    records = []
        if records:
            yield batch(records)

    return run


def _joined_sender(headers: dict, wanted: Mapping[str, str]):
    parse = _field_parser(headers, wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                values = parse(file, text)
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.string()) for v in values], list(wanted.values()))

    return run


def block_starts(counts: list) -> dict:
    """For each ``file, block``: whether it starts inside a quoted value, and where the open record began."""
    plan, inside, began, last = {}, False, 0, None
    for file, block, odd, starts_inside in sorted(counts):
        if file != last:
            inside, began, last = False, block, file
        plan[file, block] = (inside, began if inside else block)
        if not inside or starts_inside:
            began = block
        inside ^= odd
    return plan


def scan_large_csv(spark: SparkSession, path: str, schema: StructType, names: Mapping[str, str] | None = None) -> DataFrame:
    """Records of the CSV files at ``path`` with the columns of ``schema``, matched by header name.

    ``names`` maps header names to columns where they differ. Quotes inside a value are doubled; only values in
    quotes hold quotes, commas or line breaks. An empty field, a missing one and a value that doesn't fit its type are NULL;
    blank lines are no records. Files are divided as ``spark.sql.files.maxPartitionBytes`` says, which
    must not change before the result is read.
    """
    named = {column: header for header, column in (names or {}).items()}
    wanted = {named.get(f.name, f.name): f.name for f in schema}
    lines = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # One row per block, the file's size over the block size.
    plan = block_starts([tuple(row) for row in lines.mapInArrow(_quote_counter(), COUNTS).collect()])
    pieces = cut_lineage(lines.mapInArrow(_piece_sender(plan), PIECES))
    headers = {row.file: row.text for row in pieces.where(F.col("record") == HEADER).collect()}
    joined = (
        pieces.where(F.col("record") != HEADER)
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("block", "text"))).alias("parts"))
        .select("file", F.array_join("parts.text", "\n").alias("text"))
    )
    texts = ", ".join(f"`{f.name}` string" for f in schema)
    records = lines.mapInArrow(_record_sender(plan, headers, wanted), texts).unionByName(
        joined.mapInArrow(_joined_sender(headers, wanted), texts)
    )
    return records.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
