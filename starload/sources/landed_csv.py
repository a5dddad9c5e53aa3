"""Parse landed crowdfunding export files (CSV with a header) straight from their bytes.

Each file is parsed on an executor by Python's ``csv`` module, which handles quoted commas,
doubled quotes and line breaks inside quoted values; Spark distributes the files over tasks.
Columns are matched by header *name*, so exports whose columns come in another order (or
with extra columns) still land in the right fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import valid_utf8
from starload.sources.tables import schema_of

# Export header name -> output column, for the columns of the crowdfunding export.
EXPORT_COLUMNS = {
    "cf_id": "cf_id",
    "contact_id": "contact_id",
    "company_name": "company_name",
    "blurb": "blurb",
    "goal": "goal",
    "pledged": "pledged",
    "outcome": "outcome",
    "backers_count": "backers_count",
    "country": "country",
    "currency": "currency",
    "launched_at": "launched_at",
    "deadline": "deadline",
    "staff_pick": "staff_pick",
    "spotlight": "spotlight",
    "category & sub-category": "category_subcategory",
}

RECORD_SCHEMA = schema_of(
    "id string, record_no bigint, "
    + ", ".join(f"{c} string" for c in EXPORT_COLUMNS.values())
)


def _export_parser(columns: dict[str, str]):
    """Build the per-file parser. Built inside a factory so Spark ships it to the Python
    workers by value: executors need no copy of this package installed."""
    import csv
    import io
    import re

    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    wanted = list(columns.values())

    def parse(text: str) -> Iterator[list[str | None]]:
        if text.startswith("\ufeff"):
            text = text[1:]
        # Only line feeds end a record; the csv module would also stop at a lone carriage return.
        lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = re.sub("\r(?!\n)", lone, text)
        records = csv.reader(io.StringIO(text, newline=""))
        # Blank lines are no records, wherever they stand.
        reader = (r for r in records if r and not (len(r) == 1 and r[0].replace(lone, "").isspace()))
        header = next(reader, None)
        if header is None:
            return
        position = {}
        for i, name in enumerate(header):
            out = columns.get(name)
            if out is not None and out not in position:
                position[out] = i
        for record in reader:
            record = [value.replace(lone, "\r") for value in record]
            yield [
                (record[position[c]] or None) if c in position and position[c] < len(record) else None
                for c in wanted
            ]

    return parse


parse_export = _export_parser(EXPORT_COLUMNS)
parse_export.__doc__ = """Data records of one export as lists aligned with :data:`EXPORT_COLUMNS` values.

A leading byte order mark is dropped; an empty field is None; a header name that is not an
export column is ignored and a missing one gives None; blank lines are no records.
"""


def _batch_parser(parse, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for file_id, content in zip(pdf["id"], pdf["content"]):
                text = bytes(content).decode("utf-8")
                for n, values in enumerate(parse(text), start=1):
                    out.append([file_id, n, *values])
            yield pd.DataFrame(out, columns=["id", "record_no", *columns])

    return run


def parse_landed_exports(bodies: DataFrame) -> DataFrame:
    """``id, record_no`` and the export columns (as text) of each valid UTF-8 body."""
    good = bodies.where(valid_utf8("content")).select("id", "content")
    parser = _batch_parser(_export_parser(EXPORT_COLUMNS), list(EXPORT_COLUMNS.values()))
    return good.mapInPandas(parser, RECORD_SCHEMA)


def landed_export_bodies(bodies: DataFrame, listing: DataFrame, folders: list[str]) -> DataFrame:
    """Bodies of listed files in ``folders`` (ids matched against the listing)."""
    ids = listing.where(F.col("folder").isin(folders)).select("id").distinct()
    return bodies.join(ids, "id")
