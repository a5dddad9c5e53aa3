"""Parsing of contact export lines: CSV-quoted JSON objects, one per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import ColumnLike, _col, first_name_of, last_name_of, unwrap_csv_quotes

# The JSON payload is read with a 64-bit id so that an id beyond 32 bits only nulls the id
# instead of failing the whole record; the range check below then applies the 32-bit type.
CONTACT_JSON_SCHEMA = "contact_id bigint, name string, email string"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_record_line(line: ColumnLike) -> Column:
    """Record lines hold a double quote; titles, blanks and bare notes do not."""
    return _col(line).contains('"')


def with_contact_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_object, contact_id, first_name, last_name, email`` parsed from export lines.

    ``is_object`` tells whether the unwrapped text is exactly one JSON object: single quotes,
    ``NaN``, and text before or after the object are not accepted. The text is parsed once per
    line (a separate projection, so the optimizer does not split the parse per field), as the
    only element of a list, which is how trailing text shows. Keys match case-sensitively,
    extra keys are ignored, of a repeated key the last counts, a quoted, fractional or
    out-of-range id is NULL, and text that is not a JSON object gives NULL fields.
    """
    listed = F.from_json(
        F.concat(F.lit("["), unwrap_csv_quotes(line), F.lit("]")),
        f"array<struct<{CONTACT_JSON_SCHEMA}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    parsed = df.withColumn("_listed", listed).withColumn(
        "_contact", F.when(F.size("_listed") == 1, F.col("_listed")[0])
    ).drop("_listed")
    cid = F.col("_contact.contact_id")
    return parsed.withColumns(
        {
            "is_object": F.col("_contact").isNotNull(),
            "contact_id": F.when(cid.between(INT32_MIN, INT32_MAX), cid.cast("int")),
            "first_name": first_name_of(F.col("_contact.name")),
            "last_name": last_name_of(F.col("_contact.name")),
            "email": F.col("_contact.email"),
        }
    ).drop("_contact")


CONTACT_COLUMNS = ["contact_id", "first_name", "last_name", "email"]
