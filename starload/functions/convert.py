"""Type conversions: exported amounts, epoch seconds, ISO-8601 instants and file bytes.

Everything here is a built-in expression that never raises on bad input: unreadable
values become NULL so one dirty row cannot fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import ColumnLike, _col, strip_space

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
# Thousands separators, exponents, 'n/a' and '' are not amounts.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Greatest epoch second whose UTC date is still in year 9999 (9999-12-31T23:59:59Z).
MAX_EPOCH_SECOND = 253402300799

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def amount(text: ColumnLike) -> Column:
    """Exported amount text -> double: trimmed, plain decimal only, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def amount_float32(text: ColumnLike) -> Column:
    """Exported amount text -> 32-bit float, rounded once from the decimal text."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def to_float32(c: ColumnLike) -> Column:
    """Round a number to 32-bit float, as the fact table stores money (16777217 -> 16777216)."""
    return _col(c).try_cast("float")


def epoch_to_text(seconds: ColumnLike) -> Column:
    """Epoch seconds -> 'yyyy-MM-dd HH:mm:ss' in the session time zone (UTC in this library)."""
    return F.from_unixtime(_col(seconds), TIME_TEXT_FORMAT)


def epoch_in_range(seconds: ColumnLike) -> Column:
    """True when the epoch second lies in years 1970 through 9999."""
    s = _col(seconds)
    return s.between(0, MAX_EPOCH_SECOND)


def epoch_to_instant(seconds: ColumnLike) -> Column:
    """Epoch seconds -> timestamp, NULL outside years 1970..9999 (e.g. millisecond slips)."""
    s = _col(seconds)
    return F.when(epoch_in_range(s), F.timestamp_seconds(s))


def instant(text: ColumnLike) -> Column:
    """ISO-8601 UTC text such as '2024-05-17T09:12:44.381Z' (milliseconds optional) -> timestamp."""
    return _col(text).try_cast("timestamp")


def cutoff_at_offset(mark: ColumnLike, offset: str = "-03:00") -> Column:
    """Drop sub-second digits and read the remaining UTC wall clock as a time at ``offset``.

    For a negative offset the cutoff lies that many hours after the true mark.
    """
    return F.to_utc_timestamp(F.date_trunc("second", _col(mark)), offset)


def body_text(content: ColumnLike) -> Column:
    """File bytes reinterpreted as a string without validation (see :func:`valid_utf8`)."""
    return _col(content).cast("string")


def decode_utf8(content: ColumnLike, strict: bool = True) -> Column:
    """File bytes as text. Strict decoding fails the task on invalid UTF-8; otherwise such
    bodies become NULL. A leading byte order mark is kept as a character."""
    text = body_text(content)
    return F.validate_utf8(text) if strict else F.try_validate_utf8(text)


def valid_utf8(content: ColumnLike) -> Column:
    """True when the whole byte sequence is valid UTF-8 (empty bytes are valid)."""
    return F.is_valid_utf8(body_text(content))


def has_bom(content: ColumnLike) -> Column:
    """True when the bytes start with the UTF-8 byte order mark EF BB BF."""
    return F.hex(F.substring(_col(content), 1, 3)) == F.lit("EFBBBF")
