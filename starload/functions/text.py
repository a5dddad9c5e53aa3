"""String helpers for category paths, contact names, object keys and emails.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_last(c: ColumnLike, sep: str) -> Column:
    """Text before the last ``sep`` that is not the first character, else ''.

    A greedy ``(.+)sep`` match starting at the left edge stops at the last separator and
    needs at least one character before it. NULL stays NULL. ``(?s)`` lets values hold
    line breaks.
    """
    return F.regexp_extract(_col(c), f"(?s)(.+){re.escape(sep)}", 1)


def after_first(c: ColumnLike, sep: str) -> Column:
    """Text after the first ``sep`` that is not the last character, else ''. NULL stays NULL."""
    return F.regexp_extract(_col(c), f"(?s){re.escape(sep)}(.+)", 1)


def category_of(path: ColumnLike) -> Column:
    """Category part of a ``parent/child`` path: 'a/b/c' -> 'a/b', 'solo' -> ''."""
    return before_last(path, "/")


def subcategory_of(path: ColumnLike) -> Column:
    """Subcategory part of a ``parent/child`` path: 'a/b/c' -> 'b/c', 'x/' -> ''."""
    return after_first(path, "/")


def first_name_of(name: ColumnLike) -> Column:
    """'Ana Maria Silva' -> 'Ana Maria'; a one-word name gives ''."""
    return before_last(name, " ")


def last_name_of(name: ColumnLike) -> Column:
    """'Ana Maria Silva' -> 'Maria Silva'; a one-word name gives ''."""
    return after_first(name, " ")


def object_key(folder: ColumnLike, name: ColumnLike) -> Column:
    """Landed object key ``folder/name``, or ``name`` alone without a folder (NULL without a name)."""
    return F.when(_col(name).isNotNull(), F.concat_ws("/", _col(folder), _col(name)))


def strip_space(c: ColumnLike) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def email_key(email: ColumnLike) -> Column:
    """Comparable form of an email: trimmed and lower-cased."""
    return F.lower(strip_space(email))


def email_domain(email: ColumnLike) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL when there is no '@'."""
    e = _col(email)
    return F.when(
        e.contains("@"), F.lower(strip_space(F.substring_index(e, "@", -1)))
    )


def normalized_path(path: ColumnLike) -> Column:
    """Lower-cased path with white space removed at both ends and around each '/'."""
    return F.lower(F.regexp_replace(strip_space(path), r"\s*/\s*", "/"))


def unwrap_csv_quotes(line: ColumnLike) -> Column:
    """Undo the CSV quoting of one exported line.

    A line that starts and ends with a double quote loses those two characters and each
    doubled quote inside becomes one; any other line is returned as it is. Only the outer
    pair is touched, so values that begin with '{' or end with '}' survive intact.
    """
    c = _col(line)
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)
