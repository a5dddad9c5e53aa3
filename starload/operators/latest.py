"""Pick one row per key: the greatest by an ordering, NULL lowest.

Implemented as a ``groupBy(key).agg(max(struct(order..., rest...)))``: one shuffle on the
key with a map-side partial aggregate, so repeated rows and snapshots collapse before they
move. Spark orders structs field by field with NULL below any value, which is exactly
"NULL lowest". Columns not in the ordering are appended as final tie-breakers so the choice
is repeatable even between rows that tie on every ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (same columns as ``df``): the row with the greatest ``order``."""
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *keys, *[F.col("_best")[f"_{i}"].alias(c) for i, c in enumerate(fields)]
    ).select(*df.columns)

