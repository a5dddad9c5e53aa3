"""Incremental maintenance of current-state tables: upserts and dimension extension.

Plain Parquet has no in-place update, so a merge reads the existing table and the incoming
rows, computes the next version of the table, and writes it to a *new* path; the caller
switches readers to that path. The version being read is never overwritten, and merging
the same incoming rows into the result again changes nothing (existing rows win ties).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import category_of, subcategory_of
from starload.operators.keys import extend_surrogate_key
from starload.operators.latest import last_per_key
from starload.operators.snapshots import LINE_ORDER, SNAPSHOT_ORDER
from starload.plans.star_schema import PATH_COLUMN, build_campaign_fact
from starload.session import cut_lineage
from starload.sources.sinks import append_parquet, read_or_empty

CAMPAIGN_STATE_COLUMNS = ["cf_id", "source_file", "snapshot_time", "pledged", "backers_count", "outcome"]

CONTACT_STATE_COLUMNS = [
    "contact_id",
    "first_name",
    "last_name",
    "email",
    "line_time",
    "source_file",
    "line",
]


def merge_campaigns(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert campaign snapshots into the current-campaign table.

    ``existing`` has :data:`CAMPAIGN_STATE_COLUMNS`; ``incoming`` holds snapshot rows with
    at least those columns. Returns one row per campaign with its last snapshot overall and
    ``action``: 'inserted' (new campaign), 'updated' (an incoming snapshot is now last) or
    'unchanged'.
    """
    old = existing.select(*CAMPAIGN_STATE_COLUMNS).withColumn("_existing", F.lit(1))
    new = incoming.select(*CAMPAIGN_STATE_COLUMNS).withColumn("_existing", F.lit(0))
    # Existing rows win exact ties, so re-applying the same snapshots is a no-op.
    best = last_per_key(old.unionByName(new), ["cf_id"], [*SNAPSHOT_ORDER, "_existing"])
    known = existing.select("cf_id").distinct().withColumn("_known", F.lit(True))
    action = (
        F.when(F.col("_known").isNull(), "inserted")
        .when(F.col("_existing") == 0, "updated")
        .otherwise("unchanged")
    )
    return best.join(known, "cf_id", "left").select(*CAMPAIGN_STATE_COLUMNS, action.alias("action"))


def merge_contacts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert parsed, timed contact lines into the contacts table keyed by contact_id.

    ``existing`` and ``incoming`` have :data:`CONTACT_STATE_COLUMNS` (the table keeps the
    provenance of each row's line). The result holds each contact's last line overall and
    ``action``: 'inserted' (new id), 'updated' (a later incoming line differs from the
    existing row in name or email, NULL equal to NULL) or 'unchanged'.
    """
    old = existing.select(*CONTACT_STATE_COLUMNS)
    new = incoming.select(*CONTACT_STATE_COLUMNS)
    best = last_per_key(
        old.withColumn("_existing", F.lit(1)).unionByName(new.withColumn("_existing", F.lit(0))),
        ["contact_id"],
        [*LINE_ORDER, "_existing"],
    )
    prior = old.select(
        "contact_id",
        F.struct(*[F.col(c).alias(c) for c in LINE_ORDER]).alias("_at"),
        *[F.col(c).alias(f"_old_{c}") for c in ("first_name", "last_name", "email")],
    )
    later = new.withColumn("_at_new", F.struct(*[F.col(c).alias(c) for c in LINE_ORDER])).join(
        prior, "contact_id"
    ).where(F.col("_at_new") > F.col("_at"))
    differs = F.lit(False)
    for c in ("first_name", "last_name", "email"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    changed = later.where(differs).select("contact_id").distinct().withColumn("_changed", F.lit(True))
    known = old.select("contact_id").distinct().withColumn("_known", F.lit(True))
    action = (
        F.when(F.col("_known").isNull(), "inserted")
        .when(F.col("_changed").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return (
        best.join(known, "contact_id", "left")
        .join(changed, "contact_id", "left")
        .select(*CONTACT_STATE_COLUMNS, action.alias("action"))
    )


def extend_dimension(
    existing: DataFrame, values: DataFrame, key: str, id_col: str, prefix: str, path: str | None = None
) -> DataFrame:
    """Number the values of ``values[key]`` missing from ``existing`` after its last id.

    Old rows keep their ids; new ones are numbered from the old row count in byte order,
    NULL first. With ``path`` (the table ``existing`` was read from), the new rows are
    appended to it and old files are never rewritten. Returns old and new rows with
    ``is_new``.
    """
    # Materialise before appending: ``existing`` may be read from ``path`` itself.
    extended = cut_lineage(extend_surrogate_key(existing, values, key, id_col, prefix))
    if path is not None:
        fresh = extended.where("is_new").select(key, id_col)
        if not fresh.isEmpty():
            append_parquet(fresh, path)
    return extended


def append_campaign_facts(
    rows: DataFrame, category_path: str, subcategory_path: str, fact_path: str
) -> DataFrame:
    """Load newly landed crowdfunding rows into an existing star schema without a refresh.

    New category and subcategory values are appended to the dimension tables (old keys
    never change), the new rows' fact records are built against the extended dimensions
    and appended to the fact table. The source files of each load are recorded beside the fact
    table (``<fact_path>.loaded``) and skipped when they come again. Returns the whole fact
    table after the load.
    """
    spark = rows.sparkSession
    loaded_path = f"{fact_path.rstrip('/')}.loaded"
    loaded = read_or_empty(spark, loaded_path, "source_file string")
    rows = rows.join(loaded, "source_file", "left_anti").select(*rows.columns)
    files = cut_lineage(rows.select("source_file").distinct())
    if files.isEmpty():
        return spark.read.parquet(fact_path)
    for path, key, id_col, prefix, split in (
        (category_path, "category", "category_id", "cat", category_of),
        (subcategory_path, "subcategory", "subcategory_id", "subcat", subcategory_of),
    ):
        existing = spark.read.parquet(path)
        extend_dimension(existing, rows.select(split(PATH_COLUMN).alias(key)), key, id_col, prefix, path)
    category = spark.read.parquet(category_path)
    subcategory = spark.read.parquet(subcategory_path)
    append_parquet(build_campaign_fact(rows, category, subcategory), fact_path)
    append_parquet(files, loaded_path)
    return spark.read.parquet(fact_path)
