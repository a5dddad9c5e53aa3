"""Contact analytics, history and identity resolution over the contact export lines.

Lines are parsed as in the contacts table (quote unwrapping, JSON fields, name split). A
contact's *current* version is its last line ordered by the creation time of the line's
source file, then source_file, then line text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import email_domain, email_key, strip_space
from starload.operators.graph import connected_components, star_edges
from starload.operators.snapshots import (
    LINE_ORDER,
    contact_versions,
    current_contacts,
    parsed_contact_lines,
    with_file_time,
)
from starload.plans.quality import contact_line_problems
from starload.plans.star_schema import CONTACTS_PARSED_SQL
from starload.session import cut_lineage, fresh_dir, pin_utc
from starload.sources.sinks import write_and_reload
from starload.sources.tables import read_table

VERSION_FIELDS = ["first_name", "last_name", "email"]


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    pin_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, listing = _read(spark, data_dir, "contact_lines", "drive_files")
    return current_contacts(lines, listing)


def known_contact_ids(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL contact ids of the parsed export lines."""
    return (
        parsed_contact_lines(lines)
        .where(F.col("contact_id").isNotNull())
        .select("contact_id")
        .distinct()
    )


def contact_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign contact id: distinct campaigns, rows and the contact's current name."""
    (rows,) = _read(spark, data_dir, "campaign_rows")
    per = (
        rows.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.countDistinct("cf_id").alias("campaigns"), F.count(F.lit(1)).alias("rows"))
    )
    names = _current(spark, data_dir).select(
        F.col("contact_id").cast("bigint").alias("contact_id"), "first_name", "last_name"
    )
    return per.join(names, "contact_id", "left").select(
        "contact_id", "campaigns", "rows", "first_name", "last_name"
    )


def contacts_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known contact ids that no crowdfunding row refers to."""
    lines, rows = _read(spark, data_dir, "contact_lines", "campaign_rows")
    used = rows.select(F.col("contact_id").alias("_used")).where(F.col("_used").isNotNull()).distinct()
    known = known_contact_ids(lines)
    return known.join(used, F.col("contact_id").cast("bigint") == F.col("_used"), "left_anti")


def fact_orphan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign contact ids unknown to the contacts table, with their rows and campaigns."""
    rows, lines = _read(spark, data_dir, "campaign_rows", "contact_lines")
    known = known_contact_ids(lines).select(F.col("contact_id").cast("bigint").alias("contact_id"))
    orphans = rows.where(F.col("contact_id").isNotNull()).join(known, "contact_id", "left_anti")
    return orphans.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("campaign_rows"), F.countDistinct("cf_id").alias("campaigns")
    )


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contacts per email domain (case-insensitive)."""
    cur = _current(spark, data_dir).withColumn("domain", email_domain("email"))
    return (
        cur.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("contacts"))
    )


def contacts_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more current contacts."""
    cur = _current(spark, data_dir).withColumn("email_key", email_key("email"))
    per = (
        cur.where(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.sort_array(F.collect_list("contact_id")).alias("contact_ids"),
        )
    )
    return per.where(F.col("contacts") >= 2)


def contact_history(versions: DataFrame) -> DataFrame:
    """Slowly changing history (type 2) from parsed, timed contact lines.

    A version starts at a line whose (first_name, last_name, email) differs from the previous
    line's (NULL equals NULL). Each version is valid from its first line's time until the
    next version starts. A contact has a few lines, one or two per export, so one shuffle by
    contact serves all windows.
    """
    ordered = Window.partitionBy("contact_id").orderBy(*[F.col(c).asc_nulls_first() for c in LINE_ORDER])
    lines = versions.select("contact_id", *LINE_ORDER, *VERSION_FIELDS)
    values = F.struct(*VERSION_FIELDS)
    linked = lines.withColumn("_before", F.lag(values).over(ordered))
    starts = linked.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    following = F.lead(F.struct("line_time")).over(ordered)
    return starts.select(
        "contact_id",
        F.row_number().over(ordered).alias("version"),
        *VERSION_FIELDS,
        F.col("line_time").alias("valid_from"),
        following["line_time"].alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def contacts_scd2_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the contact history, superseded versions closed by ``valid_to``."""
    lines, listing = _read(spark, data_dir, "contact_lines", "drive_files")
    out = out_dir or fresh_dir(spark, "contacts_history")
    history = contact_history(contact_versions(lines, listing))
    return write_and_reload(history, out)


def contact_fact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign row with the version of its contact that was current when it was exported.

    A contact's few versions travel together, so the rows are joined once and keep their number.
    """
    rows, lines, listing = _read(spark, data_dir, "campaign_rows", "contact_lines", "drive_files")
    history = contact_history(contact_versions(lines, listing))
    versions = cut_lineage(
        history.groupBy(F.col("contact_id").cast("bigint").alias("contact_id")).agg(
            F.sort_array(F.collect_list(F.struct("version", "valid_from", *VERSION_FIELDS))).alias("versions")
        )
    )
    begun = F.filter(
        "versions", lambda v: v["valid_from"].isNull() | (v["valid_from"] <= F.col("snapshot_time"))
    )
    dated = with_file_time(rows.select("cf_id", "source_file", "contact_id"), listing, "snapshot_time")
    current = F.when(F.col("snapshot_time").isNotNull(), F.try_element_at(begun, F.lit(-1)))
    linked = dated.join(versions, "contact_id", "left").withColumn("current", current)
    return linked.select(
        "cf_id", "source_file", "contact_id", "snapshot_time", *[f"current.{c}" for c in ("version", *VERSION_FIELDS)]
    )


def contact_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record-like lines that do not yield a usable contact, with sorted reason codes."""
    (lines,) = _read(spark, data_dir, "contact_lines")
    out = out_dir or fresh_dir(spark, "contact_quarantine")
    return write_and_reload(contact_line_problems(lines), out)


def contact_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of contact ids linked, directly or through chains, by a shared email key."""
    (lines,) = _read(spark, data_dir, "contact_lines")
    parsed = parsed_contact_lines(lines).where(F.col("contact_id").isNotNull())
    keyed = parsed.select("contact_id", email_key("email").alias("email_key"))
    edges = star_edges(keyed, "email_key", "contact_id")
    nodes = keyed.select(F.col("contact_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("contact_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def contact_company_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of contacts and company names linked by campaign rows."""
    (rows,) = _read(spark, data_dir, "campaign_rows")
    links = (
        rows.where(F.col("contact_id").isNotNull() & F.col("company_name").isNotNull())
        .select("contact_id", strip_space("company_name").alias("company"))
        .distinct()
    )
    # The link table feeds the edges, the nodes and the company counts: materialise once.
    links = cut_lineage(links)
    edges = star_edges(links, "company", "contact_id")
    comp = connected_components(links.select(F.col("contact_id").alias("node")), edges)
    comp = comp.select(F.col("node").alias("contact_id"), F.col("component").alias("component_id"))
    contacts = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("contacts"))
    companies = (
        links.join(comp, "contact_id")
        .groupBy("component_id")
        .agg(F.countDistinct("company").alias("companies"))
    )
    return comp.join(contacts, "component_id").join(companies, "component_id").select(
        "contact_id", "component_id", "contacts", "companies"
    )


# ---------------------------------------------------------------------------------------
# The same results stated in SQL over the raw tables (DuckDB dialect), used by the tests.


def _parsed_sql() -> str:
    return CONTACTS_PARSED_SQL


_VERSIONS_CTE = f"""
p AS ({_parsed_sql()}),
ft AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS line_time
       FROM drive_files GROUP BY 1),
v AS (SELECT p.*, ft.line_time FROM p LEFT JOIN ft USING (source_file) WHERE contact_id IS NOT NULL),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (
          PARTITION BY contact_id ORDER BY line_time DESC NULLS LAST, source_file DESC, line DESC) = 1)"""

CONTACT_CAMPAIGN_COUNTS_SQL = f"""
WITH {_VERSIONS_CTE},
c AS (SELECT contact_id, count(DISTINCT cf_id) AS campaigns, count(*) AS rows
      FROM campaign_rows WHERE contact_id IS NOT NULL GROUP BY contact_id)
SELECT c.contact_id, c.campaigns, c.rows, cur.first_name, cur.last_name
FROM c LEFT JOIN cur ON CAST(cur.contact_id AS BIGINT) = c.contact_id
"""

CONTACTS_WITHOUT_CAMPAIGNS_SQL = f"""
WITH p AS ({_parsed_sql()})
SELECT DISTINCT contact_id FROM p
WHERE contact_id IS NOT NULL
  AND CAST(contact_id AS BIGINT) NOT IN (SELECT contact_id FROM campaign_rows WHERE contact_id IS NOT NULL)
"""

FACT_ORPHAN_CONTACTS_SQL = f"""
WITH p AS ({_parsed_sql()})
SELECT contact_id, count(*) AS campaign_rows, count(DISTINCT cf_id) AS campaigns
FROM campaign_rows
WHERE contact_id IS NOT NULL
  AND contact_id NOT IN (SELECT CAST(contact_id AS BIGINT) FROM p WHERE contact_id IS NOT NULL)
GROUP BY contact_id
"""

EMAIL_DOMAIN_COUNTS_SQL = rf"""
WITH {_VERSIONS_CTE},
d AS (SELECT CASE WHEN contains(email, '@')
                  THEN lower(regexp_replace(string_split(email, '@')[-1], '^\s+|\s+$', '', 'g')) END AS domain
      FROM cur)
SELECT domain, count(*) AS contacts FROM d WHERE domain IS NOT NULL GROUP BY domain
"""

CONTACTS_EMAIL_DUPLICATES_SQL = rf"""
WITH {_VERSIONS_CTE},
k AS (SELECT contact_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM cur)
SELECT email_key, count(*) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) >= 2
"""

_LINE_ORDER = "line_time ASC NULLS FIRST, source_file, line"

CONTACTS_SCD2_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY {_LINE_ORDER}) AS rn,
             lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(email) OVER w AS pe
      FROM v WINDOW w AS (PARTITION BY contact_id ORDER BY {_LINE_ORDER})),
s AS (SELECT * FROM o WHERE rn = 1 OR first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
                         OR email IS DISTINCT FROM pe)
SELECT contact_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email,
       line_time AS valid_from, lead(line_time) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY contact_id ORDER BY {_LINE_ORDER})
"""

CONTACT_LINE_QUARANTINE_SQL = f"""
WITH p AS ({_parsed_sql()}),
k AS (SELECT line, source_file,
             CASE WHEN length(line) >= 2 AND starts_with(line, '"') AND ends_with(line, '"')
                  THEN replace(substr(line, 2, length(line) - 2), '""', '"') ELSE line END AS txt
      FROM contact_lines WHERE contains(line, '"')),
r AS (
  SELECT p.source_file, p.line,
         CASE WHEN coalesce(CASE WHEN json_valid(k.txt) THEN json_type(k.txt) END, '') <> 'OBJECT' THEN ['not_json']
              ELSE list_filter([CASE WHEN p.contact_id IS NULL THEN 'bad_contact_id' END,
                                CASE WHEN p.email IS NULL THEN 'no_email' END], lambda x: x IS NOT NULL) END
           AS reasons
  FROM p POSITIONAL JOIN k)
SELECT * FROM r WHERE len(reasons) > 0
"""

# Components as the closure of "shares an email" (or "shares a company") over ids: fine for
# checking small tables, quadratic in component size.
CONTACT_ENTITY_RESOLUTION_SQL = rf"""
WITH RECURSIVE p AS ({_parsed_sql()}),
k AS (SELECT DISTINCT contact_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek
      FROM p WHERE contact_id IS NOT NULL),
e AS (SELECT DISTINCT a.contact_id AS x, b.contact_id AS y FROM k a JOIN k b ON a.ek = b.ek),
r(x, y) AS (SELECT DISTINCT contact_id, contact_id FROM k
            UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS contact_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM r GROUP BY x
"""

CONTACT_COMPANY_COMPONENTS_SQL = r"""
WITH RECURSIVE l AS (
  SELECT DISTINCT contact_id, regexp_replace(company_name, '^\s+|\s+$', '', 'g') AS co
  FROM campaign_rows WHERE contact_id IS NOT NULL AND company_name IS NOT NULL),
e AS (SELECT DISTINCT a.contact_id AS x, b.contact_id AS y FROM l a JOIN l b USING (co)),
r(x, y) AS (SELECT DISTINCT contact_id, contact_id FROM l
            UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
comp AS (SELECT x AS contact_id, min(y) AS component_id FROM r GROUP BY x),
sizes AS (SELECT component_id, count(*) AS contacts FROM comp GROUP BY component_id),
cos AS (SELECT c.component_id, count(DISTINCT l.co) AS companies FROM l JOIN comp c USING (contact_id)
        GROUP BY c.component_id)
SELECT comp.contact_id, comp.component_id, sizes.contacts, cos.companies
FROM comp JOIN sizes USING (component_id) JOIN cos USING (component_id)
"""

CONTACT_FACT_LINKS_SQL = f"""
WITH h AS ({CONTACTS_SCD2_HISTORY_SQL}),
times AS (SELECT folder || '/' || name AS source_file, max(CAST(createdTime AS TIMESTAMP)) AS snapshot_time
          FROM drive_files GROUP BY 1),
r AS (SELECT row_number() OVER () AS row_no, cf_id, source_file, contact_id, snapshot_time
      FROM campaign_rows LEFT JOIN times USING (source_file)),
v AS (SELECT r.row_no, max_by(h, h.version) AS h
      FROM r JOIN h ON h.contact_id = r.contact_id AND (h.valid_from IS NULL OR h.valid_from <= r.snapshot_time)
      WHERE r.snapshot_time IS NOT NULL GROUP BY 1)
SELECT cf_id, source_file, contact_id, snapshot_time, v.h.version AS version, v.h.first_name AS first_name,
       v.h.last_name AS last_name, v.h.email AS email
FROM r LEFT JOIN v USING (row_no)
"""
