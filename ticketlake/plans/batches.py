"""Jobs auditing raw batch files and profiling the landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import batches as bat
from ticketlake.operators import clean, profiles
from ticketlake.plans._sql import NUMBER_SHAPE, SILVER_CTE, blank_null, ts
from ticketlake.session import prepare
from ticketlake.sources.tables import BRONZE_BATCHES, FACT_INCIDENTS, INCIDENT_RECORDS, read_table

# The change page shown by the change browser: since March 2024, rows 101-110.
PAGE_SINCE = "2024-03-01 00:00:00"
PAGE_OFFSET = 100
PAGE_LIMIT = 10


def _tables(spark: SparkSession, base: str):
    prepare(spark)
    return read_table(spark, base, BRONZE_BATCHES), read_table(spark, base, INCIDENT_RECORDS)


def _records(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, INCIDENT_RECORDS)


def batch_key_audit(spark: SparkSession, base: str) -> DataFrame:
    batches, _ = _tables(spark, base)
    return bat.batch_key_audit(batches)


def batch_high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    return bat.batch_high_water_marks(*_tables(spark, base))


def layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    batches, records = _tables(spark, base)
    return bat.layer_row_counts(batches, records, clean.bronze_to_silver(records, columns=()))


def batch_manifest_check(spark: SparkSession, base: str) -> DataFrame:
    return bat.batch_manifest_check(*_tables(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return bat.late_arrivals(*_tables(spark, base))


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    return bat.redelivered_records(_records(spark, base))


def raw_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return bat.raw_field_profile(_records(spark, base))


def category_variants(spark: SparkSession, base: str) -> DataFrame:
    return profiles.category_variants(_records(spark, base))


def incident_number_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return profiles.incident_number_conflicts(_records(spark, base))


def version_churn_top_incidents(spark: SparkSession, base: str) -> DataFrame:
    return profiles.version_churn(_records(spark, base))


def change_page(spark: SparkSession, base: str) -> DataFrame:
    return profiles.change_page(_records(spark, base), PAGE_SINCE, PAGE_OFFSET, PAGE_LIMIT)


def approx_distinct_incidents_by_month(spark: SparkSession, base: str) -> DataFrame:
    return profiles.approx_distinct_incidents_by_month(_records(spark, base))


def approx_age_quantiles_by_priority(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return profiles.approx_age_quantiles(read_table(spark, base, FACT_INCIDENTS))


def approx_top_subcategories(spark: SparkSession, base: str) -> DataFrame:
    return profiles.top_subcategories(_records(spark, base))


# Reference SQL (DuckDB) for the jobs whose answer is exact.

_ING = "CAST(ingestion_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"
BATCH_KEY_AUDIT_SQL = f"""WITH b AS (SELECT *, {_ING} AS t FROM bronze_batches WHERE ingestion_timestamp IS NOT NULL),
e AS (SELECT batch_key, batch_id, t, 'bronze/' || source || '/' || entity || '/year=' || strftime(t, '%Y')
  || '/month=' || strftime(t, '%m') || '/day=' || strftime(t, '%d') || '/batch_' || batch_id || '.json'
  AS expected_key FROM b)
SELECT batch_key, expected_key, coalesce(batch_key = expected_key, false) AS key_ok,
  coalesce(batch_id = strftime(t, '%Y%m%dT%H%M%S'), false) AS batch_id_ok FROM e"""
_PER_BATCH = f"""per AS (SELECT batch_key, count(*) AS rows, max({ts('sys_updated_on')}) AS hwm
  FROM incident_records GROUP BY 1)"""
BATCH_HIGH_WATER_MARKS_SQL = f"""WITH {_PER_BATCH}
SELECT b.batch_key, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, p.hwm AS high_water_mark
FROM bronze_batches b LEFT JOIN per p USING (batch_key)"""
LAYER_ROW_COUNTS_SQL = f"""WITH {SILVER_CTE},
l AS (SELECT batch_key, count(*) AS n FROM incident_records GROUP BY 1),
s AS (SELECT batch_key, count(*) AS n FROM silver GROUP BY 1)
SELECT b.batch_key, b.record_count AS declared_count, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
  CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows
FROM bronze_batches b LEFT JOIN l USING (batch_key) LEFT JOIN s USING (batch_key)"""
BATCH_MANIFEST_CHECK_SQL = """WITH l AS (SELECT batch_key, count(*) AS n FROM incident_records GROUP BY 1),
j AS (SELECT b.*, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows FROM bronze_batches b LEFT JOIN l USING (batch_key))
SELECT batch_key, 'no_metadata' AS problem, record_count AS declared_count, landed_rows FROM j
  WHERE source IS NULL AND entity IS NULL AND ingestion_timestamp IS NULL AND batch_id IS NULL AND record_count IS NULL
UNION ALL SELECT batch_key, 'count_mismatch', record_count, landed_rows FROM j
  WHERE record_count IS NOT NULL AND record_count <> landed_rows
UNION ALL SELECT batch_key, 'empty', record_count, landed_rows FROM j WHERE landed_rows = 0"""
LATE_ARRIVALS_SQL = f"""WITH {_PER_BATCH},
b AS (SELECT batch_key, lag(batch_key) OVER (PARTITION BY split_part(batch_key, '/', 2) ORDER BY batch_key) AS prev
  FROM bronze_batches),
r AS (SELECT batch_key, record_index, sys_id, {ts('sys_updated_on')} AS updated_at FROM incident_records)
SELECT r.batch_key, r.record_index, r.sys_id, r.updated_at, p.hwm AS previous_high_water_mark,
  CAST(epoch(p.hwm) - epoch(r.updated_at) AS BIGINT) AS behind_seconds
FROM r JOIN b USING (batch_key) JOIN per p ON p.batch_key = b.prev
WHERE r.updated_at IS NOT NULL AND epoch(p.hwm) - epoch(r.updated_at) > 300"""
REDELIVERED_RECORDS_SQL = """WITH f AS (SELECT batch_key, record_index, row_number() OVER (
  PARTITION BY sys_id, number, short_description, state, priority, urgency, impact, category, subcategory,
    sys_created_on, sys_updated_on ORDER BY batch_key, record_index) AS rn FROM incident_records)
SELECT batch_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS repeated_rows
FROM f GROUP BY 1"""


def _profile_sql() -> str:
    parts = []
    for f in ("sys_id", "number", "short_description", "state", "priority", "urgency", "impact",
              "category", "subcategory", "sys_created_on", "sys_updated_on"):
        filled = f"({f} IS NOT NULL AND trim({f}, ' ') <> '')"
        if f in ("state", "priority", "urgency", "impact"):
            bad = f"{filled} AND NOT regexp_full_match(trim({f}, ' '), '{NUMBER_SHAPE}')"
        elif f in ("sys_created_on", "sys_updated_on"):
            bad = f"{filled} AND ({ts(f)}) IS NULL"
        else:
            bad = "false"
        parts.append(
            f"SELECT batch_key, '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS null_values, "
            f"CAST(count(*) FILTER (WHERE {f} IS NOT NULL AND trim({f}, ' ') = '') AS BIGINT) AS blank_values, "
            f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS unparseable FROM incident_records GROUP BY 1"
        )
    return "\nUNION ALL ".join(parts)


RAW_FIELD_PROFILE_SQL = _profile_sql()
CATEGORY_VARIANTS_SQL = """SELECT category AS raw_category, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN category IS NULL OR trim(category, ' ') = '' THEN 'Unknown'
       ELSE upper(substr(category, 1, 1)) || lower(substr(category, 2)) END AS standardized
FROM incident_records GROUP BY 1"""
INCIDENT_NUMBER_CONFLICTS_SQL = f"""WITH p AS (SELECT DISTINCT {blank_null('sys_id')} AS sys_id,
  {blank_null('number')} AS number FROM incident_records),
q AS (SELECT * FROM p WHERE sys_id IS NOT NULL AND number IS NOT NULL)
SELECT 'sys_id' AS kind, sys_id AS value, CAST(count(*) AS BIGINT) AS distinct_count FROM q GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'number', number, CAST(count(*) AS BIGINT) FROM q GROUP BY 2 HAVING count(*) > 1"""
VERSION_CHURN_TOP_INCIDENTS_SQL = f"""WITH k AS (SELECT sys_id, {ts('sys_updated_on')} AS u FROM incident_records
  WHERE sys_id IS NOT NULL AND trim(sys_id, ' ') <> ''),
g AS (SELECT sys_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT u) AS BIGINT) AS distinct_updates,
  min(u) AS first_update, max(u) AS last_update FROM k GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rows DESC, sys_id) AS INTEGER) AS rank, * FROM g) r
WHERE rank <= 10"""
CHANGE_PAGE_SQL = f"""SELECT * FROM (SELECT row_number() OVER (ORDER BY u, sys_id NULLS FIRST, batch_key, record_index)
  AS position, * EXCLUDE (u) FROM (SELECT *, {ts('sys_updated_on')} AS u FROM incident_records) r
  WHERE u >= TIMESTAMP '{PAGE_SINCE}') p WHERE position > {PAGE_OFFSET} AND position <= {PAGE_OFFSET + PAGE_LIMIT}"""
APPROX_TOP_SUBCATEGORIES_SQL = f"""SELECT subcategory, approx_rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT subcategory, CAST(count(*) AS BIGINT) AS approx_rows,
    row_number() OVER (ORDER BY count(*) DESC, subcategory) AS rank
  FROM incident_records WHERE {blank_null('subcategory')} IS NOT NULL GROUP BY 1) t WHERE rank <= 10"""
